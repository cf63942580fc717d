"""Materialise intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import warnings
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; a temporary one on a single machine."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current_dir = context.getCheckpointDir()
        is_local_mode = context.master.partition("[")[0] == "local"
        if shared_dir and urlparse(shared_dir).scheme == "file" and not is_local_mode:
            warnings.warn(
                f"{_CHECKPOINT_DIR_KEY} is a local path; every executor must have it mounted",
                stacklevel=1,
            )
        if shared_dir and (
            current_dir is None
            or urlparse(shared_dir).path.rstrip("/") not in current_dir
        ):
            context.setCheckpointDir(shared_dir)
        elif current_dir is None:
            if not is_local_mode:
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            temp_dir = tempfile.mkdtemp(prefix="rowmend-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            context.setCheckpointDir(temp_dir)
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and truncate its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise a wide DataFrame as Parquet, so that later reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialise_with_metrics(
    materialise: Callable[[DataFrame], DataFrame], df: DataFrame, aggregates: dict
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialised_df = materialise(
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialised_df, observation.get


def checkpoint_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """:func:`checkpoint` a DataFrame and compute aggregate metrics in the same pass."""
    return _materialise_with_metrics(checkpoint, df, aggregates)


def stage_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """:func:`stage` a DataFrame and compute aggregate metrics in the same pass."""
    return _materialise_with_metrics(stage, df, aggregates)


def save_with_metrics(
    save: Callable[[DataFrame], DataFrame], df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Write a DataFrame with ``save``, which returns the saved data, and compute aggregate metrics in the same pass."""
    return _materialise_with_metrics(save, df, aggregates)
