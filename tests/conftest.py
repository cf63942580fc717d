import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.functions.columns import local_table
from rowmend.operators.labels import Vocabulary
from rowmend.session import get_session
from tests.support import limits, made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Use a large UTC offset with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir: Path) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir: Path) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def awkward(small: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return made_up.write_tables(
        made_up.generate_edge_case_tables(), small, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def hollow(small: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return made_up.write_tables(
        made_up.build_sparse_tables(), small, tmp_path_factory.mktemp("hollow")
    )


@pytest.fixture(scope="session")
def empty(small: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return made_up.write_tables({}, small, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(local_table, spark)


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.of(spark, school.DEFAULT_VOCABULARY | made_up.ALIASES)


@pytest.fixture
def tiny_limits() -> Iterator[None]:
    with limits.tiny_limits():
        yield
