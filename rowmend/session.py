"""Spark sessions configured for the jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Records may arrive arbitrarily late, so streaming state is never evicted. It must be stored on disk, not on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Parquet footers store row counts, but only the DataSource V2 reader can push a count down to them.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short stages, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **ROCKSDB_STATE_STORE_CONF,
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. If ``master`` is omitted, ``spark-submit`` sets it."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("rowmend").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Return a session with the config of ``spark`` plus ``defaults`` for unset keys. ``spark`` is not modified."""
    if all(spark.conf.get(name, None) is not None for name in defaults):
        return spark
    session = spark.newSession()
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
