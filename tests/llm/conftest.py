from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.scaling import lookup
from rowmend.sources.tables import read_table

# Temporary column names used by the operators and their helpers, plus some names that need quoting.
CLASHING_NAMES = (
    *(
        "_given0",
        "_right_key0",
        "_salt",
        "_listed",
        "a.b",
        "x`y",
        "address",
        "count",
        "draw",
        "dropped",
        "encoded",
    ),
    *(
        "fingerprint",
        "first",
        "group",
        "key",
        "lines",
        "loses",
        "owed",
        "partition",
        "position",
        "rate",
        "rows",
    ),
    *("start", "text_hash", "text_key", "token", "weight", "winner"),
)


@pytest.fixture(scope="session")
def documents(spark, medium) -> DataFrame:
    return read_table(spark, str(medium), "documents")


@pytest.fixture(scope="session")
def cluttered() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the ``CLASHING_NAMES`` columns, each with its own name as its value."""
    return lambda df: df.select(
        "*", *[F.lit(name).alias(name) for name in CLASHING_NAMES]
    )


@pytest.fixture(scope="session")
def assert_clutter_kept() -> Callable[[DataFrame], None]:
    def assert_columns_preserved(df: DataFrame) -> None:
        rows = df.collect()
        assert rows and all(
            row[name] == name for row in rows for name in CLASHING_NAMES
        )
        assert len(df.columns) == len({name.lower() for name in df.columns})

    return assert_columns_preserved


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> str:
    """Run a test once with the default broadcast threshold and once with every lookup forced to a shuffle join."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    return request.param
