import pytest
from pyspark.sql import functions as F

from rowmend.sources.bundle import Bundle
from tests.support.compare import assert_rows_equal

KEY_VALUE_SCHEMA = "k int, v string"


def test_save_replaces_previous_version_without_deleting_files(spark, table, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    first = Bundle(spark, tmp_path).save(
        {"a": table([(1, "x")], KEY_VALUE_SCHEMA), "b": table([], KEY_VALUE_SCHEMA)}
    )
    files_before = set(tmp_path.rglob("*"))
    Bundle(spark, tmp_path).save({"a": first.read("a").withColumn("k", F.lit(2))})
    latest = Bundle(spark, tmp_path)
    assert latest.names == ["a"]
    assert_rows_equal(latest.read("a"), [(2, "x")])
    assert files_before <= set(tmp_path.rglob("*"))


def test_failed_transaction_is_not_visible(spark, table, tmp_path):
    bundle = Bundle(spark, tmp_path).save({"a": table([(1, "x")], KEY_VALUE_SCHEMA)})
    with pytest.raises(InterruptedError), bundle.change() as txn:
        txn.append("a", table([(2, "y")], KEY_VALUE_SCHEMA))
        assert txn.read("a").count() == 2
        raise InterruptedError
    assert_rows_equal(bundle.read("a"), [(1, "x")])
    assert_rows_equal(Bundle(spark, tmp_path).read("a"), [(1, "x")])


def test_stale_writer_fails_on_commit_conflict(spark, table, tmp_path):
    stale_writer = Bundle(spark, tmp_path)
    Bundle(spark, tmp_path).save({"a": table([], KEY_VALUE_SCHEMA)})
    with pytest.raises(FileExistsError):
        stale_writer.save({"b": table([], KEY_VALUE_SCHEMA)})


def test_loads_latest_version(spark, tmp_path):
    for version in range(1, 20):
        with Bundle(spark, tmp_path).change() as txn:
            txn.notes["n"] = version
        assert Bundle(spark, tmp_path).notes == {"n": version}


def test_upsert_replaces_all_matching_rows_before_and_after_compaction(
    spark, table, tmp_path, tiny_limits
):
    bundle = Bundle(spark, tmp_path).save(
        {
            "a": table(
                [(1, "x"), (1, "y"), (2, "x"), (2, "y"), (None, "x")], KEY_VALUE_SCHEMA
            )
        }
    )
    for value in "abc":
        with bundle.change() as txn:
            txn.upsert(
                "a",
                table([(1, value), (None, value), (3, value)], KEY_VALUE_SCHEMA),
                ["k"],
            )
        assert_rows_equal(
            bundle.read("a"),
            [(1, value), (2, "x"), (2, "y"), (3, value), (None, value)],
        )
        assert len(bundle.paths("a")) <= 2


def test_bucketed_table_isolates_skewed_keys_and_survives_compaction(
    spark, table, tmp_path, tiny_limits
):
    bundle, rows = Bundle(spark, tmp_path / "it's 100% odd"), [
        *((k, "old") for k in range(300)),
        *[(None, "old"), (7, "old")] * 50,
    ]
    with bundle.change() as txn:
        txn.replace_bucketed("a", table(rows, KEY_VALUE_SCHEMA), "k")
    assert spark.read.parquet(bundle.paths("a")[0]).count() == 101
    for keys in (range(200, 400), range(100)):
        keys_df = table(zip(keys), "k int")
        assert_rows_equal(
            bundle.history_of("a", keys_df), [row for row in rows if row[0] in keys]
        )
        with bundle.change() as txn:
            txn.upsert("a", keys_df.withColumn("v", F.lit("new")), ["k"])
        rows = [
            *(row for row in rows if row[0] not in keys),
            *((k, "new") for k in keys),
        ]
        assert_rows_equal(bundle.read("a"), rows)
    assert spark.catalog.listTables() == []


def test_stored_keys_are_found_after_compaction(spark, tmp_path, tiny_limits):
    bundle = Bundle(spark, tmp_path)
    for start in range(0, 400, 100):
        with bundle.change() as txn:
            assert (
                txn.remember("a", spark.range(start, start + 100), "id").count() == 100
            )
    assert len(bundle.paths("a")) == 2
    assert_rows_equal(
        bundle.history_of("a", spark.range(50, 999, 2)), zip(range(50, 400, 2))
    )


def test_append_split_creates_all_tables_including_empty_ones(spark, table, tmp_path):
    with Bundle(spark, tmp_path).change() as txn:
        txn.append_split(table([(1, "x")], KEY_VALUE_SCHEMA), F.lit("a"), ["a", "b"])
    saved = Bundle(spark, tmp_path)
    assert_rows_equal(saved.read("a"), [(1, "x")])
    assert saved.read("b").columns == ["k", "v"] and saved.read("b").count() == 0


def test_rejects_schema_mismatch_and_unknown_table(spark, table, tmp_path):
    bundle = Bundle(spark, tmp_path).save({"a": table([], KEY_VALUE_SCHEMA)})
    with pytest.raises(ValueError, match="don't fit"), bundle.change() as txn:
        txn.append("a", table([], "k long, v string"))
    with pytest.raises(FileNotFoundError, match="no table named b"):
        bundle.read("b")
