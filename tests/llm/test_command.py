import re
from pathlib import Path

from rowmend.llm.__main__ import main
from rowmend.sources.bundle import Bundle


def test_cli_writes_report_to_table_of_same_name(
    spark, medium, documents, tmp_path, capsys
):
    main(["line_dedup", "--tables", str(medium), "--output", str(tmp_path)])
    assert "n_removed" in capsys.readouterr().out
    assert Bundle(spark, tmp_path).read("line_dedup").count() == documents.count()


def test_docs_example_runs(spark, small):
    namespace = {
        name: spark.read.parquet(str(small / f"{table_name}.parquet"))
        for name, table_name in {"docs": "documents", "labels": "labels"}.items()
    }
    exec(
        re.search(
            r"```python\n(.*?)```",
            (Path(__file__).parents[2] / "docs" / "corpus.md").read_text(),
            re.DOTALL,
        )[1],
        namespace,
    )
    assert {row.shard for row in namespace["sharded"].collect()} == set(range(8))
