import re

import pytest

from rowmend import school
from rowmend.cli import main
from rowmend.sources.bundle import Bundle
from tests.support.compare import assert_rows_equal
from tests.support.spreadsheets import workbook


def run(command_line: str) -> int:
    return main(command_line.split())


def test_four_stage_pipeline_repairs_generated_data_to_perfect_scores(
    spark, tmp_path, capsys
):
    assert run(f"generate --rows 40 --seed 42 --output {tmp_path}/1") == 0
    assert run(f"profile --input {tmp_path}/1 --output {tmp_path}/2") == 0
    assert run(f"audit --input {tmp_path}/2 --output {tmp_path}/3") == 0
    assert run(f"repair --input {tmp_path}/3 --output {tmp_path}/4") == 0
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in ("science_below_zero", "kurtosis", "offending_cells", "OVERALL")
    )

    assert Bundle(spark, tmp_path / "1").read("student_data").count() == 42
    repaired = Bundle(spark, tmp_path / "4")
    assert dict(repaired.read("scores_before").collect())["Uniqueness"] == 95.2
    assert repaired.read("clean_data").count() == 40
    assert_rows_equal(repaired.read("scores_after").select("score_pct"), [(100.0,)] * 4)


@pytest.mark.parametrize(
    "command", ["profile", "audit", "clean", "repair", "run", "gate", "resolve"]
)
def test_missing_columns_fail_command_before_writing(
    spark, small, tmp_path, capsys, command
):
    assert (
        run(f"{command} --input {small}/term_results.parquet --output {tmp_path}") == 1
    )
    assert "lacks the required columns: attendance_pct, city" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_ingest_and_flag_workbooks_use_selected_sheet(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    rows = [
        list(school.RECORD_COLUMNS),
        *[
            [student_id, 5, 5, 5, "Delhi", "ok"]
            for student_id in (9002, 9001, 9002, 9001)
        ],
    ]
    (tmp_path / "in" / "a.xlsx").write_bytes(
        workbook({"About": [["text"]], "Marks": rows})
    )
    assert (
        run(f"ingest --uploads {tmp_path}/in --sheet Marks --output {tmp_path}/rows")
        == 0
    )
    assert Bundle(spark, tmp_path / "rows").read("rows").count() == 4
    capsys.readouterr()
    assert (
        run(
            f"flag-workbooks --uploads {tmp_path}/in --sheet Marks --output {tmp_path}/issues"
        )
        == 0
    )
    assert re.findall(r"(900\d)\|", capsys.readouterr().out)[:4] == [
        "9001",
        "9001",
        "9002",
        "9002",
    ]


def test_show_displays_tables_written_by_stream_command(
    spark, awkward, tmp_path, capsys
):
    assert run(f"show --input {tmp_path}") == 1
    assert (
        run(
            f"stream --job gate --inbox {awkward}/student_feed.parquet --output {tmp_path}"
        )
        == 0
    )
    capsys.readouterr()
    assert run(f"show --input {tmp_path}") == 0
    assert "quarantined:" in capsys.readouterr().out
