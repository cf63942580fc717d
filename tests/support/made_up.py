"""Small school tables covering edge cases. All names, notes and marks are synthetic."""

import math
import random
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CITIES = (
    *(
        "Arvale",
        "arvale ",
        "\u3000ARVALE\n",
        "Arvale\u200b",
        "Arval",
        "Old Arvale",
        "Older Arvale",
        "ARV",
    ),
    *(
        "o'mell-on-sea",
        "O'Mell-on-Sea\xa0",
        "3rd ward",
        "Zéphor",
        "Ze\u0301phor",
        "ЗЕФОР",
        "зефо",
        "ज\u0947फर",
    ),
    *("Ping", "Pong", "", " ", "?", "a", "\U0001f642", "\uffed", None),
)
ALIASES = {
    "arvale": "Arvale",
    "arv": "Arvale",
    "old arvale": "Arvale",
    "older arvale": "Old Arvale",
    "o'mell-on-sea": "O'Mell-on-Sea",
    "зефор": "Zéphor",
    "ab": "Abbey",
}
NOTES = (
    "ok",
    "OK",
    "Ok ",
    "",
    "\t\u2003",
    "Long note. " * 40 + "A",
    "Long note. " * 40 + "B",
    "two\nlines",
    None,
)
RULES = (
    ("marks_math", 10.5, 90.0),
    ("marks_science", None, 100.0),
    ("score_math", math.nan, 80.0),
    ("score_science", 60.0, 40.0),
    ("score_reading", None, None),
    ("retest_score", 0.0, 100.0),
    ("grade_level", 1.0, 12.0),
    ("fee_due", 0.25, None),
    ("school_id", 2.0, None),
    ("track", 0.0, 1.0),
    ("Score_Writing", 0.0, 1.0),
)
START_TIME = datetime(2025, 1, 29, 22)


def _random_score(rng: random.Random):
    draw = rng.random()
    if draw < 0.2:
        return rng.choice([None, math.nan])
    if draw < 0.35:
        return rng.choice([0.0, -0.0, 100.0, -10.0, 141.0, 905.0])
    return (
        float(rng.randrange(40, 70, 5)) + rng.choice([0, 0.5])
        if draw < 0.7
        else rng.uniform(0, 100)
    )


def _generate_records(rng: random.Random, count: int, ids: list) -> list[tuple]:
    """Generate skewed student records: a third are duplicates of one row, and nearly a third share one id."""

    def generate_record() -> tuple:
        student_id = rng.choice([rng.choice(ids), 2**62 + 1])
        return (
            student_id,
            _random_score(rng),
            _random_score(rng),
            _random_score(rng),
            rng.choice(CITIES),
            rng.choice(NOTES),
        )

    base_rows = [generate_record() for _ in range(count // 2)]
    city_variants = [
        (*row[:4], rng.choice(CITIES[:3]), row[5])
        for row in rng.choices(base_rows[:25], k=count // 6)
    ]
    rows = (
        base_rows
        + city_variants
        + [(7, None, 50.0, math.nan, "arvale ", "ok")] * (count // 3)
    )
    return rng.sample(rows, len(rows))


def _generate_submissions(rng: random.Random, records: list[tuple]) -> list[tuple]:
    rows = []
    for submission_id, record in zip(
        rng.sample(range(-50, 5000), len(records)), records
    ):
        received_at = START_TIME + timedelta(
            hours=rng.choice([0, 2, 3, 26, 50, 74, 200])
        )
        sent_at = rng.choice(
            [
                None,
                *(
                    received_at - timedelta(hours=hours)
                    for hours in (0, 24, 24.001, 400, -30)
                ),
            ]
        )
        rows.append(
            (
                submission_id,
                rng.choice([1, 1, 1, 2, 3, submission_id]),
                sent_at,
                received_at,
                *record,
            )
        )
    return [
        *rows,
        (
            9000,
            4,
            None,
            START_TIME + timedelta(days=40),
            None,
            None,
            math.nan,
            5.0,
            None,
            None,
        ),
    ]


def _generate_results(rng: random.Random, count: int) -> list[tuple]:
    def choose_nullable(*values):
        return rng.choice([None, *values])

    def generate_row() -> tuple:
        school_id = choose_nullable(1, 1, 2, 3, 4)
        return (
            choose_nullable(1, 2, 2**40),
            school_id,
            choose_nullable(START_TIME.date()),
            choose_nullable(1, 7, 99),
            (
                None
                if school_id == 3
                else choose_nullable("arts", "Arts ", "ARTS", "science", "")
            ),
            *(_random_score(rng) for _ in range(4)),
            None,
            choose_nullable(100),
            None if school_id == 4 else _random_score(rng),
            choose_nullable(0, 1, 2, 60),
            choose_nullable(Decimal("0.00"), Decimal("-12.35"), Decimal("0.25")),
            choose_nullable(True, False),
            choose_nullable([], [None], [1, None], [None, 1], [1]),
            choose_nullable((None, None), ("bus", None), (None, 5), ("bus", 5)),
            choose_nullable(START_TIME, START_TIME + timedelta(microseconds=1)),
        )

    base_rows = [generate_row() for _ in range(count // 2)]
    rows = (
        base_rows + rng.choices(base_rows, k=count // 6) + base_rows[:1] * (count // 3)
    )
    return [
        (result_id, *row)
        for result_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with skewed keys, missing values, ties, messy text, malformed rules and an alias cycle."""
    rng = random.Random(seed)
    students = _generate_records(rng, 600, list(range(150)))
    return {
        "students": students,
        "student_feed": _generate_submissions(
            rng,
            _generate_records(rng, 420, [*range(100, 220), *[None] * 20])
            + students[:40],
        ),
        "term_results": _generate_results(rng, 480),
        "city_aliases": [*ALIASES.items(), ("ping", "Pong"), ("pong", "Ping")],
        "range_rules": list(RULES),
    }


def build_sparse_tables() -> dict[str, list[tuple]]:
    """Build tiny tables with all-null columns, no city aliases and no range rules."""
    students = [
        (1, 50.5, None, None, None, None),
        (2, None, 20.0, math.nan, None, None),
        (3, *[None] * 5),
    ]
    feed = [
        (1, 1, None, START_TIME, None, None, None, 70.0, " x", None),
        (2, 1, None, START_TIME, None, None, 3.0, None, None, None),
    ]
    results = [(1, *[None] * 18), (2, *[None] * 5, 1.0, 2.0, 3.0, *[None] * 10)]
    return {"students": students, "student_feed": feed, "term_results": results}


def write_tables(
    tables: dict[str, list[tuple]], reference_dir: Path, output_dir: Path
) -> Path:
    """Write the school tables using the schemas in ``reference_dir``; omitted tables are written empty."""
    for name in (
        "students",
        "student_feed",
        "term_results",
        "workbooks",
        "city_aliases",
        "range_rules",
    ):
        schema, rows = pq.read_schema(
            reference_dir / f"{name}.parquet"
        ).remove_metadata(), tables.get(name, [])
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows[part::3]],
                schema,
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part{part}.parquet"
            )
    for name in ("lineitem", "orders", "events", "documents", "embeddings"):
        shutil.copy(reference_dir / f"{name}.parquet", output_dir)
    return output_dir
