"""Command-line interface for the jobs: ``python -m rowmend <command> --help``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowmend import queries, school
from rowmend.operators.labels import Vocabulary
from rowmend.operators.rules import load_range_rules
from rowmend.plans import (
    export,
    generate,
    incremental,
    ingest,
    publish,
    register,
    stages,
)
from rowmend.session import get_session
from rowmend.sources.bundle import Bundle
from rowmend.streaming import monitors, records, uploads
from rowmend.streaming.runner import stream_feed

MAX_DISPLAY_ROWS = 20
# Tables to look for, in priority order, when reading an upstream job's output.
DEFAULT_INPUT_TABLES = ("clean_data", "raw_data", "student_data", "rows")
STREAMING_JOBS = (
    "gate",
    "deduplicate",
    "latest-values",
    "repair",
    "daily-quality",
    "scorecards",
    "kurtosis",
)

_OPTIONS = {
    "input": {"help": "a Parquet file or folder, or the output of an earlier command"},
    "output": {"help": "where to publish the tables"},
    "table": {"help": "which of an earlier command's tables to read"},
    "uploads": {"help": "a folder of xlsx files"},
    "sheet": {
        "help": "the only sheet to read, or '' for the first tab; by default raw_data, else the first tab"
    },
    "vocabulary": {"help": "Parquet with the columns spelling and canonical"},
    "rules": {"help": "Parquet with the columns column_name, lo and hi"},
    "rows": {"type": int, "help": "the number of students"},
    "seed": {"type": int, "default": 42},
    "like": {"help": "a register whose commonest cities and notes are to be used"},
    "stop-after": {"choices": stages.STAGES, "default": stages.STAGES[-1]},
    "resume": {"action": "store_true", "help": "leave finished stages as they are"},
    "name": {
        "choices": sorted(queries.catalogue()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "tables": {
        "help": "the folder that holds students.parquet and the other school tables"
    },
    "job": {"choices": STREAMING_JOBS},
    "inbox": {"help": "a folder in which Parquet files of submissions appear"},
    "learned": {"help": "the output of learn-repair"},
    "every": {"help": "keep running and look for input this often, such as '1 minute'"},
}

Job = Callable[[SparkSession, argparse.Namespace], Bundle | dict[str, Bundle]]
_commands: dict[str, tuple[Job, Sequence[str], Sequence[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        _commands[name] = (job, required.split(), optional.split())
        return job

    return decorator


def _read_table(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    bundle = Bundle(spark, path)
    if not bundle.version and table is None:
        return spark.read.parquet(path)
    return bundle.read(
        table
        or next((name for name in DEFAULT_INPUT_TABLES if name in bundle), "raw_data")
    )


def _read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _read_table(spark, args.input, args.table)


def _vocabulary(spark: SparkSession, args: argparse.Namespace) -> Vocabulary:
    if args.vocabulary:
        return Vocabulary(spark.read.parquet(args.vocabulary))
    return Vocabulary.of(spark, school.DEFAULT_VOCABULARY)


@_register_command("generate", "rows output", "seed like")
def _generate(spark, args):
    """Generate a reproducible synthetic student table with injected defects."""
    text_pools = (
        generate.build_text_pools(_read_table(spark, args.like)) if args.like else {}
    )
    return generate.generate(spark, args.rows, args.output, args.seed, **text_pools)


@_register_command("profile", "input output", "table")
def _profile(spark, args):
    """Profile a student table."""
    return stages.run_profile_stage(_read_input(spark, args), args.output)


@_register_command("audit", "input output", "table")
def _audit(spark, args):
    """Score a student table's data quality and list its invalid cells and duplicates."""
    return stages.run_audit_stage(_read_input(spark, args), args.output)


@_register_command("clean", "input output", "table vocabulary")
def _clean(spark, args):
    """Repair a student table and report dropped rows, capped cells, imputed values and remaining nulls."""
    return stages.run_clean_stage(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("repair", "input output", "table vocabulary")
def _repair(spark, args):
    """Repair a student table and compare its quality scores before and after."""
    return stages.run_repair_stage(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("run", "output", "input table vocabulary stop-after resume")
def _run(spark, args):
    """Run or resume the profile, audit and repair stages."""
    raw_df = _read_input(spark, args) if args.input else None
    return stages.run_stages(
        spark,
        raw_df,
        _vocabulary(spark, args),
        args.output,
        args.stop_after,
        args.resume,
    )


@_register_command("ingest", "uploads output", "sheet")
def _ingest(spark, args):
    """Load a directory of workbooks into one table, quarantining invalid files."""
    return ingest.ingest_workbooks(spark, args.uploads, args.output, args.sheet)


@_register_command("flag-workbooks", "uploads output", "vocabulary sheet")
def _flag_workbooks(spark, args):
    """List the cells and rows that need correcting in a directory of workbooks."""
    bundle = ingest.flag_workbooks(
        spark, args.uploads, _vocabulary(spark, args), args.output, args.sheet
    )
    print("duplicated rows:")
    _show_rows(
        bundle.read("issues")
        .filter("issue = 'duplicate'")
        .orderBy("student_id", "workbook_id", "sheet_row")
    )
    return bundle


@_register_command("run-workbooks", "uploads output", "vocabulary sheet")
def _run_workbooks(spark, args):
    """Run all stages on a directory of workbooks to produce one clean table."""
    return ingest.workbooks_to_clean_data(
        spark, args.uploads, _vocabulary(spark, args), args.output, args.sheet
    )


@_register_command("gate", "input output", "table")
def _validate_rows(spark, args):
    """Split a student table into valid and quarantined rows."""
    return publish.validate_register(_read_input(spark, args), args.output)


@_register_command("release", "input output", "table vocabulary")
def _release(spark, args):
    """Repair a student table and publish the notes from rows with valid marks."""
    return publish.release_notes_with_valid_marks(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("repair-with-log", "input output", "table vocabulary")
def _repair_with_log(spark, args):
    """Repair a student table and log every changed cell."""
    return publish.repair_with_log(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("repair-until-stable", "input output", "table vocabulary")
def _repair_until_stable(spark, args):
    """Repair a student table iteratively until it converges."""
    return publish.repair_until_converged(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("propose-cities", "input output", "table vocabulary")
def _propose_cities(spark, args):
    """Propose vocabulary entries for unmapped city spellings."""
    return publish.propose_cities(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("resolve", "input output", "table vocabulary")
def _resolve(spark, args):
    """Merge each student's rows into one record and list conflicting values."""
    return register.resolve_students(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("fill-days", "input output", "table")
def _impute_daily(spark, args):
    """Impute missing values in a feed with the per-day mean or median."""
    return publish.impute_daily_batches(_read_input(spark, args), args.output)


@_register_command("score-days", "input output", "table")
def _update_daily_scores(spark, args):
    """Score a feed's new daily batches and add them to its score history."""
    daily_df = school.with_batch_day(_read_input(spark, args))
    return incremental.score_new_days(
        daily_df, school.QUALITY_CHECKS, "batch_day", args.output
    )


@_register_command("start-register", "input output", "table")
def _init_merge_target(spark, args):
    """Initialize the merge target from a student table."""
    return register.start_register(_read_input(spark, args), args.output)


@_register_command("merge", "input output", "table")
def _merge(spark, args):
    """Upsert a batch of submissions into a saved student table."""
    return register.upsert_submissions(_read_input(spark, args), args.output)


@_register_command("start-records", "input output", "table vocabulary")
def _init_append_target(spark, args):
    """Initialize the append target from a student table's distinct records."""
    return register.start_records(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


@_register_command("append", "input output", "table vocabulary")
def _append(spark, args):
    """Append submitted records that are not already in the target, ignoring city spelling variants."""
    register.append_new_records(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )
    return Bundle(spark, args.output)


@_register_command("learn-repair", "input output", "table vocabulary")
def _fit_repair(spark, args):
    """Fit repair parameters on a student table for use on incoming records."""
    return records.learn_repair(
        _read_input(spark, args), _vocabulary(spark, args), args.output
    )


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    stream_df = stream_feed(spark, args.inbox)
    sink_args = (args.output, args.every)
    match args.job:
        case "gate":
            rules = (
                load_range_rules(stream_df, spark.read.parquet(args.rules))
                if args.rules
                else school.RANGE_RULES
            )
            return records.gate_submissions(stream_df, rules, *sink_args)
        case "deduplicate":
            return records.deduplicate_records(
                stream_df, _vocabulary(spark, args), *sink_args
            )
        case "latest-values":
            return records.track_latest_valid_values(stream_df, *sink_args)
        case "repair" if args.learned:
            return records.repair_submissions(
                stream_df, records.load_repair(spark, args.learned), *sink_args
            )
        case "daily-quality":
            return monitors.monitor_daily_quality(stream_df, *sink_args)
        case "scorecards":
            return monitors.monitor_scorecards(
                stream_df, school.QUALITY_CHECKS, ["school_id"], *sink_args
            )
        case "kurtosis":
            return monitors.monitor_kurtosis(
                stream_df, school.MEASURE_COLUMNS, ["school_id"], *sink_args
            )
    raise ValueError("the repair job needs --learned")


@_register_command("stream", "job inbox output", "every vocabulary rules learned")
def _stream(spark, args):
    """Run a streaming job on incoming submissions."""
    _start_stream(spark, args).awaitTermination()
    return Bundle(spark, args.output)


@_register_command("watch-uploads", "uploads output", "every")
def _watch_uploads(spark, args):
    """Watch a directory and ingest each valid workbook once."""
    uploads.watch_uploads(
        spark, args.uploads, args.output, args.every
    ).awaitTermination()
    return Bundle(spark, args.output)


@_register_command("query", "name tables output")
def _query(spark, args):
    """Run a predefined report and publish its result."""
    return Bundle(spark, args.output).save(
        {args.name: queries.catalogue()[args.name](spark, args.tables)}
    )


@_register_command("export", "input output", "table")
def _export(spark, args):
    """Write a table as Excel workbooks."""
    return export.export_table(
        _read_input(spark, args), args.table or "data", args.output
    )


@_register_command("show", "input")
def _show(spark, args):
    """Print the paths and first rows of the tables that a command published."""
    bundle = Bundle(spark, args.input)
    if not bundle.version:
        raise FileNotFoundError(f"nothing has been published at {args.input}")
    return bundle


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowmend",
        description="Profile, score and repair school records with Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, required, optional) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=70)


def _show_bundle(bundle: Bundle) -> None:
    for name in bundle.names:
        print(f"{name}: {' '.join(bundle.paths(name))}")
        df = bundle.read(name)
        _show_rows(
            df.orderBy(*school.RECORD_COLUMNS) if name == "duplicate_rows" else df
        )
    for metrics in bundle.notes.get("repair_summary", ()):
        print(
            ", ".join(
                f"{name}={value}"
                for name, value in metrics.items()
                if value is not None
            )
        )
    if bundle.file_folder:
        print(f"files: {bundle.file_folder}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print a preview of each table it published."""
    args = _build_parser().parse_args(argv)
    try:
        published = args.run(get_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"rowmend: {error}", file=sys.stderr)
        return 1
    for bundle in published.values() if isinstance(published, dict) else [published]:
        _show_bundle(bundle)
    return 0
