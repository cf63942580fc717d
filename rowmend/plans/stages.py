"""Stages 2 to 4: profile, audit and repair a register, individually or as a resumable pipeline.

Each stage writes the tables needed downstream. When run standalone, it also writes listings (detail
reports for manual review). These are stored as tables because they are too long to print for a large register.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.functions.columns import local_table, union_by_name
from rowmend.operators import duplicates, labels, profile, statistics, validity
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import Repair
from rowmend.operators.repair_reports import missing_count_exprs, repair_summary
from rowmend.operators.scorecard import (
    DIMENSIONS,
    unpivot_scorecard,
    compare,
    completeness_of_tallies,
    pivot_dimension_scores,
    collapse_duplicates,
    scorecard,
    scores,
    counts_from_deduplicated,
    roll_up_variant_counts,
    count_by_label_variant,
)
from rowmend.scaling.copies import count_copies
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import checkpoint, save_with_metrics, stage
from rowmend.session import AGGREGATE_PUSHDOWN_CONF, with_defaults
from rowmend.sources.bundle import Bundle, Draft

STAGES = ("profile", "audit", "repair")
_IS_OVERALL = f"dimension = '{DIMENSIONS['overall'][0]}'"


def _compute_dimension_scores(df: DataFrame) -> DataFrame:
    return checkpoint(unpivot_scorecard(scorecard(df, school.QUALITY_CHECKS)))


def _write_profile(draft: Draft, raw: DataFrame, with_listings: bool = False) -> None:
    def write_raw_and_profile() -> None:
        profile_df = checkpoint(
            profile.profile(raw, save=partial(draft.replace, "raw_data"))
        )
        listings = (
            {"schema_info": profile.schema_info_from_profile(profile_df, raw.columns)}
            if with_listings
            else {}
        )
        draft.replace_all({"profile_summary": profile_df.drop("row_count")} | listings)

    def write_numeric_summary() -> None:
        summary_df, kurtosis_df = statistics.describe_with_kurtosis_gate(raw)
        draft.replace_all(
            {
                "numeric_summary": summary_df,
                "kurtosis_gate": kurtosis_df.filter("column_name = 'attendance_pct'"),
            }
        )

    tasks = [write_raw_and_profile]
    if with_listings:
        tasks += [
            write_numeric_summary,
            lambda: draft.replace("text_values", profile.text_values(raw)),
        ]
    run_concurrently(raw.sparkSession, *tasks)


def _count_record_copies(raw: DataFrame) -> DataFrame:
    """Return the distinct records with their ``copies`` count.

    Only duplicates are reported, so the teacher notes of unique records are truncated to empty strings.
    """
    notes_expr = F.expr("if(copies > 1, teacher_notes, left(teacher_notes, 0))")
    return stage(count_copies(raw).withColumn("teacher_notes", notes_expr))


def _write_scores(draft: Draft, tallies: DataFrame, with_listings: bool) -> None:
    tallies = checkpoint(tallies)
    scorecard_df = unpivot_scorecard(scores(tallies, school.QUALITY_CHECKS))
    tables = {
        "scorecard": scorecard_df.filter(f"NOT {_IS_OVERALL}"),
        "validity_detail": partial(
            validity.validity_of_tallies, tallies, school.RANGE_RULES
        ),
    }
    if with_listings:
        build_completeness = partial(
            completeness_of_tallies, tallies, school.RECORD_COLUMNS
        )
        tables |= {
            "overall_score": scorecard_df.filter(_IS_OVERALL),
            "completeness": build_completeness,
        }
    draft.replace_all(tables)


def _write_audit(draft: Draft, raw: DataFrame, with_listings: bool = False) -> None:
    """Write the audit tables. Rows are shuffled once to count duplicates, and all scores derive from that result."""

    def write_consistency_map(df: DataFrame, label_col: str) -> None:
        draft.replace("consistency_map", labels.consistency_map(df, label_col))

    def write_scores_and_consistency_map() -> None:
        variant_counts = checkpoint(
            count_by_label_variant(
                collapse_duplicates(raw, school.QUALITY_CHECKS), school.QUALITY_CHECKS
            )
        )
        write_scores = partial(
            _write_scores,
            draft,
            roll_up_variant_counts(variant_counts, school.QUALITY_CHECKS),
            with_listings,
        )
        run_concurrently(
            spark,
            write_scores,
            partial(write_consistency_map, variant_counts, "_label"),
        )

    def write_scores_and_duplicates() -> None:
        deduplicated_df = _count_record_copies(raw)
        listings = {
            "duplicate_rows": partial(
                duplicates.duplicates_of_counted, deduplicated_df
            ),
            "uniqueness_summary": partial(
                duplicates.uniqueness_of_counted, deduplicated_df, ["student_id"]
            ),
        }
        tallies = counts_from_deduplicated(
            deduplicated_df.withColumnRenamed("copies", "_copies"),
            school.QUALITY_CHECKS,
        )
        run_concurrently(
            spark,
            partial(_write_scores, draft, tallies, with_listings),
            partial(draft.replace_all, listings),
        )

    spark = raw.sparkSession
    tables = {"raw_data": raw}
    tasks = [write_scores_and_consistency_map]
    if with_listings:
        tables["offending_cells"] = partial(
            validity.offending_cells, raw, school.RANGE_RULES, "student_id"
        )
        tasks = [
            write_scores_and_duplicates,
            partial(write_consistency_map, raw, "city"),
        ]
    run_concurrently(spark, *tasks, partial(draft.replace_all, tables))


def _write_repair(
    draft: Draft,
    raw: DataFrame,
    vocabulary: Vocabulary,
    with_listings: bool = False,
    audit: Bundle | None = None,
) -> None:
    """Write the repair tables. If ``raw`` is the ``raw_data`` of ``audit``, its scorecard is reused as the baseline."""
    spark = raw.sparkSession
    repair = Repair(raw, vocabulary, school.REPAIR_SETTINGS)

    def write_clean_data() -> tuple[DataFrame, dict]:
        return save_with_metrics(
            partial(draft.replace, "clean_data"),
            repair.clean,
            **missing_count_exprs(raw.columns),
        )

    def get_baseline_scores() -> DataFrame:
        return (
            checkpoint(
                unpivot_scorecard(pivot_dimension_scores(audit.read("scorecard")))
            )
            if audit
            else _compute_dimension_scores(raw)
        )

    def write_score_comparison(baseline_scores: DataFrame, clean_df: DataFrame) -> None:
        scorecards = {
            "scores_before": baseline_scores,
            "scores_after": _compute_dimension_scores(clean_df),
        }
        dimension_scores = {
            name: df.filter(f"NOT {_IS_OVERALL}").drop("description")
            for name, df in scorecards.items()
        }
        draft.replace_all(
            dimension_scores | {"score_comparison": compare(*scorecards.values())}
        )

    def write_repair_summary(clean_df: DataFrame, missing_counts: dict) -> None:
        summary_df = repair_summary(repair, clean_df, missing_counts)
        if with_listings:
            draft.replace("repair_summary", summary_df)
        else:
            draft.notes["repair_summary"] = [
                row.asDict() for row in summary_df.collect()
            ]

    (clean_df, missing_counts), baseline_scores = run_concurrently(
        spark, write_clean_data, get_baseline_scores
    )
    run_concurrently(
        spark,
        partial(write_score_comparison, baseline_scores, clean_df),
        partial(write_repair_summary, clean_df, missing_counts),
    )


def run_profile_stage(raw: DataFrame, output: str) -> Bundle:
    """Write ``raw_data`` unchanged, along with its ``profile_summary``.

    The listings cover schema info, numeric statistics, distinct string values and the kurtosis check on attendance.
    """
    bundle = Bundle(raw.sparkSession, output)
    with bundle.change(from_scratch=True) as draft:
        _write_profile(draft, school.conform_to_schema(raw), with_listings=True)
    return bundle


def run_audit_stage(raw: DataFrame, output: str) -> Bundle:
    """Write ``raw_data`` unchanged, along with its ``scorecard``, ``validity_detail`` and ``consistency_map``.

    The listings cover the overall score, per-column completeness, out-of-range cells, every
    occurrence of duplicated rows and the duplicate id count.
    """
    bundle = Bundle(raw.sparkSession, output)
    with bundle.change(from_scratch=True) as draft:
        _write_audit(draft, school.conform_to_schema(raw), with_listings=True)
    return bundle


def run_clean_stage(raw: DataFrame, vocabulary: Vocabulary, output: str) -> Bundle:
    """Write ``clean_data`` and a ``repair_summary`` of dropped rows, capped cells, fill values and remaining nulls."""
    repair = Repair(school.conform_to_schema(raw), vocabulary, school.REPAIR_SETTINGS)
    bundle = Bundle(raw.sparkSession, output)
    with bundle.change(from_scratch=True) as draft:
        draft.replace(
            "repair_summary",
            repair_summary(repair, draft.replace("clean_data", repair.clean)),
        )
    return bundle


def run_repair_stage(raw: DataFrame, vocabulary: Vocabulary, output: str) -> Bundle:
    """Write ``clean_data``, ``repair_summary``, ``scores_before``, ``scores_after`` and ``score_comparison``."""
    bundle = Bundle(raw.sparkSession, output)
    with bundle.change(from_scratch=True) as draft:
        _write_repair(
            draft, school.conform_to_schema(raw), vocabulary, with_listings=True
        )
    return bundle


def run_stages(
    spark: SparkSession,
    raw: DataFrame | None,
    vocabulary: Vocabulary,
    output: str,
    stop_after: str = STAGES[-1],
    resume: bool = True,
) -> dict[str, Bundle]:
    """Run the stages in order, each reading the ``raw_data`` that the previous stage wrote under ``output``.

    With ``resume``, a stage is skipped if it was published from the current version of its upstream stage.
    A stage that failed midway published nothing and is rerun. ``raw`` is only required, and only
    read, when the first stage runs. The repair stage stores its summary in ``notes["repair_summary"]``.
    """
    bundles = {name: Bundle(spark, f"{output}/{name}") for name in STAGES}
    write_repair = partial(_write_repair, vocabulary=vocabulary, audit=bundles["audit"])
    writers = dict(zip(STAGES, (_write_profile, _write_audit, write_repair)))
    run_id = 1 + max(bundle.notes.get("run", 0) for bundle in bundles.values())
    selected_stages = STAGES[: STAGES.index(stop_after) + 1]
    upstream = None
    for name in selected_stages:
        bundle = bundles[name]
        input_version = upstream.version if upstream else 0
        if not resume or bundle.notes.get("input_version") != input_version:
            if upstream is None and raw is None:
                raise FileNotFoundError(
                    f"stage {name} has not finished at {output}, and has no input to run on"
                )
            with bundle.change(from_scratch=True) as draft:
                writers[name](
                    draft,
                    (
                        upstream.read("raw_data")
                        if upstream
                        else school.conform_to_schema(raw)
                    ),
                )
                draft.notes.update(run=run_id, input_version=input_version)
        upstream = bundle
    return {name: bundles[name] for name in selected_stages}


def summarise_saved_tables(
    spark: SparkSession, bundles: dict[str, Bundle]
) -> DataFrame:
    """Return one row per stage output table, with its stored row count and the run that wrote it."""
    table_entries = [
        (stage_name, table, bundle.notes["run"])
        for stage_name, bundle in bundles.items()
        for table in bundle.names
    ]
    pushdown_session = with_defaults(spark, AGGREGATE_PUSHDOWN_CONF)
    count_dfs = [
        bundles[stage_name]
        .in_session(pushdown_session)
        .read(table)
        .selectExpr(f"{i} AS place", "count(*) AS row_count")
        for i, (stage_name, table, _) in enumerate(table_entries)
    ]
    row_counts = dict(union_by_name(count_dfs).collect()) if count_dfs else {}
    # A count pushed down to Parquet footers is a sum over row groups, so it is null for an empty table.
    rows = [
        (stage_name, table, row_counts[i] or 0, run_id)
        for i, (stage_name, table, run_id) in enumerate(table_entries)
    ]
    return local_table(
        spark,
        rows,
        "stage string, table_name string, row_count long, written_in_run int",
    ).coalesce(1)
