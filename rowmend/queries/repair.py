"""Queries that audit and publish the students table repair and apply the same pipeline to the term results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.functions.columns import cast_to_double
from rowmend.operators import repair_reports
from rowmend.operators.knn import KnnSettings
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import Repair, RepairSettings
from rowmend.operators.rules import load_range_rules
from rowmend.plans import publish, stages
from rowmend.queries import inputs
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle


def _build_repair(spark: SparkSession, sf_dir: str) -> Repair:
    return Repair(
        inputs.students_with_hashed_notes(spark, sf_dir),
        inputs.cities(spark, sf_dir),
        school.REPAIR_SETTINGS,
    )


def imputation_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each imputed column's method, imputed cell count, and fill value or number of neighbours."""
    return repair_reports.imputation_audit(_build_repair(spark, sf_dir))


def residual_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether any values are still missing after the repair, and in which columns."""
    repair = _build_repair(spark, sf_dir)
    summary_df = repair_reports.repair_summary(repair, repair.clean)
    return summary_df.select(
        "column_name", "missing_before", "missing_after", "total_missing", "is_complete"
    )


def repair_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the run summary saved with the clean data: dropped rows, caps, fill values and remaining nulls."""
    raw_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    summary_df = stages.run_clean_stage(
        raw_df, vocabulary, new_scratch_path(spark, "clean")
    ).read("repair_summary")
    return summary_df.drop("missing_before", "total_missing", "is_complete")


def scores_by_repair_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the scorecard after each repair step to show the step's effect on data quality."""
    return repair_reports.scores_by_step(
        _build_repair(spark, sf_dir), school.QUALITY_CHECKS
    )


def repair_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every cell that the repair caps, imputes or rounds, with its old and new value."""
    raw_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    return publish.repair_with_log(
        raw_df, vocabulary, new_scratch_path(spark, "logged")
    ).read("change_log")


def release_validated_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the repaired records with the release status of each teacher's note."""
    raw_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    bundle = publish.release_notes_with_valid_marks(
        raw_df, vocabulary, new_scratch_path(spark, "release")
    )
    return bundle.read("released").union(bundle.read("held"))


def repair_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the students table until it converges and return it with the iteration count."""
    raw_df = inputs.students(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    bundle = publish.repair_until_converged(
        raw_df, vocabulary, new_scratch_path(spark, "stable")
    )
    return bundle.read("clean_data").withColumn("rounds", F.lit(bundle.notes["passes"]))


def repair_term_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the six-step repair on the term results, with caps from the rules table, and save all columns."""
    # Capping casts a column to double, so cast up front to keep the output schema independent of the rules.
    results_df = cast_to_double(inputs.results(spark, sf_dir), ["max_score"])
    settings = RepairSettings(
        label="track",
        row_id="result_id",
        caps=load_range_rules(
            results_df.drop("result_id", "student_id", "school_id"),
            inputs.rule_table(spark, sf_dir),
        ),
        median_columns=("study_hours", "days_absent", "fee_due"),
        mode_columns=("track", "grade_level", "boarder"),
        neighbours=KnnSettings(
            inputs.SCORE_COLUMNS, inputs.SCORE_COLUMNS, tie_break="result_id"
        ),
        whole_columns=("grade_level", "days_absent"),
    )
    clean_df = Repair(results_df, Vocabulary.of(spark, {}), settings).clean
    return (
        Bundle(spark, new_scratch_path(spark, "results"))
        .save({"clean_data": clean_df})
        .read("clean_data")
    )
