"""Range validation queries that flag, list, score, cap and quarantine rule violations."""

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.functions.columns import cast_to_double
from rowmend.operators import validity
from rowmend.operators.duplicates import drop_duplicates
from rowmend.operators.rules import load_range_rules
from rowmend.plans.publish import validate_register
from rowmend.queries import inputs
from rowmend.scaling.parallel import union_table_reports
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle
from rowmend.sources.tables import read_tables


def range_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every student row with flags for measures below 0 or above 100."""
    measures_df = inputs.students(spark, sf_dir).select(
        "student_id", *school.MEASURE_COLUMNS
    )
    flag_columns = [
        f"{measure}_{side}"
        for measure in ("math", "science", "attendance")
        for side in ("low", "high")
    ]
    return validity.add_range_flags(measures_df, school.RANGE_RULES).toDF(
        *measures_df.columns, *flag_columns
    )


def range_offenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return every cell that violates a range rule, with its row ID."""
    rules_df = inputs.rule_table(spark, sf_dir)

    def find_violations(df: DataFrame) -> DataFrame:
        id_column = "result_id" if "result_id" in df.columns else "student_id"
        return validity.offending_cells(df, load_range_rules(df, rules_df), id_column)

    violations_df = union_table_reports(
        read_tables(spark, sf_dir, "students", "term_results"), find_violations
    )
    return (
        Bundle(spark, new_scratch_path(spark, "offenders"))
        .save({"offending_cells": violations_df})
        .read("offending_cells")
    )


def validity_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-rule and overall validity scores for the students and term results tables."""
    rules_df = inputs.rule_table(spark, sf_dir)
    tables = read_tables(spark, sf_dir, "students", "term_results")
    return union_table_reports(
        tables, lambda df: validity.validity_detail(df, load_range_rules(df, rules_df))
    )


def cap_to_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cap the term results measures to the lower and upper bounds in the rules table."""
    columns = [
        "grade_level",
        *inputs.SCORE_COLUMNS,
        "study_hours",
        "days_absent",
        "fee_due",
    ]
    measures_df = cast_to_double(
        inputs.results(spark, sf_dir).select("result_id", *columns), columns
    )
    rules = load_range_rules(
        measures_df.select(columns), inputs.rule_table(spark, sf_dir)
    )
    return validity.cap_values(measures_df, rules, count_as="cells_capped")


def cap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many cells the repair caps and the value range after its one-sided caps are applied."""
    students_df = inputs.cities(spark, sf_dir).canonicalize(
        inputs.students_with_hashed_notes(spark, sf_dir), "city"
    )
    return validity.cap_audit(
        drop_duplicates(students_df), school.REPAIR_SETTINGS.caps, school.RANGE_RULES
    )


def validation_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save valid and quarantined student rows separately and return their union, with all failure reasons."""
    bundle = validate_register(
        inputs.students(spark, sf_dir), new_scratch_path(spark, "gate")
    )
    return bundle.read("passed").union(bundle.read("quarantined"))
