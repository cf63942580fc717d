"""Multivariate outlier detection for students whose marks and attendance are individually in range."""

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.operators.outliers import (
    contextual,
    density,
    isolation,
    select_valid_rows,
    segments,
)
from rowmend.queries import inputs
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.bundle import Bundle


def _load_plausible_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return select_valid_rows(
        inputs.students(spark, sf_dir), ["student_id"], school.RANGE_RULES
    )


def density_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster students by density (at least five within a radius of three) and label the rest as noise."""
    return density.density_outliers(
        _load_plausible_measures(spark, sf_dir),
        school.MEASURE_COLUMNS,
        radius=3,
        min_neighbours=5,
    )


def segment_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster students into three segments, flag those far from their centroid, and save the centroids and thresholds."""
    flagged_df, segment_stats_df = segments.segment_outliers(
        _load_plausible_measures(spark, sf_dir), school.MEASURE_COLUMNS
    )
    Bundle(spark, new_scratch_path(spark, "segments")).save(
        {"segments": segment_stats_df}
    )
    return flagged_df


def isolation_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an isolation score for each student and flag the most anomalous 1%."""
    return isolation.isolation_outliers(
        _load_plausible_measures(spark, sf_dir), school.MEASURE_COLUMNS
    )


def contextual_math_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag math marks that deviate from the value predicted by the student's science mark and attendance."""
    scored_df = contextual.contextual_outliers(
        _load_plausible_measures(spark, sf_dir),
        "marks_math",
        ["marks_science", "attendance_pct"],
    )
    return scored_df.withColumnRenamed("expected", "expected_math")
