"""Audit reports for a repair: quality scores per step, column summaries and a cell-level change log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    column,
    local_table,
    numeric_columns,
    quoted,
    stack,
)
from rowmend.operators.repair import Repair
from rowmend.operators.scorecard import QualityChecks, scorecard_by_version

_FILL_SCHEMA = "fill_number double, fill_label string, neighbours int"
_SUMMARY_SCHEMA = f"""column_name string, rows_before long, rows_after long, rows_dropped long,
    cells_capped long, min_after double, max_after double, method string, {_FILL_SCHEMA},
    cells_filled long, missing_after long, missing_before long, total_missing long, is_complete boolean"""


def scores_by_step(repair: Repair, checks: QualityChecks) -> DataFrame:
    """Return the scorecard for the raw table (``after_step`` 0) and after each repair step."""
    label = repair.settings.label
    changed_columns = repair.settings.changed_columns
    all_columns = repair.raw.columns
    relabelled = repair.vocabulary.canonicalize(
        repair.raw.withColumn("_typed", column(label)), label
    )
    label_snapshots = [
        {"after_step": step, label: column(source)}
        for step, source in enumerate(("_typed", label))
    ]
    value_snapshots = [
        {"after_step": step}
        | {name: F.expr(f"after_step{step}.{quoted(name)}") for name in changed_columns}
        for step in range(2, 7)
    ]
    versions = stack(
        relabelled,
        label_snapshots,
        keep=[name for name in all_columns if name != label],
    ).unionByName(
        stack(
            repair.traced,
            value_snapshots,
            keep=[name for name in all_columns if name not in changed_columns],
        )
    )
    return scorecard_by_version(
        versions, checks, "after_step", len(label_snapshots) + len(value_snapshots)
    )


def change_log(repair: Repair, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per capped, imputed or rounded cell, with the source row's ``keep_columns``."""
    numeric_names = numeric_columns(repair.raw)
    null = F.lit(None)
    projections = []
    for name in repair.settings.changed_columns:
        old, capped, new = (
            F.expr(f"after_step{step}.{quoted(name)}") for step in (2, 3, 6)
        )
        change_kind = (
            F.when(old.eqNullSafe(new), None)
            .when(old.isNull(), repair.settings.fill_methods.get(name))
            .when(old != capped, "capped")
            .otherwise("rounded")
        )
        old_number, new_number, new_label = (
            (old, new, null) if name in numeric_names else (null, null, new)
        )
        projections.append(
            {
                "column_name": name,
                "change_kind": change_kind,
                "old_number": old_number.cast("double"),
                "new_number": new_number.cast("double"),
                "new_label": new_label.cast("string"),
            }
        )
    return stack(repair.traced, projections, keep_columns).filter(
        "change_kind IS NOT NULL"
    )


def _fill_methods(repair: Repair) -> dict[str, tuple]:
    """Map each column of an ungrouped repair to its imputation method, fill number, fill label and ``k``."""
    if repair.settings.by:
        raise ValueError(
            "a grouped repair has fill values per group; see Repair.fillers"
        )
    fill_values = {
        method: imputer.values.first() for method, imputer in repair.fillers.items()
    }
    methods = dict.fromkeys(repair.raw.columns) | repair.settings.fill_methods
    return {
        name: (
            method,
            fill_values[method][name] if method == "median" else None,
            (
                str(fill_values[method][name])
                if method == "mode" and fill_values[method][name] is not None
                else None
            ),
            repair.settings.neighbours.k if method == "knn" else None,
        )
        for name, method in methods.items()
    }


def imputation_audit(repair: Repair) -> DataFrame:
    """Return the method, imputed cell count and fill value or ``k`` for each imputed column of an ungrouped repair."""
    rows = []
    for name, (method, *fill_details) in _fill_methods(repair).items():
        missing_count = repair.figure("gaps", name)
        if method:
            rows.append(
                (
                    name,
                    method,
                    missing_count if missing_count < repair.figure("rows_after") else 0,
                    *fill_details,
                )
            )
    return local_table(
        repair.raw.sparkSession,
        rows,
        f"column_name string, method string, cells_filled long, {_FILL_SCHEMA}",
    )


def missing_count_exprs(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-count aggregate expression for each column."""
    return {name: F.count_if(F.isnull(quoted(name))) for name in columns}


def repair_summary(
    repair: Repair, clean: DataFrame, missing_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Summarise an ungrouped repair per column: capped cells, resulting range, imputation and missing counts.

    Every row also reports the rows dropped, the total remaining nulls, and whether that total is zero.
    Remaining nulls are counted in ``clean``, the saved result, unless ``missing_counts`` already holds
    the results of :func:`missing_count_exprs` for it. All other metrics were collected during the repair.
    """
    columns = repair.raw.columns
    remaining_nulls = (
        [missing_counts[name] for name in columns]
        if missing_counts
        else clean.agg(*missing_count_exprs(columns).values()).first()
    )
    rows_before = repair.figure("rows_before")
    rows_after = repair.figure("rows_after")
    rows = []
    for (name, fill_details), missing_after in zip(
        _fill_methods(repair).items(), remaining_nulls
    ):
        missing_before, capped_count, min_after, max_after = (
            repair.figure(metric, name) for metric in ("gaps", "capped", "min", "max")
        )
        row_counts = (rows_before, rows_after, rows_before - rows_after)
        cap_stats = (capped_count or 0, min_after, max_after)
        rows.append(
            (
                name,
                *row_counts,
                *cap_stats,
                *fill_details,
                missing_before - missing_after,
                missing_after,
                missing_before,
                sum(remaining_nulls),
                not any(remaining_nulls),
            )
        )
    return local_table(clean.sparkSession, rows, _SUMMARY_SCHEMA).coalesce(1)
