"""The six-step repair pipeline.

Step order matters. Labels are canonicalised first because variants hide duplicates. Deduplication
follows so that duplicates don't skew any statistic. Capping precedes imputation to keep invalid values
out of the fill values. Median and mode imputation precede KNN, which uses the imputed columns as features.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    cast_to_double,
    column,
    nan_to_null,
    quoted,
    require_columns,
    text_columns,
)
from rowmend.functions.keys import LONG_TEXT_BYTES, fingerprint, row_key
from rowmend.functions.numbers import round_to_int, total
from rowmend.operators.duplicates import (
    deduplicate_with_counts,
    deduplicate_flagged,
    flag_duplicate_candidates,
)
from rowmend.operators.impute import (
    Imputer,
    apply_imputers,
    merge_imputers,
    mean_fill_values,
    medians,
    modes,
)
from rowmend.operators.knn import Donors, KnnSettings, build_knn_imputers
from rowmend.operators.labels import Vocabulary
from rowmend.operators.rules import RangeRule
from rowmend.operators.validity import cap_values
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import stage, stage_with_metrics

_DUPLICATE_CANDIDATE_COL = "_may_merge"


@dataclass(frozen=True)
class RepairSettings:
    """Configuration of the columns that each repair step applies to.

    Each ``by`` group is repaired independently. The ``row_id`` column is ignored when comparing
    rows, and the duplicate with the smallest ID is kept.
    """

    label: str
    caps: Sequence[RangeRule]
    median_columns: Sequence[str]
    mode_columns: Sequence[str]
    neighbours: KnnSettings
    whole_columns: Sequence[str] = ()
    by: Sequence[str] = ()
    row_id: str | None = None

    @property
    def fill_methods(self) -> dict[str, str]:
        """The first imputation method applied to each imputed column."""
        methods = {
            "knn": self.neighbours.targets,
            "mode": self.mode_columns,
            "median": self.median_columns,
        }
        return {name: method for method, names in methods.items() for name in names}

    @property
    def changed_columns(self) -> list[str]:
        """The columns that are capped, imputed or rounded."""
        return list(
            dict.fromkeys(
                [
                    *(rule.column for rule in self.caps),
                    *self.fill_methods,
                    *self.whole_columns,
                ]
            )
        )

    @property
    def used_columns(self) -> list[str]:
        """The columns whose values the repair uses. All others are only compared for equality."""
        keys = [*self.by, self.neighbours.tie_break, *filter(None, [self.row_id])]
        return [self.label, *self.changed_columns, *self.neighbours.features, *keys]


def _cap_values(df: DataFrame, settings: RepairSettings) -> DataFrame:
    return cap_values(
        cast_to_double(df, [*settings.median_columns, *settings.neighbours.features]),
        settings.caps,
    )


def _round_integer_columns(df: DataFrame, settings: RepairSettings) -> DataFrame:
    return df.withColumns(
        {name: round_to_int(column(name)) for name in settings.whole_columns}
    )


def flag_merge_candidates(raw: DataFrame, settings: RepairSettings) -> DataFrame:
    """Flag rows that are or could become duplicates, so that :class:`Repair` shuffles only those.

    Rows that differ in a column that no step modifies remain distinct after any number of passes.
    """
    excluded_columns = {
        settings.label,
        settings.row_id,
        *settings.changed_columns,
        *settings.neighbours.features,
    }
    return flag_duplicate_candidates(
        raw,
        [name for name in raw.columns if name not in excluded_columns],
        _DUPLICATE_CANDIDATE_COL,
    )


class Repair:
    """The repair pipeline for one table. Steps are evaluated lazily."""

    def __init__(
        self, raw: DataFrame, vocabulary: Vocabulary, settings: RepairSettings
    ):
        require_columns(raw, settings.used_columns)
        self.raw = raw
        self.vocabulary = vocabulary
        self.settings = settings

    @cached_property
    def _staged(self) -> tuple[DataFrame, dict]:
        settings = self.settings
        metric_exprs = {"rows_before": total("_copies"), "rows_after": F.count("*")}
        metric_exprs |= {
            f"gaps:{name}": F.count_if(F.isnull(quoted(name)))
            for name in self.raw.columns
        }
        for rule in settings.caps:
            cap_exprs = {
                "capped": F.count_if(rule.broken),
                "min": F.min(rule.capped),
                "max": F.max(rule.capped),
            }
            metric_exprs |= {
                f"{metric}:{rule.column}": expr for metric, expr in cap_exprs.items()
            }
        canonical = self.vocabulary.canonicalize(self.raw, settings.label)
        if _DUPLICATE_CANDIDATE_COL in canonical.columns:
            deduplicated = deduplicate_flagged(
                canonical, _DUPLICATE_CANDIDATE_COL, settings.row_id, "_copies"
            )
        else:
            deduplicated = deduplicate_with_counts(
                canonical, settings.row_id, "_copies"
            )
        staged, metrics = stage_with_metrics(deduplicated, **metric_exprs)
        return staged.drop("_copies"), metrics

    @property
    def distinct(self) -> DataFrame:
        """The table after step 2, canonicalised and deduplicated. This is the only full-row shuffle."""
        return self._staged[0]

    def figure(self, metric: str, column_name: str | None = None) -> float | None:
        """Return a metric from the deduplication pass: ``rows_before``, ``rows_after`` or a column's null count, ``gaps``.

        Capped columns also have a ``capped`` cell count, and their ``min`` and ``max`` after capping.
        """
        return self._staged[1].get(
            metric if column_name is None else f"{metric}:{column_name}"
        )

    def _has_gaps(self, *columns: str) -> bool:
        return any(self.figure("gaps", name) for name in columns)

    def _noting(self, step: int, df: DataFrame) -> DataFrame:
        return df.withColumn(
            f"after_step{step}", F.struct(*map(quoted, self.settings.changed_columns))
        )

    @cached_property
    def _capped(self) -> DataFrame:
        return self._noting(
            3, _cap_values(self._noting(2, self.distinct), self.settings)
        )

    @cached_property
    def fillers(self) -> dict[str, Imputer]:
        """The fitted imputers for step 4, keyed by method."""
        settings, capped = self.settings, self._capped
        methods = {
            "median": (medians, settings.median_columns),
            "mode": (modes, settings.mode_columns),
        }
        active_methods = [method for method, (_, columns) in methods.items() if columns]

        def fit_imputer(method: str) -> Imputer:
            statistic, columns = methods[method]
            return Imputer(statistic(capped, columns, settings.by), settings.by)

        return dict(
            zip(
                active_methods,
                run_concurrently(
                    capped.sparkSession,
                    *[partial(fit_imputer, method) for method in active_methods],
                ),
            )
        )

    @cached_property
    def _simple_fills(self) -> list[Imputer]:
        has_missing = self._has_gaps(
            *self.settings.median_columns, *self.settings.mode_columns
        )
        return (
            merge_imputers(list(self.fillers.values()), self.settings.by)
            if has_missing
            else []
        )

    @cached_property
    def _filled(self) -> DataFrame:
        """The KNN search input after step 4. If imputation needs a shuffle, it is staged to avoid recomputation."""
        knn_settings = self.settings.neighbours
        required_columns = dict.fromkeys(
            [*self.settings.by, *knn_settings.features, knn_settings.tie_break]
        )
        imputed = apply_imputers(self._capped, self._simple_fills).select(
            *map(quoted, required_columns)
        )
        return (
            imputed
            if all(imputer.is_small for imputer in self._simple_fills)
            else stage(imputed)
        )

    @cached_property
    def traced(self) -> DataFrame:
        """The result, with snapshots of the changed columns in the structs ``after_step2`` to ``after_step6``.

        Spark prunes these structs from queries that don't read them.
        """
        knn_settings = self.settings.neighbours
        knn_imputers = (
            build_knn_imputers(self._filled, knn_settings, self.settings.by)
            if self._has_gaps(*knn_settings.targets)
            else []
        )
        imputed = apply_imputers(
            self._capped, [*self._simple_fills, partial(self._noting, 4), *knn_imputers]
        )
        return self._noting(
            6, _round_integer_columns(self._noting(5, imputed), self.settings)
        )

    @property
    def clean(self) -> DataFrame:
        """The table after all six steps, with values capped, imputed (median/mode, then KNN) and rounded."""
        return self.traced.select(*map(quoted, self.raw.columns))

    def changes_nothing(self) -> bool:
        """Return whether the clean and raw tables contain the same multiset of rows."""
        if self.figure("rows_after") != self.figure("rows_before"):
            return False
        label = self.settings.label
        changed_columns = map(quoted, self.settings.changed_columns)
        canonical = self.vocabulary.canonicalize(
            self.raw.withColumn("_typed", column(label)), label
        )
        relabelled = canonical.filter(f"NOT {quoted(label)} <=> _typed")
        change_conditions = [
            f"NOT after_step2.{name} <=> after_step6.{name}" for name in changed_columns
        ]
        modified = self.traced.filter(" OR ".join(["false", *change_conditions]))
        # Changed rows may just have swapped values, e.g. when two city labels map to each other.
        return relabelled.select().union(
            modified.select()
        ).count() == 0 or have_same_rows(self.raw, self.clean)

    def learned(self) -> dict[str, DataFrame]:
        """Return the fitted state as tables that can be saved and loaded into a :class:`FittedRepair`."""
        if self.settings.by:
            raise ValueError("only an ungrouped repair can be applied to other rows")
        knn_settings = self.settings.neighbours
        return {
            **Donors.of(self._filled, knn_settings).tables(),
            **{
                f"{method}_values": imputer.values
                for method, imputer in self.fillers.items()
            },
            "column_means": mean_fill_values(self._filled, knn_settings.targets),
            "vocabulary": self.vocabulary.entries,
        }


class FittedRepair:
    """Repairs new rows using the vocabulary, fill values and donors from :meth:`Repair.learned`.

    Rows are processed independently and none are dropped, so batches can be of any size.
    """

    def __init__(self, learned: Mapping[str, DataFrame], settings: RepairSettings):
        self._settings = settings
        fill_values = [
            learned[name]
            for name in ("median_values", "mode_values")
            if name in learned
        ]
        self._donors, self._vocabulary, self._column_means, *self._fillers = (
            run_concurrently(
                learned["vocabulary"].sparkSession,
                partial(Donors.load, learned, settings.neighbours),
                partial(Vocabulary, learned["vocabulary"]),
                *[
                    partial(Imputer, values)
                    for values in (learned["column_means"], *fill_values)
                ],
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        settings = self._settings
        imputed = apply_imputers(
            _cap_values(self._vocabulary.canonicalize(df, settings.label), settings),
            self._fillers,
        )
        knn_imputers = build_knn_imputers(
            imputed,
            settings.neighbours,
            donors=self._donors,
            fallback=self._column_means,
        )
        return _round_integer_columns(apply_imputers(imputed, knn_imputers), settings)


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two tables are equal as multisets of rows, treating NaN as null and comparing numbers by value."""
    signed = nan_to_null(
        left.selectExpr("*", "1L AS _sign").unionByName(
            right.selectExpr("*", "-1L AS _sign")
        )
    )
    # Fast path: a checksum of row hashes detects almost any difference without a shuffle.
    if signed.agg(F.sum(F.hash(*map(quoted, left.columns)) * F.col("_sign"))).first()[
        0
    ]:
        return False
    count_diffs = signed.groupBy(row_key(signed, left.columns)).agg(
        F.sum("_sign").alias("surplus")
    )
    return count_diffs.filter("surplus <> 0").count() == 0


def _replace_long_text_with_digests(
    raw: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Replace ``columns`` with one digest in rows where any is long. Return the table and a function to restore them."""
    if not columns:
        return raw, lambda df: df
    is_long = F.expr(
        " OR ".join(
            f"octet_length({quoted(name)}) >= {LONG_TEXT_BYTES}" for name in columns
        )
    )
    with_digest = raw.withColumn(
        "_long_text", F.when(is_long, fingerprint(raw, columns))
    )
    is_short = F.isnull("_long_text")

    def restore_text(df: DataFrame) -> DataFrame:
        text_lookup = Lookup(
            with_digest.filter(is_long)
            .select("_long_text", *map(quoted, columns))
            .distinct(),
            ["_long_text"],
        )
        return df.filter(is_short).unionByName(
            text_lookup.attach(df.filter(~is_short).drop(*columns))
        )

    return (
        with_digest.withColumns(
            {name: F.when(is_short, column(name)) for name in columns}
        ),
        restore_text,
    )


def repair_until_stable(
    raw: DataFrame,
    vocabulary: Vocabulary,
    settings: RepairSettings,
    max_passes: int = 10,
) -> tuple[DataFrame, int]:
    """Repeat the repair until it reaches a fixed point, and return the result and the number of passes.

    A pass can create new duplicates by capping or imputing, and resolves only one link in a chain of
    label renames. ``max_passes`` bounds the loop if the vocabulary contains a cycle. Only duplicate
    candidates are shuffled. Long free text, which no pass modifies, is replaced with one digest per
    row and restored at the end.
    """
    require_columns(raw, settings.used_columns)
    free_text_columns = [
        name for name in text_columns(raw) if name not in settings.used_columns
    ]
    current, restore_text = _replace_long_text_with_digests(
        flag_merge_candidates(raw, settings), free_text_columns
    )
    for pass_count in range(1, max_passes + 1):
        repair = Repair(current, vocabulary, settings)
        current = repair.clean
        if repair.changes_nothing():
            break
    return restore_text(current).select(*map(quoted, raw.columns)), pass_count
