"""K-nearest-neighbour (KNN) imputation, which preserves the variance that a constant fill would remove.

The method follows Troyanskaya et al., Bioinformatics 17(6), 2001. A *receiver* is a row with a missing
target column and a *donor* is a row that has it. Their distance (``nearness``) is the mean squared
difference over the features present in both, so it is not a single metric. Within one *search*, defined
by a donor missingness pattern and a set of shared features, it reduces to Euclidean distance. Each receiver
takes part in one search per donor pattern, and its neighbours are the top k across all its searches.

Each search indexes its own copy of its donors, which is only worthwhile for common missingness patterns.
Receivers with rare patterns are instead sent to every task and matched in a single scan of the donors.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    cast_to_double,
    column,
    local_table,
    quoted,
    stack,
    union_by_name,
)
from rowmend.operators.impute import Imputer, apply_imputers, mean_fill_values
from rowmend.scaling.donor_scan import scan_donors
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.nearest import NearestNeighbourSearch, PointIndex
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import checkpoint

MAX_FEATURES = 16
SMALL_TABLE = 1_000_000
# Comparing a donor with this many distinct receivers costs about as much as indexing one more copy of it.
RARE_PATTERN_ROWS = 1_000
# Capped because receivers with rare patterns are collected to the driver and sent to every task.
MAX_SCANNING_ROWS = 20_000
DONORS_PER_SCAN = 8_000
# Approximate limit on the donor copies sorted per task, which keeps the sort under 400 MB.
POINTS_PER_SORT = 3_000_000


class _SearchMasks(NamedTuple):
    """Feature bitmasks for one search: present in the donors, used for distance, and imputed."""

    offered: int
    shared: int
    donated: int

    @property
    def number(self) -> int:
        return sum(mask << (i * MAX_FEATURES) for i, mask in enumerate(self))


@dataclass(frozen=True)
class KnnSettings:
    """Configuration for the neighbour search.

    Rows are compared on unscaled ``features``. Missing values in ``targets``, a subset of the features,
    are imputed from ``k`` donors. Distance ties are broken by the smaller ``tie_break`` value and,
    if that column isn't ``unique``, then by the smaller donor value.
    """

    features: Sequence[str]
    targets: Sequence[str]
    tie_break: str
    unique: bool = True
    k: int = 5

    def __post_init__(self):
        if len(self.features) > MAX_FEATURES or not set(self.targets) <= set(
            self.features
        ):
            raise ValueError(
                f"the targets must be among the features, of which there can be {MAX_FEATURES}"
            )

    def bit(self, feature: str) -> int:
        return 1 << list(self.features).index(feature)

    @property
    def pattern(self) -> Column:
        """The row's missingness pattern, as a bitmask of its non-null features."""
        return F.expr(
            " + ".join(
                f"if({quoted(name)} IS NULL, 0, {self.bit(name)})"
                for name in self.features
            )
        )

    @property
    def has_gap(self) -> Column:
        return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in self.targets))

    @property
    def axes(self) -> list[str]:
        return [f"_x{i}" for i in range(len(self.features))]

    @property
    def gifts(self) -> list[str]:
        return [f"_gift{i}" for i in range(len(self.targets))]

    @property
    def nearest(self) -> NearestNeighbourSearch:
        return NearestNeighbourSearch(self.axes, ["donor_id", *self.gifts], self.k)

    def searches(self, receiver_pattern: int, donor_pattern: int) -> list[_SearchMasks]:
        """Return the searches needed to match a receiver pattern with a donor pattern."""
        shared = receiver_pattern & donor_pattern
        target_bits = [
            self.bit(name)
            for name in self.targets
            if self.bit(name) & donor_pattern & ~receiver_pattern
        ]
        if not (shared and target_bits):
            return []
        # When the donor value breaks ties, donors rank differently for each target, so each needs its own search.
        return [
            _SearchMasks(donor_pattern, shared, mask)
            for mask in ([sum(target_bits)] if self.unique else target_bits)
        ]


class _PatternCounts(NamedTuple):
    """Row counts and distinct receiver counts per pattern. There are at most ``2 ** len(features)`` patterns."""

    rows: dict[int, int]
    distinct: dict[int, int]


def _count_receivers(
    df: DataFrame, settings: KnnSettings, columns: Sequence[str]
) -> DataFrame:
    """Count ``_rows`` per ``_pattern`` and distinct receiver. ``columns`` are null for rows with no missing target."""
    receiver_keys = [
        F.when(settings.has_gap, column(name)).alias(name) for name in columns
    ]
    return df.groupBy(settings.pattern.alias("_pattern"), *receiver_keys).agg(
        F.count("*").alias("_rows")
    )


def _collect_pattern_counts(receivers: DataFrame) -> _PatternCounts:
    counts = receivers.groupBy("_pattern").agg(F.sum("_rows"), F.count("*")).collect()
    return _PatternCounts(
        {row[0]: row[1] for row in counts}, {row[0]: row[2] for row in counts}
    )


def _every_gap_has_donors(settings: KnnSettings, patterns: Iterable[int]) -> bool:
    missing = [
        (receiver, bit)
        for receiver in patterns
        for bit in map(settings.bit, settings.targets)
        if not receiver & bit
    ]
    return all(
        any(donor & bit and donor & receiver for donor in patterns)
        for receiver, bit in missing
    )


def _explode_by_search(
    df: DataFrame,
    searches_by_pattern: Mapping[int, Iterable[_SearchMasks]],
    settings: KnnSettings,
    by: Sequence[str],
    passthrough_exprs: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per search for its pattern, zeroing the features that the search doesn't use."""

    def to_sql_array(searches: Iterable[_SearchMasks]) -> str:
        entries = ", ".join(
            f"({search.number}L, {search.shared}, {search.donated})"
            for search in sorted(searches)
        )
        return f"CAST(array({entries}) AS array<struct<_search: long, _shared: int, _donated: int>>)"

    when_clauses = " ".join(
        f"WHEN {pattern} THEN {to_sql_array(searches)}"
        for pattern, searches in sorted({0: [], **searches_by_pattern}.items())
    )
    exploded_df = df.withColumn("_pattern", settings.pattern).selectExpr(
        "*", f"inline(CASE _pattern {when_clauses} END)"
    )
    group_sql = ", ".join(f"string({quoted(name)})" for name in by)
    space_sql = f"to_json(struct(_search, {group_sql}))" if by else "_search"
    axis_exprs = [
        f"if(_shared & {settings.bit(name)} > 0, {quoted(name)}, 0D) AS {axis}"
        for name, axis in zip(settings.features, settings.axes)
    ]
    return exploded_df.selectExpr(
        f"{space_sql} AS space", *axis_exprs, *passthrough_exprs
    )


class Donors(NamedTuple):
    """Donor rows indexed by search, together with their missingness ``patterns``."""

    index: PointIndex
    patterns: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, settings: KnnSettings) -> "Donors":
        """Index donors for every possible receiver pattern, so that other data can be imputed later."""
        rows = cast_to_double(df, settings.features)
        counts = _collect_pattern_counts(_count_receivers(rows, settings, ())).rows
        return _build_donors(
            rows, counts, range(1 << len(settings.features)), settings, ()
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save for :meth:`load`."""
        tables = self.index.tables()
        tables["patterns"] = local_table(
            tables["points"].sparkSession, zip(self.patterns), "pattern int"
        )
        return {f"donor_{name}": table for name, table in tables.items()}

    @classmethod
    def load(
        cls, saved_tables: Mapping[str, DataFrame], settings: KnnSettings
    ) -> "Donors":
        tables = {
            name.removeprefix("donor_"): table for name, table in saved_tables.items()
        }
        return cls(
            PointIndex.load(tables, settings.nearest),
            [pattern for (pattern,) in tables["patterns"].collect()],
        )


def _build_donors(
    rows: DataFrame,
    counts: Mapping[int, int],
    receiver_patterns: Iterable[int],
    settings: KnnSettings,
    by: Sequence[str],
) -> Donors:
    """Build the donor index for ``receiver_patterns``. ``counts`` holds the row count of each pattern in ``rows``."""
    searches_by_pattern = {
        donor: {
            search
            for receiver in receiver_patterns
            for search in settings.searches(receiver, donor)
        }
        for donor in counts
    }
    value_exprs = [
        f"if(_donated & {settings.bit(name)} > 0, {quoted(name)}, NULL) AS {value_column}"
        for name, value_column in zip(settings.targets, settings.gifts)
    ]
    point_count = sum(
        counts[donor] * len(searches) for donor, searches in searches_by_pattern.items()
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if sum(counts.values()) < min(SMALL_TABLE, point_count / 8):
        # Repartition first: the table may be a single input split, and the explode multiplies its row count.
        rows = rows.repartition(parallelism)
    passthrough_exprs = [f"{quoted(settings.tie_break)} AS donor_id", *value_exprs]
    points = _explode_by_search(
        rows, searches_by_pattern, settings, by, passthrough_exprs
    )
    repartitioned_points = None
    if point_count > POINTS_PER_SORT:
        num_partitions = max(parallelism, point_count // POINTS_PER_SORT + 1)
        repartitioned_points = _explode_by_search(
            rows.repartition(num_partitions),
            searches_by_pattern,
            settings,
            by,
            passthrough_exprs,
        )
    return Donors(
        PointIndex.build(points, settings.nearest, point_count, repartitioned_points),
        sorted(counts),
    )


def _rare_patterns(
    counts: Mapping[int, int], receiver_patterns: Iterable[int]
) -> list[int]:
    """Return the receiver patterns too rare to justify a donor copy, up to ``MAX_SCANNING_ROWS`` receivers in total."""
    rarest = sorted(
        (
            pattern
            for pattern in receiver_patterns
            if counts[pattern] <= RARE_PATTERN_ROWS
        ),
        key=counts.get,
    )
    return [
        pattern
        for pattern, total in zip(rarest, accumulate(map(counts.get, rarest)))
        if total <= MAX_SCANNING_ROWS
    ]


def _candidates_from_scan(
    rows: DataFrame,
    receivers: DataFrame,
    settings: KnnSettings,
    patterns: Sequence[int],
    row_count: int,
) -> DataFrame:
    """Find candidate donors for receivers with rare patterns in a single scan of the donors."""
    coordinates = [
        column(name).alias(axis) for name, axis in zip(settings.features, settings.axes)
    ]
    queries = (
        receivers.filter(F.col("_pattern").isin(*patterns))
        .select(*coordinates)
        .toArrow()
    )
    donors = rows.select(*coordinates, column(settings.tie_break).alias("donor_id"))
    scan = partial(
        scan_donors,
        queries,
        [list(settings.features).index(name) for name in settings.targets],
        settings.k,
    )
    schema = (
        donors.schema.toNullable()
        .add("donor_value", "double")
        .add("target", "long")
        .add("nearness", "double")
    )
    # Every task emits candidates for every receiver, so cap the partition count at the cluster's parallelism.
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // DONORS_PER_SCAN + 1,
    )
    candidates = (
        donors.repartition(num_partitions)
        if row_count < SMALL_TABLE
        else donors.coalesce(num_partitions)
    ).mapInArrow(scan, schema)
    labelled_df = candidates.withColumn(
        "column_name",
        F.get(F.lit(list(settings.features)), F.col("target").cast("int")),
    )
    return labelled_df.withColumnsRenamed(
        dict(zip(settings.axes, settings.features))
    ).drop("target")


def _candidates_from_index(
    receivers: DataFrame,
    settings: KnnSettings,
    by: Sequence[str],
    patterns: Sequence[int],
    donors: Donors,
) -> DataFrame:
    """Query the index for the nearest donors in each search, for every distinct receiver with one of ``patterns``."""
    searches_by_pattern = {
        receiver: [
            search
            for donor in donors.patterns
            for search in settings.searches(receiver, donor)
        ]
        for receiver in patterns
    }
    receiver_keys = [*by, *settings.features]
    quoted_keys = [quoted(name) for name in receiver_keys]
    candidates = donors.index.candidates(
        _explode_by_search(
            receivers, searches_by_pattern, settings, by, [*quoted_keys, "_shared"]
        )
    )
    candidates = candidates.withColumn(
        "nearness", F.expr("squared_distance / bit_count(_shared)")
    )
    per_target = [
        {"column_name": name, "donor_value": column(value_column)}
        for name, value_column in zip(settings.targets, settings.gifts)
    ]
    return stack(
        candidates, per_target, keep=[*receiver_keys, "donor_id", "nearness"]
    ).filter("donor_value IS NOT NULL")


def _rank_neighbours(
    rows: DataFrame,
    receivers: DataFrame,
    patterns: _PatternCounts,
    settings: KnnSettings,
    by: Sequence[str] = (),
    donors: Donors | None = None,
) -> DataFrame:
    """Return the top k donors, ranked, for each distinct receiver and ``column_name``."""
    counts, distinct_counts = patterns
    donor_patterns = donors.patterns if donors else counts
    receiver_patterns = [
        pattern
        for pattern in counts
        if any(settings.searches(pattern, donor) for donor in donor_patterns)
    ]
    rare = [] if by or donors else _rare_patterns(distinct_counts, receiver_patterns)
    if len(rare) == 1 and sum(counts.values()) < SMALL_TABLE:
        # For a small table, indexing one more copy of the donors is cheaper than a separate scan.
        rare = []
    common = [pattern for pattern in receiver_patterns if pattern not in rare]

    def query_index() -> DataFrame:
        return _candidates_from_index(
            receivers,
            settings,
            by,
            common,
            donors or _build_donors(rows, counts, common, settings, by),
        )

    jobs = (
        [
            partial(
                _candidates_from_scan,
                rows,
                receivers,
                settings,
                rare,
                sum(counts.values()),
            )
        ]
        if rare
        else []
    )
    if common or not rare:
        jobs.append(query_index)
    receiver_keys = map(quoted, (*by, *settings.features))
    window = Window.partitionBy(*receiver_keys, "column_name").orderBy(
        "nearness", "donor_id", "donor_value"
    )
    candidates = union_by_name(run_concurrently(rows.sparkSession, *jobs))
    return candidates.withColumn("neighbour_rank", F.row_number().over(window)).filter(
        f"neighbour_rank <= {settings.k}"
    )


def list_neighbours(df: DataFrame, settings: KnnSettings) -> DataFrame:
    """Return one row per receiver, missing target and donor.

    Adds ``column_name``, ``neighbour_rank``, ``donor_id``, ``donor_value`` and ``distance``, the
    Euclidean distance over the shared features, rescaled to the full feature count.
    """
    rows = cast_to_double(df, settings.features)
    receivers = checkpoint(_count_receivers(rows, settings, settings.features))
    neighbours = _rank_neighbours(
        rows, receivers, _collect_pattern_counts(receivers), settings
    )
    joined_df = Lookup(neighbours, settings.features).attach(
        rows.filter(settings.has_gap)
    )
    distance = F.expr(f"sqrt({len(settings.features)} * nearness)")
    return (
        joined_df.filter("neighbour_rank IS NOT NULL")
        .withColumn("distance", distance)
        .drop("nearness")
    )


def build_knn_imputers(
    rows: DataFrame,
    settings: KnnSettings,
    by: Sequence[str] = (),
    donors: Donors | None = None,
    fallback: Imputer | None = None,
) -> list[Imputer]:
    """Build the imputers for ``rows``: neighbour means first, then ``fallback``. Features must be doubles.

    By default, donors come from ``rows`` and the fallback is mean imputation. The fallback is omitted
    when every missing value is known to have a donor.
    """
    if by and donors:
        raise ValueError("saved donors have no groups")
    keys = [*by, *settings.features]
    value_columns = dict(zip(settings.targets, settings.gifts))
    receivers = checkpoint(_count_receivers(rows, settings, keys))
    patterns = _collect_pattern_counts(receivers)

    def fit_knn_imputer() -> Imputer:
        target = F.expr("column_name")
        value = F.expr("donor_value")
        mean_exprs = [
            F.avg(F.when(target == name, value)).alias(value_column)
            for name, value_column in value_columns.items()
        ]
        neighbours = _rank_neighbours(rows, receivers, patterns, settings, by, donors)
        return Imputer(
            neighbours.groupBy(*map(quoted, keys)).agg(*mean_exprs), keys, value_columns
        )

    if not (by or donors) and _every_gap_has_donors(settings, patterns.rows):
        return [fit_knn_imputer()]
    return run_concurrently(
        rows.sparkSession,
        fit_knn_imputer,
        lambda: fallback or Imputer(mean_fill_values(rows, settings.targets, by), by),
    )


def impute_knn(
    df: DataFrame,
    settings: KnnSettings,
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Impute each missing value with the unweighted mean of its nearest donors in the same group.

    Imputed values are never used to impute others. A row that shares no feature with any donor gets the column mean.
    ``count_as`` names a new column with the number of values imputed per row.
    """
    rows = cast_to_double(df, settings.features)
    return apply_imputers(rows, build_knn_imputers(rows, settings, by), count_as)
