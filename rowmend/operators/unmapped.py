"""Find spellings missing from a vocabulary and fuzzy-match them to its closest entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.functions.text import spelling
from rowmend.operators.labels import Vocabulary
from rowmend.scaling.lookup import Lookup, anti_join


def _segment_sql(text: str, num_segments: int, shift: str = "0") -> str:
    """Return SQL for the substring of ``text`` at the position of an entry's segment ``piece``, offset by ``shift``."""
    start, end = (
        f"int(entry_length * {index} div {num_segments})"
        for index in ("piece", "(piece + 1)")
    )
    return f"substring({text}, {start} + {shift} + 1, {end} - {start})"


def _build_segment_index(vocabulary: Vocabulary, max_edits: int) -> Lookup:
    segments_df = (
        vocabulary.entries.selectExpr(
            "spelling AS entry", "canonical", "length(spelling) AS entry_length"
        )
        .withColumn("piece", F.expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("letters", F.expr(_segment_sql("entry", max_edits + 1)))
    )
    return Lookup(segments_df, ["entry_length", "piece", "letters"])


def _generate_probe_keys(spellings_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each spelling into one join key per candidate entry length, segment and segment offset."""
    offsets = range(-max_edits, max_edits + 1)
    # Edits before a segment shift it, and edits after it account for the rest of the length difference.
    alignments = [
        f"struct({length_diff} AS growth, {segment} AS piece, {shift} AS shift)"
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) + abs(length_diff - shift) <= max_edits
    ]
    return (
        spellings_df.selectExpr("*", f"inline(array({', '.join(alignments)}))")
        .withColumn("entry_length", F.expr("length(spelling) - growth"))
        .withColumn("letters", F.expr(_segment_sql("spelling", max_edits + 1, "shift")))
    )


def find_unmapped_labels(
    df: DataFrame, label_col: str, vocabulary: Vocabulary, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped ``spelling`` with its row count, raw variant count and closest entry within ``max_edits``.

    Entries are split into ``max_edits + 1`` segments. Any match must leave one segment intact and shift
    it by at most ``max_edits`` positions (Li et al., PVLDB 5(3), 2011). An equi-join on segments
    therefore generates candidates without missing any entry within the edit distance.
    """
    counts_df = (
        df.groupBy(column(label_col).alias("raw"))
        .count()
        .filter("raw IS NOT NULL")
        .groupBy(spelling("raw").alias("spelling"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("raw_variants"))
    )
    unmapped_df = anti_join(counts_df, vocabulary.entries, ["spelling"])
    match_cols = [
        "closest.entry AS nearest_spelling",
        "closest.edits AS edit_count",
        "closest.canonical AS suggestion",
    ]
    return (
        _build_segment_index(vocabulary, max_edits)
        .attach(_generate_probe_keys(unmapped_df, max_edits))
        .withColumn("edits", F.levenshtein("spelling", "entry", max_edits))
        .groupBy(*counts_df.columns)
        .agg(
            F.expr(
                "min(struct(edits, entry, canonical)) FILTER (WHERE edits >= 0) AS closest"
            )
        )
        .selectExpr(*counts_df.columns, *match_cols)
    )
