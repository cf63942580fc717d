"""Propose vocabulary entries from the raw labels observed in the data.

Each spelling is first normalised to a *name*: its letters and digits, stripped of accents and
transliterated to Latin script. Each name is then linked to at most one parent, using the strongest evidence:

``vocabulary``    the vocabulary maps it to the parent, e.g. a former name to its replacement
``same_subject``  the same subjects, such as students, are recorded under both
``typo``          it is one edit away from a vocabulary name or a far more frequent name
``code``          it abbreviates the parent using the same pattern as the vocabulary's codes

Linked names form a connected component, which takes the label of its root. A spelling's
*weight* is its number of distinct subjects, so duplicate rows have no effect, and weight thresholds
are relative to other weights. Transliteration rules, abbreviation patterns and the minimum name length
for typo detection are learned from the vocabulary. To avoid all-pairs comparisons within a
group, each name is compared only with the group's top-weighted candidates.
"""

import unicodedata
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column, union_by_name
from rowmend.functions.text import spelling, strip, title_case
from rowmend.operators.labels import Vocabulary
from rowmend.scaling.components import merge_labels
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics

# Placeholders entered for unknown values, in normalised form.
PLACEHOLDER_VALUES = ("", "na", "none", "null", "unknown")
EVIDENCE_TYPES = ("vocabulary", "same_subject", "typo", "code")

# Minimum weight of a new label, as a fraction of a typical vocabulary label's weight.
NEW_LABEL_SHARE = 0.1
# Maximum expected weight of a single typo, as a fraction of the correct name's weight.
TYPO_SHARE = 0.02
# Minimum fraction of the evidence that must agree for a result to be accepted.
MAJORITY_THRESHOLD = 0.6

_ACCENTED_LATIN = (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
# Keep combining marks in other scripts, such as the Indic ones, where they are vowels and distinguish names.
_ACCENTS_AND_SIGNS = (
    r"(?<=[\p{IsLatin}\p{IsGreek}\p{IsCyrillic}])\p{M}+|[^\p{L}\p{N}\p{M}]"
)


def _build_ascii_folding_map() -> dict[str, str]:
    base_chars = {
        chr(code): unicodedata.normalize("NFKD", chr(code))[0]
        for code in _ACCENTED_LATIN
    }
    return {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and char.islower()
    }


def _fold_text(text: Column | str, char_map: dict[str, str]) -> Column:
    return F.translate(
        F.regexp_replace(text, _ACCENTS_AND_SIGNS, ""),
        "".join(char_map),
        "".join(char_map.values()),
    )


def _learn_transliteration_map(entries_df: DataFrame) -> dict[str, str]:
    """Map non-ASCII letters to their usual ASCII ones, using entries as long as their label. Collects one row each."""
    ascii_map = _build_ascii_folding_map()
    char_arrays = [
        F.split(_fold_text(text, ascii_map), "")
        for text in ("spelling", spelling("canonical"))
    ]
    mappings_df = (
        entries_df.select(*char_arrays)
        .toDF("letter", "latin")
        .filter("size(letter) = size(latin)")
        .select(F.inline(F.arrays_zip("letter", "latin")))
        .filter("ascii(letter) > 127 AND ascii(latin) BETWEEN 1 AND 127")
        .groupBy("letter", "latin")
        .count()
        .groupBy("letter")
        .agg(F.expr("max(struct(count, latin)).latin"))
    )
    return ascii_map | dict(mappings_df.collect())


def _build_weighted_spellings(
    usage_df: DataFrame, entries_df: DataFrame, char_map: dict[str, str]
) -> DataFrame:
    """Return each observed or vocabulary ``spelling`` with its ``name``, ``weight``, ``rows`` and candidate ``label``."""
    most_frequent = F.min(F.struct(-F.col("weight"), strip("raw").alias("text")))[
        "text"
    ].alias("usual")
    counts_df = usage_df.groupBy("raw").agg(
        F.count("*").alias("weight"), F.sum("count").alias("rows")
    )
    sums = [F.sum(name).alias(name) for name in ("weight", "rows")]
    observed_df = counts_df.groupBy(spelling("raw").alias("spelling")).agg(
        *sums, most_frequent
    )
    default_label = F.when(
        F.expr("usual IN (lower(usual), upper(usual))"), title_case("usual")
    ).otherwise(F.col("usual"))
    return observed_df.join(entries_df, "spelling", "full").select(
        "spelling",
        _fold_text("spelling", char_map).alias("name"),
        F.expr("coalesce(weight, 0) AS weight"),
        F.expr("coalesce(rows, 0) AS rows"),
        F.isnotnull("canonical").alias("listed"),
        F.coalesce("canonical", default_label).alias("label"),
        F.expr("usual = upper(usual) AND usual <> spelling AS in_capitals"),
    )


def _vocabulary_links(names: DataFrame) -> DataFrame:
    return names.selectExpr("name", "label_name AS parent", "weight AS support")


def _same_subject_links(names: DataFrame, sightings: DataFrame) -> DataFrame:
    """Link each name to the more frequent name shared by most of its multi-name subjects.

    A subject's vote is split across its names, so a placeholder id with hundreds of names has negligible effect.
    A single subject may simply have moved, so one vote is enough only if the names are similar.
    """
    pairs_df = checkpoint(
        Lookup(names.select("name", "weight"), ["name"])
        .attach(sightings)
        .dropna()
        .distinct()
    )
    most_frequent = F.expr("max(struct(weight, name)).name")
    subjects_df = pairs_df.groupBy("subject").agg(
        F.count("*").alias("names"), most_frequent.alias("parent")
    )
    multi_name_df = (
        Lookup(subjects_df.filter("names > 1"), ["subject"], rows_per_key="names")
        .attach(pairs_df)
        .filter("names > 1")
    )
    votes_df = multi_name_df.groupBy("name", "parent").agg(
        F.expr("sum(1 / (names - 1)) AS support")
    )
    is_subsequence = F.rlike(
        "parent",
        F.concat(F.lit("^"), F.regexp_replace("name", r"(?!\A).", "[^$0]*+$0")),
    )
    is_similar = (F.levenshtein("name", "parent", 2) >= 0) | is_subsequence
    return _select_majority_parent(votes_df).filter(
        F.col("support") >= F.when(is_similar, 1).otherwise(2)
    )


def _select_majority_parent(candidates_df: DataFrame) -> DataFrame:
    """For each ``name``, select the ``parent`` with at least ``MAJORITY_THRESHOLD`` of the ``support``, if any."""
    best = F.max(F.struct("support", "parent"))
    totals_df = candidates_df.groupBy("name").agg(
        best.alias("best"), F.sum("support").alias("whole")
    )
    return totals_df.filter(f"best.support >= {MAJORITY_THRESHOLD} * whole").select(
        "name", "best.parent", "best.support"
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Pair each name with the top candidates one deletion, insertion, substitution or transposition away.

    Such names are equal after deleting at most one character from each, which gives a blocking key. The
    candidates in each block are the highest-weight name and the highest-weight vocabulary name.
    """
    deletion_hashes = "transform(sequence(1, length(name) + 1), i -> xxhash64(overlay(name, '', i, 1)))"
    keyed_df = names.selectExpr(
        "name",
        "weight",
        "label_name",
        f"explode(array_distinct({deletion_hashes})) AS rest",
    )
    max_by_weight = (
        "max(struct(weight AS support, name AS parent, label_name AS parent_label))"
    )
    top_candidates = F.expr(
        f"array({max_by_weight}, {max_by_weight} FILTER (WHERE label_name IS NOT NULL)) AS leaders"
    )
    candidates_df = Lookup(
        keyed_df.groupBy("rest").agg(top_candidates), ["rest"]
    ).attach(keyed_df)
    is_single_edit = "levenshtein(name, parent, 1) = 1 OR array_sort(split(name, '')) = array_sort(split(parent, ''))"
    return (
        candidates_df.select("name", "weight", "label_name", F.inline("leaders"))
        .filter("name <> parent")
        .filter(is_single_edit)
    )


def _typo_links(names: DataFrame) -> DataFrame:
    """Link a name to a vocabulary or higher-weight name one edit away if it is rare enough, within noise, to be a typo.

    Short names are often one edit apart by coincidence, so the minimum length is learned from the vocabulary names.
    """
    pairs_df = checkpoint(_find_single_edit_pairs(names))
    collisions_df = (
        pairs_df.filter("label_name <> parent_label")
        .selectExpr("name", "true AS is_accident")
        .distinct()
    )
    vocab_names_df = union_by_name(
        [names.filter("head.listed").select("name"), collisions_df]
    )
    collision_rates_df = vocab_names_df.groupBy(F.length("name").alias("length")).agg(
        F.expr("count(is_accident) / count_if(is_accident IS NULL) AS share")
    )
    (max_ambiguous_length,) = (
        collision_rates_df.filter(f"share > {1 - MAJORITY_THRESHOLD}")
        .agg(F.max("length"))
        .first()
    )
    expected_weight = f"{TYPO_SHARE} * support"
    return (
        pairs_df.filter(
            f"length(name) > {max_ambiguous_length or 0} AND length(name) - 1 >= {MAJORITY_THRESHOLD} * length(name)"
        )
        .filter("parent_label IS NOT NULL OR support > 2 * weight")
        .filter(f"weight - 1 <= {expected_weight} + 3 * sqrt({expected_weight})")
        .select("name", "parent", "support")
    )


def _learn_abbreviation_patterns(names: DataFrame) -> list[list[int]]:
    """For each code length, return the label positions that most vocabulary codes take their letters from, if any.

    Negative positions count from the end.
    """
    codes_df = names.filter("length(label_name) > length(name)").selectExpr(
        "name", "label_name", "length(name) AS length"
    )
    # Every code is also counted once at position 0, which gives the total number of codes of its length.
    positions = "explode(sequence(-length(label_name), length(label_name))) AS place"
    best_positions_df = (
        codes_df.selectExpr("*", "explode(sequence(1, length)) AS letter")
        .selectExpr("*", positions)
        .filter(
            "place = 0 OR substring(label_name, place, 1) = substring(name, letter, 1)"
        )
        .groupBy("length", "letter", "place")
        .count()
        .groupBy("length", "letter")
        .agg(
            F.expr(
                "max(struct(count, place > 0, -abs(place), place)) FILTER (WHERE place <> 0) AS best"
            ),
            F.max("count").alias("codes"),
        )
        .filter(f"best.count > 1 AND best.count >= {MAJORITY_THRESHOLD} * codes")
    )
    patterns_df = best_positions_df.groupBy("length").agg(
        F.expr("sort_array(collect_list(struct(letter, best.place))).place AS places")
    )
    return [
        row["places"] for row in patterns_df.filter("size(places) = length").collect()
    ]


def _abbreviation_links(names: DataFrame, habits: Sequence[Sequence[int]]) -> DataFrame:
    """Link a code to the longer name it abbreviates, using the learned letter positions in ``habits``."""
    patterns_sql = ", ".join(
        f"array({', '.join(map(str, positions))})" for positions in habits
    )
    code_sql = "array_join(transform(places, place -> substring(name, place, 1)), '')"
    candidates_df = (
        names.selectExpr(
            "name",
            "weight",
            f"explode(CAST(array({patterns_sql}) AS array<array<int>>)) AS places",
        )
        .filter("weight > 0 AND length(name) > size(places)")
        .selectExpr(f"{code_sql} AS name", "name AS parent", "weight AS support")
    )
    return _select_majority_parent(candidates_df)


def _with_strongest_link(
    names: DataFrame, sightings: DataFrame, habits: Sequence[Sequence[int]]
) -> DataFrame:
    by_subject = partial(_same_subject_links, sightings=sightings)
    by_code = partial(_abbreviation_links, habits=habits)
    matchers = (_vocabulary_links, by_subject, _typo_links, by_code)
    link_dfs = run_concurrently(
        names.sparkSession, *[partial(matcher, names) for matcher in matchers]
    )
    links_df = union_by_name(
        df.withColumn("evidence", F.lit(priority))
        for priority, df in enumerate(link_dfs)
    )
    best_link = F.expr("min(struct(evidence, -support, parent))")
    best_links_df = (
        links_df.filter("parent <> name").groupBy("name").agg(best_link.alias("link"))
    )
    # Inferred links never override an existing vocabulary mapping.
    allowed_link = F.expr("if(link.evidence = 0 OR NOT head.listed, link, NULL)")
    return checkpoint(
        names.join(best_links_df.hint("merge"), "name", "left").withColumn(
            "link", allowed_link
        )
    )


def _with_root(linked_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each connected component: the name with no parent, or the highest-weight one if cyclic."""
    edges_df = linked_df.filter("link IS NOT NULL").selectExpr(
        "xxhash64(name) AS a", "xxhash64(link.parent) AS b"
    )
    components_df = merge_labels(
        linked_df.withColumn("group_id", F.xxhash64("name")), "group_id", edges_df
    )
    roots_df = components_df.groupBy("group_id").agg(
        F.expr("max(struct(link IS NULL, weight, head, name)) AS root")
    )
    return Lookup(roots_df, ["group_id"]).attach(components_df)


def learn_vocabulary(
    df: DataFrame, subject_col: str, label_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return each unmapped ``spelling`` with a proposed ``canonical`` label, its ``evidence`` and ``row_count``.

    Besides the link types, ``evidence`` can be ``same_letters`` for a spelling that normalises to
    the same name as a preferred one, or ``new_label`` for a label that is not in the vocabulary but
    is used by several subjects. ``canonical`` is null where the evidence is ``filler`` (placeholder
    values) or ``unresolved`` (rare spellings and codes with no match).
    """
    labels_df = df.select(
        column(subject_col).alias("subject"), column(label_col).alias("raw")
    ).filter("raw IS NOT NULL")
    usage_df, char_map = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(labels_df.groupBy("subject", "raw").count()),
        lambda: _learn_transliteration_map(vocabulary.entries),
    )
    spelling_lookup = Lookup(
        _build_weighted_spellings(usage_df, vocabulary.entries, char_map), ["spelling"]
    )
    is_placeholder = F.col("name").isin(*PLACEHOLDER_VALUES)
    best_spelling = F.expr(
        "max(struct(listed, weight, spelling, label, in_capitals)) AS head"
    )
    names = (
        spelling_lookup.table.filter(~is_placeholder)
        .groupBy("name")
        .agg(F.sum("weight").alias("weight"), best_spelling)
    )
    names, metrics = checkpoint_with_metrics(
        names.withColumn(
            "label_name",
            F.when(F.col("head.listed"), _fold_text(spelling("head.label"), char_map)),
        ),
        typical=F.expr(
            "coalesce(exp(avg(if(name = label_name, ln(weight), NULL))), 0)"
        ),
    )
    subject_names_df = spelling_lookup.attach(
        usage_df.select("subject", spelling("raw").alias("spelling"))
    ).select("subject", "name")
    patterns = _learn_abbreviation_patterns(names)
    components_df = _with_root(_with_strongest_link(names, subject_names_df, patterns))

    is_likely_code = f"root.head.in_capitals AND length(root.name) <= {max(map(len, patterns), default=0)}"
    has_min_support = (
        f"root.weight > 1 AND root.weight >= {NEW_LABEL_SHARE * metrics['typical']}"
    )
    is_resolved = F.expr(
        f"root.head.listed OR {has_min_support} AND NOT ({is_likely_code})"
    )
    default_evidence = F.expr(
        "if(spelling = head.spelling, 'new_label', 'same_letters')"
    )
    evidence_type = F.coalesce(
        F.get(F.lit(list(EVIDENCE_TYPES)), "link.evidence"), default_evidence
    )
    name_lookup = Lookup(components_df.select("name", "head", "link", "root"), ["name"])
    return name_lookup.attach(spelling_lookup.table.filter("NOT listed")).select(
        "spelling",
        F.when(is_resolved, F.col("root.head.label")).alias("canonical"),
        F.when(is_placeholder, "filler")
        .when(is_resolved, evidence_type)
        .otherwise("unresolved")
        .alias("evidence"),
        F.col("rows").alias("row_count"),
    )
