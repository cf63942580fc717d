"""Credential detection in text, using known patterns and statistical randomness tests.

The scan is a single projection of built-in functions. It needs no shuffle, so large sources or groups of duplicates
cannot cause skew.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.llm import randomness
from rowmend.llm.expressions import let, make_struct, prefix_scan

RANDOM_KIND = "random"
# Single-case or capitalized words and plain numbers give no evidence of an encoding.
_WORD_OR_NUMBER = "^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)=*$"
# Java regexes match explicitly listed characters with one table lookup, but test ranges sequentially.
_ALPHANUMERIC = string.ascii_letters + string.digits


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. A match counts if its capture ``group`` has at least ``min_length`` characters.

    The regular expression must not match the empty string.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        # The lookahead avoids trying the five alternatives at nearly every position.
        "(?i)(?=[psta][aeop][scki])"
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0123456789abcdef]{24,}"),
)


@dataclass(frozen=True)
class RandomnessSettings:
    """Thresholds for flagging a token that matches no known pattern as a secret.

    A token must pass the randomness tests, which reject about 1 in 1,000 random tokens at a ``max_deviation`` of 3.75.
    A short word can pass by chance, so the token must also be unlikely to be ordinary text. The squared deviation of
    such text is assumed to grow by at least ``text_drift`` per character, which gives each token a p-value that
    decreases with its length. The p-values are then thresholded per document to control the ``false_discovery_rate``.
    """

    min_length: int = 16
    max_deviation: float = 3.75
    text_drift: float = 1.1
    false_discovery_rate: float = 0.05


def _find_matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value`` and ``start`` offset in code points."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        with_offsets = F.zip_with(
            matches,
            ends,
            lambda value, end: make_struct(value=value, start=end - F.length(value)),
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def _make_span(
    start: Column, length: Column, order: int, kind: str, encoding=None, p_value=None
) -> Column:
    return make_struct(
        start=start,
        order=order,
        end=start + length,
        kind=kind,
        encoding=F.lit(encoding).cast("string"),
        p_value=F.lit(p_value).cast("double"),
    )


def _find_pattern_spans(text: Column, pattern: SecretPattern, order: int) -> Column:
    def filter_by_min_length(candidates: Column) -> Column:
        groups = F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group)
        valid_matches = let(
            groups,
            lambda captures: F.filter(
                candidates, lambda _, i: F.length(captures[i]) >= pattern.min_length
            ),
        )
        return F.when(F.size(candidates) > 0, valid_matches).otherwise(candidates)

    matches = _find_matches(text, pattern.regex)
    if pattern.group or pattern.min_length > 1:
        matches = let(matches, filter_by_min_length)
    return F.transform(
        matches,
        lambda match: _make_span(
            match["start"], F.length(match["value"]), order, pattern.kind
        ),
    )


def _score_candidate_tokens(text: Column, settings: RandomnessSettings) -> Column:
    """Compute the deviation of each long run of key characters, and of the alphanumeric parts of runs that fail."""

    def score_tokens(segment: Column, regex: str, offset: Column) -> Column:
        candidates = F.filter(
            _find_matches(segment, regex),
            lambda match: ~match["value"].rlike(_WORD_OR_NUMBER),
        )
        return F.transform(
            candidates,
            lambda match: let(
                randomness.run_randomness_tests(F.rtrim(match["value"], F.lit("="))),
                lambda scores: make_struct(
                    value=match["value"],
                    start=offset + match["start"],
                    encoding=scores["encoding"],
                    deviation=randomness.deviation(scores),
                ),
            ),
        )

    def add_subtokens(token: Column) -> Column:
        subtokens = score_tokens(
            token["value"],
            f"[{_ALPHANUMERIC}]{{{settings.min_length},}}",
            token["start"],
        )
        skip_split = (token["deviation"] <= settings.max_deviation) | ~token[
            "value"
        ].rlike("[+/_-]")
        return F.when(skip_split, F.array(token)).otherwise(
            F.array_prepend(subtokens, token)
        )

    tokens = score_tokens(
        text, f"[{_ALPHANUMERIC}+/_-]{{{settings.min_length},}}={{0,2}}", F.lit(0)
    )
    return F.flatten(F.transform(tokens, add_subtokens))


def _find_random_token_spans(
    text: Column, settings: RandomnessSettings, order: int
) -> Column:
    def with_p_value(token: Column) -> Column:
        length = F.length(token["value"])
        text_p_value = randomness.normal_cdf(
            token["deviation"] - F.sqrt(settings.text_drift * length)
        )
        p_value = F.when(
            token["deviation"] <= settings.max_deviation, text_p_value
        ).otherwise(1.0)
        return _make_span(
            token["start"], length, order, RANDOM_KIND, token["encoding"], p_value
        )

    def filter_significant(candidates: Column) -> Column:
        cutoff = randomness.benjamini_hochberg_cutoff(
            candidates["p_value"], settings.false_discovery_rate
        )
        return let(
            cutoff,
            lambda max_p_value: F.filter(
                candidates, lambda span: span["p_value"] <= max_p_value
            ),
        )

    return let(
        F.transform(_score_candidate_tokens(text, settings), with_p_value),
        filter_significant,
    )


def _drop_covered_tokens(spans: Column) -> Column:
    """Drop random tokens that are fully contained in an earlier span of the sorted array."""
    return let(
        prefix_scan(spans["end"], F.greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM_KIND)
            | (span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
        ),
    )


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    settings: RandomnessSettings = RandomnessSettings(),
    output: str = "secrets",
) -> DataFrame:
    """Add an array of the secrets in each full text, with ``kind``, ``start``, ``end``, ``encoding`` and ``p_value``.

    Offsets are zero-based and in code points, and ``end`` is exclusive. Spans are sorted by start, then in the order
    of ``patterns``. Every pattern match is reported. Tokens detected only by the randomness tests have the kind
    ``random``, and are the only spans with an encoding and a p-value.

    Rows are scanned independently, so duplicate rows get identical results and empty input gives empty output. Null
    or empty text has no spans. Other columns are preserved, including nulls; an existing ``output`` column is
    overwritten.
    """
    if settings.min_length < 2:
        raise ValueError("the tests need tokens of at least two characters")
    content = F.coalesce(column(text), F.lit(""))
    pattern_spans = [
        _find_pattern_spans(content, pattern, order)
        for order, pattern in enumerate(patterns)
    ]
    all_spans = F.concat(
        *pattern_spans, _find_random_token_spans(content, settings, len(patterns))
    )
    spans = let(F.sort_array(all_spans), _drop_covered_tokens)
    fields = ("kind", "start", "end", "encoding", "p_value")
    return docs.withColumn(
        output,
        F.transform(
            spans, lambda span: make_struct(**{name: span[name] for name in fields})
        ),
    )
