"""Statistical tests for whether a token was drawn at random from its encoding's alphabet.

Each test returns a z-score that is approximately standard normal for a random token. The scores are combined into
the token's *deviation*.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmend.llm.expressions import let, make_struct


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into three character classes. ``others`` holds its digits and punctuation."""

    name: str
    lower: str
    upper: str
    others: str

    def as_column(self) -> Column:
        alphabet = self.lower + self.upper + self.others
        class_probs = [
            len(chars) / len(alphabet)
            for chars in (self.lower, self.upper, self.others)
        ]
        return make_struct(
            name=self.name,
            alphabet=alphabet,
            first_upper=len(self.lower),
            first_other=len(self.lower + self.upper),
            two_alike=sum(p**2 for p in class_probs),
            three_alike=sum(p**3 for p in class_probs),
        )


# Common encodings for secret keys, smallest alphabet first.
ENCODINGS = (
    Encoding("hex", "abcdef", "", string.digits),
    Encoding("hex", "", "ABCDEF", string.digits),
    Encoding("base32", "", string.ascii_uppercase, "234567"),
    Encoding("base32", string.ascii_lowercase, "", "234567"),
    Encoding("base36", "", string.ascii_uppercase, string.digits),
    Encoding("base36", string.ascii_lowercase, "", string.digits),
    Encoding("base62", string.ascii_lowercase, string.ascii_uppercase, string.digits),
    Encoding(
        "base64", string.ascii_lowercase, string.ascii_uppercase, string.digits + "+/"
    ),
    Encoding(
        "base64url",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits + "-_",
    ),
)


def _infer_encoding(token: Column) -> Column:
    encodings = F.array(*[encoding.as_column() for encoding in ENCODINGS])
    return F.get(
        F.filter(
            encodings, lambda encoding: F.btrim(token, encoding["alphabet"]) == ""
        ),
        0,
    )


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic of the symbol counts as a z-score (Wilson-Hilferty transformation)."""
    length = F.octet_length(token)
    alphabet_size = F.octet_length(alphabet)
    squared_counts = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc
        + F.pow(length - F.octet_length(F.replace(token, symbol)), 2),
    )
    chi_squared = squared_counts * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)


def _sum_adjacent_pairs(values: Column, pair_fn) -> Column:
    terms = F.transform(
        F.slice(values, 2, F.size(values)),
        lambda value, prev_index: pair_fn(values[prev_index], value),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _runs_test_score(values: Column, encoding: Column) -> Column:
    """Return the number of character-class runs, standardized by its mean and variance for random tokens."""

    def get_char_class(value: Column) -> Column:
        return (value >= encoding["first_upper"]).cast("int") + (
            value >= encoding["first_other"]
        ).cast("int")

    transitions = _sum_adjacent_pairs(
        values,
        lambda left, right: (get_char_class(left) != get_char_class(right)).cast(
            "double"
        ),
    )
    num_pairs = F.size(values) - 1
    p_same = encoding["two_alike"]
    variance = num_pairs * p_same * (1 - p_same) + 2 * (num_pairs - 1) * (
        encoding["three_alike"] - p_same * p_same
    )
    return (transitions - num_pairs * (1 - p_same)) / F.sqrt(variance)


def _serial_correlation(values: Column, alphabet: Column) -> Column:
    """Return the lag-1 autocorrelation of the symbol values as a z-score."""
    alphabet_size = F.octet_length(alphabet)
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = _sum_adjacent_pairs(
        values, lambda left, right: (left - mean) * (right - mean)
    )
    return products / variance / F.sqrt(F.size(values) - 1)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and its ``uniformity``, ``runs`` and ``serial`` scores.

    The token must have at least two characters. Its encoding is the one with the smallest alphabet that contains all
    of them. The result is null if no encoding matches.
    """

    def compute_scores(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        symbol_values = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        )
        scores = let(
            symbol_values,
            lambda values: make_struct(
                encoding=encoding["name"],
                uniformity=_uniformity_score(token, alphabet),
                runs=_runs_test_score(values, encoding),
                serial=_serial_correlation(values, alphabet),
            ),
        )
        return F.when(encoding.isNotNull(), scores)

    return let(_infer_encoding(token), compute_scores)


def deviation(scores: Column) -> Column:
    """Return the Euclidean norm of the scores, counting only those that deviate in the direction of ordinary text.

    Text has non-uniform symbol counts, few runs and positive serial correlation. Human-chosen keys deviate in the
    opposite direction and are not penalized for it.
    """
    uniformity_z, runs_z, serial_z = (
        F.greatest(z, F.lit(0.0))
        for z in (scores["uniformity"], -scores["runs"], scores["serial"])
    )
    return F.hypot(F.hypot(uniformity_z, runs_z), serial_z)


def normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF, with tails accurate to 0.3% (Borjesson and Sundberg, 1979)."""

    def approximate_cdf(z: Column) -> Column:
        tail = (
            F.exp(-z * z / 2)
            / F.sqrt(2 * F.pi())
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z < 0, tail).otherwise(1 - tail)

    return let(score, approximate_cdf)


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value significant under Benjamini-Hochberg at false discovery rate ``fdr``, or null."""
    return let(
        F.sort_array(p_values),
        lambda ranked: F.array_max(
            F.filter(ranked, lambda p, rank: p * F.size(ranked) <= fdr * (rank + 1))
        ),
    )
