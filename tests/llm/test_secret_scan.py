"""All credentials in this file are fake, either handwritten or produced by a seeded generator."""

import hashlib
import random
import re
import statistics
import string

import pytest
from pyspark.sql import functions as F

from rowmend.llm import queries, randomness
from rowmend.llm.secret_scan import SecretPattern, find_secrets
from tests.support.compare import physical_plan

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def brute_force_pattern_matches(text):
    text = text or ""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def scan(table):
    def collect_spans(texts, **options):
        result_df = find_secrets(
            table(enumerate(texts), "n int, text string"), **options
        )
        return [row.secrets for row in sorted(result_df.collect())]

    return collect_spans


def test_known_patterns_match_brute_force(scan):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
    ]
    parts += [
        "AKIA",
        "ABCD1234",
        "abcdef012345",
        "x.y",
        "token=",
        "secret: ",
        "PASSWD=",
        "Api_Key:",
    ]
    texts = [
        None,
        "",
        "token=token:abcdefg",
        "😀 token = '" + "a1" * 20,
        "password=abcdef " * 20_000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    for text, spans in zip(texts, scan(texts)):
        assert [
            span[:3] for span in spans if span.kind != "random"
        ] == brute_force_pattern_matches(text)
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_detects_random_tokens_in_every_encoding(scan):
    rng = random.Random(2)
    alphabets = [
        encoding.lower + encoding.upper + encoding.others
        for encoding in randomness.ENCODINGS
    ]
    tokens = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (22, 40, 200)
        for _ in range(30)
    ]
    spans_per_text = scan([f"é see {token} there" for token in tokens])
    full_match_flags = [
        any((span.start, span.end) == (6, 6 + len(token)) for span in spans)
        for token, spans in zip(tokens, spans_per_text)
    ]
    assert statistics.mean(full_match_flags) > 0.97
    assert all(
        len(spans) == 1
        for spans, is_full_match in zip(spans_per_text, full_match_flags)
        if is_full_match
    )


def test_detects_key_in_url_path_and_padded_key(scan):
    key = "q7Zp2LxV9mKd4RtB8wYc3NhF"
    padded_key = "Zm9vYmFy+Q7xK2/pL9wE3tHs8dUa1g=="
    path_spans, padded_spans = scan(
        [
            f"https://example.com/services/incoming/webhooks/notifications/{key}",
            padded_key,
        ]
    )
    assert [(span.end - span.start, span.encoding) for span in path_spans] == [
        (len(key), "base62")
    ]
    assert [(span.start, span.end, span.encoding) for span in padded_spans] == [
        (0, len(padded_key), "base64")
    ]


def test_ignores_words_identifiers_and_non_random_strings(scan):
    texts = [
        "Donaudampfschifffahrtsgesellschaft internationalization INCOMPREHENSIBILITIES",
        "AbstractSingletonProxyFactoryBean getElementsByTagNameAndAttribute",
        "state-of-the-art-text-classification /usr/local/share/applications read_configuration_file_2024",
        "12345678901234567890 A1A1A1A1A1A1A1A1A1A1A1A1 ------------------------",
        string.ascii_letters + string.digits,
    ]
    assert scan(texts) == [[]] * len(texts)


def test_scores_are_standard_normal_for_random_tokens(table):
    rng = random.Random(3)
    tokens_df = table(
        [
            ("".join(rng.choices(string.ascii_letters + string.digits, k=64)),)
            for _ in range(1500)
        ],
        "token string",
    )
    scores = tokens_df.select(
        randomness.run_randomness_tests(F.col("token")).alias("scores")
    ).collect()
    for test_name in ("uniformity", "runs", "serial"):
        values = [row.scores[test_name] for row in scores]
        assert (
            abs(statistics.mean(values)) < 0.1 and 0.9 < statistics.stdev(values) < 1.1
        )


def test_benjamini_hochberg_cutoff_uses_step_up_procedure(table):
    p_values_df = table(
        [([0.04, 0.01, 0.9, 0.03],), ([0.04, 0.03],), ([0.2],), ([],)],
        "p array<double>",
    )
    cutoffs = p_values_df.select(
        randomness.benjamini_hochberg_cutoff(F.col("p"), 0.05)
    ).collect()
    assert [row[0] for row in cutoffs] == [0.01, 0.04, None, None]


def test_short_token_is_not_significant_among_many_candidates(scan):
    short_token = "q7Zp2LxV9mKd4RtB"
    long_token = "q7Zp2LxV9mKd4RtB8wYc3NhFz7pQ2LLa9fK3dR1x"
    # A 16-character token has a p-value of at least 1.4e-5, above the cutoff for rank 2 of 10,000 candidates.
    filler = " some_long_identifier_name" * 10_000
    isolated_spans, combined_spans = scan(
        [short_token, f"{short_token} {long_token}{filler}"]
    )
    assert len(isolated_spans) == 1 and [
        span.end - span.start for span in combined_spans
    ] == [len(long_token)]


def test_supports_custom_patterns(scan):
    assert [
        span[:3]
        for span in scan(
            ["pin 12 pin 1234"], patterns=[SecretPattern("pin", r"pin (\d+)", 1, 4)]
        )[0]
    ] == [("pin", 7, 15)]


def test_handles_empty_input_and_column_name_collisions(
    table, cluttered, assert_clutter_kept
):
    docs_df = cluttered(table([("token=abcdef", 1)] * 2, "text string, secrets int"))
    assert_clutter_kept(find_secrets(docs_df))
    assert find_secrets(docs_df.limit(0)).count() == 0


def test_report_hashes_pattern_matches_without_shuffle(spark, medium, documents):
    report_df = queries.secret_scan(spark, str(medium))
    assert not re.search("Exchange|Python", physical_plan(report_df))
    expected = {
        row.doc_id: brute_force_pattern_matches(row.text) for row in documents.collect()
    }
    rows = report_df.collect()
    assert len(rows) == len(expected) and any(expected.values())
    for row in rows:
        expected_spans = ",".join("%s:%d:%d" % span for span in expected[row.doc_id])
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(expected_spans.count, ("assign", "access", "hex"))
        )
