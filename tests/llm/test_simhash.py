import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rowmend.llm import popcount_grid, queries, simhash
from rowmend.llm.popcount_grid import find_near_duplicate_edges
from rowmend.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from rowmend.scaling.components import union_roots
from tests.support.compare import assert_rows_equal


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    shingles = (
        [
            " ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, using an all-pairs comparison."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(bits)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_across_chunk_boundaries(
    table, width, monkeypatch
):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    texts = [
        None,
        "",
        " \n",
        "One",
        "  lengthy          ÉTÉ ",
        "a b c",
        "a b c d",
        "A\x0bb\xa0c\x1cd e f",
        "x y " * 9,
    ]
    texts.append(" ".join(f"Word{i % 97}" for i in range(3_000)))
    actual = (
        table(zip(texts), "text string")
        .select(fingerprint(F.col("text"), width))
        .collect()
    )
    assert [row[0] % 2**64 for row in actual] == [
        reference_fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, tile",
    [(0, 2_000), (1, 2_000), (2, 2_000), (3, 2_000), (3, 20), (6, 2_000)],
)
def test_grid_components_match_brute_force(table, distance, tile, monkeypatch):
    monkeypatch.setattr(popcount_grid, "POINTS_PER_TILE", tile)
    monkeypatch.setattr(popcount_grid, "ROWS_AT_ONCE", tile)
    monkeypatch.setattr(popcount_grid, "FIRST_PARTNERS", 1)
    rng = random.Random(8)

    def flip_bits(centre, num_flips, top_bits=64):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64 - top_bits, 64), num_flips)
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    neighbours = [flip_bits(centre, distance + rng.randint(0, 1)) for centre in centres]
    dense_cluster = [
        flip_bits(centres[2], rng.randint(1, 9), top_bits=30) for _ in range(600)
    ]
    values = sorted({*centres, *neighbours, *dense_cluster})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    index_of = {value: i for i, value in enumerate(signed)}
    edges = [
        (index_of[a], index_of[b])
        for a, b in find_near_duplicate_edges(
            table(zip(signed * 2), "fingerprint long"), distance
        ).collect()
    ]
    assert union_roots(
        np.arange(len(values)), np.array(edges, int).reshape(-1, 2)
    ).tolist() == brute_force_components(values, distance)


EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (None, " "),
    *[(7, "a b c d")] * 50,
    (8, "A  B C D"),
    (7, "other words here"),
    (None, "no id at all"),
]


def test_assigns_group_to_every_edge_case_row(table, either_join):
    groups_df = near_duplicate_groups(
        table(EDGE_CASE_ROWS, "doc_id long, text string")
    ).drop("fingerprint")
    assert_rows_equal(
        groups_df,
        [
            (5, 3, 3),
            (3, 3, 3),
            (None, 3, 3),
            *[(7, 7, 51)] * 50,
            (8, 7, 51),
            (7, 7, 1),
            (None, None, 1),
        ],
    )


def test_keeps_exactly_one_row_per_group(
    table, cluttered, assert_clutter_kept, either_join
):
    deduplicated_df = drop_near_duplicates(
        cluttered(table(EDGE_CASE_ROWS, "doc_id long, text string"))
    )
    assert_clutter_kept(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, ""), (7, "a b c d"), (7, "other words here"), (None, "no id at all")],
    )


def test_handles_empty_input(table):
    docs_df = table([], "doc_id long, text string")
    assert (
        near_duplicate_groups(docs_df).count()
        == drop_near_duplicates(docs_df).count()
        == 0
    )


def test_report_matches_brute_force(spark, documents, tmp_path):
    # Add slightly edited copies as synthetic near-duplicates.
    edited_df = documents.withColumns(
        {"doc_id": -1 - F.col("doc_id"), "text": F.concat("text", F.lit(" one more"))}
    )
    documents = documents.union(edited_df.filter("doc_id % 3 = 0"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    docs = sorted(documents.collect())
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    roots = brute_force_components(fingerprints, 3)
    assert len(set(roots)) < len(set(fingerprints)) < len(docs)
    expected = [
        (doc.doc_id, f"{value:016x}", docs[root].doc_id)
        for doc, value, root in zip(docs, fingerprints, roots)
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, str(tmp_path)).drop("group_size"), expected
    )
    assert_rows_equal(
        drop_near_duplicates(documents), [docs[root] for root in set(roots)]
    )
