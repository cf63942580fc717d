import hashlib
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowmend.llm import byte_tokenizer, queries
from rowmend.llm.bpe import decode_tokens, encode_texts
from rowmend.llm.byte_tokenizer import ByteTokenizer
from tests.support.compare import assert_rows_equal, physical_plan

TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "re",
    "ve",
    "t",
    "D",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "\0",
    "a",
    "aa",
]
TEXT_FRAGMENTS += [
    "the",
    "1",
    "½",
    "!",
    "=",
    "é",
    "e\u0301",
    "的",
    "。",
    "😀",
    "<|endoftext|>",
    "<|endof",
    "?",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ours(folder):
    return ByteTokenizer.from_file(folder / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / queries.TOKENIZER_FILE))


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_encode_matches_reference_for_arbitrary_batches(ours, library, texts):
    assert_matches_reference_tokenizer(ours, library, texts)


def test_pretokenization_matches_reference_for_every_character(ours, library):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_tokenizer(
        ours, library, [f"{character}'s {character}1" for character in characters]
    )


def test_encode_matches_reference_for_very_long_words(ours, library):
    rng = random.Random(11)
    words = [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in (string.ascii_letters, "ab", "01", "-=*", "ÃÂ", "的一是")
    ]
    runs = [
        "".join(rng.choice(alphabet) * rng.randint(1, 700) for _ in range(150))
        for alphabet in ("-=_.*#", "aeo", "019")
    ]
    assert_matches_reference_tokenizer(
        ours,
        library,
        [*words, *runs, "a" * 300_001, " " * 5_000 + "x", "\n" * 5_001, "ÃÂ" * 999],
    )


def test_chunking_does_not_change_token_ids(ours, library, monkeypatch):
    monkeypatch.setattr(byte_tokenizer, "BYTES_AT_ONCE", 9)
    assert_matches_reference_tokenizer(
        ours,
        library,
        [
            "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=400))
            for seed in range(8)
        ],
    )


def test_decode_matches_reference_for_arbitrary_ids(ours, library):
    rng = random.Random(12)
    sequences = [
        rng.choices([*range(100, 300), 50_256, 60_000], k=rng.randint(0, 20))
        for _ in range(500)
    ]
    assert ours.decode(pa.array(sequences)).to_pylist() == library.decode_batch(
        sequences, skip_special_tokens=False
    )
    assert ours.decode(pa.array([None, [None, -1, 64]])).to_pylist() == ["", "a"]


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.from_file(folder / "word_bpe_49k.json")


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_encode_decode_round_trip(
    table, ours, cluttered, assert_clutter_kept, packed
):
    texts = [
        None,
        "",
        "same",
        "same",
        "a<|endoftext|> é\0",
        "some more words\n" * 300_000,
        "last",
    ]
    docs = cluttered(
        table([(text, 1) for text in texts], "text string, token_ids int")
    ).coalesce(1)
    decoded = decode_tokens(
        encode_texts(docs, ours, packed=packed), ours, output="back"
    )
    assert_clutter_kept(decoded.drop("token_ids", "back"))
    assert_rows_equal(
        decoded.select("back", "n_tokens"),
        zip([text or "" for text in texts], [0, 0, 1, 1, 4, 1_200_000, 1]),
    )
    assert (
        decode_tokens(encode_texts(docs.limit(0), ours, packed=packed), ours).collect()
        == []
    )


def test_report_hashes_match_reference(spark, medium, documents, library):
    expected = []
    for doc in documents.collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    report = queries.bpe_round_trip(spark, str(medium))
    assert physical_plan(report).count("encode(") == 1
    assert_rows_equal(report, expected)
