"""Surface-level text features for separating prose from low-quality text in any space-delimited language."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from rowmend.llm.batches import iter_chunks, iter_utf8_bytes
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Process long texts in chunks to bound memory and keep text length from inflating the repetition features.
PIECE_BYTES = 1 << 14

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "separator_share": b"|/\\<>=_~^",
    "symbol_share": b"#$%&*+@{}[]`",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_WORD_FEATURES = (
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
FEATURES = ("log_length", *_BYTE_CLASSES, *_WORD_FEATURES)


def _compute_word_features(chunk: bytes) -> list[float]:
    if not (words := chunk.lower().split()):
        return [0.0] * len(_WORD_FEATURES)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = list(filter(None, map(bytes.strip, chunk.split(b"\n"))))
    num_trigrams = max(len(words) - 2, 0)
    return [
        lengths.sum() / len(words),
        np.count_nonzero(lengths <= 3) / len(words),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b".!?\"'" for line in lines) / len(lines),
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` over each full text. Null or empty texts get all zeros."""
    features = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(features, iter_utf8_bytes(texts)):
        for chunk in iter_chunks(text, PIECE_BYTES):
            row[1 : 1 + len(_BYTE_CLASSES)] += _BYTE_CLASS_MATRIX @ np.bincount(
                np.frombuffer(chunk, np.uint8), minlength=256
            )
            row[1 + len(_BYTE_CLASSES) :] += np.multiply(
                _compute_word_features(chunk), len(chunk)
            )
        row /= max(len(text), 1)
        row[0] = math.log1p(len(text))
    return features
