"""Vectorized pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is a run of letters, digits or other symbols, including one leading space; an English contraction; or a
run of whitespace, excluding its last character if non-whitespace follows.
"""

import numpy as np
import pyarrow.compute as pc

from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SIGN, _LETTER, _DIGIT, _WHITE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Python treats the four information separators as whitespace, but Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, classifying each distinct value only once."""
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    characters = list(map(chr, unique_code_points))
    is_letter, is_digit = (
        np.array(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    is_whitespace = np.array(
        [
            character.isspace() and character not in _SEPARATORS
            for character in characters
        ]
    )
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = np.select(
        [is_letter, is_digit, is_whitespace], [_LETTER, _DIGIT, _WHITE], _SIGN
    )
    return class_lookup.take(code_points)


def word_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in ``data``, followed by the end offset.

    ``data`` holds concatenated UTF-8 texts that start at ``text_offsets``.
    """
    if not data:
        return np.zeros(1, np.int64)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    char_classes = _classify_code_points(code_points)
    is_whitespace = char_classes == _WHITE
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return byte_offsets[is_word_start]
