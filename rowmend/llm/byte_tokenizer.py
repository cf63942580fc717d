"""An array-backed byte-level BPE tokenizer that encodes and decodes whole Arrow batches."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowmend.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    slice_by_size,
    iter_utf8_bytes,
)
from rowmend.llm.pair_merging import MergeTable
from rowmend.llm.word_splitting import word_offsets
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BYTES_AT_ONCE = 1 << 20

# Positions that are word boundaries in any context: between an ASCII letter or digit and an ASCII character of another
# class; between a visible ASCII character and whitespace; between a Chinese character and whitespace or a full stop.
_BETWEEN_WORDS = re.compile(
    rb"(?<=[A-Za-z])[^A-Za-z\x80-\xff]|(?<=[0-9])[^0-9\x80-\xff]|(?<=[!-~])\s"
    rb"|(?<=[\xe5-\xe9][\x80-\xbf]{2})(?:\s|\xe3\x80\x82)"
)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    has_options = (
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, options))
    )
    has_flags = any(token.get(flag) for token in spec["added_tokens"] for flag in flags)
    if tokenizer_type != ("BPE", "ByteLevel", True) or has_options or has_flags:
        raise ValueError(
            "only plain byte-level BPE is supported, without a normalizer, prefixes or suffixes"
        )


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE tokenizer.

    ``spellings`` maps token ids to bytes, ``byte_ids`` maps single bytes to token ids, and ``special_ids`` maps
    special tokens, which are never split, to their ids.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    merges: MergeTable

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteTokenizer":
        """Load a ``tokenizer.json``. Only the driver needs the file. Truncation and padding settings are ignored."""
        spec = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        to_bytes = _build_char_to_byte_map()
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            id_: token.translate(to_bytes).encode("latin-1", "replace")
            for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: token for token, id_ in special_ids.items()}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[chr(code)] for code in sorted(to_bytes, key=to_bytes.get)],
                np.int32,
            ),
            special_ids=special_ids,
            merges=MergeTable.of(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
                max(map(len, id_to_bytes.values())),
            ),
        )

    def _segments(self, text: bytes, special_pattern: re.Pattern) -> Iterator[bytes]:
        """Yield special tokens and size-bounded chunks of the text between them. No word spans two segments."""
        for i, part in enumerate(special_pattern.split(text)):
            yield from (
                [part] if i % 2 else iter_chunks(part, BYTES_AT_ONCE, _BETWEEN_WORDS)
            )

    def _encode_segments(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per segment. BPE runs once per distinct word."""
        special_by_index = {
            i: self.special_ids[segment]
            for i, segment in enumerate(segments)
            if segment in self.special_ids
        }
        # Replace each special token with a one-byte placeholder, which encodes to exactly one token.
        segments = [
            b"?" if i in special_by_index else segment
            for i, segment in enumerate(segments)
        ]
        data = b"".join(segments)
        starts = lengths_to_offsets(list(map(len, segments)))
        offsets = word_offsets(data, starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        lengths = pc.binary_length(words.dictionary).to_numpy()
        word_bytes = np.frombuffer(
            words.dictionary.buffers()[2], np.uint8, lengths.sum()
        )
        tokens, counts = self.merges.merge(self.byte_ids[word_bytes], lengths)
        by_word = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), tokens
        ).take(words.indices)
        ids = by_word.values.to_numpy().copy()
        id_offsets = by_word.offsets.to_numpy()[np.searchsorted(offsets, starts)]
        ids[id_offsets[list(special_by_index)]] = list(special_by_index.values())
        return ids, np.diff(id_offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Null texts produce no ids, and special tokens map to their own ids."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        sanitized_texts = (
            text.decode(errors="replace").encode() for text in iter_utf8_bytes(texts)
        )
        by_text = [
            list(self._segments(text, special_pattern)) for text in sanitized_texts
        ]
        segments = [segment for text in by_text for segment in text]
        batches = list(slice_by_size(list(map(len, segments)), BYTES_AT_ONCE)) or [
            slice(0)
        ]
        ids, counts = map(
            np.concatenate,
            zip(*[self._encode_segments(segments[batch]) for batch in batches]),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[lengths_to_offsets(list(map(len, by_text)))], ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        tokens = self.spellings.take(pc.if_else(is_known, flat_ids, None)).fill_null(
            b""
        )
        by_text = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), tokens
        )
        joined = pc.binary_join(by_text, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
