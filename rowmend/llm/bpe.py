"""Byte-level BPE encoding and decoding of DataFrames. Each takes a single pass with no shuffle.

Token ids are stored either as an integer array or *packed* into one binary value of little-endian unsigned 32-bit
integers, the format that training data loaders memory-map.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.llm.batches import lengths_to_offsets, slice_by_size
from rowmend.llm.byte_tokenizer import BYTES_AT_ONCE, ByteTokenizer
from rowmend.llm.passthrough import Passthrough
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ID_BYTES = 4


def _split_batches_by_size(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sizes = (
            batch.value_lengths()
            if pa.types.is_list(batch.type)
            else pc.binary_length(batch)
        )
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(sizes.fill_null(0).to_numpy(), BYTES_AT_ONCE)
        )


def _pack(ids: pa.ListArray) -> pa.Array:
    buffers = [ids.offsets.to_numpy() * ID_BYTES, ids.values.to_numpy().astype("<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _unpack(packed: pa.Array) -> pa.ListArray:
    rows = [np.frombuffer(row or b"", "<u4") for row in packed.to_pylist()]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, rows))), np.concatenate(rows)
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    text: str = "text",
    output: str = "token_ids",
    packed: bool = False,
    decoded: str | None = None,
) -> DataFrame:
    """Tokenize each text without truncation, adding its token ids and their count as ``n_tokens``.

    If ``decoded`` names a column, the ids are decoded into it in the same pass for round-trip validation.
    No special tokens are added, but any that appear literally in a text are encoded to their ids.

    Null and empty texts produce no ids. Long texts are processed in chunks, which does not affect the result.
    Duplicate rows get identical ids, and empty input gives empty output. Other columns pass through, including
    nulls; any that share a name with an output column are overwritten.
    """
    schema = f"ids {'binary' if packed else 'array<int>'}, count long" + (
        ", text string" if decoded else ""
    )

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(tokenizer.encode, _split_batches_by_size(batches)):
            columns = {
                "ids": _pack(ids) if packed else ids,
                "count": ids.value_lengths().cast(pa.int64()),
            }
            if decoded:
                columns["text"] = tokenizer.decode(ids)
            yield pa.StructArray.from_arrays(columns.values(), columns.keys())

    passthrough = Passthrough(docs, encoded=encode(column(text)))
    outputs = {output: "encoded.ids", "n_tokens": "encoded.count"} | (
        {decoded: "encoded.text"} if decoded else {}
    )
    return passthrough.restore(passthrough.rows, outputs)


def decode_tokens(
    df: DataFrame,
    tokenizer: ByteTokenizer,
    ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode each row's token ids to text, including special tokens. The ids may be an array or packed.

    Null or empty input decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Other columns pass through; an existing ``output`` column is overwritten.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches_by_size(batches):
            yield tokenizer.decode(
                batch if pa.types.is_list(batch.type) else _unpack(batch)
            )

    return df.withColumn(output, decode(column(ids)))
