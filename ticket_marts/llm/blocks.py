"""Helpers for running NumPy code over a text column in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at one block, unless it is already configured.

    The default is many times larger, which inflates buffers and results in both the JVM and Python.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BLOCK_BYTES)
    return df


def block_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Build a UDF from a function that maps a block of non-null texts to one result per text."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in text_blocks(texts, block_bytes)]
        )

    return nondeterministic_arrow_udf(apply_to_blocks, return_type)


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF the optimizer cannot inline into each filter or column that uses it."""
    return arrow_udf(func, return_type).asNondeterministic()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield contiguous blocks of whole texts, exceeding `block_bytes` by at most the last text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for start, stop in split_by_weight(
        pc.binary_length(texts).to_numpy() + 1, block_bytes
    ):
        yield texts.slice(start, stop - start)


def row_blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield contiguous row blocks, split like `text_blocks` by the size of a non-null column."""
    for start, stop in split_by_weight(
        pc.binary_length(batch[column]).to_numpy() + 1, BLOCK_BYTES
    ):
        yield batch.slice(start, stop - start)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split weights into index ranges that each fit within `limit`, excluding the last element."""
    block_ids = lengths_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of `values`, split at the given element offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's UTF-8 bytes and the byte offsets of its texts."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word offsets of each text.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return (
        hashes[codes[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
