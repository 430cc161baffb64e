"""Tokenize a block of texts by encoding each distinct piece once and caching the result.

Byte-level BPE pre-tokenizes text with a regex and never merges across the resulting boundaries, so
a text can be split wherever the regex is guaranteed to split it. Because words repeat, nearly all
pieces are cache hits.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ticket_marts.llm.blocks import as_lists, lengths_to_offsets, raw_bytes
from ticket_marts.storage.files import literal

# Byte-level BPE pre-tokenizer: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a whitespace character in UTF-8.
_WHITE_SPACE_LEADS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_LETTERS = string.ascii_letters.encode()

_MEMO_BYTES = 160 << 20
_CACHE_ENTRY_OVERHEAD = 120


def _build_byte_mask(predicate: Callable[[int], bool]) -> bytes:
    return bytes(map(predicate, range(256)))


_IS_VISIBLE = _build_byte_mask(lambda byte: byte not in _WHITE_SPACE_LEADS)
_IS_LETTER = _build_byte_mask(lambda byte: byte in _LETTERS)
_ENDS_LETTERS = _build_byte_mask(lambda byte: byte < 128 and byte not in _LETTERS)


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read a vocabulary file from a Spark-readable folder, defaulting to `TOKENIZER_DIR`."""
    path = (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )
    return bytes(spark.read.format("binaryFile").load(literal(path)).first()["content"])


def safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that preserve all `SPLIT_PATTERN` matches, including both endpoints.

    A match always starts at a space followed by a non-whitespace character, and always ends at the
    end of a run of letters.
    """
    raw = data.tobytes()
    is_visible, is_letter, ends_letter_run = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_VISIBLE, _IS_LETTER, _ENDS_LETTERS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_letter[:-1] & ends_letter_run[1:]
    return np.flatnonzero(is_boundary)


def new_encoder_cache() -> SimpleNamespace:
    """Create an empty cache for a `PiecewiseEncoder`.

    When it is broadcast, each Python worker holds one copy that persists across tasks.
    """
    return SimpleNamespace(ids={}, size=0)


class PiecewiseEncoder:
    """Encode a block of texts as lists of token ids, using a function that encodes short pieces.

    Token ids are cached per piece. When the cache is full, the newer half is evicted, since
    frequent pieces tend to be seen early.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[Sequence[int]]],
        cache: SimpleNamespace | None = None,
    ):
        self._encode_pieces = encode_pieces
        self._memo = cache or new_encoder_cache()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = raw_bytes(texts)
        split_offsets = safe_split_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        token_ids = self._ids_of(distinct_pieces).take(dict_encoded.indices)
        return as_lists(
            token_ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
            token_ids.values,
        )

    def _ids_of(self, pieces: list[bytes]) -> pa.ListArray:
        cache = self._memo
        if cache.size > _MEMO_BYTES:
            while cache.size > _MEMO_BYTES // 2:
                cache.size -= sum(map(len, cache.ids.popitem())) + _CACHE_ENTRY_OVERHEAD
        packed_ids = list(map(cache.ids.get, pieces))
        cache_misses = [
            i for i, token_ids in enumerate(packed_ids) if token_ids is None
        ]
        for i, token_ids in zip(
            cache_misses,
            self._encode_pieces([pieces[i].decode() for i in cache_misses]),
        ):
            packed_ids[i] = cache.ids[pieces[i]] = array("i", token_ids).tobytes()
            cache.size += len(pieces[i]) + len(packed_ids[i]) + _CACHE_ENTRY_OVERHEAD
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return as_lists(
            lengths_to_offsets(lengths), np.frombuffer(b"".join(packed_ids), np.int32)
        )
