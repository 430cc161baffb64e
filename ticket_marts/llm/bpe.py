"""Byte-level BPE with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged from their bytes using a linked list and a min-heap of candidate merges, which takes
O(n log n) for a pre-token of n bytes. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from ticket_marts.llm.blocks import (
    block_udf,
    nondeterministic_arrow_udf,
    limit_arrow_batch_size,
)
from ticket_marts.llm.columns import text_or_empty, with_struct_fields
from ticket_marts.llm.pieces import PiecewiseEncoder, read_tokenizer_file
from ticket_marts.llm.split_pattern import split_pattern


def read_ranks(
    spark: SparkSession, name: str, directory: str | None = None
) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, which has a base64 token and its rank per line."""
    lines = map(bytes.split, read_tokenizer_file(spark, name, directory).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_documents(
    documents: DataFrame, ranks: Mapping[bytes, int], and_decode: bool = False
) -> DataFrame:
    """Tokenize each text and add the token ranks as `token_ids`. No special tokens are used.

    Rows are encoded independently, including duplicates and rows with a null id. Null or empty text
    yields no tokens. `and_decode` adds the `decode_documents` output without a second Python worker.
    """
    encode = PiecewiseEncoder(TwoTierEncoder(ranks, split_pattern()).encode_all)
    decode = _build_decoder(ranks)

    def encode_block(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": encode(texts)}
        if and_decode:
            fields["decoded"] = decode(fields["token_ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = (
        f"struct<token_ids: array<int>{', decoded: binary' if and_decode else ''}>"
    )
    encoded = block_udf(encode_block, return_type)(text_or_empty())
    return with_struct_fields(limit_arrow_batch_size(documents), encoded)


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, null if any id is null or unknown."""
    decoded = nondeterministic_arrow_udf(_build_decoder(ranks), "binary")(
        col("token_ids")
    )
    return limit_arrow_batch_size(encoded_df).withColumn("decoded", decoded)


def _build_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens = pa.array(list(ranks))
    known_ids = pa.array(list(ranks.values()), pa.int32())

    def decode(ids: pa.Array) -> pa.Array:
        token_bytes = tokens.take(pc.index_in(ids.values, known_ids))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    return decode


class PerfectHash:
    """A minimal perfect hash map of n byte strings in n slots, built with hash-and-displace.

    The first hash selects a bucket. Each bucket stores either the seed of a second hash that maps
    its keys to collision-free slots or, for a single key, its slot encoded as a negative number.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        size = len(mapping)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in mapping:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        self.seeds = [0] * size
        self.keys = [b""] * size
        free_slots = set(range(size))
        for bucket_id, keys in sorted(
            enumerate(buckets), key=lambda bucket: -len(bucket[1])
        ):
            if len(keys) == 1:
                slots = [free_slots.pop()]
                self.seeds[bucket_id] = ~slots[0]
            else:
                self.seeds[bucket_id], slots = self._displace(keys, free_slots, size)
                free_slots.difference_update(slots)
            for slot, key in zip(slots, keys):
                self.keys[slot] = key
        self.values = [mapping[key] for key in self.keys]

    @staticmethod
    def _displace(
        keys: list[bytes], free_slots: set[int], size: int
    ) -> tuple[int, list[int]]:
        attempts = (
            (seed, [xxh3_64_intdigest(key, seed) % size for key in keys])
            for seed in count(1)
        )
        return next(
            attempt
            for attempt in attempts
            if len(free_slots.intersection(attempt[1])) == len(keys)
        )

    def get(self, key: bytes) -> int | None:
        """Return the value for `key`, or None if it is not in the map."""
        size = len(self.keys)
        seed = self.seeds[xxh3_64_intdigest(key) % size]
        slot = ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % size
        return self.values[slot] if self.keys[slot] == key else None


class TwoTierEncoder:
    """A BPE encoder with regex pre-tokenization. `ranks` must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: re.Pattern[str]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._whole = PerfectHash(ranks)
        self._pattern = pattern

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids."""
        return list(map(self.encode, texts))

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        ids = []
        for pre_token in map(str.encode, self._pattern.findall(text)):
            rank = self._whole.get(pre_token)
            if rank is None:
                ids += self._merge(pre_token)
            else:
                ids.append(rank)
        return ids

    def _merge(self, data: bytes) -> list[int]:
        """Merge adjacent parts in ascending rank order, breaking ties by leftmost position.

        Parts are identified by start offset and linked through `next_start` and `prev_start`. A heap
        entry identifies a pair by its three boundaries and is stale once either part has changed.
        """
        get_rank, size = self._ranks.get, len(data)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            left_start = prev_start[start]
            right_end = next_start[end]
            if left_start >= 0 and (rank := get_rank(data[left_start:end])) is not None:
                heappush(heap, (rank, left_start, start, end))
            if (
                right_end <= size
                and (rank := get_rank(data[start:right_end])) is not None
            ):
                heappush(heap, (rank, start, end, right_end))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_start[start]]))
            start = next_start[start]
        return ids
