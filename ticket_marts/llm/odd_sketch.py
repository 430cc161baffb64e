"""Shingle sets, MinHash samples and odd sketches for one block of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample.
Samples shared by two texts cancel in the XOR of their bitmaps, so the Hamming distance measures
only the symmetric difference and is most precise for highly similar texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ticket_marts.llm.blocks import as_binary, as_lists, lengths_to_offsets, word_hashes

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH and sketch parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 2e-6 and
    fails the sketch filter with probability about 3e-6. At similarity 0.8, both are below 1e-8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    samples_per_band: int = 5
    sketch_words: int = 16
    sketch_margin: float = 0.15

    @property
    def samples(self) -> int:
        return self.bands * self.samples_per_band

    def expected_flips(self, jaccard: float) -> float:
        """Return the expected Hamming distance between two sketches at this Jaccard similarity."""
        n_bits = 64 * self.sketch_words
        return n_bits / 2 * (1 - math.exp(-4 * self.samples * (1 - jaccard) / n_bits))

    @property
    def max_flips(self) -> int:
        """Maximum Hamming distance at which a pair passes the sketch filter."""
        return math.ceil(self.expected_flips(self.percent / 100 - self.sketch_margin))

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit shingle set hash, band keys and sketch."""
        shingle_sets = self.shingle_sets(texts)
        samples = self._minhashes(shingle_sets).astype(np.uint64)
        samples = _mix(
            samples | np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        )
        band_keys = (
            samples.reshape(len(shingle_sets), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        n_bits = 64 * self.sketch_words
        parity = np.zeros((len(shingle_sets), n_bits), np.uint8)
        rows = np.arange(len(shingle_sets) + 1)
        for bit in (samples % np.uint64(n_bits)).astype(np.intp).T:
            parity[rows[:-1], bit] ^= 1
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_hash": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "bands": as_lists(rows * self.bands, band_keys.ravel()),
            "sketch": as_binary(rows * (n_bits // 8), np.packbits(parity)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def first_partners(
        self, probes: list[np.ndarray], candidates: list[np.ndarray]
    ) -> Iterator[int]:
        """For each probe, yield the index of the first candidate that meets the threshold, or -1.

        All sets must be non-empty. Each probe marks its shingles in a mask, so a single pass gives
        its intersection size with every candidate.
        """
        sizes = np.array(list(map(len, [*candidates, *probes])))
        offsets = lengths_to_offsets(sizes)
        n_candidates = len(candidates)
        codes = (
            pa.array(np.concatenate([*candidates, *probes]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        probe_mask = np.zeros(len(codes), np.int32)
        for start, stop in pairwise(offsets[n_candidates:]):
            probe_mask[codes[start:stop]] = 1
            n_shared = np.add.reduceat(
                probe_mask.take(codes[: offsets[n_candidates]]), offsets[:n_candidates]
            )
            probe_mask[codes[start:stop]] = 0
            is_match = 100 * n_shared >= self.percent * (
                sizes[:n_candidates] + stop - start - n_shared
            )
            yield int(is_match.argmax()) if is_match.any() else -1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than `shingle_words` yields one shingle; a text without words yields none.
        """
        words, offsets = word_hashes(texts)
        padding = self.shingle_words - 1
        padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
        count = max(len(padded) - padding, 0)
        shingles = padded[:count].copy()
        for step in range(1, self.shingle_words):
            shingles *= _GOLDEN_GAMMA
            shingles += padded[step : step + count]
        shingles = _mix(shingles)
        shingle_sets = []
        for text_idx, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
            start = word_start + text_idx * padding
            size = max(word_end - word_start - padding, min(word_end - word_start, 1))
            sorted_hashes = np.sort(shingles[start : start + size])
            shingle_sets.append(
                np.delete(
                    sorted_hashes,
                    np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]),
                )
            )
        return shingle_sets

    def _minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash values under `samples` permutations of 32-bit integers."""
        seeds = _mix(np.arange(1, self.samples + 1, dtype=np.uint64) * _GOLDEN_GAMMA)
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        values = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        set_ids = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        minhashes = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            batch, batch_set_ids = (
                arr[start : start + _SHINGLE_BATCH_SIZE] for arr in (values, set_ids)
            )
            set_starts = np.flatnonzero(np.diff(batch_set_ids, prepend=-1))
            permuted = np.empty_like(batch)
            batch_minima = np.empty((self.samples, len(set_starts)), np.uint32)
            for multiplier, minima in zip(multipliers, batch_minima):
                np.minimum.reduceat(
                    np.multiply(batch, multiplier, out=permuted), set_starts, out=minima
                )
            minhashes[batch_set_ids[set_starts]] = np.minimum(
                minhashes[batch_set_ids[set_starts]], batch_minima.T
            )
        return minhashes


def sketches_to_matrix(sketches: pa.Array, width: int) -> np.ndarray:
    """Convert binary sketches to a matrix with one row of 64-bit words per sketch."""
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint64).reshape(-1, width)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between sketches whose words lie along the last axis."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
