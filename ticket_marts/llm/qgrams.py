"""Approximate passage matching over one block of texts, based on the q-gram lemma.

If a passage of w characters occurs with at most k edits, at least w + 1 - q(k + 1) of its q-grams
occur unchanged, on at most k + 1 neighbouring diagonals (Jokinen and Ukkonen, 1991). As in the
SWIFT filter (Rasmussen, Stoye and Myers, 2006), shared q-grams are counted in overlapping bands of
diagonals, and only passages that reach the bound in a band are aligned. The filter has no false
negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ticket_marts.llm.blocks import expand_ranges, lengths_to_offsets, split_by_weight

_SPACE = ord(" ")
_SENTINEL_CODE_POINT = sys.maxunicode + 1
_HITS_AT_ONCE = 1 << 18
_ALIGNMENT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether an item has leaked into a text.

    An item has leaked if any passage of `passage_chars` characters occurs in the text with at most
    `max_edits` edits. Matching is case-insensitive, and any run of spaces and punctuation counts as
    one space. Eighty characters is about thirteen words. Shorter items must match in full, with
    proportionally fewer edits. Items under `min_item_chars` are ignored because they would match
    by chance.
    """

    passage_chars: int = 80
    max_edits: int = 6
    q: int = 10
    min_item_chars: int = 20

    def __post_init__(self):
        if (
            not 0
            < self.q
            <= min(self.min_item_chars, self.passage_chars // (self.max_edits + 1))
        ):
            raise ValueError(
                "so many edits could leave no q-gram of a passage unchanged"
            )

    def budget(self, widths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage width."""
        return np.minimum(
            widths * self.max_edits // self.passage_chars, widths // self.q - 1
        )


class NormalizedTexts(NamedTuple):
    """Texts as a flat array of normalized code points; `origin` maps back to source offsets."""

    chars: np.ndarray
    offsets: np.ndarray
    kept: np.ndarray
    raw_offsets: np.ndarray

    def origin(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.kept[at] - self.raw_offsets[text]


class _Passages(NamedTuple):
    """Candidate item passages, each with a text index and the lowest diagonal of its band."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    diagonal: np.ndarray


def build_normalization_table() -> np.ndarray:
    """Build a Unicode BMP lookup table mapping alphanumerics to lowercase and the rest to space."""
    characters = map(chr, range(0x10000))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )


def normalize_texts(texts: Sequence[str], table: np.ndarray) -> NormalizedTexts:
    """Normalize characters with `table`, keeping a space only directly after a letter or digit."""
    raw = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), np.uint32)
    raw_offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    chars = table.take(raw, mode="clip")
    np.copyto(chars, raw, where=raw >= len(table))
    is_non_space = chars != _SPACE
    keep_mask = is_non_space.copy()
    keep_mask[1:] |= is_non_space[:-1]
    keep_mask[raw_offsets[:-1]] = False
    kept_positions = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        chars.take(kept_positions),
        np.searchsorted(kept_positions, raw_offsets),
        kept_positions,
        raw_offsets + 1,
    )


class QGramIndex:
    """Positional index of all q-grams in a collection of items."""

    def __init__(self, items: Sequence[str], rule: LeakRule):
        self._rule = rule
        self._table = build_normalization_table()
        normalized = normalize_texts([f"{item} " for item in items], self._table)
        self._chars = normalized.chars
        self._starts = normalized.offsets[:-1]
        self._lengths = np.maximum(np.diff(normalized.offsets) - 1, 0)
        self._widths = np.minimum(self._lengths, rule.passage_chars)
        self._budgets = rule.budget(self._widths)
        self._bounds = self._widths + 1 - rule.q * (self._budgets + 1)

        qgram_counts = np.where(
            self._lengths >= rule.min_item_chars, self._lengths - rule.q + 1, 0
        )
        positions = expand_ranges(self._starts, qgram_counts)
        hashes = _qgram_hashes(self._chars, rule.q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._places = positions[order]
        self._owners = np.repeat(np.arange(len(items)), qgram_counts)[order]
        prefix_bits = min(len(hashes).bit_length() + 6, 27)
        self._shift = np.uint32(32 - prefix_bits)
        self._may_occur = np.zeros(1 << prefix_bits, bool)
        self._may_occur[hashes >> self._shift] = True

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (text, item, start, end, edits) row for each item that has leaked into a text.

        The span covers the first through the last matched passage, in code points of the original
        text. `edits` is the edit distance of the best-matching passage.
        """
        normalized = normalize_texts(texts, self._table)
        matches = [np.empty((0, 5), np.int64)]
        for positions, entries in self._shared_grams(normalized):
            for passages in self._passages_within_bound(normalized, positions, entries):
                matches = [
                    _merged(
                        np.concatenate([*matches, self._aligned(normalized, passages)])
                    )
                ]
        return matches[0]

    def _shared_grams(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and their matching index entries, in overlapping batches."""
        hashes = _qgram_hashes(normalized.chars, self._rule.q)
        positions = np.flatnonzero(self._may_occur.take(hashes >> self._shift))
        entry_starts = np.searchsorted(self._hashes, hashes[positions], "left")
        counts = (
            np.searchsorted(self._hashes, hashes[positions], "right") - entry_starts
        )
        overlap = self._rule.passage_chars + self._rule.max_edits
        for start, stop in split_by_weight(counts, _HITS_AT_ONCE):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            yield np.repeat(positions[batch], counts[batch]), expand_ranges(
                entry_starts[batch], counts[batch]
            )

    def _passages_within_bound(
        self, normalized: NormalizedTexts, at: np.ndarray, entries: np.ndarray
    ) -> Iterator[_Passages]:
        """Yield batches of passages whose shared q-gram count reaches the bound in a band.

        Each shared q-gram is counted in the two bands that contain its diagonal. Bands are 2(k + 1)
        wide and start every k + 1 diagonals, so any k + 1 adjacent diagonals fall within one band.
        """
        stride = self._rule.max_edits + 1
        text_idx, item_idx = (
            np.searchsorted(normalized.offsets, at, "right") - 1,
            self._owners[entries],
        )
        item_pos = self._places[entries] - self._starts[item_idx]
        band = (at - normalized.offsets[text_idx] - item_pos) // stride
        text_idx, item_idx, item_pos = (
            np.tile(column, 2) for column in (text_idx, item_idx, item_pos)
        )
        band = np.concatenate([band, band - 1])
        pair_key = text_idx * len(self._starts) + item_idx
        order = np.lexsort((item_pos, band, pair_key))
        text_idx, item_idx, item_pos, band, pair_key = (
            c[order] for c in (text_idx, item_idx, item_pos, band, pair_key)
        )
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = (pair_key[1:] != pair_key[:-1]) | (band[1:] != band[:-1])
        first_hits = np.flatnonzero(is_group_start)
        group_sizes = np.diff(first_hits, append=len(order))
        keys = (np.repeat(first_hits, group_sizes) << 32) + item_pos

        meets_bound = group_sizes >= self._bounds[item_idx[first_hits]]
        first_hits, last_hits = (
            first_hits[meets_bound],
            (first_hits + group_sizes - 1)[meets_bound],
        )
        width = self._widths[item_idx[first_hits]]
        length = self._lengths[item_idx[first_hits]]
        min_starts = np.maximum(item_pos[first_hits] - (width - self._rule.q), 0)
        counts = np.minimum(item_pos[last_hits], length - width) - min_starts + 1
        for low, high in split_by_weight(counts, _HITS_AT_ONCE):
            first_hit = np.repeat(first_hits[low:high], counts[low:high])
            start = expand_ranges(min_starts[low:high], counts[low:high])
            start_key = (first_hit << 32) + start
            end_key = start_key + self._widths[item_idx[first_hit]] - self._rule.q
            n_shared = np.searchsorted(keys, end_key, "right") - np.searchsorted(
                keys, start_key
            )
            candidates = np.flatnonzero(n_shared >= self._bounds[item_idx[first_hit]])
            for batch in np.split(
                candidates, range(0, len(candidates), _ALIGNMENT_BATCH_SIZE)
            )[1:]:
                hit = first_hit[batch]
                yield _Passages(
                    text_idx[hit], item_idx[hit], start[batch], band[hit] * stride
                )

    def _aligned(self, normalized: NormalizedTexts, passages: _Passages) -> np.ndarray:
        """Run a banded semi-global alignment of each passage; return matches within the budget.

        Each DP cell stores the edit distance in its high bits and its path's starting diagonal in
        its low bits. The band is widened by the edit budget on both sides, because a path may leave
        the diagonals of its q-grams.
        """
        text_idx, item_idx, start, diagonal = passages
        padding = self._rule.max_edits
        band_width = 2 * (padding + 1) + 2 * padding
        edit_cost = 1 << band_width.bit_length()
        widths = self._widths[item_idx]
        text_start = normalized.offsets[text_idx]
        text_end = normalized.offsets[text_idx + 1]
        window_start = text_start + diagonal + start - padding
        positions = window_start + np.arange(widths.max() + band_width)[:, None]
        in_bounds = (positions >= text_start) & (positions < text_end)
        text_chars = np.where(
            in_bounds,
            normalized.chars.take(positions, mode="clip"),
            _SENTINEL_CODE_POINT,
        )
        passage_offsets = self._starts[item_idx] + start

        cells = np.repeat(
            np.arange(band_width, dtype=np.int32)[:, None], len(text_idx), axis=1
        )
        last_row = cells.copy()
        for row in range(widths.max()):
            is_mismatch = text_chars[row : row + band_width] != self._chars.take(
                passage_offsets + row, mode="clip"
            )
            deletion_costs = cells[1:] + edit_cost
            cells += is_mismatch * np.int32(edit_cost)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            for diag_idx in range(1, band_width):
                np.minimum(
                    cells[diag_idx],
                    cells[diag_idx - 1] + edit_cost,
                    out=cells[diag_idx],
                )
            if (is_last_row := widths == row + 1).any():
                last_row[:, is_last_row] = cells[:, is_last_row]

        diag_idx = last_row.argmin(axis=0)
        edits, start_diag_idx = np.divmod(last_row.min(axis=0), edit_cost)
        first_pos = np.clip(window_start + start_diag_idx, text_start, text_end - 1)
        last_pos = np.clip(
            window_start + diag_idx + widths - 1, text_start, text_end - 1
        )
        span = (
            normalized.origin(text_idx, first_pos),
            normalized.origin(text_idx, last_pos) + 1,
        )
        return np.column_stack([text_idx, item_idx, *span, edits])[
            edits <= self._budgets[item_idx]
        ]


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add candidates and never drop a match."""
    count = max(len(chars) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for step in range(q):
        hashes += chars[step : step + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _merged(matches: np.ndarray) -> np.ndarray:
    """Merge matches into one row per (text, item) with the enclosing span and the fewest edits."""
    matches = matches[np.lexsort((matches[:, 1], matches[:, 0]))]
    group_starts = np.flatnonzero(
        np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    merged = np.minimum.reduceat(matches, group_starts)
    merged[:, 3] = np.maximum.reduceat(matches[:, 3], group_starts)
    return merged
