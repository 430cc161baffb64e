"""Tiled similarity join between two sets of documents that avoids materializing pairs as rows.

Each comparison is a `grid` of `height` by `width` tiles. Probe documents (where `probes` is true)
are hashed to grid rows, and the target documents they may match to grid columns. Tiles are
distributed across tasks, and each emits only the documents that have a match within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticket_marts.llm.blocks import (
    BLOCK_BYTES,
    expand_ranges,
    lengths_to_offsets,
    split_by_weight,
)
from ticket_marts.llm.odd_sketch import (
    SimilarityConfig,
    sketches_to_matrix,
    hamming_distance,
)

_COMPARISONS_PER_BATCH = 1 << 15


def sift_by_sketch(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return both documents of each cross-group pair with similar sketches, one grid per group."""
    sketch_words = similarity.sketch_words
    max_distance = similarity.max_flips

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_sketch_candidates(batch["entries"], sketch_words, max_distance)
            for batch in batches
        )

    tiles = _build_tiles(entries, "n_shingles", "group", "outside", "sketch")
    return tiles.mapInArrow(
        find_candidates, "grid bigint, doc_id bigint, n_shingles bigint, probes boolean"
    )


def link_by_set_similarity(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each probe (`doc_id`) to its first match (`other_id`) per tile by `text` similarity."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in (batch["entries"] for batch in batches):
            byte_offsets = lengths_to_offsets(
                pc.binary_length(tiles.flatten().field("text")).to_numpy()
            )
            for start, stop in split_by_weight(
                np.diff(byte_offsets[tiles.offsets]), BLOCK_BYTES
            ):
                yield _find_tile_links(tiles[start:stop], similarity)

    return _build_tiles(entries, "text").mapInArrow(
        verify_candidates, "doc_id bigint, other_id bigint"
    )


def _build_tiles(entries: DataFrame, *payload_cols: str) -> DataFrame:
    """Group documents into one row per tile, collected in an `entries` array.

    Probes are replicated to every tile in one grid row, and targets to every tile in one column.
    """
    height = col("height")
    width = col("width")
    is_probe = col("probes")
    row, column = (pmod(xxhash64("doc_id"), extent) for extent in (height, width))
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    tile = explode(when(is_probe, row_tiles).otherwise(column_tiles))
    tile_entries = collect_list(struct("doc_id", "probes", *payload_cols)).alias(
        "entries"
    )
    return (
        entries.withColumn("tile", tile)
        .groupBy("grid", "tile")
        .agg(tile_entries)
        .select("entries")
    )


def _find_sketch_candidates(
    tiles: pa.ListArray, sketch_words: int, max_distance: int
) -> pa.RecordBatch:
    """Return the entries of pairs with similar sketches, using the target's group as the grid."""
    entries = tiles.flatten()
    doc_ids, groups, is_probe, is_outside = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("doc_id", "group", "probes", "outside")
    )
    sketches = sketches_to_matrix(entries.field("sketch"), sketch_words)
    tile_ids = pc.list_parent_indices(tiles).to_numpy()
    unique_groups, group_codes = np.unique(groups, return_inverse=True)
    _, first_entry_idx, doc_codes = np.unique(
        doc_ids, return_index=True, return_inverse=True
    )
    probe_indices = np.flatnonzero(is_probe)
    target_indices = np.flatnonzero(~is_probe)
    target_starts = np.searchsorted(
        tile_ids[target_indices], tile_ids[probe_indices], "left"
    )
    target_counts = (
        np.searchsorted(tile_ids[target_indices], tile_ids[probe_indices], "right")
        - target_starts
    )
    candidate_keys = [np.zeros(0, np.int64)]
    shape = (len(unique_groups), len(first_entry_idx), 2)
    for start, stop in split_by_weight(target_counts, _COMPARISONS_PER_BATCH):
        probes = np.repeat(probe_indices[start:stop], target_counts[start:stop])
        targets = target_indices[
            expand_ranges(target_starts[start:stop], target_counts[start:stop])
        ]
        should_compare = (groups[probes] != groups[targets]) & (
            ~is_outside[targets] | (groups[probes] > groups[targets])
        )
        probes = probes[should_compare]
        targets = targets[should_compare]
        is_similar = (
            hamming_distance(sketches[probes], sketches[targets]) <= max_distance
        )
        for role, matched in enumerate((targets[is_similar], probes[is_similar])):
            keys = np.ravel_multi_index(
                (group_codes[targets[is_similar]], doc_codes[matched], role), shape
            )
            candidate_keys.append(np.unique(keys))
    group_idx, doc_idx, role = np.unravel_index(
        np.unique(np.concatenate(candidate_keys)), shape
    )
    return pa.record_batch(
        {
            "grid": unique_groups[group_idx],
            "doc_id": doc_ids[first_entry_idx[doc_idx]],
            "n_shingles": entries.field("n_shingles").take(first_entry_idx[doc_idx]),
            "probes": role == 1,
        }
    )


def _find_tile_links(
    tiles: pa.ListArray, similarity: SimilarityConfig
) -> pa.RecordBatch:
    entries, links = tiles.flatten(), ([], [])
    shingle_sets = similarity.shingle_sets(entries.field("text"))
    is_probe = entries.field("probes").to_pylist()
    for start, stop in pairwise(
        lengths_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    ):
        probe_indices = [i for i in range(start, stop) if is_probe[i]]
        target_indices = [i for i in range(start, stop) if not is_probe[i]]
        sets_by_side = (
            [shingle_sets[i] for i in side] for side in (probe_indices, target_indices)
        )
        for probe_idx, match_idx in zip(
            probe_indices, similarity.first_partners(*sets_by_side)
        ):
            if match_idx >= 0:
                links[0].append(probe_idx)
                links[1].append(target_indices[match_idx])
    doc_ids = entries.field("doc_id").to_numpy()
    return pa.record_batch({"doc_id": doc_ids[links[0]], "other_id": doc_ids[links[1]]})
