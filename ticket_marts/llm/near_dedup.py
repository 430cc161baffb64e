"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

Only the connected components are needed, not every edge within them, so the work is staged:

1. Collapse documents with identical shingle sets into one, represented by the minimum id.
2. Compare each document with one pivot, the minimum id of one of its buckets. This connects nearly
   all of a large component with one comparison per member.
3. In buckets that still span several components, compare only the cross-component pairs. These are
   processed in tiles of bounded size, so no edge between components is lost and no bucket is
   capped. In hot buckets, an exact count-based bound prunes most pairs first; see `crowds`.

Steps 2 and 3 run on materialized signatures, then fetch the texts of the documents that pass the
sketch filter: with a broadcast join if there are few, and a shuffle join otherwise. The comparisons
are implemented in `tiles`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from ticket_marts.llm.blocks import (
    block_udf,
    nondeterministic_arrow_udf,
    limit_arrow_batch_size,
)
from ticket_marts.llm.columns import (
    broadcast_if_small,
    quoted,
    text_hash,
    text_or_empty,
)
from ticket_marts.llm.crowds import find_linkable_documents
from ticket_marts.llm.odd_sketch import (
    SimilarityConfig,
    sketches_to_matrix,
    hamming_distance,
)
from ticket_marts.llm.tiles import link_by_set_similarity, sift_by_sketch
from ticket_marts.operators.components import connected_components
from ticket_marts.operators.joins import lookup
from ticket_marts.storage.scratch import materialize

TILE_ROWS = 1024

_TILE_SHINGLES = 1 << 18
_SIGNATURE_SCHEMA = (
    "struct<n_shingles: bigint, set_hash: binary, bands: array<bigint>, sketch: binary>"
)


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the minimum id in its group),
    `kept` and `n_rows`.

    Null texts and texts without words match nothing. Rows that share an id count as one document
    with `n_rows` rows; if their texts differ, the one with the smallest hash is used. Rows with a
    null id match nothing and are reported as a single kept row with null ids.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    signatures = materialize(
        _compute_signatures(limit_arrow_batch_size(texts), config), "signatures"
    )
    linkable = signatures.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    exact_duplicates = materialize(_find_exact_duplicates(linkable), "copies")
    deduplicated = linkable.join(
        broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    bucket_members = materialize(_find_shared_buckets(deduplicated), "buckets")
    sketches = signatures.select("doc_id", "n_shingles", "sketch")

    pivot_candidates = _candidates_for_pivots(bucket_members, sketches, config)
    groups = _assign_components(
        _verify_candidates(pivot_candidates, texts, config, tile_rows)
    )
    cross_group_candidates = _candidates_across_groups(
        bucket_members, groups, sketches, texts, config, tile_rows
    )
    cross_group_edges = _verify_candidates(
        cross_group_candidates, texts, config, tile_rows
    )
    if not cross_group_edges.isEmpty():
        groups = _assign_components(
            groups.toDF("doc_id", "other_id").union(cross_group_edges)
        )

    canonical_id = coalesce("original", "doc_id")
    with_canonical_id = lookup(
        signatures, broadcast_if_small(exact_duplicates), "doc_id"
    ).withColumn("original", canonical_id)
    component_id = coalesce("group", "original")
    return lookup(
        with_canonical_id,
        broadcast_if_small(groups.toDF("original", "group")),
        "original",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row for the minimum id in each group, plus all rows with a null id."""
    groups = near_duplicate_groups(documents, config).filter(isnotnull("doc_id"))
    duplicates = groups.filter(~col("kept") | (col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicates = materialize(duplicates, "surplus")
    deduplicated = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        rows_by_id = documents.join(repeated_ids, "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        canonical_rows = rows_by_id.agg(
            min_by(struct("*"), text_hash()).alias("row")
        ).select("row.*")
        deduplicated = deduplicated.unionByName(canonical_rows)
    return deduplicated.select(*map(quoted, documents.columns))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signature = block_udf(config.signatures, _SIGNATURE_SCHEMA)(col("text"))
    return (
        texts.select(
            "doc_id", text_hash().alias("text_hash"), signature.alias("signature")
        )
        .groupBy("doc_id")
        .agg(
            min_by("signature", "text_hash").alias("signature"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "signature.*")
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to `original`, the minimum id with the same shingle set."""
    canonical_ids = _min_id_per_duplicate_key(signatures, "set_hash", "original")
    duplicates = lookup(signatures, canonical_ids, "set_hash", how="inner").select(
        "doc_id", "original"
    )
    return duplicates.filter(col("doc_id") != col("original"))


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `pivot` for LSH buckets with at least two documents."""
    entries = signatures.select(explode("bands").alias("bucket"), "doc_id")
    return lookup(
        entries,
        _min_id_per_duplicate_key(entries, "bucket", "pivot"),
        "bucket",
        how="inner",
    )


def _min_id_per_duplicate_key(df: DataFrame, key: str, name: str) -> DataFrame:
    key_counts = df.groupBy(key).agg(
        F.min("doc_id").alias(name), count("*").alias("size")
    )
    return broadcast_if_small(
        materialize(key_counts.filter(col("size") > 1).drop("size"), name)
    )


def _candidates_for_pivots(
    bucket_members: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build one comparison grid per pivot.

    Each document probes the lowest-id pivot whose sketch is close enough, falling back to the
    nearest. Preferring the lowest id produces star graphs rather than chains, so connected
    components converges in few iterations.
    """
    width = config.sketch_words
    hamming_udf = nondeterministic_arrow_udf(
        lambda left, right: pa.array(
            hamming_distance(
                sketches_to_matrix(left, width), sketches_to_matrix(right, width)
            )
        ),
        "int",
    )
    pairs = (
        bucket_members.select("doc_id", "pivot").filter("doc_id != pivot").distinct()
    )
    pairs = lookup(pairs, sketches, "doc_id")
    pairs = lookup(
        pairs, sketches.toDF("pivot", "pivot_shingles", "pivot_sketch"), "pivot"
    )
    distance_floor = int(
        config.expected_flips(config.percent / 100 + config.sketch_margin / 3)
    )
    sort_key = struct(greatest("flips", lit(distance_floor)), "pivot", "pivot_shingles")
    probe_row = col("doc_id"), col("n_shingles"), lit(True)
    pivot_row = col("chosen.pivot"), col("chosen.pivot_shingles"), lit(False)
    stacked_rows = stack(lit(2), *probe_row, *pivot_row).alias(
        "doc_id", "n_shingles", "probes"
    )
    return (
        pairs.withColumn("flips", hamming_udf("sketch", "pivot_sketch"))
        .filter(col("flips") <= config.max_flips)
        .groupBy("doc_id", "n_shingles")
        .agg(F.min(sort_key).alias("chosen"))
        .select(col("chosen.pivot").alias("grid"), stacked_rows)
    )


def _candidates_across_groups(
    bucket_members: DataFrame,
    groups: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Build one grid per group of members and non-members with a shared bucket and close sketches.

    A `party` is a set of bucket members that need no comparison with each other, usually a group.
    Every remaining pair has a document outside the bucket's largest party. Each bucket is therefore
    a grid with those documents on one axis and all members on the other, which avoids comparing a
    large party with itself.
    """
    group_id = coalesce("group", "doc_id")
    grouped_members = lookup(
        bucket_members, broadcast_if_small(groups), "doc_id"
    ).select("bucket", "doc_id", group_id.alias("group"), group_id.alias("party"))
    grids = _compute_tile_grids(grouped_members, tile_rows)
    hot_buckets = grids.filter(col("height") > 1).select("bucket")
    if not hot_buckets.isEmpty():
        grouped_members = _prune_hot_buckets(
            grouped_members, broadcast_if_small(hot_buckets), texts, config
        )
        grids = _compute_tile_grids(grouped_members, tile_rows)
    grid_members = lookup(
        grouped_members, broadcast_if_small(grids), "bucket", how="inner"
    )
    is_outside_largest = ~col("party").eqNullSafe(col("largest"))
    probe_flags = explode(array_distinct(array(lit(False), is_outside_largest)))
    entries = lookup(grid_members, sketches, "doc_id").withColumns(
        {"outside": is_outside_largest, "probes": probe_flags}
    )
    return sift_by_sketch(entries.withColumnRenamed("bucket", "grid"), config)


def _compute_tile_grids(grouped_members: DataFrame, tile_rows: int) -> DataFrame:
    """Return each multi-party bucket's `largest` party and grid `height` and `width` in tiles."""
    n_outside_largest = col("size") - col("largest.count")
    grids = (
        grouped_members.groupBy("bucket", "party")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "party")).alias("largest"),
        )
        .filter(n_outside_largest > 0)
        .select(
            "bucket",
            col("largest.party").alias("largest"),
            ceil(n_outside_largest / tile_rows).alias("height"),
            ceil(col("size") / tile_rows).alias("width"),
        )
    )
    return materialize(grids, "grids")


def _prune_hot_buckets(
    grouped_members: DataFrame,
    hot_buckets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Drop hot-bucket members that cannot match, and merge those flagged `aloof` into one party."""
    hot_members = grouped_members.join(hot_buckets, "bucket", "left_semi")
    hot_docs = materialize(hot_members.select("doc_id", "group").distinct(), "crowd")
    linkable = find_linkable_documents(
        _lookup_texts(hot_docs, texts).join(hot_docs, "doc_id"), config
    )
    remaining = lookup(hot_members, broadcast_if_small(linkable), "doc_id", how="inner")
    remaining = remaining.withColumn("party", when(~col("aloof"), col("group"))).drop(
        "aloof"
    )
    return grouped_members.join(hot_buckets, "bucket", "left_anti").unionByName(
        remaining
    )


def _lookup_texts(doc_ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row for each id in the materialized table `doc_ids`."""
    matched_texts = texts.join(
        broadcast_if_small(doc_ids.select("doc_id")), "doc_id", "left_semi"
    )
    return matched_texts.groupBy("doc_id").agg(
        min_by("text", text_hash()).alias("text")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return edges whose exact Jaccard similarity meets the threshold, scanning the corpus once.

    The probed side of a grid is a single group, so each probe needs only its first match per tile.
    """

    def count_tiles(on_side: Column) -> Column:
        tiles_by_size = F.sum(when(on_side, col("n_shingles"))) / _TILE_SHINGLES
        return ceil(
            greatest(
                count_if(on_side) / tile_rows, least(tiles_by_size, count_if(on_side))
            )
        )

    candidates = materialize(candidates.distinct(), "candidates")
    is_probe = col("probes")
    grids = candidates.groupBy("grid").agg(
        count_tiles(is_probe).alias("height"), count_tiles(~is_probe).alias("width")
    )
    entries = lookup(
        lookup(candidates, grids, "grid"), _lookup_texts(candidates, texts), "doc_id"
    )
    return materialize(link_by_set_similarity(entries, config), "links")


def _assign_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in `edges` to `group`, the minimum id in its connected component."""
    components = connected_components(edges, "doc_id", "other_id")
    return materialize(components.toDF("doc_id", "group"), "groups")
