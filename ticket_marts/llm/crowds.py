"""Prune candidate pairs in oversized MinHash buckets without pairwise comparisons.

A passage shared by many documents puts them in the same buckets, even though few are near
duplicates. Counting shingles gives an exact bound in linear time. A shingle is *private* if no
candidate document in another group contains it, so it adds to the union of a cross-group pair but
never to the intersection. At a similarity threshold of 75%:

- a document with more than 1/4 private shingles cannot match any other group, and
- two documents that each have more than 1/7 private shingles cannot match each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from ticket_marts.llm.blocks import as_lists, block_udf, lengths_to_offsets
from ticket_marts.llm.columns import broadcast_if_small
from ticket_marts.llm.odd_sketch import SimilarityConfig
from ticket_marts.operators.joins import lookup
from ticket_marts.storage.scratch import materialize


def find_linkable_documents(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id` of each document that may match one in another group.

    Two documents that are both flagged `aloof` cannot match each other across groups.
    `candidates` has one row per document, with `doc_id`, `group` and `text`.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = config.shingle_sets(texts)
        return as_lists(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )

    shingles = block_udf(extract_shingles, "array<bigint>")(col("text"))
    shingle_sets = materialize(
        candidates.select("doc_id", "group", shingles.alias("shingles")), "shingles"
    )
    doc_shingles = shingle_sets.select(
        "doc_id",
        "group",
        F.size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_common")
    )
    common_shingles = materialize(
        shingle_flags.filter("is_common").select("shingle"), "common-shingles"
    )
    shared_counts = (
        lookup(
            doc_shingles,
            broadcast_if_small(common_shingles),
            "shingle",
            how="left_semi",
        )
        .groupBy("doc_id", "size")
        .agg(count("*").alias("shared"))
    )
    size, shared = col("size"), col("shared")
    has_low_overlap = 100 * shared < config.percent * (size + (size - shared))
    linkable_df = shared_counts.filter(100 * shared >= config.percent * size)
    return materialize(
        linkable_df.select("doc_id", has_low_overlap.alias("aloof")), "linkable"
    )
