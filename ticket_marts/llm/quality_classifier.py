"""Document quality scoring with a conditional random field that labels each line good or bad.

A document's score is the length-weighted mean probability that its lines are good. The model is
fitted on a bounded sample of labelled lines and has only a few dozen parameters, so scoring is a
single scan of the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from ticket_marts.llm.blocks import (
    as_binary,
    as_lists,
    block_udf,
    expand_ranges,
    limit_arrow_batch_size,
    lengths_to_offsets,
    row_blocks,
)
from ticket_marts.llm.columns import (
    bounded_sample,
    sample_labels,
    text_or_empty,
    with_struct_fields,
)
from ticket_marts.llm.crf import ChainCrf
from ticket_marts.llm.line_features import (
    FEATURES,
    extract_line_features,
    add_neighbour_features,
)

CHAIN_LINES = 64


def fit_line_model(
    documents: DataFrame, labels: DataFrame, max_chains: int = 10_000
) -> ChainCrf:
    """Fit a line-level CRF from document-level `labels` (`doc_id`, `quality` as 0 or 1).

    Each line inherits its document's label. Up to `max_chains` labelled documents are sampled and
    split into chains of at most 64 lines, then up to `max_chains` of those chains are sampled. This
    bounds both the broadcast size and the data collected to the driver. Null labels and ids are
    ignored. With no labels, the model predicts 0.5 for every line.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    labelled_docs = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_labels(valid_labels, max_chains)), "doc_id"
    )
    chains = (
        limit_arrow_batch_size(labelled_docs)
        .select(
            xxhash64("doc_id").alias("document"),
            (col("quality") == 1).alias("good"),
            "text",
        )
        .mapInArrow(
            _build_training_chains,
            "document bigint, part bigint, good boolean, features binary",
        )
    )
    sample = bounded_sample(chains, max_chains, "document", "part").toArrow()
    packed_features = sample["features"].to_pylist()
    features = np.frombuffer(b"".join(packed_features), np.float32).reshape(
        -1, len(FEATURES)
    )
    lengths = np.array(
        [len(chain) // (4 * len(FEATURES)) for chain in packed_features], np.int64
    )
    line_labels = np.repeat(np.array(sample["good"].to_pylist(), bool), lengths)
    return ChainCrf.fit(add_neighbour_features(features, lengths), lengths, line_labels)


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a document `score` from 0 to 1, and `line_scores` for the lines that contain a word.

    Scores depend only on the text, so identical texts score the same regardless of id. Null texts
    and texts without words score 0.
    """

    def score_block(texts: pa.Array) -> pa.Array:
        features, line_sizes, line_counts = extract_line_features(texts)
        line_scores = model.marginals(
            add_neighbour_features(features, line_counts), line_counts
        )
        text_idx = np.repeat(np.arange(len(texts)), line_counts)
        weighted_sums, total_bytes = (
            np.bincount(text_idx, w, len(texts))
            for w in (line_scores * line_sizes, line_sizes)
        )
        scores = np.minimum(weighted_sums / np.maximum(total_bytes, 1), 1.0)
        fields = [
            pa.array(scores),
            as_lists(lengths_to_offsets(line_counts), line_scores),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "line_scores"])

    score_udf = block_udf(
        score_block, "struct<score: double, line_scores: array<double>>"
    )
    return with_struct_fields(
        limit_arrow_batch_size(documents), score_udf(text_or_empty())
    )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in row_blocks(batch, "text"):
            features, _, line_counts = extract_line_features(
                block["text"].cast(pa.large_string())
            )
            chain_counts = -(-line_counts // CHAIN_LINES)
            text_idx = np.repeat(np.arange(len(block)), chain_counts)
            chain_idx = expand_ranges(np.zeros(len(block), np.int64), chain_counts)
            chain_offsets = np.append(
                lengths_to_offsets(line_counts)[text_idx] + chain_idx * CHAIN_LINES,
                len(features),
            )
            yield pa.record_batch(
                {
                    "document": block["document"].take(text_idx),
                    "part": chain_idx,
                    "good": block["good"].take(text_idx),
                    "features": as_binary(
                        chain_offsets * len(FEATURES), features.astype("<f4").ravel()
                    ),
                }
            )
