"""Detect and remove documents that contain exact or lightly edited benchmark passages.

Benchmark items form the query set. They are broadcast in size-bounded blocks and indexed by each
task, which searches its own partition, so the corpus is never shuffled. See `qgrams` for the
matching algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, lit, pmod, size, xxhash64

from ticket_marts.llm.blocks import (
    as_lists,
    nondeterministic_arrow_udf,
    limit_arrow_batch_size,
    text_blocks,
)
from ticket_marts.llm.columns import text_or_empty, unique_column_name
from ticket_marts.llm.qgrams import QGramIndex, LeakRule

INDEX_CHARS = 4_000_000

_LEAK_FIELDS = ("item_id", "start", "end", "edits")
_LEAKS_SCHEMA = (
    f"array<struct<{', '.join(f'`{name}`: bigint' for name in _LEAK_FIELDS)}>>"
)
_SEARCH_BYTES = 1 << 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `start`, `end` and `edits` for each item found in a document.

    `benchmark` has a bigint `item_id` and a `text`. The span runs from the first to the last matched
    passage, in code points with an exclusive end; `edits` is the best passage's edit distance. Rows
    are searched independently, including duplicates and rows with a null id. Null and empty texts on
    either side never match. Items are deduplicated, and those without an id report a null `item_id`.
    """
    leaks = inline(_leaks_column(benchmark, rule, index_chars))
    return limit_arrow_batch_size(documents).select("doc_id", leaks)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Drop the rows for which `find_leaks` reports a match, preserving all columns."""
    leaks_col = unique_column_name(documents, "leaks")
    annotated_df = limit_arrow_batch_size(documents).withColumn(
        leaks_col, _leaks_column(benchmark, rule, index_chars)
    )
    return annotated_df.filter(size(leaks_col) == 0).drop(leaks_col)


def _leaks_column(benchmark: DataFrame, rule: LeakRule, index_chars: int) -> Column:
    """Build an array column of the benchmark matches in `text`.

    Each task holds the index for one block of about `index_chars` characters at a time.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / index_chars)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    blocks = [
        spark.sparkContext.broadcast(items.filter(block_id == i).distinct().toArrow())
        for i in range(num_blocks)
    ]

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexed_block, index = None, None
        for texts in batches:
            matches = []
            for block in blocks:
                if block is not indexed_block:
                    indexed_block = block
                    index = QGramIndex(block.value["text"].to_pylist(), rule)
                matches += _search_batch(index, block.value["item_id"], texts)
            yield _group_leaks_by_text(pa.concat_tables(matches), len(texts))

    return nondeterministic_arrow_udf(search, _LEAKS_SCHEMA)(text_or_empty())


def _search_batch(
    index: QGramIndex, item_ids: pa.ChunkedArray, texts: pa.Array
) -> list[pa.Table]:
    matches, row_offset = [], 0
    for block in text_blocks(texts, _SEARCH_BYTES):
        row_idx, item_idx, *rest = np.ascontiguousarray(
            index.search(block.to_pylist()).T
        )
        matches.append(
            pa.table(
                [row_idx + row_offset, item_ids.take(item_idx), *rest],
                ["row", *_LEAK_FIELDS],
            )
        )
        row_offset += len(block)
    return matches


def _group_leaks_by_text(matches: pa.Table, num_texts: int) -> pa.ListArray:
    matches = matches.sort_by(
        [("row", "ascending"), ("start", "ascending"), ("item_id", "ascending")]
    )
    fields = [matches[name].combine_chunks() for name in _LEAK_FIELDS]
    offsets = np.searchsorted(matches["row"].to_numpy(), np.arange(num_texts + 1))
    return as_lists(offsets, pa.StructArray.from_arrays(fields, _LEAK_FIELDS))
