"""Deduplicate line sequences across a corpus using DataFrame operations.

Each sliding window of lines (three by default) is hashed to 128 bits. One aggregation finds the
first occurrence of each window; a document's other windows are duplicates, and the lines they
cover are removed. The window hash is never a join key, so even a passage that makes up a third of
the corpus shuffles only one row per window from each task. Texts are shuffled once, by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ticket_marts.llm.columns import (
    indices,
    let,
    text_hash,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Return all rows with deduplicated `text`, `n_lines` (non-blank) and `n_removed_lines`.

    Lines are split on `\\n` and trimmed for comparison. Blank lines are excluded from windows and
    always kept. Occurrences are ordered by `doc_id` (nulls last) and then by position, so repeats
    within a text are also removed. Null texts and texts with fewer lines than a window are left
    unchanged. Rows with the same id and text count as one document and get the same result.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    first_seen_col = unique_column_name(documents, "firsts")
    first_seen_df = _first_occurrences(documents, window_size).select(
        struct("*").alias(first_seen_col)
    )
    join_condition = [
        col("doc_id").eqNullSafe(col(first_seen_col)["doc_id"]),
        text_hash() == col(first_seen_col)["text_hash"],
    ]
    deduplicated = let(
        split(text_or_empty(), "\n"),
        lambda lines: _remove_duplicate_windows(
            lines, col(first_seen_col)["starts"], window_size
        ),
    )
    return with_struct_fields(
        documents.join(first_seen_df, join_condition, "left"), deduplicated
    ).drop(first_seen_col)


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(_WHITE_SPACE))


def _first_occurrences(documents: DataFrame, window_size: int) -> DataFrame:
    """Return, per document, the `starts` of the windows that first occur in that document."""
    non_blank_lines = array_remove(
        transform(split(text_or_empty(), "\n"), _strip_whitespace), ""
    )
    lines_df = documents.select(
        "doc_id", text_hash().alias("text_hash"), non_blank_lines.alias("lines")
    )
    starts = explode(indices(size("lines") - (window_size - 1)))
    window_lines = [
        col("lines")[col("start") + offset] for offset in range(window_size)
    ]
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "start")
    return (
        lines_df.withColumn("start", starts)
        .groupBy(
            *(
                xxhash64(lit(seed), *window_lines).alias(f"hash_{seed}")
                for seed in (0, 1)
            )
        )
        .agg(F.min(sort_key).alias("first"))
        .groupBy("first.doc_id", "first.text_hash")
        .agg(collect_list("first.start").alias("starts"))
    )


def _remove_duplicate_windows(
    lines: Column, first_starts: Column, window_size: int
) -> Column:
    def deduplicate(non_blank_idx: Column) -> Column:
        """Remove the lines in duplicate windows, given the indices of the non-blank lines."""
        starts = indices(size(non_blank_idx) - (window_size - 1))
        duplicate_starts = coalesce(array_except(starts, first_starts), starts)
        windows = transform(
            duplicate_starts,
            lambda i: array(*(non_blank_idx[i + n] for n in range(window_size))),
        )
        return let(
            array_distinct(flatten(windows)),
            lambda removed_idx: build_result(non_blank_idx, removed_idx),
        )

    def build_result(non_blank_idx: Column, removed_idx: Column) -> Column:
        remaining_lines = transform(
            array_except(indices(size(lines)), removed_idx), lambda i: lines[i]
        )
        text = when(size(removed_idx) > 0, array_join(remaining_lines, "\n")).otherwise(
            col("text")
        )
        return struct(
            text.alias("text"),
            size(non_blank_idx).cast("bigint").alias("n_lines"),
            size(removed_idx).cast("bigint").alias("n_removed_lines"),
        )

    return let(
        F.filter(indices(size(lines)), lambda i: _strip_whitespace(lines[i]) != ""),
        deduplicate,
    )
