"""Read numbered records from CSV files that may be too large for a single task.

Files are read in blocks, but quoted fields can contain newlines, so a block may start inside one.
Each block is therefore scanned for both cases, with results stored in arrays indexed by the initial
quote state: 0 for outside quotes and 1 for inside. A pass over one summary row per block then
resolves each block's actual initial state and record offset. The lines are materialized to the
scratch directory for that pass, so each file is read and shuffled once and cannot change between
validation and loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from ticket_marts.operators.joins import lookup
from ticket_marts.sources.csv_syntax import has_unclosed_quote
from ticket_marts.storage.listing import read_with_bounded_listing
from ticket_marts.storage.scratch import materialize

_OUTSIDE, _INSIDE = _STATES = (0, 1)


def read_file_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each `record` with its file `uri` and `position` in the file (0 for the header)."""
    raw_lines = read_with_bounded_listing(
        spark, lambda session: _read_lines(session, paths)
    )
    lines = materialize(_scan_blocks(raw_lines), "lines")
    start_state = col("start")
    indexed_lines = lookup(
        lines, materialize(_resolve_block_starts(lines), "blocks"), "uri", "block"
    ).withColumns(
        {
            "position": col("offset")
            + col("ended")[start_state]
            - col("ends")[start_state],
            "continues": col("before")[start_state] == _INSIDE,
            "is_open": col("after")[start_state] == _INSIDE,
            "has_break": ~col("unbroken").eqNullSafe(col("order")),
        }
    )
    return _merge_multiline_records(indexed_lines)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each `line` with its `effect`: the resulting quote state for each incoming state."""
    line = col("value")
    stays_in_quotes = ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order"),
        col("_metadata.file_size").alias("file_bytes"),
        (octet_length(line) + 1).alias("bytes"),
        line.alias("line"),
        line.isin("", "\r").alias("is_empty"),
        array(has_unclosed_quote(line), stays_in_quotes)
        .cast("array<int>")
        .alias("effect"),
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state `before` and `after` each row, for each possible initial state.

    A row's `effect` preserves, flips or sets the state. The current state is therefore the last
    one set, toggled once for each subsequent flip.
    """
    from_outside = col("effect")[_OUTSIDE]
    from_inside = col("effect")[_INSIDE]
    flips = col("flips")
    last_set = last(when(from_outside == from_inside, from_outside + flips), True).over(
        window
    )
    states_after = array(
        *((coalesce(last_set, lit(state)) + flips) % 2 for state in _STATES)
    )
    return (
        transitions.withColumn(
            "flips", count_if(from_outside > from_inside).over(window)
        )
        .withColumn("after", states_after.cast("array<int>"))
        .withColumn("before", coalesce(lag("after").over(window), lit(list(_STATES))))
        .drop("effect", "flips")
    )


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Add end-of-record flags (`ends`) and running record counts within each block (`ended`)."""
    block_window = Window.partitionBy("uri", "block").orderBy("order")
    is_non_empty = ~col("is_empty")
    end_flags = array(
        *((col("after")[state] == _OUTSIDE) & is_non_empty for state in _STATES)
    )
    running_counts = array(
        *(F.sum(col("ends")[state]).over(block_window) for state in _STATES)
    )
    flagged_lines = _with_quote_state(lines, block_window).withColumn(
        "ends", end_flags.cast("array<int>")
    )
    return flagged_lines.withColumn("ended", running_counts)


def _resolve_block_starts(lines: DataFrame) -> DataFrame:
    """Resolve each block's actual `start` state and record `offset`.

    `finished` is the number of complete records in the file. `unbroken` is the `order` of the
    file's last line if it has no trailing newline. Line sizes always include a newline, so in that
    case their sum exceeds the file size by one byte, minus three if a byte order mark was skipped.
    """
    blocks = lines.groupBy("uri", "block", "file_bytes").agg(
        max_by("after", "order").alias("effect"),
        max_by("ended", "order").alias("ended"),
        F.max("order").alias("last_line"),
        F.sum("bytes").alias("bytes"),
    )
    file_window = Window.partitionBy("uri")
    running_window = file_window.orderBy("block")
    start_state = col("before")[_OUTSIDE]
    record_count = col("ended")[start_state]
    size_diff = F.sum("bytes").over(file_window) - col("file_bytes")
    lacks_newline = size_diff.isin(1, -2) & (
        col("block") == F.max("block").over(file_window)
    )
    return _with_quote_state(blocks, running_window).select(
        "uri",
        "block",
        start_state.alias("start"),
        (F.sum(record_count).over(running_window) - record_count).alias("offset"),
        F.sum(record_count).over(file_window).alias("finished"),
        when(lacks_newline, col("last_line")).alias("unbroken"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines.

    An unclosed quote consumes the rest of the file. Only the first line of that record is kept,
    which is enough to reject the file.
    """
    is_unterminated = col("position") == col("finished")
    is_fragment = (col("continues") | col("is_open")) & ~is_unterminated
    is_blank = col("is_empty") & (col("has_break") | (col("line") == ""))
    single_line_records = lines.filter(~is_fragment & ~col("continues") & ~is_blank)
    fragments = sort_array(collect_list(struct("block", "order", "line")))["line"]
    multiline_records = (
        lines.filter(is_fragment)
        .groupBy("uri", "position")
        .agg(
            array_join(fragments, "\n").alias("line"),
            bool_and("has_break").alias("has_break"),
        )
    )
    line = col("line")
    ends_in_crlf = line.endswith("\r") & col("has_break")
    record = when(ends_in_crlf, left(line, length(line) - 1)).otherwise(line)
    records = multiline_records.unionByName(
        single_line_records.select(*multiline_records.columns)
    )
    return records.select("uri", "position", record.alias("record"))
