"""Column expressions and joins that several corpus operators share."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    isnotnull,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows of a few numbers each: some tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    """The `text` column, with null as the empty text."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """With `doc_id`, this tells documents apart even where ids are null or repeated."""
    return xxhash64(text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once.

    An expression that is used inside the lambda of an array function is otherwise computed again
    for every element, which makes the work on a long text quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The numbers from 0 to `count - 1`; none if the count is not positive."""
    none = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(none)


def constant_array(numbers: Iterable[int]) -> Column:
    """An array of bigints that the optimizer folds into one constant, however long it is."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")


def quoted(name: str) -> Column:
    """The column of exactly this name, also if it has dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the rows has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same names.

    The struct is exploded from an array of one, so that a later filter does not compute it again.
    """
    name = unique_column_name(rows, "record")
    rows = rows.withColumn(name, explode(array(record)))
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table of ids for broadcast if a count shows it to be small.

    Joining it then leaves the texts where they are. A larger table is joined by a shuffle.
    """
    return broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """At most `limit` rows, picked by a hash of their keys, whatever their order in storage."""
    return rows.orderBy(xxhash64(*keys), *keys).limit(limit)


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """The `bounded_sample` by `doc_id`. Only about twice the limit gets as far as the sort."""
    labels = labels.filter(isnotnull("doc_id"))
    share = (2 * limit + 100) / max(labels.count(), 1)
    if share < 1:
        labels = labels.filter(xxhash64("doc_id") < int(share * 2**64) - 2**63)
    return bounded_sample(labels, limit, "doc_id")
