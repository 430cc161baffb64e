"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ticket_marts.tables import ColumnTypes, Entity, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ISO_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def arrow_table(schema: ColumnTypes, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples of the leading columns.

    Dates and timestamps may be ISO strings.
    """
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in records]
        parse = _ISO_PARSERS.get(dtype, str)
        return pa.array(
            [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
        )

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def create_df(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def write_table(
    path: Path, schema: ColumnTypes, rows: Iterable[Mapping | Sequence]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def add_load_metadata(
    entity: Entity,
    rows: Iterable[Mapping | Sequence],
    load_id: int = 1,
    at: str = "2024-01-06",
) -> list[dict]:
    """Add ingestion metadata for a single load, assigning `row_seq` in input order."""
    metadata = {"ingestion_ts": at, "source_file": entity.name, "load_id": load_id}
    records = (
        row if isinstance(row, Mapping) else dict(zip(entity.types, row))
        for row in rows
    )
    return [
        {**metadata, "row_seq": row_seq, **row}
        for row_seq, row in enumerate(records, 1)
    ]


def create_raw_df(
    spark: SparkSession, entity: Entity, rows: Iterable, **load_kwargs
) -> DataFrame:
    return create_df(
        spark, entity.raw.types, add_load_metadata(entity, rows, **load_kwargs)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
        tuples = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        return sorted(
            tuples, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def max_tasks_per_stage(spark: SparkSession, group_id: str) -> int:
    """Return the largest task count of any stage in a job group."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def rows_per_shuffle_partition(df: DataFrame) -> float:
    """Execute `df` and return the highest mean row count per partition among its shuffles."""

    def iter_shuffle_means(node) -> Iterator[float]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value() / node.numPartitions()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_means(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_means(node.children().apply(i))

    df.collect()
    return max(
        iter_shuffle_means(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Temporarily assign this thread's Spark jobs to a new job group, and yield its ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def prefetch_results(
    request: pytest.FixtureRequest, run_query: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Collect query results concurrently for the selected tests that use the requesting fixture.

    The tests must be parametrized by `name`. Query planning dominates the runtime on small data,
    so running the queries sequentially would leave most cores idle.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def collect_result(name: str) -> tuple[list[str], list[tuple]]:
        df = run_query(name)
        return df.columns, collect_rows(df)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(collect_result, name) for name in query_names}
