"""Build validity periods (SCD Type 2) from an append-only history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.sequences import (
    Scan,
    SequencePartitioning,
    previous,
    running_sum,
)
from ticket_marts.tables import ARRIVAL_TYPES


def with_previous_version(
    history: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str] = (*ARRIVAL_TYPES,),
    per_key: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate each non-null key's versions and add the previous version as struct `before`.

    If given, `per_key` is applied to the result and must never aggregate across keys. It runs in
    the scan's own tasks, which are sized by row count. Aggregating afterwards would reshuffle all
    keys into a fixed number of tasks whenever any key is skewed.
    """

    def lag_and_aggregate(versions: DataFrame, scan: Scan) -> DataFrame:
        lagged = _deduplicate_and_lag(columns, order_by, versions, scan)
        return per_key(lagged) if per_key else lagged

    keyed = history.filter(all_not_null(key)).select(key, *order_by, *columns)
    return SequencePartitioning.of(keyed, key).compute(keyed, lag_and_aggregate)


def build_validity_periods(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive versions with equal values in `columns` into one period.

    `period_no` starts at 1 and `versions` counts the versions in the period. A period is valid from
    its first version's ingestion time until the next period starts; the last has a null `valid_to`.
    """
    is_new_period = ~col("before").eqNullSafe(struct(*columns))

    def aggregate_periods(versions: DataFrame, scan: Scan) -> DataFrame:
        lagged = _deduplicate_and_lag(columns, [*ARRIVAL_TYPES], versions, scan)
        numbered = scan(
            lagged, [*ARRIVAL_TYPES], period_no=running_sum(is_new_period.cast("int"))
        )
        periods = numbered.groupBy(key, "period_no", *columns).agg(
            F.max(when(is_new_period, col("ingestion_ts"))).alias("valid_from"),
            count("*").alias("versions"),
        )
        newest_first = [-col("period_no")]
        return scan(periods, newest_first, following=previous("valid_from"))

    keyed = history.filter(all_not_null(key)).select(
        key, *ARRIVAL_TYPES, *columns, "ingestion_ts"
    )
    periods = SequencePartitioning.of(keyed, key).compute(keyed, aggregate_periods)
    return periods.select(
        key,
        col("period_no").cast("int"),
        *columns,
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        "versions",
    )


def _deduplicate_and_lag(
    columns: Sequence[str], order_by: Sequence[str], versions: DataFrame, scan: Scan
) -> DataFrame:
    return scan(versions.distinct(), order_by, before=previous(*columns))
