"""Rollups over a parent-child hierarchy of any depth, which may contain cycles.

Each iteration doubles the distance to a node's target ancestor (pointer jumping), so the number
of iterations is logarithmic in the depth. The state is one row per node; the transitive closure
is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, struct, try_add, try_sum, when

from ticket_marts.functions.measures import total
from ticket_marts.functions.nulls import null_to_zero, all_not_null
from ticket_marts.operators.joins import lookup
from ticket_marts.storage.scratch import materialize


def roll_up(
    nodes: DataFrame, key: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over every node and its descendants, counting each node once.

    `nodes` must have one row per non-null key, and every non-null parent must be an existing key.
    The result also includes `depth`: the distance to the root, or null if the ancestor chain
    leads into a cycle.
    """
    initial_state = nodes.select(
        col(key).alias("node"),
        col(parent_col).alias("parent"),
        col(parent_col).alias("target"),
        col(parent_col).isNotNull().cast("bigint").alias("steps"),
        col(key).alias("least"),
        struct(*measures).alias("own"),
        *measures,
    )
    state = _jump_until_converged(materialize(initial_state, "hierarchy"), measures)

    # A node that leads into a cycle is a descendant of all its members, so they share one total.
    cycle_nodes = state.filter("reached").drop(*measures)
    cycle_ids = cycle_nodes.select(col("node").alias("target"), "least")
    unrooted = state.filter(all_not_null("target")).select("target", "own.*")
    cycle_totals = (
        lookup(unrooted, cycle_ids, "target")
        .groupBy("least")
        .agg(*map(total, measures))
    )
    totals = state.filter(~col("reached")).unionByName(
        lookup(cycle_nodes, cycle_totals, "least")
    )
    return totals.select(
        col("node").alias(key),
        col("parent").alias(parent_col),
        when(col("target").isNull(), col("steps")).cast("int").alias("depth"),
        *measures,
    )


def _jump_until_converged(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Iterate until only cycle members are reached, each labelled with its cycle's minimum node."""
    prev_n_reached = 0
    while True:
        state = materialize(_pointer_jump(state, measures), "hierarchy")
        n_reached, n_relabelled = state.agg(
            count_if("reached"), count_if(col("reached") & col("renamed"))
        ).first()
        if n_reached in (0, prev_n_reached) and not n_relabelled:
            return state
        prev_n_reached = n_reached


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration, doubling every node's jump distance.

    At distance d, `target` is the ancestor d levels up, `least` is the minimum node on that path,
    and the measures cover the nodes fewer than d levels below. Sums for cycle members are
    overcounted and replaced afterwards, so they are allowed to overflow to null.
    """
    ancestors = state.select(
        col("node").alias("target"), struct("target", "steps", "least").alias("above")
    )
    descendant_totals = state.groupBy(col("target").alias("node")).agg(
        struct(*(try_sum(name).alias(name) for name in measures)).alias("below")
    )
    joined = lookup(state, ancestors, "target").join(descendant_totals, "node", "left")
    return joined.select(
        "node",
        "parent",
        col("above.target").alias("target"),
        (col("steps") + null_to_zero("above.steps")).alias("steps"),
        least("least", "above.least").alias("least"),
        "own",
        *(
            try_add(name, null_to_zero(col("below")[name])).alias(name)
            for name in measures
        ),
        col("below").isNotNull().alias("reached"),
        (col("above.least") < col("least")).alias("renamed"),
    )
