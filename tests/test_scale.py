"""Tests for query plan properties that determine scalability on a large cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support.frames import assert_same_rows, collect_rows, settings
from ticket_marts.defaults import AS_OF
from ticket_marts.helpdesk import open_helpdesk
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.versions import latest_per_key
from ticket_marts.plans.rebuild import rebuild_staging
from ticket_marts.reports import queries as reports
from ticket_marts.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_checkpoint_folder,
)
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import DEPARTMENTS, TICKETS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        reports.backlog_aging,
        reports.backlog_by_department_day,
        reports.business_day_sla,
        reports.open_tickets_by_day,
        reports.repeat_contacts,
        reports.rolling_kpis,
        reports.sla_at_creation,
        reports.team_at_creation,
    ],
)
def test_range_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_data, plan, report
):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(report(spark, odd_data))
    assert not any(
        operator in plan_text
        for operator in ("NestedLoop", "Cartesian", "Python", "Broadcast")
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, odd_data, plan):
    plan_text = plan(
        latest_per_key(open_helpdesk(spark, odd_data).raw(TICKETS), TICKETS.key)
    )
    assert "Partial" in plan_text.partition("Exchange")[2]


def test_lookup_uses_skew_join_when_deduplicated_dimension_is_too_large_to_broadcast(
    spark, plan
):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    versions_df = spark.range(60_000).selectExpr(
        "id AS key", "id AS load_id", "id AS row_seq"
    )
    skew_join_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(fact_df, latest_per_key(versions_df, "key"), "key").agg(
            F.sum("id"), count("load_id")
        )
        assert joined_df.collect()[0][1] == 60_000
        assert "skew=true" in plan(joined_df)


def test_rebuild_recomputes_bucket_count(spark, odd_data, tmp_path):
    reader, expected = Warehouse(spark, str(tmp_path), name="reader"), None
    for num_partitions in (8, 32):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            warehouse = Warehouse(spark, str(tmp_path), archive=odd_data)
            rebuild_staging(warehouse, AS_OF, [DEPARTMENTS, TICKETS])
        tickets_df = reader.read(TICKETS.clean)
        expected = expected or collect_rows(tickets_df)
        assert len(tickets_df.inputFiles()) == num_partitions
        assert_same_rows(tickets_df, expected)
        sample_ids = [row[0] for row in expected if row[0]][::40]
        assert tickets_df.filter(
            col("ticket_id").isin(sample_ids)
        ).distinct().count() == len(sample_ids)


def test_open_tickets_are_materialized_and_repartitioned_before_explode(
    spark, odd_data, plan
):
    open_tickets_df = reports.open_tickets_by_day(spark, odd_data)
    assert not any("raw_tickets" in file for file in open_tickets_df.inputFiles())
    assert "REPARTITION_BY_NUM" in plan(open_tickets_df).partition("Generate")[2]


def test_kpi_cube_pre_aggregates_before_expand(spark, odd_data, plan):
    plan_below_expand = plan(reports.kpi_cube(spark, odd_data)).split("Expand")[1]
    assert "Aggregate" in plan_below_expand.split("Join")[0]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "sample").inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
