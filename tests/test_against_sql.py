"""Check each query's results against its reference SQL statement, where one exists."""

import pytest

from tests.support.frames import assert_same_rows, prefetch_results, run_sql, settings
from ticket_marts.catalog import named_queries
from ticket_marts.operators.sequences import HOT_KEY_SETTING
from ticket_marts.plain_sql import SqlLibrary

QUERIES = named_queries()
REFERENCE_SQL = SqlLibrary()
QUERY_NAMES = [name for name in QUERIES if name in REFERENCE_SQL]

# Force large-scale query plans on small tables: split hot keys and disable auto broadcast joins.
LARGE_SCALE_CONF = {HOT_KEY_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_data):
    return prefetch_results(
        request, lambda name: QUERIES[name](spark, str(sample_data / "sf0.01"))
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_data):
    with settings(spark, LARGE_SCALE_CONF):
        return prefetch_results(request, lambda name: QUERIES[name](spark, odd_data))


def assert_matches_sql(result, data_dir, query_name):
    columns, rows = result
    expected_columns, expected_rows = run_sql(data_dir, REFERENCE_SQL[query_name])
    assert columns == expected_columns
    assert rows, "an empty result would prove nothing"
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_sample_data(name, on_sample, sample_data):
    assert_matches_sql(on_sample[name].result(), sample_data / "sf0.01", name)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_skewed_edge_case_data(name, on_odd_rows, odd_data):
    assert_matches_sql(on_odd_rows[name].result(), odd_data, name)
