"""Check that corpus queries expressible in plain SQL match their reference SQL results."""

import pytest

from tests.support.frames import assert_same_rows, run_sql
from ticket_marts.llm import queries
from ticket_marts.plain_sql import SqlLibrary


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.near_duplicates])
def test_matches_reference_sql_on_sample_corpus(spark, sample_data, query):
    result_df = query(spark, str(sample_data / "sf0.01"))
    expected_columns, expected_rows = run_sql(
        sample_data / "sf0.01", SqlLibrary()[query.__name__]
    )
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
