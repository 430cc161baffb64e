"""Tests for the ML models, evaluated on holdout tickets."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support.frames import (
    assert_same_rows,
    create_df,
    collect_rows,
    prefetch_results,
    run_sql,
)
from ticket_marts.catalog import named_queries
from ticket_marts.defaults import AS_OF, TRAIN_BEFORE
from ticket_marts.helpdesk import Helpdesk, open_helpdesk
from ticket_marts.learning.forecast import forecast_volume
from ticket_marts.learning.segments import PROFILE_FEATURES, segment_agents
from ticket_marts.learning.tickets import (
    MODELS,
    DepartmentRouting,
    LowRatingRisk,
    ResolutionTime,
)
from ticket_marts.plain_sql import SqlLibrary
from ticket_marts.tables import CALENDAR, DEPARTMENTS, FACT_TICKETS, SURVEYS, TICKETS

# Maps each model to an (entity, column, SQL expression) override that changes its label.
OUTCOME_OVERRIDES = {
    "breach_risk": (TICKETS, "resolved_at", "created_at"),
    "resolution_time": (TICKETS, "resolved_at", "created_at"),
    "low_rating_risk": (SURVEYS, "customer_rating", "6 - customer_rating"),
    "department_routing": (TICKETS, "department_id", "'elsewhere'"),
}


@pytest.fixture(scope="module")
def predicted(request, spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    futures = prefetch_results(
        request, lambda name: named_queries()[name](spark, data_dir)
    )
    return lambda name: as_pandas(*futures[name].result())


@pytest.fixture(scope="module")
def fact(sample_data):
    fact_pdf = as_pandas(*run_sql(sample_data / "sf0.1", SqlLibrary()["fact_tickets"]))
    return fact_pdf[fact_pdf.ticket_id.notna()]


def as_pandas(columns, rows):
    return pd.DataFrame(rows, columns=columns)


def area_under_roc(is_positive, scores):
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / num_negatives


def assert_covers_holdout_tickets(predictions_pdf, fact_pdf):
    assert sorted(predictions_pdf.ticket_id) == sorted(
        fact_pdf.ticket_id[fact_pdf.created_at >= TRAIN_BEFORE]
    )


@pytest.mark.parametrize("name", ["agent_segments"])
def test_segments_form_compact_clusters(name, predicted):
    result = predicted(name)
    features = result[list(PROFILE_FEATURES)] / result[list(PROFILE_FEATURES)].std(
        ddof=0
    )
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    within_cluster_sse = squared_distances[np.arange(len(result)), result.segment].sum()
    assert (
        within_cluster_sse
        <= 0.55 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_saved_model_reproduces_predictions_without_label_leakage(
    spark, odd_data, tmp_path, model
):
    def collect_predictions(df):
        return [(row[0], row[-1]) for row in collect_rows(df)]

    helpdesk = open_helpdesk(spark, odd_data)
    model_dir = str(tmp_path / "first")
    trained = model.train(helpdesk, model_dir, TRAIN_BEFORE)
    expected = collect_predictions(trained.predictions)
    (metrics_file,) = (tmp_path / "first/quality").glob("*.json")
    assert expected and json.loads(metrics_file.read_text()) == trained.quality
    assert_same_rows(
        collect_predictions(model.score(helpdesk, model_dir, TRAIN_BEFORE)), expected
    )

    def read_with_modified_labels(entity):
        label_entity, column, override_expr = OUTCOME_OVERRIDES[model.name]
        if entity is not label_entity:
            return helpdesk.raw(entity)
        is_scored = col("ticket_id").isin([ticket_id for ticket_id, _ in expected])
        modified_col = when(is_scored, expr(override_expr)).otherwise(col(column))
        return helpdesk.raw(entity).withColumn(column, modified_col)

    modified_helpdesk = Helpdesk(read_with_modified_labels, AS_OF)
    retrained = model.train(modified_helpdesk, str(tmp_path / "second"), TRAIN_BEFORE)
    assert retrained.quality != trained.quality
    assert_same_rows(collect_predictions(retrained.predictions), expected)


@pytest.mark.parametrize(
    ("model", "answer"),
    [(LowRatingRisk(), 0.5), (ResolutionTime(), 0.0), (DepartmentRouting(), "UNKNOWN")],
)
def test_predicts_default_value_without_training_data(
    spark, odd_data, tmp_path, model, answer
):
    trained = model.train(
        open_helpdesk(spark, odd_data), str(tmp_path), datetime(2000, 1, 1)
    )
    assert {row[-1] for row in collect_rows(trained.predictions)} == {answer}


@pytest.mark.parametrize("holiday_back", [10, 100])
def test_forecast_ignores_outliers_and_future_data_and_adjusts_for_holidays(
    spark, holiday_back
):
    start = date(2025, 3, 3)
    holiday = start - timedelta(holiday_back)
    volumes = {start - timedelta(days_ago): 10 for days_ago in range(1, 130)}
    volumes |= {start - timedelta(9): 100, holiday: 5, start: 77}
    tickets = [
        dict(
            ticket_id=f"{day}/{n}",
            department_id="D",
            created_at=str(day),
            created_date=day,
        )
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    holidays = [(holiday, False, True), (start + timedelta(1), False, True)]
    forecast_df = forecast_volume(
        create_df(spark, FACT_TICKETS.types, tickets),
        create_df(spark, DEPARTMENTS.types, [("D",), ("new",), (None,)]),
        create_df(spark, CALENDAR.types, holidays),
        start,
        days=2,
    )
    assert sorted(collect_rows(forecast_df)) == [
        ("D", start, 77, 10.0),
        ("D", start + timedelta(1), 0, 5.0),
        ("new", start, 0, 0.0),
        ("new", start + timedelta(1), 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("flags", "segments"), [([], []), ([1, 1], [0, 0]), ([1, 0], [1, 0])]
)
def test_handles_fewer_distinct_agent_profiles_than_segments(spark, flags, segments):
    schema = {"agent_id": "string", "sla_breached_flag": "int"}
    tickets_df = create_df(
        spark, schema, [(f"A{n}", flag) for n, flag in enumerate(flags)]
    ).withColumns({"first_response_minutes": lit(3), "resolution_minutes": lit(9)})
    agents = segment_agents(tickets_df).orderBy("agent_id").collect()
    assert [agent.segment for agent in agents] == segments
