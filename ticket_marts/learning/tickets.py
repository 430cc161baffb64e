"""Four ticket-level prediction models.

Categorical features are hashed into a fixed-size vector, so model size does not grow with the
number of agents or issue texts, and null and unseen values need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
)

from ticket_marts.functions.measures import DURATION_COLUMNS
from ticket_marts.functions.nulls import null_to_zero, all_not_null
from ticket_marts.functions.text import UNKNOWN
from ticket_marts.helpdesk import Helpdesk
from ticket_marts.learning.features import (
    ARRIVAL_FEATURES,
    filter_valid_tickets,
    extract_arrival_features,
)
from ticket_marts.learning.training import EvaluationMetrics, TicketModel
from ticket_marts.models.staging import with_sla_target
from ticket_marts.operators.joins import flag_orphans
from ticket_marts.tables import TICKETS

LOW_RATING_THRESHOLD = 2

_NUM_HASHED_FEATURES = 2**14
_MAX_ITERATIONS = 25
# Ridge penalty as a ticket count: the effect of a category seen about this often is shrunk by half.
_PRIOR_TICKETS = 8


class BreachRisk(TicketModel):
    """Predicts the probability of an SLA breach from features available at ticket creation."""

    name = "breach_risk"
    neutral_labels = (0.0, 1.0)

    def examples(self, helpdesk: Helpdesk) -> DataFrame:
        tickets = filter_valid_tickets(helpdesk.tickets_with_sla)
        outcomes = tickets.select("ticket_id", "created_at", "sla_breached_flag")
        features_df = with_sla_target(
            extract_arrival_features(helpdesk.raw(TICKETS)), helpdesk.departments
        )
        sla_target = col("sla_target_hours")
        return outcomes.join(features_df, "ticket_id").withColumns(
            {
                "label": col("sla_breached_flag").cast("double"),
                "log_target": log1p(greatest(sla_target, lit(0))),
                "no_time": sla_target <= 0,
            }
        )

    def stages(self, train_df: DataFrame, train_count: int) -> list:
        return [
            _build_hasher([*ARRIVAL_FEATURES, "log_target", "no_time"]),
            _build_classifier(train_count),
        ]

    def published(self, scored_df: DataFrame) -> DataFrame:
        probability = _positive_probability().alias("breach_probability")
        return scored_df.select("ticket_id", "sla_breached_flag", probability)

    def measure(self, test_df: DataFrame, train_df: DataFrame) -> EvaluationMetrics:
        return _evaluate_classifier(test_df)


class ResolutionTime(TicketModel):
    """Predicts typical resolution time in minutes from features available at ticket creation.

    Resolution times span several orders of magnitude, so the label is log-transformed.
    """

    name = "resolution_time"
    neutral_labels = (0.0,)

    def examples(self, helpdesk: Helpdesk) -> DataFrame:
        outcomes = filter_valid_tickets(helpdesk.tickets).select(
            "ticket_id", "created_at", "resolution_minutes"
        )
        labelled_df = outcomes.withColumn("label", log1p("resolution_minutes"))
        return labelled_df.join(
            extract_arrival_features(helpdesk.raw(TICKETS)), "ticket_id"
        )

    def stages(self, train_df: DataFrame, train_count: int) -> list:
        return [
            _build_hasher(ARRIVAL_FEATURES),
            LinearRegression(solver="l-bfgs", **_ridge_params(train_count)),
        ]

    def published(self, scored_df: DataFrame) -> DataFrame:
        minutes = expm1(greatest("prediction", lit(0.0)))
        return scored_df.select(
            "ticket_id", "resolution_minutes", minutes.alias("predicted_minutes")
        )

    def measure(self, test_df: DataFrame, train_df: DataFrame) -> EvaluationMetrics:
        median = train_df.agg(percentile_approx("label", 0.5)).scalar()
        metrics_df = test_df.withColumn("median", median).agg(
            count("*").alias("tickets"),
            avg(F.abs(col("prediction") - col("label"))).alias("log_error"),
            avg(F.abs(col("median") - col("label"))).alias("log_error_of_median"),
        )
        return metrics_df.first().asDict()


class LowRatingRisk(TicketModel):
    """Predicts the probability of a rating of 1 or 2 from ticket-handling features."""

    name = "low_rating_risk"
    neutral_labels = (0.0, 1.0)
    _CATEGORIES = (
        "department_id",
        "agent_id",
        "priority",
        "status",
        "channel",
        "issue_type",
    )

    def examples(self, helpdesk: Helpdesk) -> DataFrame:
        return filter_valid_tickets(helpdesk.fact).select(
            "ticket_id",
            "created_at",
            "customer_rating",
            *self._CATEGORIES,
            *(expr.alias(name) for name, expr in self._handling().items()),
            (col("customer_rating") <= LOW_RATING_THRESHOLD)
            .cast("double")
            .alias("label"),
        )

    def stages(self, train_df: DataFrame, train_count: int) -> list:
        return [
            _build_hasher([*self._CATEGORIES, *self._handling()]),
            _build_classifier(train_count),
        ]

    def published(self, scored_df: DataFrame) -> DataFrame:
        probability = _positive_probability().alias("low_rating_probability")
        return scored_df.select("ticket_id", "customer_rating", probability)

    def measure(self, test_df: DataFrame, train_df: DataFrame) -> EvaluationMetrics:
        return _evaluate_classifier(test_df)

    @staticmethod
    def _handling() -> dict[str, Column]:
        return {
            "breached": col("sla_breached_flag") == 1,
            **{f"log_{name}": null_to_zero(log1p(name)) for name in DURATION_COLUMNS},
            **{f"no_{name}": col(name).isNull() for name in DURATION_COLUMNS},
        }


class DepartmentRouting(TicketModel):
    """Predicts the most likely department, including for tickets with no known department."""

    name = "department_routing"
    neutral_labels = (UNKNOWN,)
    _REQUEST = ("issue_type", "channel", "priority")

    def examples(self, helpdesk: Helpdesk) -> DataFrame:
        tickets = helpdesk.tickets.filter(all_not_null("ticket_id"))
        flagged_df = flag_orphans(
            tickets, helpdesk.departments, "department_id", "unknown"
        )
        label = when(~col("unknown"), col("department_id")).alias("label")
        return flagged_df.select(
            "ticket_id", "created_at", "department_id", *self._REQUEST, label
        )

    def is_past(self, cutoff: datetime) -> Column:
        return coalesce(super().is_past(cutoff) & col("label").isNotNull(), lit(False))

    def stages(self, train_df: DataFrame, train_count: int) -> list:
        label_indexer = StringIndexer(inputCol="label", outputCol="department_no").fit(
            train_df
        )
        hasher = _build_hasher(self._REQUEST, features=2**12)
        features_df = hasher.transform(label_indexer.transform(train_df))
        classifier = NaiveBayes(labelCol="department_no", smoothing=0.01).fit(
            features_df
        )
        label_converter = IndexToString(inputCol="prediction", outputCol="suggested")
        return [hasher, classifier, label_converter.setLabels(label_indexer.labels)]

    def published(self, scored_df: DataFrame) -> DataFrame:
        suggested = col("suggested").alias("suggested_department_id")
        return scored_df.select("ticket_id", "department_id", suggested)

    def measure(self, test_df: DataFrame, train_df: DataFrame) -> EvaluationMetrics:
        is_correct = (col("suggested") == col("label")).cast("int")
        metrics_df = test_df.agg(
            count("*").alias("tickets"), avg(is_correct).alias("accuracy")
        )
        return metrics_df.first().asDict()


MODELS = {
    model.name: model
    for model in (BreachRisk(), ResolutionTime(), LowRatingRisk(), DepartmentRouting())
}


def _build_hasher(
    columns: Sequence[str], features: int = _NUM_HASHED_FEATURES
) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=features
    )


def _ridge_params(train_count: int) -> dict:
    return {
        "regParam": _PRIOR_TICKETS / train_count,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
        "tol": 1e-5,
    }


def _build_classifier(train_count: int) -> LogisticRegression:
    return LogisticRegression(family="binomial", **_ridge_params(train_count))


def _positive_probability() -> Column:
    return vector_to_array("probability")[1]


def _evaluate_classifier(test_df: DataFrame) -> EvaluationMetrics:
    rates = test_df.agg(
        count("*").alias("tickets"),
        avg("label").alias("observed_rate"),
        avg(_positive_probability()).alias("predicted_rate"),
    ).first()
    has_both_labels = rates.tickets and 0 < rates.observed_rate < 1
    auc = BinaryClassificationEvaluator().evaluate(test_df) if has_both_labels else None
    return {**rates.asDict(), "area_under_roc": auc}
