"""Ticket model lifecycle: train on older tickets, save the model and evaluate on newer ones."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from ticket_marts.functions.clock import timestamp_ntz_lit
from ticket_marts.helpdesk import Helpdesk
from ticket_marts.storage.scratch import materialize

log = logging.getLogger(__name__)

EvaluationMetrics = dict[str, float | None]


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model's predictions and evaluation metrics on held-out tickets."""

    predictions: DataFrame
    quality: EvaluationMetrics


class TicketModel(ABC):
    """Base class for ticket models, with a train/test split by creation time to mirror production.

    If a helpdesk has no labelled history, the model is trained only on `neutral_labels` and
    returns the same prediction for every ticket.
    """

    name: str
    neutral_labels: tuple[float | str, ...]

    @abstractmethod
    def examples(self, helpdesk: Helpdesk) -> DataFrame:
        """Return one row per ticket with `created_at`, the features and, if known, the `label`."""

    @abstractmethod
    def stages(self, train_df: DataFrame, train_count: int) -> list:
        """Return the pipeline stages to fit."""

    @abstractmethod
    def published(self, scored_df: DataFrame) -> DataFrame:
        """Select the user-facing columns from the pipeline output."""

    @abstractmethod
    def measure(self, test_df: DataFrame, train_df: DataFrame) -> EvaluationMetrics:
        """Compute evaluation metrics from the predictions for labelled held-out tickets."""

    def is_past(self, cutoff: datetime) -> Column:
        """Return the predicate for the training split; the remaining examples are scored."""
        return col("created_at") < timestamp_ntz_lit(cutoff)

    def train(
        self, helpdesk: Helpdesk, model_dir: str, cutoff: datetime
    ) -> TrainingResult:
        """Fit the model and save it with its metrics. `model_dir` must not already hold a model."""
        examples = materialize(self.examples(helpdesk), self.name)
        has_label = col("label").isNotNull()
        train_df = examples.filter(self.is_past(cutoff) & has_label)
        train_count = train_df.count()
        if not train_count:
            log.warning("%s has no labelled tickets from before %s", self.name, cutoff)
            train_df = self._neutral_examples(examples)
            train_count = len(self.neutral_labels)

        model = Pipeline(stages=self.stages(train_df, train_count)).fit(train_df)
        model.save(f"{model_dir}/model")
        log.info("saved %s in %s", self.name, model_dir)
        scored_df = model.transform(examples.filter(~self.is_past(cutoff)))

        metrics = self.measure(scored_df.filter(has_label), train_df)
        log.info("%s on held-out tickets: %s", self.name, metrics)
        metric_cols = (
            lit(value).cast("double").alias(name) for name, value in metrics.items()
        )
        metrics_df = examples.sparkSession.range(1, numPartitions=1).select(
            *metric_cols
        )
        metrics_df.write.json(f"{model_dir}/quality")
        return TrainingResult(self.published(scored_df), metrics)

    def score(self, helpdesk: Helpdesk, model_dir: str, since: datetime) -> DataFrame:
        """Score tickets created at or after `since` with the model saved in `model_dir`."""
        model = PipelineModel.load(f"{model_dir}/model")
        return self.published(
            model.transform(self.examples(helpdesk).filter(~self.is_past(since)))
        )

    def _neutral_examples(self, examples: DataFrame) -> DataFrame:
        label = explode(lit(list(self.neutral_labels))).alias("label")
        labels = examples.sparkSession.range(1, numPartitions=1).select(label)
        return examples.limit(0).unionByName(labels, allowMissingColumns=True)
