"""Secret scanning: high-recall rules find candidates and a random forest drops false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character
transitions, dictionary coverage, document path and surrounding words. Scanning does not require a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ticket_marts.llm.blocks import (
    block_udf,
    nondeterministic_arrow_udf,
    limit_arrow_batch_size,
)
from ticket_marts.llm.columns import bounded_sample, text_or_empty, unique_column_name
from ticket_marts.llm.secret_features import (
    PREFILTER_PATTERNS,
    iter_candidates,
    extract_features,
)
from ticket_marts.storage.scratch import materialize

EVIDENCE_COLUMNS = ("candidate", "before", "after", "path")

_CANDIDATES_SCHEMA = (
    "array<struct<rule: string, start: bigint, `end`: bigint, "
    "candidate: string, before: string, after: string>>"
)


def common_words(documents: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Build a dictionary of the `size` most frequent words (`[a-z]{3,20}`) in the corpus.

    The count cutoff is computed first, so tasks don't each have to return their own top-k words.
    """
    words = explode(regexp_extract_all(text_or_empty(), lit("[a-z]{3,20}"), 0))
    word_counts = materialize(
        documents.select(words.alias("word")).groupBy("word").count(), "words"
    )
    histogram = word_counts.groupBy("count").agg(count("*")).orderBy(desc("count"))
    min_count, total_words = 0, 0
    for min_count, n_words in histogram.take(size):
        if (total_words := total_words + n_words) >= size:
            break
    top_words = word_counts.where(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    return frozenset(row["word"] for row in top_words.take(size))


def find_candidates(documents: DataFrame, path: Column | None = None) -> DataFrame:
    """Return one row per candidate secret.

    The columns are `doc_id`, `path`, `rule`, `start`, `end`, `candidate`, and the context `before`
    and `after` it.

    Candidates are values assigned to a name like "password", passwords in URLs, and tokens of 20 or
    more characters. Offsets are in code points and `end` is exclusive. Rows are scanned
    independently, including duplicates and rows with a null id. Null or empty text has no candidates.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        masks = (
            pc.match_substring_regex(texts, pattern)
            for pattern in PREFILTER_PATTERNS.values()
        )
        flags_per_text = zip(*(mask.to_pylist() for mask in masks))
        rules_per_text = [
            list(compress(PREFILTER_PATTERNS, flags)) for flags in flags_per_text
        ]
        candidates = [
            list(iter_candidates(text.as_py(), rules)) if rules else []
            for text, rules in zip(texts, rules_per_text)
        ]
        return pa.array(candidates, arrow_type)

    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))
    path = (lit(None) if path is None else path).cast("string").alias("path")
    candidates = block_udf(scan_batch, _CANDIDATES_SCHEMA)(text_or_empty())
    return limit_arrow_batch_size(documents).select("doc_id", path, inline(candidates))


@dataclass(frozen=True)
class SecretClassifier:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = 100_000,
        trees: int = 40,
    ) -> SecretClassifier:
        """Train on at most `max_findings` rows with `EVIDENCE_COLUMNS` and a boolean `is_secret`.

        Unlabelled findings are ignored and null evidence values are treated as empty strings. Both
        classes must be present.
        """
        words = frozenset(word.lower() for word in dictionary)
        labelled_df = findings.where(isnotnull("is_secret")).select(
            *EVIDENCE_COLUMNS, "is_secret"
        )
        sample_df = bounded_sample(
            labelled_df, max_findings, *EVIDENCE_COLUMNS, "is_secret"
        )
        label = col("is_secret").cast("double").alias("label")
        train_df = materialize(
            sample_df.select(_feature_vector(words).alias("features"), label),
            "findings",
        )
        if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError(
                "the labelled findings must include secrets and false alarms"
            )
        estimator = RandomForestClassifier(numTrees=trees, maxDepth=10, seed=1)
        return cls(estimator.fit(train_df.coalesce(1)), words)

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `secret_probability` to a DataFrame that contains `EVIDENCE_COLUMNS`."""
        features_col, prob_col = (
            unique_column_name(findings, name) for name in ("features", "votes")
        )
        model = (
            self.forest.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        model.setPredictionCol("").setRawPredictionCol("")
        scored_df = model.transform(
            findings.withColumn(features_col, _feature_vector(self.dictionary))
        )
        return scored_df.withColumn(
            "secret_probability", vector_to_array(prob_col)[1]
        ).drop(features_col, prob_col)


def scan_for_secrets(
    documents: DataFrame,
    classifier: SecretClassifier,
    path: Column | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the candidates classified as secrets, with each value replaced by its SHA-256."""
    scored_df = classifier.score(find_candidates(documents, path))
    return scored_df.where(col("secret_probability") >= min_probability).select(
        "doc_id",
        "rule",
        "start",
        "end",
        "secret_probability",
        sha2("candidate", 256).alias("secret_sha256"),
    )


def _feature_vector(dictionary: frozenset[str]) -> Column:
    def featurize_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(pc.fill_null(column, "").to_pylist() for column in columns))
        return pa.array(
            [extract_features(*row, dictionary) for row in rows], pa.list_(pa.float64())
        )

    input_cols = (col(name).cast("string") for name in EVIDENCE_COLUMNS)
    return array_to_vector(
        nondeterministic_arrow_udf(featurize_batch, "array<double>")(*input_cols)
    )
