"""Helpers for building small test corpora. All texts, credentials and PII are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DocumentRow = tuple[int | None, str | None]

_SYLLABLES = "ba de ki lo mu na pe ri so tu va wen xa yor zu é ün ña".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, n_lines: int = 6, words_per_line: int = 14) -> str:
    return "\n".join(
        " ".join(random_words(rng, words_per_line)).capitalize() + "."
        for _ in range(n_lines)
    )


def random_noisy_text(rng: random.Random, n_lines: int = 6) -> str:
    suffix = rng.choice(["###", "!!", "|", "$$$"])
    return "\n".join(
        " ".join(word + suffix for word in random_words(rng, 14))
        for _ in range(n_lines)
    )


def edge_case_rows(first_id: int = 9000) -> list[DocumentRow]:
    """Return null, empty, blank, non-ASCII and very long texts, duplicate rows and ids, and null ids."""
    rng = random.Random(first_id)
    duplicate_text = random_prose(rng)
    texts = [
        None,
        "",
        " \t\r\n\n",
        "one",
        "😀 𝔘ni code İß\x00 日本語 x",
        random_prose(rng, 3000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 11, random_prose(rng)),
        (first_id + 11, random_prose(rng)),
        (None, random_prose(rng)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[DocumentRow], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def create_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(list(labels), "doc_id bigint, quality int").coalesce(1)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to the literal `own` to test name collisions with an operator's columns."""
    return df.withColumns({name: lit("own") for name in column_names})


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
