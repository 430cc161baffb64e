"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
`labels.parquet` and `benchmark.parquet`. Every stage except the last preserves its input columns.
Empty input produces empty output. The first stage drops null and empty texts, and the third
deduplicates rows by id; see each operator for how it handles these cases when run standalone.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ticket_marts.llm import bpe, decontamination, line_dedup, near_dedup, quality_rules
from ticket_marts.llm.columns import quoted
from ticket_marts.llm.queries import RANKS_FILE, read_table, token_digests
from ticket_marts.session import build_session
from ticket_marts.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled high quality."""
    model = quality_rules.fit_ngram_ratio(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_low_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line passages, keeping the first, and drop documents that lose all lines."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    deduped_df = line_dedup.remove_repeated_lines(packed_df)
    all_lines_removed = (col("n_removed_lines") > 0) & (
        col("n_removed_lines") == col("n_lines")
    )
    result_df = deduped_df.filter(~all_lines_removed).select("rest.*", "text")
    if "n_chars" in docs.columns:
        result_df = result_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result_df.select(*map(quoted, docs.columns))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, with digests of the ids and the decoded bytes."""
    ranks = bpe.read_ranks(spark, RANKS_FILE)
    encoded_df = bpe.encode_documents(docs, ranks, and_decode=True)
    digest_columns = token_digests()
    return encoded_df.withColumns(digest_columns).select(
        "doc_id", *digest_columns, "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
