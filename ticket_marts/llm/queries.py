"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents.parquet` and, for some queries, `labels.parquet` (`doc_id`, and
`quality` as 0 or 1) or `benchmark.parquet` (`item_id`, `text`). When an operator's output is as
large as the corpus, the query returns digests instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from ticket_marts.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_dedup,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    token_files,
)
from ticket_marts.llm.columns import text_or_empty
from ticket_marts.llm.pieces import read_tokenizer_file
from ticket_marts.storage.scratch import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 40
MIN_QUALITY_SCORE = 0.3
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which benchmark items have leaked into which documents, and at what positions."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(documents, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = quality_classifier.fit_line_model(documents, train_labels)
    return quality_classifier.score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using positive labels as the target."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit_ngram_ratio(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality_rules.evaluate_quality(documents, model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the
    spans detected by the fixed rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = pii.find_personal_data(documents)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line passages removed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def token_digests() -> dict[str, Column]:
    """Build columns for the token count and the SHA-256 of `token_ids` (decimal) and `decoded`."""
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(ids_string, 256),
        "decoded_sha256": sha2("decoded", 256),
    }


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(spark, RANKS_FILE, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    decoded_df = bpe.encode_documents(documents, ranks, and_decode=True)
    digests = token_digests()
    return decoded_df.withColumns(digests).select("doc_id", *digests)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    folder = folder or new_scratch_path(spark, "token-files")
    tokenizer_json = read_tokenizer_file(spark, TOKENIZER_FILE, tokenizer_dir).decode()
    tokenizer = token_files.CorpusTokenizer(tokenizer_json, END_OF_DOCUMENT_ID)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, folder
    )
    tokens_df = token_files.read_token_files(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size.

    `grown_shard` is null because adding a shard moves every boundary, so assignments are not stable.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", crc32(text_or_empty()).alias("text_crc32")
    )
    return sharding.shard_documents(documents, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
