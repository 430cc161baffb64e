"""End-to-end pipeline tests on a corpus that exercises every filter stage."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    random_noisy_text,
    create_labels_df,
    edge_case_rows,
    random_prose,
    add_conflicting_columns,
)
from ticket_marts.storage.scratch import materialize


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(13)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [random_prose(rng) for _ in range(150)]
    benchmark_item = random_prose(rng, 2)
    two_line_text = random_prose(rng, 2, 60)
    rows = [
        *enumerate([*clean_texts, two_line_text]),
        *((doc_id, random_noisy_text(rng, 20)) for doc_id in range(200, 210)),
        (300, clean_texts[0]),
        (301, f"{clean_texts[1]}\n{random_prose(rng)}"),
        (400, two_line_text + " more"),
        (500, f"{random_prose(rng)} {benchmark_item}"),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    conflicting_columns = (
        "kept",
        "rest",
        "row",
        "n_lines",
        "n_words",
        "token_ids",
        "a.b",
    )
    add_conflicting_columns(docs_df, *conflicting_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, 1) for doc_id in (*range(100), 9005)]
    create_labels_df(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
    create_documents_df(spark, [(1, benchmark_item)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, corpus):
    docs_df, removed_ids = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus), name)
        assert filtered_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, filtered_df)
        )
        removed_ids[name] = input_ids - output_ids
        docs_df = filtered_df
    assert removed_ids == {
        "quality_rules": {*range(200, 210), *range(9000, 9005)},
        "line_dedup": {300},
        "near_dedup": {400},
        "decontamination": {500},
    }
    rows = docs_df.collect()
    assert all(
        row.n_chars == len(row.text) and row.n_lines == row.kept == "own"
        for row in rows
    )
    assert [row.text.count("\n") for row in rows if row.doc_id == 301] == [5]
    digests = {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in rows
    }
    assert len(digests) == len(rows)
    assert (
        dict(
            encode(spark, docs_df, corpus).select("doc_id", "decoded_sha256").collect()
        )
        == digests
    )


def test_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_documents_df(spark, [], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    create_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
