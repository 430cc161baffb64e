"""Test quality rules against reference counts, and the line classifier on held-out documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    random_noisy_text,
    create_labels_df,
    edge_case_rows,
    random_prose,
    add_conflicting_columns,
    split_words,
)
from ticket_marts.llm import queries
from ticket_marts.llm.columns import bounded_sample, sample_labels
from ticket_marts.llm.crf import ChainCrf
from ticket_marts.llm.quality_classifier import fit_line_model, score_quality
from ticket_marts.llm.quality_rules import NgramRatio, fit_ngram_ratio, evaluate_quality


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which every fifth text is noisy."""
    rng = random.Random(4)
    return [
        (doc_id, random_prose(rng) if doc_id % 5 else random_noisy_text(rng))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = ((doc_id, int(doc_id % 5 > 0)) for doc_id in range(200))
    return create_labels_df(spark, [*valid_labels, (None, 1), (200, None)])


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "A ",
        "ab ",
        "é<",
        "😀",
        "#",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    rows += [(300, "x y " * 40_000), *edge_case_rows()]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "tokens", "trusted", "kept", "record"
    )
    results = evaluate_quality(
        docs_df, fit_ngram_ratio(docs_df, create_labels_df(spark, []))
    ).collect()
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, *(row[name] for name in stat_columns)) for row in results
    ) == sort_rows(expected)
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in results)
    assert {row.record for row in results} == {"own"}


def test_log_ratio_matches_unhashed_multinomials(spark):
    texts = ["a b, a", "a b c", "c !! c !!"]

    def ngrams(text):
        tokens = re.findall(r"\w+|[,!]+", text)
        return [*tokens, *pairwise([None, *tokens])]

    target_counts = Counter(ngrams(texts[0]))
    raw_counts = Counter(gram for text in texts for gram in ngrams(text))

    def log_ratio(gram):
        return math.log(
            (target_counts[gram] + 2)
            / (raw_counts[gram] * target_counts.total() / raw_counts.total() + 2)
        )

    docs_df = create_documents_df(spark, enumerate(texts))
    result_df = evaluate_quality(docs_df, NgramRatio.fit(docs_df, col("doc_id") == 0))
    expected = [np.mean([log_ratio(gram) for gram in ngrams(text)]) for text in texts]
    ratios = [row.log_ratio for row in result_df.orderBy("doc_id").collect()]
    assert ratios == pytest.approx(expected, abs=1e-4)


def test_ngram_ratio_rejects_unlabelled_noise_and_keeps_unlabelled_prose(
    spark, rows, labels
):
    docs_df = create_documents_df(spark, rows)
    results = evaluate_quality(docs_df, fit_ngram_ratio(docs_df, labels)).collect()
    assert not any(row.base_failed for row in results)
    assert all(row.kept == (row.doc_id % 5 > 0) for row in results)


def test_many_unlabelled_duplicates_do_not_change_classification(spark, rows, labels):
    rng = random.Random(14)
    clean_text = random_prose(rng)
    noisy_text = random_noisy_text(rng)
    duplicate_rows = [
        (doc_id, clean_text if doc_id % 4 else noisy_text)
        for doc_id in range(1000, 5000)
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows + duplicate_rows), "vote", "text_hash", "count"
    )
    results = evaluate_quality(docs_df, fit_ngram_ratio(docs_df, labels)).collect()
    assert all(
        row.kept == (row.doc_id % (5 if row.doc_id < 1000 else 4) > 0)
        for row in results
    )


def test_sample_labels_matches_bounded_sample(spark):
    labels = spark.range(20_000).toDF("doc_id")
    assert (
        sample_labels(labels, 50).collect()
        == bounded_sample(labels, 50, "doc_id").collect()
    )


def test_crf_marginals_match_brute_force_enumeration():
    features = np.random.default_rng(6).normal(size=(11, 3))
    lengths = np.array([4, 0, 1, 6])
    model = ChainCrf(np.array([1.0, -2.0, 0.5]), 0.7)
    expected = []
    for unary_scores in np.split(features @ model.weights, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(product((-1, 1), repeat=len(unary_scores))))
        agreement = (labellings[:, 1:] * labellings[:, :-1]).sum(axis=1)
        potentials = np.exp(labellings @ unary_scores / 2 + model.coupling * agreement)
        expected += list(potentials @ (labellings > 0) / potentials.sum())
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_crf_fit_recovers_markov_chain_coupling():
    state_changes = np.random.default_rng(7).random((300, 20)) < 0.2
    state_changes[::2, 0] ^= True
    is_positive = np.cumsum(state_changes, axis=1).ravel() % 2 == 1
    model = ChainCrf.fit(
        np.ones((6000, 1)), np.full(300, 20), is_positive, coupling_penalty=0
    )
    assert model.coupling == pytest.approx(math.log(0.8 / 0.2) / 2, abs=0.05)


@pytest.fixture(scope="module")
def line_model(spark, rows, labels):
    return fit_line_model(
        create_documents_df(spark, rows + edge_case_rows(190)[:4]), labels
    )


def test_mixed_text_score_matches_fraction_of_clean_lines(spark, line_model):
    rng = random.Random(8)
    clean_text = random_prose(rng, 30)
    noisy_text = random_noisy_text(rng, 10)
    scored_row = score_quality(
        create_documents_df(spark, [(1, f"{clean_text}\n\n{noisy_text}")]), line_model
    ).first()
    assert scored_row.score == pytest.approx(
        len(clean_text) / len(clean_text + noisy_text), abs=0.06
    )
    assert min(scored_row.line_scores[:28]) > 0.5 > max(scored_row.line_scores[32:])


def test_scores_edge_case_rows(spark, line_model):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "score", "record"
    )
    scored_rows = score_quality(docs_df, line_model).collect()
    assert sort_rows((row.doc_id, row.text) for row in scored_rows) == sort_rows(
        edge_case_rows()
    )
    assert all(
        0 < row.score <= 1 if split_words(row.text) else row.score == 0
        for row in scored_rows
    )


def test_handles_empty_input_and_empty_training_set(spark, labels):
    empty_df = create_documents_df(spark, [])
    assert evaluate_quality(empty_df, fit_ngram_ratio(empty_df, labels)).collect() == []
    model = fit_line_model(empty_df, labels)
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(create_documents_df(spark, [(1, "some words")]), model)
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    labels = pq.read_table(sample_data / "sf0.01/labels.parquet").to_pylist()
    quality_by_id = {row["doc_id"]: row["quality"] for row in labels}
    scored_rows = queries.quality_scores(spark, str(sample_data / "sf0.01")).collect()
    held_out_rows = (
        row for row in scored_rows if row.held_out and row.doc_id in quality_by_id
    )
    is_correct = [row.predicted == quality_by_id[row.doc_id] for row in held_out_rows]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
