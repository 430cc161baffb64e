"""Test secret scanning on held-out findings. All credentials are synthetic random strings."""

import random
import string

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    add_conflicting_columns,
)
from ticket_marts.llm.secret_features import dictionary_coverage
from ticket_marts.llm.secret_scan import (
    SecretClassifier,
    common_words,
    find_candidates,
    scan_for_secrets,
)

WORDS = "your access value here please change this default setting client name".split()


def make_labelled_secret_rows(seed, count):
    """Yield rows with one finding each: a secret for even ids, a false positive for odd ids."""
    rng = random.Random(seed)
    for doc_id in range(count):
        hex_token = rng.randbytes(20).hex()
        words = rng.sample(WORDS, 5)
        token_length = rng.randint(20, 40)
        alnum_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=token_length)
        )
        secrets = [
            f'token = "{hex_token}"',
            f"use {alnum_token} now",
            f"ftp://me:{alnum_token[:12]}@host",
        ]
        identifier = "".join(map(str.title, words))
        false_positives = [
            f"commit {hex_token}",
            f"password={'_'.join(words)}",
            identifier,
        ]
        yield doc_id, rng.choice(false_positives if doc_id % 2 else secrets)


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = find_candidates(
        create_documents_df(
            spark, [*make_labelled_secret_rows(1, 400), (None, "key=unlabelled")]
        )
    )
    return candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0)


@pytest.fixture(scope="module")
def classifier(findings):
    return SecretClassifier.fit(findings, WORDS, trees=15)


def test_finds_candidates_with_rules_and_offsets(spark):
    text = f"😀 API_KEY: 'abc123xyz' at db://u:hunter2@h, {'Z' * 25}; key=short"
    candidates = find_candidates(create_documents_df(spark, [(1, text)])).collect()
    assert [(row.rule, text[row.start : row.end]) for row in candidates] == [
        ("assignment", "abc123xyz"),
        ("url_password", "hunter2"),
        ("long_token", "Z" * 25),
    ]


def test_common_words_and_dictionary_coverage(spark):
    docs_df = create_documents_df(
        spark, [(1, "one two two a a a"), (2, None), (3, "six")]
    )
    assert common_words(docs_df, 2) == {"two", "one"}
    assert dictionary_coverage("YourKey_9x", {"your", "our", "key"}) == 0.7


def test_reports_held_out_secrets_and_filters_false_positives(spark, classifier):
    secrets_df = scan_for_secrets(
        create_documents_df(spark, make_labelled_secret_rows(2, 200)), classifier
    )
    reported_ids = {row.doc_id for row in secrets_df.collect()}
    assert len(reported_ids ^ set(range(0, 200, 2))) <= 2


def test_classifies_by_file_path_alone(spark):
    rows = [
        (doc_id, f"token={random.Random(doc_id).randbytes(16).hex()}")
        for doc_id in range(200)
    ]
    path = when(col("doc_id") % 2 == 0, "deploy/prod.env").otherwise(
        "tests/fixtures/a.py"
    )
    candidates_df = find_candidates(create_documents_df(spark, rows), path)
    candidates_df = candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0)
    model = SecretClassifier.fit(candidates_df.filter("doc_id < 150"), WORDS, trees=15)
    scored_rows = model.score(candidates_df.filter("doc_id >= 150")).collect()
    assert all((row.secret_probability > 0.5) == row.is_secret for row in scored_rows)


def test_handles_edge_cases_and_conflicting_columns(spark, classifier):
    secret = f'token = "{random.Random(3).randbytes(20).hex()}"'
    rows = [*edge_case_rows(), (None, secret), *[(1, "word " * 100_000 + secret)] * 2]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "path", "start", "candidate", "features"
    )
    reported_rows = scan_for_secrets(docs_df, classifier).orderBy("doc_id").collect()
    assert [(row.doc_id, row.start) for row in reported_rows] == [
        (None, 9),
        (1, 500_009),
        (1, 500_009),
    ]
    assert scan_for_secrets(create_documents_df(spark, []), classifier).collect() == []


def test_fit_requires_both_classes(findings):
    with pytest.raises(ValueError, match="false alarms"):
        SecretClassifier.fit(findings.filter("is_secret"), WORDS)
