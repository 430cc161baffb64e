"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    add_conflicting_columns,
)
from ticket_marts.llm import queries
from ticket_marts.llm.pii import DISCOVERED_KIND, find_personal_data, redact


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def get_discovered_values(pii_df):
    spans = ((row.text, span) for row in pii_df.collect() for span in row.spans)
    return {
        text[span.start : span.end]
        for text, span in spans
        if span.kind == DISCOVERED_KIND
    }


def test_builtin_rules_match_reference_regexes(spark):
    rng = random.Random(12)
    fragments = [
        *"..@@-+ (😀\n",
        "0",
        "1",
        "255",
        "256",
        "007",
        "a",
        "b.c",
        "a@b.c",
        "1.2.3.4",
    ]
    fragments += ["+1 (555) 010"]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "000000"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(1500)
    ]
    rows += [*edge_case_rows(), *[(None, "a@b.c")] * 2, (None, " 1.1.1.1")]
    rows += [(7, "x@y.z_q@r.s"), (-1, "a@b.c " * 5000)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "found", "text_hash", "spans", "value"
    )
    pii_rows = find_personal_data(docs_df, passes=1).collect()
    rule_spans = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind != DISCOVERED_KIND])
        for row in pii_rows
    ]
    assert sort_rows(rule_spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {span[2] for _, spans in rule_spans for span in spans} == set(RULES)
    assert {(row.found, row.text_hash) for row in pii_rows} == {("own", "own")}


def test_counts_and_digests_match_reference_on_sample_corpus(spark, sample_data):
    expected = []
    for row in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        counts = (sum(span[2] == kind for span in spans) for kind in RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    pii_df = queries.personal_data(spark, str(sample_data / "sf0.01"))
    assert sort_rows(pii_df.drop("spans").collect()) == sort_rows(expected)


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + " 1.1",
        "1-" * 150_000,
        "a@b" + ".c" * 150_000,
    ]
    pii_rows = (
        find_personal_data(create_documents_df(spark, enumerate(texts)), passes=0)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in pii_rows] == [
        [],
        [],
        [],
        ["email"],
    ]


def test_bootstraps_new_identifiers_from_seed_contexts_across_passes(spark):
    texts = [
        *(f"Please contact user{n}@example.org today" for n in range(200)),
        *(f"Or contact handle_{n} instead" for n in range(12)),
        *(f"My login is handle_{n} here" for n in range(12)),
        "My login is zed_4711 here",
        *(f"See release v1.{n}.0-beta now" for n in range(30)),
        *["Stray user0@example.org word"] * 50,
        "Stray build-2024 word",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    handles = {f"handle_{n}" for n in range(12)}
    assert (
        get_discovered_values(find_personal_data(docs_df, passes=1, min_confidence=0.7))
        == handles
    )
    two_pass_df = find_personal_data(docs_df, passes=2, min_confidence=0.7)
    assert get_discovered_values(two_pass_df) == {*handles, "zed_4711"}


def test_redacts_rule_matches_and_custom_seeds(spark):
    text = "é a@b.org, +4111111111111111 or +1 10.20.30.40, ID-12345."
    rows = [(1, text), (2, None), (3, "plain")]
    seeds_df = spark.createDataFrame([("ID-12345",)], "value string")
    pii_df = find_personal_data(create_documents_df(spark, rows), seeds_df, passes=0)
    expected_text = "é [email], +[card] or [phone], [identifier]."
    assert sort_rows(redact(pii_df).select("doc_id", "text").collect()) == [
        (1, expected_text),
        *rows[1:],
    ]


def test_redacts_long_text_with_many_spans(spark):
    n_spans = 40_000
    pii_df = find_personal_data(
        create_documents_df(spark, [(1, "😀 a@b.org, " * n_spans + "é")]), passes=0
    )
    assert redact(pii_df).select("text").first().text == "😀 [email], " * n_spans + "é"


def test_handles_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, []), passes=1).collect() == []
