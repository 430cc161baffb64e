"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    add_conflicting_columns,
)
from ticket_marts.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows, window=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        duplicate_indices = set()
        for start in range(len(nonblank_indices) - window + 1):
            passage = tuple(
                lines[i].strip(" \t\v\f\r")
                for i in nonblank_indices[start : start + window]
            )
            if passage in seen:
                duplicate_indices.update(nonblank_indices[start : start + window])
            seen.add(passage)
        deduped = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped if duplicate_indices else text,
            len(nonblank_indices),
            len(duplicate_indices),
        )
    return [results[row] for row in rows]


def test_keeps_only_first_occurrence(spark):
    rows = [
        (2, "x\na\n\n b\r\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "ab\nc\nd"),
    ]
    text_by_id = dict(
        remove_repeated_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert text_by_id == {**dict(rows), 2: "x\n\ny"}


@pytest.mark.parametrize("window", [1, 3])
def test_matches_reference_implementation(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", " b", "c", "dé", "e", "f\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=doc_id % 15)))
        for doc_id in range(-50, 150)
    ]
    rows += [(500, "p\nq\nr\n" * 20_000), (None, "p\nq\nr"), *edge_case_rows()]
    deduped_df = remove_repeated_lines(create_documents_df(spark, rows), window)
    assert sort_rows(deduped_df.collect()) == sort_rows(
        reference_line_dedup(rows, window)
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    column_names = ("firsts", "lines", "start", "text_hash", "record")
    duplicates_df = create_documents_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc")])
    docs_df = add_conflicting_columns(duplicates_df, *column_names, "n_lines")
    deduped_rows = remove_repeated_lines(docs_df).orderBy("doc_id").collect()
    assert [(row.text, row.n_lines) for row in deduped_rows] == [
        ("a\nb\nc", 3),
        ("", 3),
    ]
    assert {row[name] for row in deduped_rows for name in column_names} == {"own"}
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
