"""Test the q-gram filter with banded alignment against full alignment of every passage."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    random_prose,
    add_conflicting_columns,
)
from ticket_marts.llm import qgrams
from ticket_marts.llm.decontamination import drop_contaminated, find_leaks
from ticket_marts.llm.qgrams import QGramIndex, LeakRule


def min_edit_distance(passage, text):
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(passage, 1):
        dp_row = np.append(
            prefix_length,
            np.minimum(dp_row[:-1] + (code_points != ord(char)), dp_row[1:] + 1),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def brute_force_leaks(texts, items, rule):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", text.lower()).lstrip()

    for item_idx, item in enumerate(normalize(item).strip() for item in items):
        width = min(len(item), rule.passage_chars)
        for text_idx, text in (
            enumerate(map(normalize, texts)) if len(item) >= rule.min_item_chars else ()
        ):
            passages = (item[n : n + width] for n in range(len(item) - width + 1))
            distance = min(min_edit_distance(passage, text) for passage in passages)
            if distance <= rule.budget(width):
                yield text_idx, item_idx, int(distance)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "B", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 18, 64])
def test_qgram_search_matches_brute_force(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    rule = LeakRule(24, 4, 4, 8)

    def random_text(min_length, max_length):
        return "".join(rng.choices("abcdÉé ,", k=rng.randint(min_length, max_length)))

    items = [*(random_text(14, 40) for _ in range(5)), "abab" * 7, "abc", ""]
    texts = [
        random_text(0, 9)
        + apply_random_edits(rng, rng.choice(items[:6]), rng.randint(0, 10))
        + random_text(0, 9)
        for _ in range(150)
    ]
    matches = QGramIndex(items, rule).search(texts)[:, [0, 1, 4]].tolist()
    assert 50 < len(matches) < 150
    assert sort_rows(matches) == sort_rows(brute_force_leaks(texts, items, rule))


def test_rejects_edit_budget_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError):
        LeakRule(passage_chars=50, max_edits=5, q=10)


def test_detects_exact_edited_and_partial_leaks(spark):
    rng = random.Random(10)
    items = [random_prose(rng, 2, 20) for _ in range(6)]
    filler = "😀 " + random_prose(rng) + " "
    rows = [
        (1, filler + items[0] + " " + filler),
        (2, filler + items[1].upper().replace(" ", "  \n")),
        (3, apply_random_edits(rng, items[2], 8)),
        (4, filler + items[3][60:160] + filler),
        (5, filler + items[4][60:105] + filler),
        (None, random_prose(rng, 3000) + items[5]),
        *edge_case_rows(),
    ]
    edge_case_items = [(0, items[0]), (None, items[5]), (7, None)]
    benchmark_df = create_documents_df(
        spark, [*enumerate(items[:5]), *edge_case_items], "item_id"
    )
    leaks = find_leaks(
        create_documents_df(spark, rows), benchmark_df, index_chars=600
    ).collect()
    assert sort_rows(leak[:2] for leak in leaks) == sort_rows(
        [(1, 0), (2, 1), (3, 2), (4, 3), (None, None)]
    )
    (exact_match,) = (leak for leak in leaks if leak.doc_id == 1)
    assert (
        rows[0][1][exact_match.start : exact_match.end] + ".",
        exact_match.edits,
    ) == (items[0], 0)

    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "leaks", "item_id"
    )
    expected = [(*row, "own", "own") for row in (rows[4], *edge_case_rows())]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, random_prose(random.Random(11)))]
    assert (
        find_leaks(
            create_documents_df(spark, rows), create_documents_df(spark, [], "item_id")
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, []), create_documents_df(spark, rows, "item_id")
        ).collect()
        == []
    )
