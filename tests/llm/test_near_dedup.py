"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    add_conflicting_columns,
    random_words,
    split_words,
)
from ticket_marts.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ticket_marts.llm.odd_sketch import (
    SimilarityConfig,
    sketches_to_matrix,
    hamming_distance,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        if n_shared and 100 * n_shared >= 75 * len(
            shingle_sets[left_id] | shingle_sets[right_id]
        ):
            min_group, max_group = sorted((groups[left_id], groups[right_id]))
            groups = {
                doc_id: min_group if group == max_group else group
                for doc_id, group in groups.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], doc_id == groups[doc_id])
        for doc_id in shingle_sets
    ]


def apply_random_word_edits(rng, words, n_edits):
    edited_words = list(words)
    for word in random_words(rng, n_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


def test_matches_brute_force_near_similarity_threshold(spark):
    rng = random.Random(9)
    base_words = random_words(rng, 120)
    long_passage = random_words(rng, 400)
    unique_words = [f"w{n}" for n in range(44)]
    texts = [
        *(
            apply_random_word_edits(rng, base_words, rng.randint(0, 6))
            for _ in range(150)
        ),
        *(" ".join(long_passage[start : start + 104]) for start in range(0, 290, 10)),
        *[
            " ".join(unique_words),
            " ".join(unique_words[:34]),
            " ".join(unique_words[11:]),
        ],
        *["a b", "A\tb ", "a b c", "É", "é", "", None, " "],
        *[" ".join(random_words(rng, 60))] * 80,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), tile_rows=8
    ).drop("n_rows")
    assert sort_rows(groups_df.collect()) == sort_rows(
        brute_force_duplicate_groups(rows)
    )


def test_sketch_distances_and_band_collision_rate_match_theory():
    config, n_pairs = SimilarityConfig(), 400
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(size))
        for size in (84, 64)
        for pair_id in range(n_pairs)
    ]
    signatures = config.signatures(pa.array(texts, pa.large_string()))
    sketches = sketches_to_matrix(signatures.field("sketch"), config.sketch_words)
    bands = signatures.field("bands").values.to_numpy().reshape(2, n_pairs, -1)
    distances = hamming_distance(sketches[:n_pairs], sketches[n_pairs:])
    assert distances.mean() == pytest.approx(config.expected_flips(0.75), rel=0.02)
    assert distances.mean() + 4 * distances.std() < config.max_flips
    assert np.mean(bands[0] == bands[1]) == pytest.approx(0.75**5, rel=0.05)


def test_matching_uses_exact_threshold_and_handles_no_candidates():
    probe, below_threshold, at_threshold = (
        np.arange(size, dtype=np.uint64) for size in (400, 299, 300)
    )
    assert list(
        SimilarityConfig().first_partners(
            [probe, probe + 400], [below_threshold, at_threshold]
        )
    ) == [1, -1]
    assert list(SimilarityConfig().first_partners([probe], [])) == [-1]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = edge_case_rows()
    column_names = ("kept", "n_rows", "component_id", "row", "sketch")
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, (9999, rows[5][1] + " more")]), *column_names
    )
    deduped = drop_near_duplicates(docs_df)
    assert deduped.dtypes == docs_df.dtypes
    deduped = deduped.collect()
    assert sort_rows((row.doc_id,) for row in deduped) == sort_rows(
        [*{(doc_id,) for doc_id, _ in rows}, (None,)]
    )
    assert all((row.doc_id, row.text) in rows and row.kept == "own" for row in deduped)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
