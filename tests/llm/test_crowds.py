"""Test candidate pruning in oversized LSH buckets against brute-force pairwise comparison."""

import random
from itertools import combinations

from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df, random_words, split_words
from ticket_marts.llm import near_dedup
from ticket_marts.llm.crowds import find_linkable_documents
from ticket_marts.llm.odd_sketch import SimilarityConfig


def brute_force_similar_pairs(rows):
    def shingles(text):
        return set(zip(*(split_words(text)[offset:] for offset in range(5))))

    pairs = combinations([(doc_id, shingles(text)) for doc_id, text in rows], 2)
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if 4 * len(a & b) >= 3 * len(a | b)
    ]


def make_texts_with_unique_suffixes(seed, suffix_lengths):
    """Build rows whose texts share 120 shingles and have one unique shingle per suffix word."""
    rng = random.Random(seed)
    prefix = random_words(rng, 124)
    return [
        (doc_id, " ".join([*prefix, *(f"w{doc_id}x{n}" for n in range(length))]))
        for doc_id, length in enumerate(suffix_lengths)
    ]


def test_both_pruning_bounds_are_tight(spark):
    rows = make_texts_with_unique_suffixes(1, [0, 20, 20, 21, 21, 40, 41])
    bucket_df = create_documents_df(spark, rows).withColumn("group", col("doc_id"))
    is_dissimilar = dict(
        find_linkable_documents(bucket_df, SimilarityConfig()).collect()
    )
    assert is_dissimilar == {0: False, 1: False, 2: False, 3: True, 4: True, 5: True}
    similar_pairs = brute_force_similar_pairs(rows)
    assert {(0, 5), (1, 2)} <= set(similar_pairs)
    assert not any(
        is_dissimilar[left_id] and is_dissimilar[right_id]
        for left_id, right_id in similar_pairs
    )


def test_groups_in_oversized_buckets_match_brute_force(spark):
    rows = make_texts_with_unique_suffixes(2, [*range(70, 10, -1), 25, 30])
    rows += [(100 + doc_id, f"{text} and more") for doc_id, text in rows[::7]]
    expected = {doc_id: doc_id for doc_id, _ in rows}
    for edge in brute_force_similar_pairs(rows):
        min_group, max_group = sorted(expected[node] for node in edge)
        expected = {
            doc_id: min_group if group == max_group else group
            for doc_id, group in expected.items()
        }
    groups_df = near_dedup.near_duplicate_groups(
        create_documents_df(spark, rows), tile_rows=4
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert 20 < len(set(expected.values())) < 50


def test_prunes_oversized_bucket_just_below_similarity_threshold(spark, monkeypatch):
    original_filter = near_dedup.sift_by_sketch
    candidate_counts = []

    def filter_spy(candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_filter(candidates_df, config)

    monkeypatch.setattr(near_dedup, "sift_by_sketch", filter_spy)
    docs_df = create_documents_df(
        spark, make_texts_with_unique_suffixes(3, [21, 60] * 300)
    )
    assert (
        near_dedup.near_duplicate_groups(docs_df, tile_rows=1).filter("kept").count()
        == 600
    )
    assert candidate_counts[0] < 50
