"""Test byte-level BPE against tiktoken, and token files against the tokenizers library."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    random_prose,
    add_conflicting_columns,
)
from tests.support.frames import settings as spark_settings
from ticket_marts.llm import bpe, pieces, queries, varbyte
from ticket_marts.llm.pieces import SPLIT_PATTERN, PiecewiseEncoder, read_tokenizer_file
from ticket_marts.llm.split_pattern import split_pattern
from ticket_marts.llm.token_files import (
    CorpusTokenizer,
    read_token_files,
    write_token_files,
)

TEXT_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 　aZé日9²_.,!'-’",
    "'s",
    "'ll",
    "the",
    "😀",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
EDGE_CASE_BATCHES = st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4)


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, queries.RANKS_FILE)


@pytest.fixture(scope="module")
def library_encode(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks):
    return PiecewiseEncoder(bpe.TwoTierEncoder(ranks, split_pattern()).encode_all)


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer_file(spark, queries.TOKENIZER_FILE).decode()


def reference_token_ids(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_hash_is_perfect_and_minimal(ranks):
    table = bpe.PerfectHash(ranks)
    assert sorted(table.keys) == sorted(ranks)
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert table.get(b"no such token") is None


@settings(deadline=None, max_examples=400, database=None)
@given(EDGE_CASE_BATCHES)
def test_encoding_matches_tiktoken(encoder, library_encode, texts):
    ids = encoder(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == list(map(library_encode, texts))


def test_unicode_splitting_matches_tiktoken(encoder, library_encode):
    """A contraction is one token after a letter or digit, but splits after punctuation."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encoder(pa.array([text], pa.large_string())).to_pylist() == [
        library_encode(text)
    ]


def test_encodes_very_long_pre_tokens(encoder, library_encode):
    texts = ["ab" * 30_000, " " * 20_000 + "x"]
    ids = encoder(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == list(map(library_encode, texts))


def test_cache_eviction_bounds_size_and_preserves_ids(
    ranks, library_encode, monkeypatch
):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 20_000)
    rng = random.Random(0)
    cache = pieces.new_encoder_cache()
    encode = PiecewiseEncoder(
        bpe.TwoTierEncoder(ranks, split_pattern()).encode_all, cache
    )
    for text in (random_prose(rng) for _ in range(20)):
        assert encode(pa.array([text], pa.large_string())).to_pylist() == [
            library_encode(text)
        ]
        assert 0 < cache.size < 35_000


def test_edge_case_rows_round_trip(spark, ranks, library_encode):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "token_ids", "decoded"
    )
    result_df = bpe.decode_documents(bpe.encode_documents(documents_df, ranks), ranks)
    expected = [
        (doc_id, t, library_encode(t or ""), (t or "").encode())
        for doc_id, t in edge_case_rows()
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert bpe.encode_documents(create_documents_df(spark, []), ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [ranks[b"a"], 10**6], [None], [ranks[b"b"]]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode_documents(encoded_df, ranks).collect()]
    assert decoded == [b"a", b"", None, None, None, b"b"]


def test_sample_corpus_digests_match_reference(spark, sample_data, library_encode):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(sample_data / "sf0.001/documents.parquet").to_pylist():
        ids = library_encode(row["text"])
        ids_text = " ".join(map(str, ids))
        expected.append(
            (row["doc_id"], len(ids), sha256_hex(ids_text), sha256_hex(row["text"]))
        )
    digests_df = queries.bpe_round_trip(spark, str(sample_data / "sf0.001"))
    assert sort_rows(digests_df.collect()) == sort_rows(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_round_trip(numbers):
    control, data = varbyte.pack(np.array(numbers, np.uint32))
    assert len(data) == sum(
        max((number.bit_length() + 7) // 8, 1) for number in numbers
    )
    assert varbyte.unpack(control, data, len(numbers)).tolist() == numbers


def test_varbyte_layout():
    control, data = varbyte.pack(np.array([1, 0x0302, 4, 0x08070605, 0x0B0A09]))
    assert control.tolist() == [0b11_00_01_00, 0b10]
    assert data.tolist() == list(range(1, 12))


def test_token_files_round_trip(spark, definition, tmp_path):
    rng = random.Random(1)
    rows = [
        (-i, "".join(rng.choices(TEXT_FRAGMENTS, k=30))) for i in range(300)
    ] + edge_case_rows()
    output_dir = str(tmp_path / "a corpus")
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "ids", "start"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents_df, CorpusTokenizer(definition, 2), output_dir)
    assert len(list(tmp_path.glob("*/*.tokens"))) > 1
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "a corpus/000000-unfinished.tokens").write_bytes(b"TKF1 cut off")

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = reference_token_ids(definition, [text for _, text in rows])
    assert sort_rows((row.doc_id, row.token_ids) for row in stored_rows) == sort_rows(
        zip((k for k, _ in rows), ids)
    )
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]

    token_counts = Counter(token for document in ids for token in document)
    ranking = (
        spark.read.parquet(f"{output_dir}/ranking")
        .orderBy("rank")
        .take(len(token_counts))
    )
    assert [row.token_id for row in ranking] == sorted(
        token_counts, key=lambda t: (-token_counts[t], t)
    )


def test_duplicate_rows_are_distributed_across_files(spark, definition, tmp_path):
    documents_df = create_documents_df(spark, [(None, "the same text")] * 2000)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents_df, CorpusTokenizer(definition, 2), str(tmp_path))
    tokens_per_file = pq.read_table(tmp_path / "manifest")["n_tokens"].to_pylist()
    assert max(tokens_per_file) < sum(tokens_per_file) / 4
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(row.start for row in stored_rows) == list(range(0, 8000, 4))


def test_normalizing_tokenizer_receives_unsplit_text(spark, tmp_path):
    definition = read_tokenizer_file(spark, "word_bpe_49k.json").decode()
    text = random_prose(random.Random(2)) + " it's"
    write_token_files(
        create_documents_df(spark, [(1, text)]),
        CorpusTokenizer(definition, 2),
        str(tmp_path),
    )
    stored_row = read_token_files(spark, str(tmp_path)).first()
    assert [stored_row.token_ids] == reference_token_ids(definition, [text])


def test_empty_corpus_round_trip(spark, definition, tmp_path):
    write_token_files(
        create_documents_df(spark, []), CorpusTokenizer(definition, 2), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_index_matches_reference_and_fails_on_corrupt_file(
    spark, sample_data, definition, tmp_path
):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids(definition, table["text"].to_pylist())
    checksums = [zlib.crc32(np.array(document, "<u4")) for document in ids]
    offsets = accumulate(map(len, ids), initial=0)
    index_df = queries.token_file_index(
        spark, str(sample_data / "sf0.001"), folder=str(tmp_path)
    )
    expected = zip(table["doc_id"].to_pylist(), offsets, map(len, ids), checksums)
    assert sort_rows(index_df.collect()) == sort_rows(expected)

    next(tmp_path.glob("*.tokens")).write_bytes(b"")
    with pytest.raises(Exception, match="lacks ids"):
        index_df.select("doc_id").collect()
