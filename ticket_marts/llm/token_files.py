"""Read and write a tokenized corpus as compact binary files, sorted by ascending `doc_id`.

Token ids are replaced by their corpus-wide frequency rank, so that the 256 most frequent tokens
take one data byte in the `varbyte` encoding. A corpus directory contains:

- `ranking`: a Parquet table of `rank` and `token_id`.
- `*.tokens`: one file per range partition of documents, stored as a sequence of frames.
- `manifest`: a Parquet table of committed files. Each task attempt writes a uniquely named file and
  only successful attempts are listed, so readers never see partial output from a lost executor.

Frame layout (little-endian): the magic bytes `TKF1`; the document, token and data byte counts
(8 bytes each); one record per document; the control bytes; the data bytes.

Texts are tokenized once. The token ids are materialized in the scratch directory for frequency
counting, then sorted with a single shuffle. Executors access the corpus through `pyarrow.fs`.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from types import SimpleNamespace
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ticket_marts.llm.blocks import (
    as_binary,
    as_lists,
    limit_arrow_batch_size,
    lengths_to_offsets,
    raw_bytes,
    row_blocks,
)
from ticket_marts.llm.columns import text_or_empty
from ticket_marts.llm.pieces import PiecewiseEncoder, new_encoder_cache
from ticket_marts.llm.varbyte import control_size, pack, unpack
from ticket_marts.storage.files import qualify_path
from ticket_marts.storage.scratch import materialize

_TEXTS_PER_CALL = 256
_MAGIC_BYTES = b"TKF1"
_HEADER_FORMAT = "<4sQQQ"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)


class CorpusTokenizer:
    """Wrapper around a `tokenizers` tokenizer that appends `end_id` to each document.

    No other special tokens are added, and special token strings in the input are encoded as text.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id
        self.id_count = max(end_id, *self._load().get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, batches: Iterable[pa.RecordBatch], cache: SimpleNamespace
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize `text`, yielding `doc_id` and `ids` (the raw bytes of an `id_type` array)."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        tokenizer = self._load()

        def encode_texts(texts: list[str]) -> Iterator[list[int]]:
            for start in range(0, len(texts), _TEXTS_PER_CALL):
                chunk = texts[start : start + _TEXTS_PER_CALL]
                for encoding in tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                ):
                    yield encoding.ids

        def encode_unsplit(texts: pa.Array) -> pa.ListArray:
            return pa.array(encode_texts(texts.to_pylist()), pa.list_(pa.int32()))

        piecewise_encoder = PiecewiseEncoder(encode_texts, cache)
        encode = piecewise_encoder if _can_split_text(tokenizer) else encode_unsplit
        for batch in batches:
            for block in row_blocks(batch, "text"):
                id_lists = encode(block["text"].cast(pa.large_string()))
                offsets = id_lists.offsets.to_numpy().astype(np.int64)
                ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
                packed = as_binary(
                    offsets + np.arange(len(offsets)), ids.astype(self.id_type)
                )
                yield pa.record_batch({"doc_id": block["doc_id"], "ids": packed})


def _can_split_text(tokenizer: Tokenizer) -> bool:
    """Return whether the byte-level regex is the only preprocessing, making texts safe to split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def write_token_files(
    documents: DataFrame, tokenizer: CorpusTokenizer, corpus_dir: str
) -> None:
    """Tokenize the documents and write them to a directory that has no existing corpus.

    Rows are not deduplicated. Null `doc_id` values sort first and ties are broken by a content
    hash, so even a heavily skewed `doc_id` is distributed across files. A null or empty text is
    encoded as just the end-of-document token.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    cache = spark.sparkContext.broadcast(new_encoder_cache())
    encoded = limit_arrow_batch_size(texts).mapInArrow(
        lambda batches: tokenizer.encode(batches, cache.value),
        "doc_id bigint, ids binary",
    )
    numbered = encoded.withColumn("serial", monotonically_increasing_id())
    encoded = materialize(numbered, "token-ids", compression="zstd")
    ranked_ids = _ids_by_frequency(encoded, tokenizer.id_count, tokenizer.id_type)
    ranking = pa.table({"rank": np.arange(len(ranked_ids)), "token_id": ranked_ids})
    spark.createDataFrame(ranking).coalesce(1).write.parquet(f"{corpus_dir}/ranking")
    id_to_rank = np.argsort(ranked_ids).astype(np.uint32)
    id_type = tokenizer.id_type
    uri = _to_pyarrow_uri(spark, corpus_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.tokens"
        n_tokens = 0
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            for doc_ids, lengths, ids in _unpack_batches(
                chain([first_batch], batches), id_type
            ):
                file.write(_encode_frame(doc_ids, lengths, id_to_rank.take(ids)))
                n_tokens += len(ids)
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], "n_tokens": [n_tokens]}
        )

    sort_keys = "doc_id", xxhash64("ids"), "serial"
    sorted_df = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = sorted_df.mapInArrow(
        write_partition, "part bigint, file string, n_tokens bigint"
    )
    # The global window is small: it has only one row per partition.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{corpus_dir}/manifest")


def read_token_files(
    spark: SparkSession, corpus_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read a corpus as `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array, or packed little-endian uint32 values if `as_bytes` is set.
    """
    ranking = spark.read.parquet(f"{corpus_dir}/ranking").toArrow().sort_by("rank")
    rank_to_id = ranking["token_id"].to_numpy().astype("<i4")
    uri = _to_pyarrow_uri(spark, corpus_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with file_system.open_input_stream(f"{path}/{entry['file']}") as file:
                for records, ranks in _read_frames(file):
                    yield _build_document_batch(
                        records, rank_to_id.take(ranks), start, as_bytes
                    )
                    start += len(ranks)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(f"{entry['file']} lacks ids that the manifest lists")

    manifest = spark.read.parquet(f"{corpus_dir}/manifest")
    id_type = "binary" if as_bytes else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_files, f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type}"
    )


def _to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI supported by `pyarrow.fs`."""
    return quote(qualify_path(spark, path).replace("s3a://", "s3://", 1), safe=":/@")


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and flattened token ids of each encoded block."""
    for batch in batches:
        for block in row_blocks(batch, "ids"):
            data, offsets = raw_bytes(block["ids"].cast(pa.large_binary()))
            yield block["doc_id"], np.diff(offsets) // id_type.itemsize, data.view(
                id_type
            )


def _ids_by_frequency(
    encoded: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Return all vocabulary ids by descending frequency, breaking ties by ascending id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for _, _, ids in _unpack_batches(batches, id_type):
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = encoded.mapInArrow(count_ids, "token_id bigint, uses bigint")
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-frequencies, kind="stable")


def _encode_frame(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    records = np.empty(len(lengths), _DOCUMENT_DTYPE)
    records["doc_id"] = pc.fill_null(doc_ids, 0).to_numpy()
    records["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    records["n_tokens"] = lengths
    control, data = pack(ranks)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC_BYTES, len(records), len(ranks), len(data)
    )
    return b"".join((header, records.tobytes(), control, data))


def _read_frames(file: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document records and token ranks of each frame."""

    def read_array(count: int, dtype: np.dtype = np.dtype(np.uint8)) -> np.ndarray:
        return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)

    while header := file.read(struct.calcsize(_HEADER_FORMAT)):
        magic, n_documents, n_tokens, n_bytes = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC_BYTES:
            raise ValueError("not a token file")
        records = read_array(n_documents, _DOCUMENT_DTYPE)
        yield records, unpack(
            read_array(control_size(n_tokens)), read_array(n_bytes), n_tokens
        )


def _build_document_batch(
    records: np.ndarray, ids: np.ndarray, start: int, as_bytes: bool
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(records["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                records["doc_id"].copy(), mask=records["id_is_null"].copy()
            ),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": (as_binary if as_bytes else as_lists)(offsets, ids),
        }
    )
