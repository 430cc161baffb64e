"""Extract line-level features from a block of texts for the quality classifier."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticket_marts.llm.blocks import lengths_to_offsets, raw_bytes, word_hashes

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ),
}
FEATURES = (
    *_BYTE_CLASSES,
    "ends_a_sentence",
    "length",
    "word_length",
    "stutter",
    "repeated_words",
    "repeated_phrases",
)


class LineFeatures(NamedTuple):
    """Features and byte lengths of the non-blank lines, plus the number of such lines per text."""

    features: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for each non-blank line, all scaled to roughly [0, 1].

    `stutter` is the fraction of words equal to the previous word, `repeated_words` the fraction
    seen earlier in the line, and `repeated_phrases` the fraction that end a word trigram occurring
    more than once in the text.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_blank)
    line_counts = np.diff(lengths_to_offsets(non_blank)[line_lists.offsets.to_numpy()])
    if not len(lines):
        return LineFeatures(
            np.zeros((0, len(FEATURES))), np.zeros(0, np.int64), line_counts
        )

    data, offsets = raw_bytes(lines)
    raw, sizes = data.tobytes(), np.diff(offsets)
    columns = []
    for chars in _BYTE_CLASSES.values():
        table = bytes(chr(byte) in chars for byte in range(256))
        columns.append(
            np.sqrt(
                _count_per_segment(np.frombuffer(raw.translate(table), bool), offsets)
                / sizes
            )
        )
    columns.append(np.isin(data[offsets[1:] - 1], list(b'.?!"')))

    words, word_offsets = word_hashes(lines)
    word_counts = np.diff(word_offsets)
    line_ids = np.repeat(np.arange(len(lines), dtype=np.uint64), word_counts)
    text_ids = np.repeat(
        np.repeat(np.arange(len(texts), dtype=np.uint64), line_counts), word_counts
    )
    line_word_keys = line_ids << np.uint64(32) | words >> np.uint64(32)
    columns += [
        np.log1p(word_counts) / 6,
        np.log(sizes / word_counts) / 3,
        _count_per_segment(_equals_previous(line_word_keys), word_offsets)
        / word_counts,
        _count_per_segment(_equals_previous(np.sort(line_word_keys)), word_offsets)
        / word_counts,
        _count_per_segment(_ends_repeated_phrase(words, text_ids), word_offsets)
        / word_counts,
    ]
    return LineFeatures(np.column_stack(columns), sizes, line_counts)


def add_neighbour_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    The first and last lines of a text use their own features in place of the missing neighbour.
    """
    offsets = lengths_to_offsets(line_counts)
    line_idx = np.arange(len(features))
    prev_idx = np.maximum(line_idx - 1, np.repeat(offsets[:-1], line_counts))
    next_idx = np.minimum(line_idx + 1, np.repeat(offsets[1:] - 1, line_counts))
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[False], values[1:] == values[:-1]])


def _ends_repeated_phrase(words: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(text_ids[2:] == text_ids[:-2]) + 2
    trigram_hashes = (
        words[ends] + words[ends - 1] * np.uint64(31) + words[ends - 2] * np.uint64(961)
    )
    codes = (
        pa.array(trigram_hashes + text_ids[ends]).dictionary_encode().indices.to_numpy()
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[ends] = np.bincount(codes)[codes] > 1
    return is_repeated
