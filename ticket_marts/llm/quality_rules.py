"""Quality filtering by plain text statistics and a likelihood ratio, in DataFrame operations.

Two multinomials over hashed unigrams and bigrams are counted, one on trusted texts and one on the
raw corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
A document's score is its log-likelihood ratio per n-gram, held against a fixed threshold.

Counting shuffles a hash per text, and one row per bucket and task. The model is one number per
bucket and travels as a constant of the plan, so judging is a scan without a join or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ticket_marts.llm.columns import (
    WORD_PATTERN,
    constant_array,
    indices,
    let,
    sample_labels,
    text_hash,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.5

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Runs of punctuation are tokens of their own, and case is kept: both say much about quality.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Weights are whole numbers of this fraction of a nat, so that their sums are exact.
_SCALE = 10_000
_NUM_BUCKETS = 1 << 15
# One text weighs at most one of this many equal parts of the corpus, or else one row.
_WEIGHT_CAP_DIVISOR = 100_000
# What a row counts for, as a whole number that the copies of a text can share.
_UNIT_WEIGHT = 1 << 16


@dataclass(frozen=True)
class NgramRatio:
    """The log of target probability over raw probability, for each bucket of n-grams."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted: Column,
        raw: Column | None = None,
        smoothing: float = 2.0,
    ) -> NgramRatio:
        """Count all n-grams in one scan: of the `trusted` rows, and of the `raw` (default: all).

        The target gets `smoothing` more in each bucket, and the raw corpus as much in proportion
        to its size, so a bucket with little evidence weighs nearly nothing. If either has no
        tokens, all weights are 0.

        Every row is counted, but the copies of a text together count for no more than one row in
        100,000, or a single row in a smaller corpus. A flood of copies would otherwise make its own
        n-grams typical of raw text, and a clean text would be rejected for being popular.
        """
        sides = trusted.alias("trusted"), (lit(True) if raw is None else raw).alias(
            "raw"
        )
        marked = (
            corpus.select("text", text_hash().alias("text_hash"), *sides)
            .join(broadcast(_compute_duplicate_weights(corpus)), "text_hash", "left")
            .fillna({"vote": _UNIT_WEIGHT})
            .select(_tokenize().alias("tokens"), "trusted", "raw", "vote")
        )
        votes = (
            when(col(side), col("vote")).otherwise(0) for side in ("trusted", "raw")
        )
        unigram = _unigram_bucket(col("token"))
        previous = _unigram_bucket(get("tokens", col("at") - 1))
        counts = (
            marked.select("*", posexplode_outer("tokens").alias("at", "token"))
            .filter(isnotnull("token"))
            .withColumn(
                "bucket", explode(array(unigram, _bigram_bucket(previous, unigram)))
            )
            .groupBy("bucket")
            .agg(*(F.sum(vote) / _UNIT_WEIGHT for vote in votes))
            .collect()
        )
        in_target, in_raw = (sum(row[side] for row in counts) for side in (1, 2))
        weights = [0] * _NUM_BUCKETS
        for bucket, seen, seen_raw in counts if in_raw else ():
            expected = seen_raw * in_target / in_raw
            weights[bucket] = round(
                _SCALE * math.log((seen + smoothing) / (expected + smoothing))
            )
        return cls(tuple(weights))

    def log_ratio(self) -> Column:
        """The mean weight of the n-grams of `text`, in nats; 0 for a text without tokens."""
        weights = constant_array(self.weights)
        before_first = _unigram_bucket(lit(None).cast("string"))

        def weight(previous: Column, unigram: Column) -> Column:
            return weights[unigram] + weights[_bigram_bucket(previous, unigram)]

        def mean(unigrams: Column) -> Column:
            previous = F.slice(concat(array(before_first), unigrams), 1, size(unigrams))
            weighed = zip_with(previous, unigrams, weight)
            total = aggregate(
                weighed, lit(0).cast("bigint"), lambda sum_, one: sum_ + one
            )
            return total / (2.0 * _SCALE * greatest(size(unigrams), lit(1)))

        return let(transform(_tokenize(), _unigram_bucket), mean)


def fit_ngram_ratio(
    documents: DataFrame, labels: DataFrame, max_trusted: int = 200_000
) -> NgramRatio:
    """The ratio between the documents whose `quality` is labelled 1 and all documents.

    If more than `max_trusted` are labelled so, the target is a sample of that many. This bounds the
    ids that are broadcast.
    """
    good = sample_labels(labels.filter(col("quality") == 1), max_trusted)
    trusted = good.select("doc_id", lit(True).alias("trusted")).distinct()
    marked = documents.select("doc_id", "text").join(
        broadcast(trusted), "doc_id", "left"
    )
    return NgramRatio.fit(marked, col("trusted"))


def evaluate_quality(
    documents: DataFrame, model: NgramRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add counts of the text, `base_failed`, `kept` and `log_ratio` to every row.

    Words are separated by ASCII white space, and the counts are:

    - `n_words`, and `word_chars`, the code points in them.
    - `n_symbols`: the characters of `#*$%&|<>`.
    - `n_dup_lines`: lines with a word that equal an earlier line.
    - `n_repeat_words`: words in three-word windows that occur more than once in the text.

    `base_failed` marks texts of fewer than 50 words, null and empty ones too, and those in which
    over half of the words lie in repeated windows. Any other text is `kept` if its `log_ratio` is
    at least the threshold. Only the text counts, so equal texts get equal results whatever their
    ids.
    """

    def verdict(measured: Column) -> Column:
        statistics = measured["statistics"]
        log_ratio = measured["log_ratio"]
        words = statistics["n_words"]
        repeated = statistics["n_repeat_words"]
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
        return (
            statistics.withField("base_failed", failed)
            .withField("kept", ~failed & (log_ratio >= min_log_ratio))
            .withField("log_ratio", log_ratio)
        )

    # As columns of their own, these are extracted and sorted by generated code.
    words = unique_column_name(documents, "words")
    windows = unique_column_name(documents, "windows")
    rows = documents.withColumn(
        words, regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    )
    rows = rows.withColumn(windows, _sorted_window_hashes(col(words)))
    statistics = _text_statistics(col(words), col(windows))
    measured = struct(
        statistics.alias("statistics"), model.log_ratio().alias("log_ratio")
    )
    return with_struct_fields(rows, let(measured, verdict)).drop(words, windows)


def drop_low_quality(
    documents: DataFrame, model: NgramRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """The rows that `judge_quality` keeps, with their own columns and no others."""
    rows = documents.select("text", struct("*").alias("row"))
    return evaluate_quality(rows, model, min_log_ratio).filter("kept").select("row.*")


def _text_statistics(words: Column, windows: Column) -> Column:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    fields = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, lambda all_: size(all_) - size(array_distinct(all_))),
        "n_repeat_words": _words_in_repeated_windows(words, windows),
    }
    return struct(*(value.cast("bigint").alias(name) for name, value in fields.items()))


def _compute_duplicate_weights(corpus: DataFrame) -> DataFrame:
    """`text_hash` and each row's `vote`, for the at most `_PARTS` texts that exceed their part."""
    allowed = max(corpus.count() / _WEIGHT_CAP_DIVISOR, 1.0)
    copies = (
        corpus.groupBy(text_hash().alias("text_hash"))
        .count()
        .filter(col("count") > allowed)
    )
    return copies.select(
        "text_hash", ceil(_UNIT_WEIGHT * allowed / col("count")).alias("vote")
    )


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)


def _unigram_bucket(token: Column) -> Column:
    return F.hash(token).bitwiseAND(_NUM_BUCKETS - 1)


def _bigram_bucket(previous: Column, unigram: Column) -> Column:
    """The bucket of a bigram, from those of its tokens. The first token follows a null."""
    return (previous * 20_011 + unigram).bitwiseAND(_NUM_BUCKETS - 1)


def _sorted_window_hashes(words: Column) -> Column:
    """A number for each three-word window: its hash in the upper half, its start in the lower."""

    def windows(hashes: Column) -> Column:
        def packed(first: Column, start: Column) -> Column:
            second, third = (shiftleft(hashes[start + step], step) for step in (1, 2))
            upper = shiftleft(first.bitwiseXOR(second).bitwiseXOR(third), 32)
            # An array that is known to hold no null is sorted without boxing its numbers.
            return coalesce(upper.bitwiseOR(start), lit(0))

        return transform(F.slice(hashes, 1, greatest(size(hashes) - 2, lit(0))), packed)

    return sort_array(let(transform(words, lambda word: crc32(word)), windows))


def _words_in_repeated_windows(words: Column, windows: Column) -> Column:
    """Exact, in O(n log n): sorted hashes name the suspects, whose words are then compared."""

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(window.alias("words"), start.alias("start"))

    def repeated_among(ordered: Column) -> Column:
        return _adjacent_duplicates(ordered, lambda found: found["words"])

    suspects = _adjacent_duplicates(windows, lambda packed: shiftright(packed, 32))
    spelled = sort_array(transform(array_distinct(suspects), spelled_out))
    starts = let(spelled, repeated_among)["start"]
    covers = transform(starts, lambda start: array(start, start + 1, start + 2))
    return size(array_distinct(flatten(covers)))


def _adjacent_duplicates(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """Both of every two neighbouring values that have the same key."""
    firsts = F.filter(
        indices(size(ordered) - 1), lambda at: key(ordered[at]) == key(ordered[at + 1])
    )
    return flatten(transform(firsts, lambda at: array(ordered[at], ordered[at + 1])))
