"""PII detection with fixed rules and bootstrapped context patterns, using DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are matched by rule and used as seeds.
The words around seeds and other identifier-like tokens form the context patterns. Confidence is
then propagated over the bipartite graph of distinct patterns and instances, as in Pantel and
Pennacchiotti, "Espresso" (2006): a pattern is scored by its instances, and a token matched by a
high-confidence pattern becomes an instance in the next pass.

Texts are scanned without a shuffle. Only mentions, with a few words of context, are materialized
and shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from ticket_marts.llm.columns import let, text_hash, text_or_empty, unique_column_name
from ticket_marts.operators.joins import lookup
from ticket_marts.storage.scratch import materialize

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 60
_DOCUMENT_KEY = ("doc_id", "text_hash")
_SPANS_SCHEMA = "array<struct<start: bigint, rank: int, kind: string, `end`: bigint>>"


class _PiiRule(NamedTuple):
    """A named regex, a cheaper prefilter (`hint`) found in every match, and a match validator."""

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return forall(split(value, r"\."), lambda part: part.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        term = digit.cast("int") * (index_from_right % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    has_valid_checksum = (
        aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(12, 19), has_valid_checksum
    ).otherwise(False)


# Repeated groups use possessive quantifiers to avoid backtracking, and a pattern is not retried
# inside a run where it has failed. This keeps matching linear and avoids stack overflows on very
# long runs.
_PII_RULES = (
    _PiiRule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    _PiiRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _is_ipv4_address,
    ),
    _PiiRule("card", r"[0-9](?:[ -]?[0-9])++", "", _is_card_number),
    _PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # Six or more characters, including at least one digit, at sign or underscore.
    _PiiRule(
        DISCOVERED_KIND,
        r"(?<![\w@./+-])(?=[A-Za-z./+-]*+[0-9@_])[A-Za-z0-9@+][\w@./+-]{4,}[A-Za-z0-9]",
        "",
        lambda value: lit(True),
    ),
)
BASE_KINDS = tuple(rule.name for rule in _PII_RULES if rule.name != DISCOVERED_KIND)


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    passes: int = 3,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Add `spans`, a sorted array of PII matches with `start`, `rank`, `kind` and `end`.

    `rank` is the index of the matching rule. Offsets are in code points and `end` is exclusive.
    Matches of each kind are leftmost and non-overlapping; those that fail validation are dropped.
    Discovered spans never overlap other spans. `seeds` can supply additional known identifiers in
    a `value` column.

    Null or empty texts have no spans. Every row gets the spans of its own text, including duplicate
    rows and rows with a null id. Duplicate texts do not increase confidence.
    """
    mentions = materialize(_extract_mentions(documents), "mentions")
    is_base = col("kind") != DISCOVERED_KIND
    seed_values = mentions.filter(is_base).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value"))
    edges = mentions.select(explode("patterns").alias("pattern"), "value")
    accepted_values = bootstrap(edges, seed_values, passes, min_confidence)
    discovered = lookup(
        mentions.filter(~is_base),
        accepted_values.select("value"),
        "value",
        how="left_semi",
    )

    result_col = unique_column_name(documents, "found")
    spans_by_document = (
        mentions.filter(is_base)
        .union(discovered)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "rank", "kind", "end"))).alias(
                "spans"
            )
        )
        .select(struct("*").alias(result_col))
    )
    hash_col = unique_column_name(documents, "text_hash")
    join_condition = [
        col("doc_id").eqNullSafe(col(result_col)["doc_id"]),
        col(hash_col) == col(result_col)["text_hash"],
    ]
    joined = documents.withColumn(hash_col, text_hash()).join(
        spans_by_document, join_condition, "left"
    )
    spans = coalesce(col(result_col)["spans"], array().cast(_SPANS_SCHEMA))
    return joined.withColumn("spans", spans).drop(result_col, hash_col)


def bootstrap(
    edges: DataFrame, seeds: DataFrame, passes: int, min_confidence: float
) -> DataFrame:
    """Return `value` and `confidence` for seeds and values matched by high-confidence patterns.

    A pattern's confidence is the mean over its distinct values, smoothed with two zero-confidence
    pseudo-counts to penalize low support. Seeds have confidence 1; any other value takes the
    confidence of its best pattern that meets `min_confidence`.
    """
    seed_instances = seeds.select("value", lit(1.0).alias("confidence"))
    edges = materialize(edges.distinct(), "patterns")
    instances = materialize(seed_instances.distinct(), "instances")
    for _ in range(passes):
        accepted_patterns = (
            lookup(edges, instances, "value")
            .groupBy("pattern")
            .agg((F.sum("confidence") / (count("*") + 2)).alias("confidence"))
            .withColumn("confidence", F.round("confidence", 9))
            .filter(col("confidence") >= min_confidence)
        )
        matched = lookup(edges, accepted_patterns, "pattern", how="inner").select(
            *instances.columns
        )
        updated = (
            instances.union(matched)
            .groupBy("value")
            .max("confidence")
            .toDF(*instances.columns)
        )
        instances = materialize(updated, "instances")
    return instances


def redact(documents: DataFrame) -> DataFrame:
    """Replace the `spans` in `text` with `[kind]`; overlapping spans use the first span's kind.

    Runs in time linear in the text length: the span at index n overlaps no earlier span if n spans
    have ended by its start, which is a single lookup in the sorted end offsets.
    """
    spans, text = col("spans"), col("text")

    def replace_spans(characters: Column, ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap = array_join(
                F.slice(characters, ends[index] + 1, span["start"] - ends[index]), ""
            )
            segment = concat(gap, lit("["), span["kind"], lit("]"))
            return when(span["start"] >= ends[index], segment)

        suffix = substr(text, array_max(ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    ends = array_prepend(sort_array(spans["end"]), 0)
    redacted = let(
        split(text, ""),
        lambda characters: let(ends, lambda ends: replace_spans(characters, ends)),
    )
    return documents.withColumn("text", when(size(spans) > 0, redacted).otherwise(text))


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract valid matches with their offsets and context patterns, deduplicated per document."""
    texts = documents.select("doc_id", text_hash(), text_or_empty()).toDF(
        *_DOCUMENT_KEY, "text"
    )
    matches = concat(
        *(_find_matches(rank, rule) for rank, rule in enumerate(_PII_RULES))
    )
    match_rows = texts.filter(col("text").rlike("[0-9@_]")).select(
        *_DOCUMENT_KEY, inline(matches)
    )

    # A match's end offset is the running total of gap and match lengths for its rule.
    document_window = Window.partitionBy(*_DOCUMENT_KEY)
    cumulative_window = Window.partitionBy(*_DOCUMENT_KEY, "rank").orderBy("ordinal")
    with_offsets = (
        match_rows.distinct()
        .repartition(*_DOCUMENT_KEY)
        .withColumn("end", F.sum(col("gap") + length("value")).over(cumulative_window))
        .withColumn("start", col("end") - length("value"))
        .filter("valid")
    )
    is_base = col("kind") != DISCOVERED_KIND
    prev_base_end = F.max(when(is_base, col("end"))).over(
        document_window.orderBy("start")
    )
    next_base_start = F.min(when(is_base, col("start"))).over(
        document_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    return (
        with_offsets.withColumn("stands", is_base | ~overlaps_base)
        .filter("stands")
        .select(*_DOCUMENT_KEY, "rank", "kind", "start", "end", "value", "patterns")
    )


def _find_matches(rank: int, rule: _PiiRule) -> Column:
    """Return the matches of one rule in `text`, each with the length of the preceding gap."""
    text = when(col("text").rlike(rule.hint), col("text")).otherwise("")

    def build_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", rule.pattern))
        return let(
            gaps,
            lambda gaps: transform(
                values, lambda value, index: build_match(gaps, value, index)
            ),
        )

    def build_match(gaps: Column, value: Column, index: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            lit(rule.name).alias("kind"),
            index.alias("ordinal"),
            length(gaps[index]).alias("gap"),
            value.alias("value"),
            rule.is_valid(value).alias("valid"),
            _context_patterns(gaps[index], gaps[index + 1]).alias("patterns"),
        )

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_matches)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two words, and both adjacent words."""

    def extract_words(context: Column) -> Column:
        lowercased = translate(context, ascii_uppercase, ascii_lowercase)
        return regexp_extract_all(lowercased, lit(r"\p{L}+"), 0)

    words_before = extract_words(right(before, lit(_CONTEXT_CHARS)))
    prev_word, second_prev_word = (
        try_element_at(words_before, lit(-offset)) for offset in (1, 2)
    )
    next_word = get(extract_words(left(after, lit(_CONTEXT_CHARS))), 0)
    return array_compact(
        array(
            concat(prev_word, lit(" _")),
            concat(second_prev_word, lit(" "), prev_word, lit(" _")),
            concat(prev_word, lit(" _ "), next_word),
        )
    )
