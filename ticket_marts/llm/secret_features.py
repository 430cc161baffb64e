"""Candidate detection and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise

CONTEXT_CHARS = 48

_KEYWORD_PATTERN = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERNS = {
    "assignment": re.compile(
        rf"""(?:{_KEYWORD_PATTERN})["']?[ \t]{{0,4}}(?::=|=>|[:=])[ \t]{{0,4}}["']?([^\s"',;]{{6,}}+)""",
        re.IGNORECASE,
    ),
    "url_password": re.compile(r"://[^\s/:@]++:([^\s/@]{4,}+)@"),
    "long_token": re.compile(rf"(?<!{_TOKEN_CHAR})({_TOKEN_CHAR}{{20,}}+={{0,2}})"),
}
# Per-rule prefilters for Arrow's fast regex engine. Each must match every text its rule matches.
PREFILTER_PATTERNS = {
    "assignment": "[:=]",
    "url_password": "://",
    "long_token": f"{_TOKEN_CHAR}{{20}}",
}

# Context and path keywords that suggest either a real credential or a false positive.
_SECRET_CUES = frozenset(
    "access api auth authorization bearer credential credentials key login pass passwd password "
    "private pwd secret token".split()
)
_HARMLESS_CUES = frozenset(
    "checksum commit digest dummy etag example fake hash id integrity md placeholder public "
    "revision sample sha test uuid version".split()
)
_SECRET_PATHS = frozenset(
    "conf config credentials deploy env prod secrets settings".split()
)
_HARMLESS_PATHS = frozenset(
    "doc docs example examples fixtures lock md readme test tests".split()
)

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHAR_CLASSES = "aA0."
_CHAR_CLASS_PAIRS = tuple(
    first + second for first in _CHAR_CLASSES for second in _CHAR_CLASSES
)
_NUM_WORD_BUCKETS = 16
_SHORTEST_WORD, _LONGEST_WORD = 3, 20

FEATURES = (
    "length",
    "entropy",
    "hexadecimal",
    "repeated_steps",
    "counting_steps",
    "class_changes",
    *(f"step_{pair}" for pair in _CHAR_CLASS_PAIRS),
    "dictionary_coverage",
    "secret_path",
    "harmless_path",
    "secret_word_before",
    "harmless_word_before",
    "secret_words_near",
    "harmless_words_near",
    *(f"word_before_{bucket}" for bucket in range(_NUM_WORD_BUCKETS)),
)


def iter_candidates(text: str, rules: list[str]) -> Iterator[dict]:
    """Yield non-overlapping rule matches in offset order, preferring the leftmost-longest."""
    spans = sorted(
        (match.start(1), -match.end(1), rule)
        for rule in rules
        for match in _CANDIDATE_PATTERNS[rule].finditer(text)
    )
    last_end = 0
    for start, negative_end, rule in spans:
        if start >= last_end:
            last_end = -negative_end
            yield {
                "rule": rule,
                "start": start,
                "end": last_end,
                "candidate": text[start:last_end],
                "before": text[max(start - CONTEXT_CHARS, 0) : start],
                "after": text[last_end : last_end + CONTEXT_CHARS],
            }


def extract_features(
    candidate: str, before: str, after: str, path: str, dictionary: Set[str]
) -> list[float]:
    """Return the feature vector for one finding, in `FEATURES` order."""
    length = max(len(candidate), 1)
    n_transitions = max(len(candidate) - 1, 1)
    code_point_deltas = Counter(
        ord(curr) - ord(prev) for prev, curr in pairwise(candidate)
    )
    transitions = Counter(map("".join, pairwise(map(_char_class, candidate))))
    words_before = _split_words(before)[-4:]
    path_words = set(_split_words(path))
    context_words = [*words_before, *_split_words(after)[:2]]
    prev_word = words_before[-1] if words_before else ""
    prev_word_bucket = zlib.crc32(prev_word.encode()) % _NUM_WORD_BUCKETS
    return [
        float(value)
        for value in (
            len(candidate),
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(candidate).values()
            ),
            all(character in "0123456789abcdefABCDEF" for character in candidate),
            code_point_deltas[0] / n_transitions,
            code_point_deltas[1] / n_transitions,
            sum(count for pair, count in transitions.items() if pair[0] != pair[1])
            / n_transitions,
            *(transitions[pair] / n_transitions for pair in _CHAR_CLASS_PAIRS),
            dictionary_coverage(candidate, dictionary),
            len(path_words & _SECRET_PATHS),
            len(path_words & _HARMLESS_PATHS),
            prev_word in _SECRET_CUES,
            prev_word in _HARMLESS_CUES,
            sum(word in _SECRET_CUES for word in context_words),
            sum(word in _HARMLESS_CUES for word in context_words),
            *(prev_word_bucket == bucket for bucket in range(_NUM_WORD_BUCKETS)),
        )
    ]


def dictionary_coverage(candidate: str, dictionary: Set[str]) -> float:
    """Return the maximum fraction of characters covered by non-overlapping dictionary words."""
    lowered, coverage = candidate.lower(), [0]
    for end in range(1, len(lowered) + 1):
        starts = range(max(end - _LONGEST_WORD, 0), end - _SHORTEST_WORD + 1)
        match_coverages = (
            coverage[i] + end - i for i in starts if lowered[i:end] in dictionary
        )
        coverage.append(max([coverage[-1], *match_coverages]))
    return coverage[-1] / max(len(lowered), 1)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _char_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "."
