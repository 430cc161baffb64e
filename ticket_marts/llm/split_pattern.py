"""Pre-tokenizer regex that uses tiktoken's definitions of letters, digits and whitespace.

Each regex engine ships its own Unicode version, and thousands of characters are letters in one but
unassigned in another. Text containing such characters would be split, and thus encoded, differently.
To avoid this, the three classes are derived from tiktoken once and expanded to explicit ranges.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import tiktoken

from ticket_marts.llm.pieces import SPLIT_PATTERN

_SURROGATES = range(0xD800, 0xE000)
_CHAR_CLASS_PATTERN = r"\\p\{\w+\}|\\s"


@cache
def split_pattern() -> re.Pattern[str]:
    """Compile `SPLIT_PATTERN` into a form that is independent of the host's Unicode tables."""
    code_points = (
        *range(_SURROGATES.start),
        *range(_SURROGATES.stop, sys.maxunicode + 1),
    )
    characters = "".join(map(chr, code_points))
    pattern = SPLIT_PATTERN.replace(r"\S", r"[^\s]")
    ranges = {
        name: _char_class_ranges(name, characters)
        for name in set(re.findall(_CHAR_CLASS_PATTERN, pattern))
    }
    bracketed = re.sub(
        rf"(\[.*?\])|{_CHAR_CLASS_PATTERN}",
        lambda match: match[1] or f"[{match[0]}]",
        pattern,
    )
    return re.compile(
        re.sub(_CHAR_CLASS_PATTERN, lambda match: ranges[match[0]], bracketed)
    )


def _char_class_ranges(char_class: str, characters: str) -> str:
    """Return the code point ranges of a character class in regex syntax.

    A byte-level encoding acts as a filter, since it drops any input its pattern doesn't match.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        char_class, pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.fromiter(
        map(ord, bytes(encoding.encode_ordinary(characters)).decode()), np.int64
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
