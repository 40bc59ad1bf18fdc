"""Blocklist matching: SQL ``LIKE`` patterns and text prefixes.

Blocklists are small reference tables. After their size is checked they are
compiled into one anchored Java regular expression, so the match runs inside
the scan of the fact rows with no join at all. A list that is too long to
inline is matched in fixed-size chunks, each compiled on its own; the
expression stays bounded by ``max_patterns`` per chunk.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import MAX_INLINE_PATTERNS


def like_to_regex(pattern: str) -> str:
    """Java regex equal to SQL ``LIKE`` ``pattern``, matched against the whole text.

    ``%`` is any run of characters, ``_`` exactly one code point, and a
    backslash makes the next character literal (a trailing backslash is a
    literal backslash). Everything else is literal and case-sensitive.
    ``re.escape`` only ever puts a backslash before a non-alphanumeric
    character, which Java's regex syntax also reads as that literal character.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def _values(df: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL values of a blocklist."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def _regex_any(col: Column, regexes: list[str]) -> Column:
    r"""Whether any regex matches the whole text (``\z``: a final newline is text too).

    A long list becomes several expressions of ``MAX_INLINE_PATTERNS`` patterns.
    """
    found = F.lit(False)
    for i in range(0, len(regexes), MAX_INLINE_PATTERNS):
        combined = "(?s)^(?:" + "|".join(f"(?:{r})" for r in regexes[i: i + MAX_INLINE_PATTERNS]) + r")\z"
        found = found | F.coalesce(col.rlike(combined), F.lit(False))
    return found


def like_any(col: Column, patterns: DataFrame, column: str) -> Column:
    """True when ``col`` matches at least one ``LIKE`` pattern; NULL text gives false."""
    return _regex_any(col, [like_to_regex(p) for p in _values(patterns, column)])


def prefix_any(col: Column, prefixes: DataFrame, column: str) -> Column:
    """True when ``col LIKE prefix || '%'`` for some listed prefix; NULL gives false."""
    return _regex_any(col, [like_to_regex(p + "%") for p in _values(prefixes, column)])
