"""Regular-expression column helpers.

Spark evaluates regular expressions with `java.util.regex`, the same rules the
log layout is defined by: `.` stops at line terminators, `\\d` and `\\s` are
ASCII, captures are greedy and searches are leftmost and non-overlapping.
Patterns are always passed as Column literals, never inside SQL text, so their
backslashes reach the regex engine unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_line(pattern: str) -> str:
    """Anchor `pattern` at both ends so that it must match the entire text.

    `\\A` and `\\z` are used rather than `^` and `$`: `$` would also accept a
    text that ends in a line terminator.
    """
    return r"\A(?:" + pattern + r")\z"


def contains_match(text: Column, pattern: str) -> Column:
    """True when `pattern` matches anywhere in `text` (an unanchored search)."""
    return text.rlike(pattern)


def all_matches(text: Column, pattern: str) -> Column:
    """Array of every match of `pattern` in `text`, left to right, non-overlapping.

    Group 0 is the whole match; Spark would default to group 1.
    """
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def longest_match_length(text: Column, pattern: str) -> Column:
    """Length of the longest match of `pattern` in `text`; null when none.

    Evaluated inside one expression, so no row is generated per match.
    """
    return F.array_max(F.transform(all_matches(text, pattern), lambda m: F.length(m))).cast("bigint")
