"""Regex helpers, including safe handling of possibly invalid patterns from rule tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Unlike ``regexp_extract``, return null on no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def full_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether the entire string matches, optionally ignoring ASCII case."""
    flags = "(?i)" if ignore_case else ""
    return text.rlike(rf"{flags}\A(?:{pattern})\z")


def valid_pattern_or_null(pattern: Column) -> Column:
    """Return the pattern if it compiles as a Java regex, otherwise null."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)


def anchor_pattern(pattern: Column) -> Column:
    """Anchor a pattern to match the entire string, returning null if it is invalid."""
    # A valid pattern may end inside a \Q quote or a comment, which would consume the anchor.
    candidates = [
        valid_pattern_or_null(
            F.concat(F.lit(r"\A(?:"), pattern, F.lit(terminator + r")\z"))
        )
        for terminator in ("", r"\E", "\n")
    ]
    return F.when(valid_pattern_or_null(pattern).isNotNull(), F.coalesce(*candidates))


def case_insensitive_pattern(pattern: Column) -> Column:
    """Make a pattern ignore ASCII case."""
    return F.concat(F.lit("(?i)"), pattern)
