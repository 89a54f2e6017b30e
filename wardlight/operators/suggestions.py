"""Autocomplete suggestions of field values for rule authors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import ascii_lower


class SearchFragment(NamedTuple):
    """Search text for a field, matched as a prefix if ``at_start`` and otherwise as a substring."""

    field: str
    text: str
    at_start: bool = False


def suggest_values(df: DataFrame, fragments: Sequence[SearchFragment]) -> DataFrame:
    """Return the distinct values matching each fragment, ignoring ASCII case, in a single scan.

    A prefix with no matches falls back to all of the field's values, to show the available options.
    """
    candidates = [
        F.struct(
            F.lit(fragment.field).alias("field_name"),
            ascii_lower(F.lit(fragment.text)).alias("typed"),
            F.lit(fragment.at_start).alias("at_start"),
            F.col(fragment.field).cast("string").alias("suggestion"),
        )
        for fragment in fragments
    ]
    value = ascii_lower("suggestion")
    search_text = F.col("typed")
    is_prefix = F.col("at_start")
    is_match = F.when(is_prefix, value.startswith(search_text)).otherwise(
        value.contains(search_text)
    )
    values_df = (
        df.select(F.inline(F.array(*candidates)))
        .filter(F.col("suggestion").isNotNull() & (is_prefix | is_match))
        .distinct()
    )
    fragment_cols = ["field_name", "typed", "at_start"]
    match_flags_df = values_df.groupBy(*fragment_cols).agg(
        F.bool_or(is_match).alias("any_fits")
    )
    suggestions_df = values_df.join(match_flags_df, fragment_cols).filter(
        is_match | ~F.col("any_fits")
    )
    return suggestions_df.select("field_name", "suggestion").distinct()
