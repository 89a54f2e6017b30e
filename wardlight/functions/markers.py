"""Split a string into fields at a fixed sequence of markers."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once

IN_ORDER = "_in_order"


def _contains_any(text: Column, markers: Sequence[str]) -> Column:
    has_marker = reduce(
        or_, (text.contains(marker) for marker in markers), F.lit(False)
    )
    # Fast path: a character common to all markers, such as "=", rules them all out in one search.
    common_chars = set(string.punctuation).intersection(*markers)
    return text.contains(min(common_chars)) & has_marker if common_chars else has_marker


def split_at_markers(
    df: DataFrame, text: Column, field_markers: Mapping[str, str]
) -> DataFrame:
    """Add one column per field, holding the text between the previous marker and its own.

    ``_rest`` holds the text after the last marker, and ``_in_order`` is true if the first
    occurrences of all markers appear in the given order. The text is scanned once using byte
    offsets, which is much faster than locating each marker with ``instr`` or a regex.
    """
    markers = list(field_markers.values())
    remainder = F.col("_uncut")
    checks = [text.isNotNull()]
    split_df = df.withColumn("_uncut", text)
    for i, marker in enumerate(markers):
        field = F.col(f"_piece{i}")
        found_col = f"_found{i}"
        length = F.octet_length(field)
        tail = F.substr(
            remainder.cast("binary"), length + (len(marker.encode()) + 1)
        ).cast("string")
        split_df = split_df.withColumn(
            f"_piece{i}", F.substring_index(remainder, marker, 1)
        )
        split_df = split_df.withColumns(
            {found_col: length < F.octet_length(remainder), "_uncut": tail}
        )
        checks += [F.col(found_col), ~_contains_any(field, markers[i + 1 :])]
    fields = {name: F.col(f"_piece{i}") for i, name in enumerate(field_markers)}
    result_df = with_columns_evaluated_once(
        split_df, **fields, _rest=remainder, _in_order=F.least(*checks)
    )
    return result_df.select(*df.columns, *field_markers, "_rest", IN_ORDER)
