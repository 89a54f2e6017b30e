"""String functions for rules that supplement Spark's built-ins.

Rules use ``length``, ``lower``, ``upper``, ``trim``, ``concat``, ``coalesce``, ``repeat``,
``reverse``, ``substring``, ``contains`` and ``regexp_replace`` directly. Nulls propagate.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "NA"


def fill_not_available(text: Column | str) -> Column:
    """Replace null with the placeholder that rules and reports use for a missing value."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def strip(text: Column | str) -> Column:
    """Remove ASCII whitespace from both ends; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(string.whitespace))


def words(text: Column | str) -> Column:
    """Split a string into tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def lines(text: Column | str) -> Column:
    """Split a string into lines on CRLF, LF or CR."""
    return F.split(text, r"\r\n|\n|\r")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def equals_ignore_case(text: Column | str, other: Column) -> Column:
    """Check whether two strings are equal, ignoring ASCII case."""
    return ascii_lower(text) == ascii_lower(other)


def contains_ignore_case(text: Column | str, substring: Column) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring ASCII case."""
    return ascii_lower(text).contains(ascii_lower(substring))


def char_at(text: Column | str, index: int) -> Column:
    """Return the character at a 0-based code point index, or null if it is past the end."""
    return F.nullif(F.substring(text, index + 1, 1), F.lit(""))


def compare(left: Column, right: Column) -> Column:
    """Compare by code point: -1 if ``left < right``, 0 if equal and 1 if ``left > right``."""
    return F.when(left < right, -1).when(left == right, 0).when(left > right, 1)


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace the first match of a regular expression with literal text."""
    return F.array_join(F.split(text, pattern, 2), replacement)


def to_hex(text: Column | str) -> Column:
    """Encode a string's UTF-8 bytes as lowercase hexadecimal."""
    return F.translate(F.hex(text), "ABCDEF", "abcdef")


def from_hex(digits: Column | str) -> Column:
    """Decode the output of :func:`to_hex`, returning null if it is not hex-encoded UTF-8."""
    return F.try_validate_utf8(F.unhex(digits).cast("string"))


def short_user_name(principal: Column) -> Column:
    """Extract the user name from a principal such as ``ana/node1@REALM (auth:KERBEROS)``.

    The principal is truncated at its first "/", falling back to the first "@", then the first "(".
    """
    separator = (
        F.when(principal.contains("/"), "/")
        .when(principal.contains("@"), "@")
        .otherwise("(")
    )
    return strip(F.call_function("substring_index", principal, separator, F.lit(1)))
