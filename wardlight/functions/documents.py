"""Strict JSON decoding and HTML table scraping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.functions.patterns import regexp_extract_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(text: Column, data_type: str) -> Column:
    """Decode JSON as a struct, map or array type, returning null for malformed input.

    Fields of the wrong type become null. Fields declared as strings keep their JSON text.
    """
    # from_json tolerates syntax errors in fields it reads but not in fields it skips, so validate
    # the text by wrapping it in a skipped field.
    wrapped = F.concat(F.lit('{"skipped":['), text, F.lit('],"reached_end":true}'))
    is_valid = F.from_json(wrapped, "reached_end boolean", _STRICT_JSON_OPTIONS)[
        "reached_end"
    ]
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{data_type}>")
    return F.when(
        is_valid, let(values, lambda parsed: F.when(F.size(parsed) == 1, parsed[0]))
    )


def last_of_each_key(entries: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence."""

    def is_last(entry: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(entries["key"]), entry["key"])
            == F.size(entries) - index
        )

    has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    return F.when(has_duplicates, F.filter(entries, is_last)).otherwise(entries)


def json_members(text: Column) -> Column:
    """Parse a JSON object into ``(key, value)`` strings, keeping the last of duplicate keys."""
    return let(F.map_entries(F.from_json(text, "map<string,string>")), last_of_each_key)


def extract_html_table(page: Column, table_id: str) -> Column:
    """Return the inner HTML of the table with this id, or null if it is missing or unclosed."""
    opening_tag = rf"""<table\b[^>]*\sid\s*=\s*["']?(?-i:{table_id})(?=["'\s>])[^>]*>"""
    return regexp_extract_or_null(page, rf"(?is){opening_tag}(.*?)</table\s*>")


def extract_html_rows(table: Column) -> Column:
    """Return the inner HTML of each body row in a table."""
    body = F.regexp_replace(table, r"(?is)<(thead|tfoot)\b.*?</\1\s*>|<!--.*?-->", "")
    return F.regexp_extract_all(body, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|\z)"), 1)


def html_cells(row: Column) -> Column:
    """Return the inner HTML of each cell in a row."""
    return F.regexp_extract_all(
        row, F.lit(r"(?is)<td\b[^>]*>(.*?)(?=</?t[dr]\b|\z)"), 1
    )


def decode_entities(text: Column) -> Column:
    """Decode character entities such as ``&amp;`` and ``&#x27;``."""
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(text, F.lit("&apos;"), F.lit("&#39;")),
    )
    return F.coalesce(F.when(text.contains("&"), decoded), text)


def html_text(markup: Column) -> Column:
    """Convert HTML to plain text: strip tags, decode entities and collapse whitespace."""
    decoded = decode_entities(F.regexp_replace(markup, r"</?[A-Za-z][^>]*>", ""))
    return F.trim(F.regexp_replace(decoded, r"\s+", " "))
