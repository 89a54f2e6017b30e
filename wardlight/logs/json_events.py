"""Parse JSON messages against a declared event schema."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.documents import decode_json
from wardlight.functions.numbers import parse_decimal, parse_integer
from wardlight.functions.text import NOT_AVAILABLE
from wardlight.functions.times import from_epoch_millis
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_typed_rejects,
)

# Supported field types, each mapped to its default for missing values.
TYPE_DEFAULTS = {
    "string": NOT_AVAILABLE,
    "int": -1,
    "long": -1,
    "boolean": True,
    "float": None,
    "double": None,
}


@dataclass(frozen=True)
class EventField:
    """An event column, read from the JSON key ``member`` (defaults to ``name``)."""

    name: str
    type: str = "string"
    member: str | None = None
    default: object = None

    def __post_init__(self):
        if self.type not in TYPE_DEFAULTS:
            raise ValueError(
                f"field {self.name!r} has the unsupported type {self.type!r}"
            )


@dataclass(frozen=True)
class EventSchema:
    """Schema for one ``log_type``; ``time_field`` holds the event time in epoch milliseconds."""

    log_type: str
    time_field: str
    fields: Sequence[EventField]

    @classmethod
    def from_json(cls, text: str) -> EventSchema:
        """Load a schema from a JSON object of its attributes; ``fields`` is a list of objects."""
        spec = json.loads(text)
        return cls(
            **{**spec, "fields": [EventField(**item) for item in spec["fields"]]}
        )

    def lines(self, service_log: DataFrame) -> DataFrame:
        """Filter the service log to this schema's ``log_type``."""
        return service_log.filter(F.col("log_type") == self.log_type)

    def with_time(self, events: DataFrame) -> DataFrame:
        """Add the event time as the timestamp column ``ts``."""
        return events.withColumn("ts", from_epoch_millis(F.col(self.time_field)))


QUERY_LOG_SCHEMA = EventSchema(
    log_type="cql",
    time_field="ts_ms",
    fields=(
        EventField("ts_ms", "long", member="timestamp"),
        EventField("user_name", member="user"),
        EventField("host"),
        EventField("source"),
        EventField("category"),
        EventField("query_type", member="type"),
        EventField("ks"),
        EventField("cf"),
        EventField("operation"),
        EventField("masked_columns"),
        EventField("other_columns"),
    ),
)


def _variant_to_string(value: Column) -> Column:
    """Cast a string, integer or boolean variant to string, or join a string array with commas.

    Any other value becomes null.
    """
    variant_type = F.schema_of_variant(value)
    items = value.try_cast("array<string>")
    is_scalar = variant_type.isin("STRING", "BIGINT", "BOOLEAN") | variant_type.rlike(
        r"^DECIMAL\((19|[23]\d),0\)"
    )
    is_string_array = variant_type.isin("ARRAY<STRING>", "ARRAY<VOID>") & (
        F.array_compact(items) == items
    )
    return F.when(is_scalar, value.try_cast("string")).when(
        is_string_array, F.array_join(items, ",")
    )


def _cast_to_field_type(value: Column, field: EventField) -> Column:
    if field.type in ("int", "long"):
        parsed = parse_integer(_scalar_to_string(value))
    elif field.type in ("float", "double"):
        parsed = parse_decimal(value.try_cast("string"))
    else:
        parsed = (
            _variant_to_string(value)
            if field.type == "string"
            else _scalar_to_string(value)
        )
    default = TYPE_DEFAULTS[field.type] if field.default is None else field.default
    return F.coalesce(parsed.try_cast(field.type), F.lit(default).cast(field.type))


def _scalar_to_string(value: Column) -> Column:
    is_scalar = F.schema_of_variant(value).isin("STRING", "BIGINT", "BOOLEAN")
    return F.when(is_scalar, value.try_cast("string"))


def parse_json_lines(
    lines: DataFrame,
    schema: EventSchema,
    keep: Sequence[str] = ("line_id", "site", "received_at"),
    once: bool = False,
) -> ParseResult:
    """Parse JSON object lines, dropping undeclared keys and defaulting missing or invalid values.

    If ``once`` is set, events and rejects are derived from a single materialised pass.
    """
    line = F.col("line")
    json_keys = {field.name: field.member or field.name for field in schema.fields}
    fields_ddl = ", ".join(
        f"`{key}` variant" for key in dict.fromkeys(json_keys.values())
    )
    decoded_df = with_columns_evaluated_once(
        lines, _object=decode_json(line, f"struct<{fields_ddl}>")
    )
    reject_reason = first_failure_reason(
        empty_message=is_blank(line), not_a_json_object=F.isnull("_object")
    )
    typed_cols = [
        _cast_to_field_type(F.col("_object")[json_keys[field.name]], field).alias(
            field.name
        )
        for field in schema.fields
    ]
    return split_typed_rejects(
        decoded_df, reject_reason, lines.columns, [*keep, *typed_cols], once
    )
