"""Parse job configuration pages and extract their Hive statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.functions.documents import (
    html_cells,
    extract_html_rows,
    extract_html_table,
    html_text,
    last_of_each_key,
)
from wardlight.functions.text import fill_not_available
from wardlight.functions.times import from_epoch_millis
from wardlight.jobpages.status import JOB_KEY, filter_job_pages, split_invalid_pages
from wardlight.operators.ranking import earliest_per_key
from wardlight.sources.parsed import ParseResult

# Configuration properties that describe a Hive statement.
STATEMENT_KEY = "hive.query.string"
DATABASE_KEY = "hive.current.database"
USER_KEY = "mapreduce.job.user.name"
SUBMISSION_TIMES_KEY = "mapreduce.job.cache.files.timestamps"

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"}
_XML_IGNORABLE = r"(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
_BAD_ENCODING = r"""<\?xml[^?]*encoding\s*=\s*(["'])(?![A-Za-z][\w.-]*\1)"""
# from_xml does not validate the declared encoding, the root element name or trailing content.
_CONF_DOCUMENT = (
    rf"(?s)\A(?!{_BAD_ENCODING}){_XML_IGNORABLE}"
    rf"<conf(?=[\s/>])(?>[^>]*/>|.*?</conf\s*>){_XML_IGNORABLE}\z"
)


def _property_struct(name: Column, value: Column) -> Column:
    return F.struct(name.alias("key"), F.coalesce(value, F.lit("")).alias("value"))


def _parse_xml_properties(body: Column) -> Column:
    def extract_properties(conf: Column) -> Column:
        named = F.filter(
            F.coalesce(conf["property"], F.array()), lambda prop: prop["name"] != ""
        )
        properties = F.transform(
            named, lambda prop: _property_struct(prop["name"], prop["value"])
        )
        return F.when(conf["_corrupt_record"].isNull(), properties)

    schema = "property array<struct<name string, value string>>, _corrupt_record string"
    return F.when(
        body.rlike(_CONF_DOCUMENT),
        let(F.from_xml(body, schema, _XML_OPTIONS), extract_properties),
    )


def _parse_html_properties(body: Column) -> Column:
    rows = F.transform(extract_html_rows(extract_html_table(body, "conf")), html_cells)
    return F.transform(
        F.filter(rows, lambda cells: F.size(cells) > 0),
        lambda cells: _property_struct(html_text(cells[0]), html_text(F.get(cells, 1))),
    )


def parse_config_pages(pages_df: DataFrame, once: bool = False) -> ParseResult:
    """Parse each valid XML or HTML page into a ``properties`` array of ``(key, value)`` structs.

    If ``once`` is true, valid pages and rejects come from a single materialized pass.
    """
    body = F.col("body")
    is_xml = F.col("kind") == "conf_xml"
    return split_invalid_pages(
        filter_job_pages(pages_df, "conf_xml", "conf_html"),
        F.when(is_xml, _parse_xml_properties(body)).otherwise(
            _parse_html_properties(body)
        ),
        [*JOB_KEY, "fetch_id", F.col("content").alias("properties")],
        once,
    )


def first_configs(configs: DataFrame, wanted: Sequence[str] | None = None) -> DataFrame:
    """Return the earliest valid page for each job, with null ``properties`` for non-Hive jobs.

    If ``wanted`` names any properties, all others are dropped before the shuffle.
    """
    properties = F.col("properties")
    selected = (
        F.filter(properties, lambda prop: prop["key"].isin(*wanted))
        if wanted
        else properties
    )
    hive_properties = F.when(
        F.array_contains(properties["key"], STATEMENT_KEY),
        let(selected, last_of_each_key),
    )
    return earliest_per_key(
        configs.withColumn("properties", hive_properties), JOB_KEY, ["fetch_id"]
    )


def explode_properties(configs: DataFrame) -> DataFrame:
    """Explode ``properties`` into one row per property."""
    properties = F.inline("properties").alias("property_name", "property_value")
    return configs.select(*JOB_KEY, properties, "fetch_id")


def first_statement_configs(configs: DataFrame) -> DataFrame:
    """Return the earliest valid page for each job, keeping only the Hive statement properties."""
    return first_configs(
        configs, [STATEMENT_KEY, DATABASE_KEY, USER_KEY, SUBMISSION_TIMES_KEY]
    )


def extract_hive_statements(jobs_df: DataFrame) -> DataFrame:
    """Return each Hive job's ``statement`` with its submission time, user and current database."""

    def get_property(name: str) -> Column:
        return F.try_element_at(F.map_from_entries("properties"), F.lit(name))

    submitted_ms = F.regexp_extract(
        get_property(SUBMISSION_TIMES_KEY), r"\d+", 0
    ).try_cast("long")
    return jobs_df.filter(F.col("properties").isNotNull()).select(
        *JOB_KEY,
        from_epoch_millis(F.coalesce(submitted_ms, F.lit(-1))).alias("ts"),
        fill_not_available(get_property(USER_KEY)).alias("user_name"),
        F.coalesce(get_property(DATABASE_KEY), F.lit("null")).alias("database"),
        get_property(STATEMENT_KEY).alias("statement"),
    )
