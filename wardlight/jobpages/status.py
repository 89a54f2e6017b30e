"""Parse application listings, job details and job counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once, let
from wardlight.functions.documents import (
    decode_entities,
    decode_json,
    html_cells,
    extract_html_table,
    html_text,
)
from wardlight.functions.numbers import parse_integer
from wardlight.functions.times import MINUTE, from_epoch_millis, add_duration
from wardlight.operators.ranking import earliest_per_key, latest_per_key
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_typed_rejects,
)

JOB_KEY = ["site", "job_id"]

# How long an application remains eligible for fetching after it finishes.
RECENT_JOB_WINDOW = 120 * MINUTE

# Map output column names to source JSON fields, for job progress and for counters.
PROGRESS_FIELDS = {
    "maps_total": "mapsTotal",
    "maps_completed": "mapsCompleted",
    "reduces_total": "reducesTotal",
    "reduces_completed": "reducesCompleted",
    "failed_map_attempts": "failedMapAttempts",
}
COUNTER_FIELDS = {
    "map_value": "mapCounterValue",
    "reduce_value": "reduceCounterValue",
    "total_value": "totalCounterValue",
}


def filter_job_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return pages of the given kinds that have a non-null ``job_id``."""
    return pages.filter(F.col("kind").isin(*kinds) & F.col("job_id").isNotNull())


def split_invalid_pages(
    pages: DataFrame,
    content: Column,
    output_columns: Sequence[Column | str] = ("*",),
    once: bool = False,
) -> ParseResult:
    """Add a ``content`` column and reject pages with a blank body or null content.

    ``output_columns`` and ``once`` are passed to
    :func:`~wardlight.sources.parsed.split_typed_rejects`.
    """
    reject_reason = first_failure_reason(
        empty_page=is_blank(F.col("body")), unreadable_page=F.isnull("content")
    )
    return split_typed_rejects(
        with_columns_evaluated_once(pages, content=content),
        reject_reason,
        pages.columns,
        output_columns,
        once,
    )


def _parse_json_fields(document: Column | str, *field_names: str) -> Column:
    return F.from_json(document, ", ".join(f"{name} string" for name in field_names))


def parse_listings(pages: DataFrame) -> ParseResult:
    """Extract running and recently finished MapReduce jobs from application listings."""
    entries = decode_json(F.col("body"), "struct<apps struct<app array<string>>>")[
        "apps"
    ]["app"]
    listings_df, rejects = split_invalid_pages(
        pages.filter(F.col("kind") == "app_list"), entries
    )
    apps_df = with_columns_evaluated_once(
        listings_df.select("site", "fetched_at", "fetch_id", F.posexplode("content")),
        app=_parse_json_fields(
            "col", "id", "user", "applicationType", "state", "finishedTime"
        ),
    )
    app = F.col("app")
    finished_at = from_epoch_millis(parse_integer(app["finishedTime"]))
    is_running_or_recent = (app["state"] == "RUNNING") | (
        finished_at > add_duration("fetched_at", -RECENT_JOB_WINDOW)
    )
    is_mapreduce_job = (app["applicationType"] == "MAPREDUCE") & app["id"].startswith(
        "application"
    )
    jobs_df = apps_df.filter(is_mapreduce_job & is_running_or_recent).select(
        "site",
        F.regexp_replace("app.id", r"\Aapplication", "job").alias("job_id"),
        F.col("app.user").alias("user_name"),
        "app.state",
        F.col("fetched_at").alias("first_seen"),
        "fetch_id",
        F.col("pos").alias("list_position"),
    )
    return ParseResult(jobs_df, rejects)


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate listing records, keeping the earliest for each job."""
    return earliest_per_key(
        sightings, JOB_KEY, ["first_seen", "fetch_id", "list_position"]
    )


def parse_details(pages: DataFrame) -> ParseResult:
    """Extract job state and progress from each valid detail page."""
    jobs = decode_json(F.col("body"), "struct<jobs struct<job array<string>>>")["jobs"][
        "job"
    ]
    field_names = [
        "name",
        "user",
        "state",
        "startTime",
        "finishTime",
        *PROGRESS_FIELDS.values(),
    ]
    valid_df, rejects = split_invalid_pages(
        filter_job_pages(pages, "detail_json"),
        _parse_json_fields(F.get(jobs, 0), *field_names),
    )

    def parse_int_field(field: str) -> Column:
        return parse_integer(F.col("content")[field])

    details_df = valid_df.select(
        *JOB_KEY,
        "fetch_id",
        F.col("content.name").alias("job_name"),
        F.col("content.user").alias("user_name"),
        "content.state",
        from_epoch_millis(F.nullifzero(parse_int_field("startTime"))).alias(
            "started_at"
        ),
        from_epoch_millis(F.nullifzero(parse_int_field("finishTime"))).alias(
            "finished_at"
        ),
        *(
            parse_int_field(field).try_cast("int").alias(name)
            for name, field in PROGRESS_FIELDS.items()
        ),
    )
    return ParseResult(details_df, rejects)


def newest_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest parsed page for each job, by ``fetch_id``."""
    return latest_per_key(parsed_pages, JOB_KEY, ["fetch_id"])


def _counter_struct(group: Column, name: Column, values: list[Column]) -> Column:
    parsed_values = (
        parse_integer(text).alias(column)
        for column, text in zip(COUNTER_FIELDS, values)
    )
    return F.struct(
        group.alias("counter_group"), name.alias("counter_name"), *parsed_values
    )


def _parse_json_counters(job_counters: Column) -> Column:
    counter_schema = ", ".join(
        f"{field} string" for field in ["name", *COUNTER_FIELDS.values()]
    )
    group_schema = f"counterGroupName string, counter array<struct<{counter_schema}>>"
    groups = F.from_json(job_counters, f"counterGroup array<struct<{group_schema}>>")[
        "counterGroup"
    ]

    def compact_or_empty(items: Column) -> Column:
        return F.coalesce(F.array_compact(items), F.array())

    def parse_group(group: Column) -> Column:
        def parse_counter(counter: Column) -> Column:
            values = [counter[field] for field in COUNTER_FIELDS.values()]
            return _counter_struct(group["counterGroupName"], counter["name"], values)

        return F.transform(compact_or_empty(group["counter"]), parse_counter)

    return F.flatten(F.transform(compact_or_empty(groups), parse_group))


def _parse_html_counters(table: Column) -> Column:
    link_pattern = r"""(?s)<(?i:a\b[^>]*\bhref)\s*=\s*["']([^">]*singlejobcounter[^">]*)["'][^>]*>"""

    def parse_counter(fragment: Column) -> Column:
        url_segments = F.split(F.regexp_extract(fragment, link_pattern, 1), "/")
        group = decode_entities(F.try_element_at(url_segments, F.lit(-2)))
        name = html_text(F.regexp_extract(fragment, r"(?s)>(.*?)</[aA]\s*>", 1))

        def build_counter(cells: Column) -> Column:
            cell_texts = (
                html_text(F.get(cells, index)) for index in range(len(COUNTER_FIELDS))
            )
            return _counter_struct(
                group, name, [F.translate(text, ", ", "") for text in cell_texts]
            )

        return let(html_cells(fragment), build_counter)

    fragments = F.split(table, r"(?=<[aA]\b[^>]*singlejobcounter)")
    return F.transform(
        F.filter(fragments, lambda fragment: fragment.rlike(link_pattern)),
        parse_counter,
    )


def parse_counter_pages(pages: DataFrame) -> ParseResult:
    """Extract a ``counters`` array from each valid JSON or HTML counter page."""
    body = F.col("body")
    is_json = F.col("kind") == "counters_json"
    raw_counters = decode_json(body, "struct<jobCounters string>")["jobCounters"]
    job_counters = let(raw_counters, lambda text: F.when(text.startswith("{"), text))
    valid_df, rejects = split_invalid_pages(
        filter_job_pages(pages, "counters_json", "counters_html"),
        F.when(is_json, job_counters).otherwise(extract_html_table(body, "counters")),
    )
    content = F.col("content")
    counters = F.when(is_json, _parse_json_counters(content)).otherwise(
        _parse_html_counters(content)
    )
    return ParseResult(
        valid_df.select(*JOB_KEY, "fetch_id", counters.alias("counters")), rejects
    )
