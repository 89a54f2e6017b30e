"""Parse Linux host metrics from ``/proc`` files and system command output."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once, let
from wardlight.functions.documents import last_of_each_key
from wardlight.functions.numbers import (
    DECIMAL_PATTERN,
    array_sum,
    parse_decimal,
    percent,
    round_two_decimals,
)
from wardlight.functions.text import lines, words
from wardlight.functions.times import DAY
from wardlight.operators.running import previous_row, with_running_aggregates
from wardlight.operators.timeline import Timeline
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_rejects,
)

# Metric names by 1-based token position within a line.
LOAD_METRICS_BY_POSITION = {
    1: "cpu.loadavg.1min",
    2: "cpu.loadavg.5min",
    3: "cpu.loadavg.15min",
}
UPTIME_METRICS_BY_POSITION = {1: "uptime.uptime.day", 2: "uptime.idletime.day"}
NETWORK_METRICS_BY_POSITION = {
    1: "nic.receivedbytes",
    2: "nic.receivedpackets",
    3: "nic.receivederrs",
    4: "nic.receiveddrop",
    9: "nic.transmitbytes",
    10: "nic.transmitpackets",
    11: "nic.transmiterrs",
    12: "nic.transmitdrop",
}
IOSTAT_METRICS_BY_POSITION = {
    6: "disk.readrate",
    7: "disk.writerate",
    10: "disk.avgwaittime",
    12: "disk.utilization",
}
DF_METRICS_BY_POSITION = {2: "disk.disktotal", 3: "disk.diskused", 5: "disk.usage"}

# Parses the lines of a payload into an array of (metric, device, value) structs.
ProbeParser = Callable[[Column], Column]


def _sample_struct(metric: Column, device: Column, value: Column) -> Column:
    name = F.concat(F.lit("system."), metric)
    return F.struct(
        name.alias("metric"),
        device.cast("string").alias("device"),
        value.alias("value"),
    )


def _parse_positional_metrics(
    text: Column,
    metrics: Mapping[int, str],
    device: Column,
    parse_value: Callable[[Column], Column] = parse_decimal,
) -> Column:
    def to_samples(tokens: Column) -> Column:
        values = {
            name: parse_value(F.get(tokens, position - 1))
            for position, name in metrics.items()
        }
        return F.array(
            *(
                _sample_struct(F.lit(name), device, value)
                for name, value in values.items()
            )
        )

    return let(words(text), to_samples)


def _filter_by_pattern(rows: Column, pattern: str) -> Column:
    return F.filter(rows, lambda row: row.rlike(pattern))


def _flat_map(rows: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(rows, func))


def _deduplicate_by_key(rows: Column, key: Callable[[Column], Column]) -> Column:
    keyed_rows = F.transform(
        F.reverse(rows), lambda row: F.struct(key(row).alias("key"), row.alias("row"))
    )
    return let(keyed_rows, last_of_each_key)["row"]


def _leading_numbers_pattern(count: int) -> str:
    return rf"\A\s*(?:{DECIMAL_PATTERN}(?:\s+|\z)){{{count}}}"


def _memory(rows: Column) -> Column:
    pattern = rf"\A\s*([^\s:]+)\s*:\s*({DECIMAL_PATTERN})(?:\s+(\S+))?\s*\z"

    def parse_entry(row: Column) -> Column:
        name, amount, unit = (
            F.regexp_extract(row, pattern, group) for group in (1, 2, 3)
        )
        return F.struct(
            name.alias("key"), parse_decimal(amount).alias("amount"), unit.alias("unit")
        )

    def to_sample(entry: Column) -> Column:
        metric = F.concat_ws(
            ".", F.lit("memory"), entry["key"], F.nullif(entry["unit"], F.lit(""))
        )
        return _sample_struct(
            F.lower(F.translate(metric, "()", "")), F.lit("memory"), entry["amount"]
        )

    def to_samples(entries: Column) -> Column:
        def get_amount(name: str) -> Column:
            matches = F.filter(entries, lambda entry: entry["key"] == name)
            return F.try_element_at(matches, F.lit(-1))["amount"]

        used = (
            get_amount("MemTotal")
            - get_amount("MemFree")
            - get_amount("Buffers")
            - get_amount("Cached")
        )
        usage = _sample_struct(
            F.lit("memory.usage"),
            F.lit("memory"),
            percent(used, get_amount("MemTotal")),
        )
        return F.concat(F.transform(entries, to_sample), F.array(usage))

    return let(F.transform(_filter_by_pattern(rows, pattern), parse_entry), to_samples)


def _parse_load_average(rows: Column) -> Column:
    valid_rows = _filter_by_pattern(rows, _leading_numbers_pattern(3))
    return _flat_map(
        valid_rows,
        lambda row: _parse_positional_metrics(
            row, LOAD_METRICS_BY_POSITION, F.lit("cpu")
        ),
    )


def _parse_uptime(rows: Column) -> Column:
    def to_days(seconds: Column) -> Column:
        return round_two_decimals(parse_decimal(seconds) / DAY.total_seconds())

    valid_rows = _filter_by_pattern(rows, _leading_numbers_pattern(2))
    return _flat_map(
        valid_rows,
        lambda row: _parse_positional_metrics(
            row, UPTIME_METRICS_BY_POSITION, F.lit(None), to_days
        ),
    )


def _parse_network(rows: Column) -> Column:
    pattern = r"\A\s*(eth\d+):(\s*(?:\d+(?:\s+|\z)){12})"

    def to_samples(row: Column) -> Column:
        device, counters = (F.regexp_extract(row, pattern, group) for group in (1, 2))
        return let(
            device,
            lambda name: _parse_positional_metrics(
                counters, NETWORK_METRICS_BY_POSITION, name
            ),
        )

    return _flat_map(_filter_by_pattern(rows, pattern), to_samples)


def _parse_temperature(rows: Column) -> Column:
    pattern = rf"\A\s*(CPU\d+)\s+Temp\.\s*\|\s*({DECIMAL_PATTERN})"

    def to_sample(row: Column) -> Column:
        device, degrees = (F.regexp_extract(row, pattern, group) for group in (1, 2))
        return _sample_struct(F.lit("cpu.temp"), device, parse_decimal(degrees))

    return F.transform(_filter_by_pattern(rows, pattern), to_sample)


def _parse_disk_throughput(rows: Column) -> Column:
    """Parse the second of the two ``iostat`` reports; the first holds averages since boot."""

    def take_second_half(disk_rows: Column) -> Column:
        return F.filter(
            disk_rows, lambda _, index: index >= F.floor(F.size(disk_rows) / 2)
        )

    latest_report = let(_filter_by_pattern(rows, r"\Asd"), take_second_half)
    return _flat_map(
        latest_report,
        lambda row: _parse_positional_metrics(
            row, IOSTAT_METRICS_BY_POSITION, words(row)[0]
        ),
    )


def _parse_disk_space(rows: Column) -> Column:
    def extract_device(row: Column) -> Column:
        return F.regexp_replace(words(row)[0], r"\A/dev/|\d+\z", "")

    def to_samples(row: Column) -> Column:
        without_percent_sign = F.regexp_replace(row, r"\A((?:\S+\s+){4}[^\s%]*)%", "$1")
        return _parse_positional_metrics(
            without_percent_sign, DF_METRICS_BY_POSITION, extract_device(row)
        )

    return _flat_map(
        _deduplicate_by_key(_filter_by_pattern(rows, r"\A/dev/"), extract_device),
        to_samples,
    )


def _parse_disk_health(rows: Column) -> Column:
    def to_sample(tokens: Column) -> Column:
        metric = F.concat(F.lit("smartdisk."), F.lower(tokens[1]))
        return _sample_struct(
            metric, F.lit("smartdisk"), parse_decimal(F.element_at(tokens, -1))
        )

    return F.transform(
        _filter_by_pattern(rows, r"\A\s*\d+\s+\S"),
        lambda row: let(words(row), to_sample),
    )


SYSTEM_PARSERS: Mapping[str, ProbeParser] = {
    "meminfo": _memory,
    "loadavg": _parse_load_average,
    "uptime": _parse_uptime,
    "netdev": _parse_network,
    "temp": _parse_temperature,
}
DISK_PARSERS: Mapping[str, ProbeParser] = {
    "iostat": _parse_disk_throughput,
    "df": _parse_disk_space,
    "smart": _parse_disk_health,
}


def parse_host_probes(
    probes: DataFrame, parsers: Mapping[str, ProbeParser]
) -> ParseResult:
    """Parse probes whose ``kind`` is in ``parsers`` into one row per sample, in a single pass."""
    kind, payload = F.col("kind"), F.col("payload")
    parsed_samples = F.coalesce(
        *(
            F.when(kind == name, parser(lines(payload)))
            for name, parser in parsers.items()
        )
    )
    samples_df = with_columns_evaluated_once(
        probes.filter(kind.isin(*parsers)),
        samples=F.filter(parsed_samples, lambda sample: sample["value"].isNotNull()),
    )
    reject_reason = first_failure_reason(
        failed_poll=is_blank(payload), nothing_readable=F.size("samples") == 0
    )
    valid_df, rejects_df = split_rejects(samples_df, reject_reason, probes.columns)
    ts = F.col("polled_at").alias("ts")
    return ParseResult(
        valid_df.select("probe_id", "site", "host", ts, F.inline("samples")), rejects_df
    )


def cpu_usage(probes: DataFrame) -> DataFrame:
    """Compute CPU usage per core since boot, and per host (device "cpu") since the prior probe."""

    def parse_core(tokens: Column) -> Column:
        ticks = [tokens[index].cast("double") for index in range(1, 10)]
        total, idle = sum(ticks), ticks[3]
        busy = total - idle
        return F.struct(
            tokens[0].alias("device"), busy.alias("busy"), total.alias("total")
        )

    core_lines = _filter_by_pattern(
        lines("payload"), r"\A\s*cpu\d+(?:\s+\d+){9}(?:\s|\z)"
    )
    unique_cores = _deduplicate_by_key(
        F.transform(core_lines, words), lambda tokens: tokens[0]
    )
    samples_df = (
        with_columns_evaluated_once(
            probes.filter(F.col("kind") == "stat"),
            cores=F.transform(unique_cores, parse_core),
        )
        .filter(F.size("cores") > 0)
        .select("probe_id", "site", "host", F.col("polled_at").alias("ts"), "cores")
        .withColumns(
            {field: array_sum(f"cores.{field}") for field in ("busy", "total")}
        )
    )
    timeline = Timeline(["site", "host"], "ts", ["probe_id"])
    with_previous_df = with_running_aggregates(
        samples_df, timeline, before=previous_row(timeline, "busy", "total")
    )
    delta_cols = [
        (F.col(field) - F.coalesce(f"before.{field}", F.lit(0.0))).alias(field)
        for field in ("busy", "total")
    ]
    devices = F.concat(
        "cores", F.array(F.struct(F.lit("cpu").alias("device"), *delta_cols))
    )
    return with_previous_df.select(
        "probe_id", "site", "host", "ts", F.inline(devices)
    ).select(
        "probe_id",
        "device",
        "site",
        "host",
        "ts",
        percent(F.col("busy"), F.col("total")).alias("usage_pct"),
    )
