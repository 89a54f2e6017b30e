"""Parse metrics and HA states from the JMX beans published by master daemons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once, let
from wardlight.functions.documents import decode_json, json_members
from wardlight.functions.numbers import indicator, parse_decimal, percent
from wardlight.functions.times import MINUTE, period_start
from wardlight.operators.unions import union_with_source_name
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_rejects,
)

NAME_NODE_KIND = "namenode_jmx"
MANAGER_KIND = "rm_info"
NAME_NODE_BEAN_PREFIX = "Hadoop:service=NameNode,name="

# Bean names have the form domain:k=v,k=v. Only the hadoop and java.lang domains are monitored.
_MONITORED_BEAN_PATTERN = (
    r"(?i)\A(?:hadoop|java\.lang):[^=,]++=[^,]*+(?:,[^=,]++=[^,]*+)*+\z"
)
_PROBE_COLUMNS = ["probe_id", "site", "host", "ts"]


def _extract_beans(payload: Column) -> Column:
    """Extract each bean as a JSON string; null if the payload is malformed or lacks ``beans``."""
    return decode_json(payload, "struct<beans array<string>>")["beans"]


def _extract_bean_attributes(
    beans: Column | str, name: str, *attributes: str
) -> Column:
    """Extract ``attributes`` as a struct of strings from the first NameNode bean named ``name``."""
    matching_beans = F.filter(
        beans,
        lambda bean: F.get_json_object(bean, "$.name") == NAME_NODE_BEAN_PREFIX + name,
    )
    return F.from_json(
        F.get(matching_beans, 0), ", ".join(f"`{attr}` string" for attr in attributes)
    )


def parse_bean_probes(probes: DataFrame, *passthrough_cols: str) -> ParseResult:
    """Parse NameNode probes into rows with a ``beans`` array and a ``ts`` timestamp.

    ``passthrough_cols`` are retained and propagate to the metrics built from these rows.
    """
    payload = F.col("payload")
    decoded_df = with_columns_evaluated_once(
        probes.filter(F.col("kind") == NAME_NODE_KIND), beans=_extract_beans(payload)
    )
    reject_reason = first_failure_reason(
        failed_poll=is_blank(payload), unreadable_beans=F.isnull("beans")
    )
    valid_df, rejects_df = split_rejects(decoded_df, reject_reason, probes.columns)
    renamed_df = valid_df.withColumnRenamed("polled_at", "ts")
    return ParseResult(
        renamed_df.select(*_PROBE_COLUMNS, *passthrough_cols, "beans"), rejects_df
    )


def flatten_beans(parsed_probes: DataFrame) -> DataFrame:
    """Return one metric per numeric attribute, named ``hadoop.<property values>.<attribute>``."""
    probe_cols = parsed_probes.drop("beans").columns
    beans_df = parsed_probes.select(
        *probe_cols, F.posexplode("beans").alias("bean_pos", "bean")
    )
    beans_df = with_columns_evaluated_once(
        beans_df, members=json_members(F.col("bean"))
    )
    attribute_map = F.map_from_entries("members")
    name, context = (
        F.try_element_at(attribute_map, F.lit(key)) for key in ("name", "tag.Context")
    )

    def to_name_segment(key_property: Column) -> Column:
        property_value = F.split(key_property, "=", 2)[1]
        return F.when(
            key_property.startswith("name=") & (context != ""), context
        ).otherwise(property_value)

    segments = F.transform(F.split(F.split(name, ":", 2)[1], ","), to_name_segment)
    prefix = F.concat(
        F.lit("hadoop."), F.replace(F.array_join(segments, "."), F.lit(" "))
    )
    attributes_df = (
        beans_df.filter(name.rlike(_MONITORED_BEAN_PATTERN))
        .select(*probe_cols, "bean_pos", prefix.alias("prefix"), "members")
        .select(
            *probe_cols,
            "bean_pos",
            "prefix",
            F.inline("members").alias("attribute", "text"),
        )
    )
    metrics_df = attributes_df.filter(~F.col("attribute").startswith("tag")).select(
        "probe_id",
        "bean_pos",
        "attribute",
        *probe_cols[1:],
        F.lower(F.concat_ws(".", "prefix", "attribute")).alias("metric"),
        parse_decimal(F.col("text")).alias("value"),
    )
    return metrics_df.filter(F.col("value").isNotNull())


def derive_name_node_metrics(parsed_probes: DataFrame) -> DataFrame:
    """Derive safe mode, HA state, memory and capacity usage and journal transaction IDs per probe.

    A missing or unparseable attribute drops only the metrics that depend on it.
    """
    probe_cols = parsed_probes.drop("beans").columns
    memory_areas = ("MemHeap", "MemNonHeap")
    memory_attrs = [
        f"{area}{size}M"
        for area in memory_areas
        for size in ("Used", "Committed", "Max")
    ]
    beans_df = with_columns_evaluated_once(
        parsed_probes,
        system=_extract_bean_attributes("beans", "FSNamesystem", "tag.HAState"),
        state=_extract_bean_attributes(
            "beans", "FSNamesystemState", "FSState", "CapacityUsed", "CapacityTotal"
        ),
        jvm=_extract_bean_attributes("beans", "JvmMetrics", *memory_attrs),
        info=_extract_bean_attributes(
            "beans", "NameNodeInfo", "JournalTransactionInfo"
        ),
    )

    def usage_pct(used_col: str, total_col: str) -> Column:
        return percent(parse_decimal(F.col(used_col)), parse_decimal(F.col(total_col)))

    metric_exprs = {
        "fsnamesystem.hastate": indicator(F.col("system")["tag.HAState"] != "active"),
        "fsnamesystemstate.fsstate": indicator(F.col("state.FSState") == "safeMode"),
        "fsnamesystemstate.capacityusage": usage_pct(
            "state.CapacityUsed", "state.CapacityTotal"
        ),
    }
    for area in memory_areas:
        for size in ("Used", "Committed"):
            metric_exprs[f"jvm.{area}{size}usage"] = usage_pct(
                f"jvm.{area}{size}M", f"jvm.{area}MaxM"
            )
    for txid_key in ("LastAppliedOrWrittenTxId", "MostRecentCheckpointTxId"):
        raw_txid = F.get_json_object("info.JournalTransactionInfo", f"$.{txid_key}")
        metric_exprs[f"journaltransaction.{txid_key}"] = parse_decimal(raw_txid)

    samples = [
        F.struct(
            F.lit(f"hadoop.namenode.{name.lower()}").alias("metric"),
            value.alias("value"),
        )
        for name, value in metric_exprs.items()
    ]
    metrics_df = beans_df.select(*probe_cols, F.inline(F.array(*samples))).filter(
        F.col("value").isNotNull()
    )
    return metrics_df.select("probe_id", "metric", *probe_cols[1:], "value")


def count_master_states(probes: DataFrame) -> DataFrame:
    """Count active, standby and failed masters per cluster, component and minute.

    Each host's state comes from its latest probe in that minute.
    """
    payload = F.col("payload")
    is_name_node = F.col("kind") == NAME_NODE_KIND
    namesystem = let(
        _extract_beans(payload),
        lambda beans: _extract_bean_attributes(beans, "FSNamesystem", "tag.HAState"),
    )
    cluster_info = decode_json(payload, "struct<clusterInfo struct<haState string>>")[
        "clusterInfo"
    ]
    is_active = F.when(is_name_node, namesystem["tag.HAState"] == "active").otherwise(
        cluster_info["haState"] == "ACTIVE"
    )
    states_df = probes.filter(
        F.col("kind").isin(NAME_NODE_KIND, MANAGER_KIND)
    ).withColumns(
        {
            "component": F.when(is_name_node, "namenode").otherwise("resourcemanager"),
            "minute_start": period_start("polled_at", MINUTE),
            "is_active": is_active,
        }
    )
    group_keys = ["site", "cluster", "component", "minute_start"]
    host_states_df = states_df.groupBy(*group_keys, "host").agg(
        F.max_by("is_active", "probe_id").alias("is_active")
    )
    return host_states_df.groupBy(*group_keys).agg(
        F.count("*").alias("total_hosts"),
        F.count_if("is_active").alias("active_hosts"),
        F.count_if(~F.col("is_active")).alias("standby_hosts"),
        F.count_if(F.isnull("is_active")).alias("failed_hosts"),
    )


def parse_metric_events(probes: DataFrame) -> ParseResult:
    """Union bean metrics, derived metrics and master counts into the monitors' event schema.

    Counts are cluster-level, so their ``host`` is set to the cluster name. Event IDs are content
    hashes, so the same probes always produce the same events.
    """
    parsed_df, rejects_df = parse_bean_probes(probes, "cluster")
    metrics_by_topic = {
        "beans": flatten_beans(parsed_df),
        "derived": derive_name_node_metrics(parsed_df),
    }
    host_metrics_df = union_with_source_name(metrics_by_topic, "topic").withColumn(
        "component", F.lit("namenode")
    )
    states = ("total", "active", "standby", "failed")
    count_cols = (
        F.col(f"{state}_hosts").cast("double").alias(state) for state in states
    )
    cluster_metrics_df = (
        count_master_states(probes)
        .select(
            "site",
            "cluster",
            "component",
            F.col("minute_start").alias("ts"),
            *count_cols,
        )
        .unpivot(["site", "cluster", "component", "ts"], list(states), "state", "value")
        .withColumn(
            "metric",
            F.format_string("hadoop.%s.hastate.%s.count", "component", "state"),
        )
        .withColumns({"host": F.col("cluster"), "topic": F.lit("masters")})
    )
    key_cols = ["topic", "site", "cluster", "host", "component", "metric", "ts"]
    events_df = host_metrics_df.unionByName(
        cluster_metrics_df, allowMissingColumns=True
    ).select(
        F.xxhash64("probe_id", "bean_pos", "attribute", *key_cols).alias("event_id"),
        *key_cols,
        F.col("ts").alias("received_at"),
        "value",
    )
    return ParseResult(events_df, rejects_df)
