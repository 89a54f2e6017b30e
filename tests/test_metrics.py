"""Tests for extracting metrics from polled payloads and packed series. Payloads are synthetic."""

import json
import math

import pytest

from tests.samples import make_probe
from tests.support import at, make_df, collect_tuples
from wardlight.metrics import hosts, jmx, offsets, rules, series


@pytest.fixture
def probes(spark):
    def make_probes_df(*polls):
        return make_df(
            spark, "host_probes", [make_probe(n, *poll) for n, poll in enumerate(polls)]
        )

    return make_probes_df


def beans(*entries):
    return "namenode_jmx", json.dumps({"beans": entries})


def make_name_node_bean(name, **attributes):
    return {"name": jmx.NAME_NODE_BEAN_PREFIX + name, **attributes}


def test_only_numeric_attributes_of_monitored_beans_become_metrics(probes):
    ignored_attributes = {
        "tagged": 1,
        "Flag": True,
        "None": None,
        "Text": "NaN",
        "List": [1],
        "Map": {"a": 1},
    }
    parsed = jmx.parse_bean_probes(
        probes(
            beans(
                {
                    "name": "HADOOP:service=Name Node,name=Rpc",
                    "tag.Context": "r p c",
                    "Calls": "2.5",
                    **ignored_attributes,
                },
                7,
                {
                    "name": "java.lang:name=Eden=1,type=Pool",
                    "tag.Context": "",
                    "Used": 1e3,
                },
                {"name": "java.nio:type=Buffer", "Count": 1},
                {"name": "hadoop:broken", "Count": 1},
            ),
            ("namenode_jmx", '{"beans": [{"name": "hadoop:a=b", "N": 1, "N": 2}]}'),
            ("namenode_jmx", '{"beans": {}}'),
            ("namenode_jmx", None),
        )
    )
    assert collect_tuples(
        jmx.flatten_beans(parsed.rows), "probe_id", "bean_pos", "metric", "value"
    ) == [
        (0, 0, "hadoop.namenode.rpc.calls", 2.5),
        (0, 2, "hadoop.eden=1.pool.used", 1000.0),
        (1, 0, "hadoop.b.n", 2.0),
    ]
    assert collect_tuples(parsed.rejects, "probe_id", "reason") == [
        (2, "unreadable_beans"),
        (3, "failed_poll"),
    ]


def test_invalid_input_drops_only_the_affected_derived_metric(probes):
    jmx_poll = beans(
        make_name_node_bean(
            "FSNamesystemState", FSState="safeMode", CapacityUsed=1, CapacityTotal=0
        ),
        make_name_node_bean("FSNamesystemState", FSState="Operational"),
        make_name_node_bean(
            "JvmMetrics",
            MemHeapUsedM="1",
            MemHeapMaxM=3,
            MemNonHeapUsedM=2,
            MemNonHeapMaxM=-1,
        ),
        make_name_node_bean(
            "NameNodeInfo", JournalTransactionInfo='{"MostRecentCheckpointTxId": "9"}'
        ),
    )
    derived_df = jmx.derive_name_node_metrics(
        jmx.parse_bean_probes(probes(jmx_poll)).rows
    )
    assert collect_tuples(derived_df, "metric", "value") == [
        ("hadoop.namenode.fsnamesystemstate.fsstate", 1.0),
        ("hadoop.namenode.journaltransaction.mostrecentcheckpointtxid", 9.0),
        ("hadoop.namenode.jvm.memheapusedusage", 33.33),
        ("hadoop.namenode.jvm.memnonheapusedusage", -200.0),
    ]


def test_master_state_counts_use_latest_probe_per_host_and_minute(spark):
    def make_ha_state_poll(ha_state):
        return beans(make_name_node_bean("FSNamesystem", **{"tag.HAState": ha_state}))

    polls = [
        ("a", make_ha_state_poll("active")),
        ("a", ("namenode_jmx", None)),
        ("b", make_ha_state_poll("Active")),
        ("c", make_ha_state_poll("active")),
    ]
    probe_rows = [
        make_probe(n, *poll, host=host) for n, (host, poll) in enumerate(polls)
    ]
    counts_df = jmx.count_master_states(make_df(spark, "host_probes", probe_rows))
    assert collect_tuples(
        counts_df, "total_hosts", "active_hosts", "standby_hosts", "failed_hosts"
    ) == [(3, 1, 1, 1)]


def test_cpu_usage_compares_with_previous_valid_probe(probes):
    usage_df = hosts.cpu_usage(
        probes(
            (
                "stat",
                "cpu 9 9 9 9 9 9 9 9 9\ncpu0 1 0 0 7 0 0 0 0 0 99\ncpu0 5 5 5 5 5 5 5 5 5",
            ),
            ("stat", "cpu0 1 2 3"),
            ("stat", "cpu0 4 0 0 8 0 0 0 0 0"),
            ("stat", "cpu0 4 0 0 8 0 0 0 0 0"),
        )
    )
    assert collect_tuples(usage_df, "probe_id", "device", "usage_pct") == [
        (0, "cpu", 12.5),
        (0, "cpu0", 12.5),
        (2, "cpu", 75.0),
        (2, "cpu0", 33.33),
        (3, "cpu", None),
        (3, "cpu0", 33.33),
    ]


def test_parses_system_probes(probes):
    parsed = hosts.parse_host_probes(
        probes(
            (
                "meminfo",
                "MemTotal: 800 kB\r\nActive(anon):\t5 kB\nHuge_Total:  0\nbroken line",
            ),
            ("uptime", "129600.0  432"),
            ("temp", "CPU1 Temp.   | 79 degrees C | ok\nCPU2 Temp. | no reading"),
            ("loadavg", "permission denied"),
        ),
        hosts.SYSTEM_PARSERS,
    )
    assert collect_tuples(parsed.rows, "metric", "device", "value") == [
        ("system.cpu.temp", "CPU1", 79.0),
        ("system.memory.activeanon.kb", "memory", 5.0),
        ("system.memory.huge_total", "memory", 0.0),
        ("system.memory.memtotal.kb", "memory", 800.0),
        ("system.uptime.idletime.day", None, 0.01),
        ("system.uptime.uptime.day", None, 1.5),
    ]
    assert collect_tuples(parsed.rejects, "probe_id", "reason") == [
        (3, "nothing_readable")
    ]


def test_parses_disk_probes(probes):
    parsed = hosts.parse_host_probes(
        probes(
            ("iostat", "Device\nsda 0 0 0 0 1\nsda 0 0 0 0 2 x\nsdb 0 0 0 0 3"),
            ("df", "/dev/sda1 9 - 0 41% /\n/dev/sda2 1 1 1 1% /var\ntmpfs 1 1 1 1%"),
            ("smart", "ID# NAME\n  9 Power_On_Hours x 12\n10 Spin_Up 3h\n11"),
        ),
        hosts.DISK_PARSERS,
    )
    assert collect_tuples(parsed.rows, "metric", "device", "value") == [
        ("system.disk.disktotal", "sda", 9.0),
        ("system.disk.readrate", "sda", 2.0),
        ("system.disk.readrate", "sdb", 3.0),
        ("system.disk.usage", "sda", 41.0),
        ("system.smartdisk.power_on_hours", "smartdisk", 12.0),
    ]


def test_consumer_lag_uses_latest_valid_probes(probes):
    def make_consumed_offsets_poll(**partition_offsets):
        return "consumed_offsets", json.dumps(
            {"topic": "t", "group": "g", "offsets": partition_offsets}
        )

    lag_df = offsets.consumer_lag(
        probes(
            make_consumed_offsets_poll(partition_9=1),
            make_consumed_offsets_poll(
                partition_0=12, partition_1=5, partition_2=5, other=1
            ),
            make_consumed_offsets_poll(partition_0="13"),
            ("consumed_offsets", '{"topic": "t", "offsets": {"partition_0": 1}}'),
            ("latest_offsets", '{"topic": "t", "offsets": {"0": 10, "1": -1}}'),
            ("latest_offsets", '{"topic": "t", "offsets": {"0": 99'),
        )
    )
    assert collect_tuples(lag_df, "partition_no", "latest_offset", "lag_messages") == [
        (0, 10, -2),
        (1, -1, -1),
        (2, None, None),
    ]


def test_unpack_range_includes_points_from_rows_starting_before_the_range(spark):
    series_rows = [
        {
            "row_id": 1,
            "metric": "m",
            "ts": at(-90),
            "points": [1.0, 2.0, 3.0, None, math.inf, 6.0],
        },
        {"row_id": 2, "metric": "m", "ts": at(), "points": None},
        {"row_id": 3, "metric": "other", "ts": at(), "points": [1.0]},
    ]
    packed_df = make_df(spark, "metric_series", series_rows)
    points_df = series.unpack_range(packed_df, "m", at(30), at(210))
    assert collect_tuples(points_df, "point_no", "ts", "value") == [
        (2, at(30), 3.0),
        (4, at(150), math.inf),
    ]
    with pytest.raises(ValueError, match="metric name"):
        series.unpack_range(packed_df, "", at(), at(60))


def test_sudden_changes_compare_truncated_values_within_per_rule_time_limits(spark):
    readings = [
        (rules.FAILOVER_STATE, 0, 1.0),
        (rules.FAILOVER_STATE, 1, 1.9),
        (rules.FAILOVER_STATE, 11, 0.0),
        (rules.FAILOVER_STATE, 11, 2.0),
        (rules.LIVE_DATA_NODES, 0, 20.0),
        (rules.LIVE_DATA_NODES, 1, 20.0),
        (rules.LIVE_DATA_NODES, 6, 15.9),
    ]
    events = [
        {
            "event_id": n,
            "site": "north",
            "host": "nn1",
            "metric": metric,
            "ts": at(minutes=minute),
            "value": value,
        }
        for n, (metric, minute, value) in enumerate(readings)
    ]
    changes_df = rules.sudden_changes(
        series.readings(make_df(spark, "metric_events", events))
    )
    assert collect_tuples(changes_df, "rule_name", "first_id", "second_id") == [
        ("ha_flip", 1, 2),
        ("ha_flip", 2, 3),
        ("node_drop", 5, 6),
    ]
