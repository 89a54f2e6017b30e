"""Explicit input table schemas, which avoid reading Parquet footers for schema inference."""

_JOB_RUN_FIELDS = """
    ts timestamp, site string, cluster string, queue string, user_name string, job_name string,
    status string, num_maps int, num_reduces int, bytes_read bigint, duration_ms bigint,
    cpu_sec double, slack_sec double"""

SCHEMAS = {
    "hdfs_audit_log": """
        line_id bigint, site string, msg_key string, received_at timestamp, line string""",
    "service_log": """
        line_id bigint, site string, source_host string, log_type string, received_at timestamp,
        line string""",
    "job_pages": """
        fetch_id bigint, site string, fetched_at timestamp, kind string, job_id string,
        body string""",
    "host_probes": """
        probe_id bigint, site string, cluster string, host string, kind string,
        polled_at timestamp, payload string""",
    "metric_events": """
        event_id bigint, topic string, site string, cluster string, host string, component string,
        metric string, ts timestamp, received_at timestamp, value double""",
    "metric_series": """
        row_id bigint, metric string, site string, application string, host string, ts timestamp,
        points array<double>""",
    "job_runs": f"run_id bigint, {_JOB_RUN_FIELDS}",
    "job_run_changes": f"""
        change_id bigint, op string, changed_at timestamp, changed_by string, run_id bigint,
        {_JOB_RUN_FIELDS}""",
    "resource_catalog": """
        resource_id bigint, site string, kind string, resource string, owner_name string,
        size_bytes bigint""",
    "sensitivity_rules": """
        rule_id bigint, site string, kind string, resource string, sensitivity_type string""",
    "ip_zones": "entry_id bigint, iphost string, security_zone string, updated_at timestamp",
    "alert_policies": """
        revision_id bigint, policy_id string, site string, application string,
        modified_at timestamp, enabled boolean,
        conditions array<struct<field string, op string, value string>>,
        window_sec int, group_field string, min_count int, alert_dedup_min int,
        email_dedup_min int, notifications string""",
    "metric_rules": """
        rule_id bigint, rule_name string, site string, enabled boolean,
        conditions array<struct<field string, op string, value string>>, formula string,
        group_field string, window_kind string, window_size int, measure string,
        compare_op string, threshold double, alert_dedup_min int, email_dedup_min int,
        notifications string""",
    "topic_records": """
        topic string, partition_no int, msg_offset bigint, received_at timestamp,
        headers array<struct<key string, value binary>>, value binary""",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
}
