"""Applications that policies can monitor, and validation and selection of policy revisions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.logs.json_events import QUERY_LOG_SCHEMA, EventSchema
from wardlight.operators.timeline import Timeline
from wardlight.policies.conditions import condition_error_checks
from wardlight.sources.parsed import REASON_COLUMN, first_failure_reason

ACTIVE = "active"
DISABLED = "disabled"
INVALID = "invalid"


@dataclass(frozen=True)
class Application:
    """An event type, with the ``fields`` that policies may reference and its event key.

    Events also have ``site``, ``user_name`` and the timestamp ``ts``.
    ``identity`` lists the event key columns, which break ties between equal timestamps.
    ``millis`` names the epoch milliseconds column, if ``ts`` may not represent the time exactly.
    ``crowded`` indicates timestamp skew: events may lack a time, and those all share one timestamp.
    ``enumerated`` lists low-cardinality columns used to prefilter events.
    """

    name: str
    fields: Sequence[str]
    identity: Sequence[str] = ("line_id",)
    millis: str | None = None
    crowded: bool = False
    enumerated: Sequence[str] = ()

    def timeline(self, *keys: str) -> Timeline:
        """Return the ordering of this application's events, partitioned by ``keys``."""
        return Timeline(
            list(keys), "ts", self.identity, millis=self.millis, crowded=self.crowded
        )

    @classmethod
    def of_json_events(cls, schema: EventSchema) -> Application:
        """Create an application that exposes every schema field but the time field to policies."""
        field_names = [
            field.name for field in schema.fields if field.name != schema.time_field
        ]
        return cls(schema.log_type, field_names, millis=schema.time_field, crowded=True)


HDFS = Application(
    "hdfs",
    (
        "user_name",
        "host",
        "cmd",
        "src",
        "dst",
        "allowed",
        "sensitivity_type",
        "security_zone",
    ),
    identity=("line_id", "origin"),
    enumerated=("site", "cmd", "allowed", "sensitivity_type", "security_zone"),
)
HIVE = Application(
    "hive",
    ("user_name", "command", "resource", "sensitivity_type"),
    identity=("job_id", "resource"),
    crowded=True,
)
HBASE = Application(
    "hbase",
    ("user_name", "host", "request", "action", "scope", "status", "sensitivity_type"),
)
SECURITY = Application("security", ("user_name", "allowed"))
APPLICATIONS = (
    HDFS,
    HIVE,
    HBASE,
    SECURITY,
    Application.of_json_events(QUERY_LOG_SCHEMA),
)


def get_application(name: str) -> Application:
    """Look up a built-in application by name."""
    applications_by_name = {
        application.name: application for application in APPLICATIONS
    }
    if name not in applications_by_name:
        raise ValueError(
            f"unknown application {name!r}; known: {sorted(applications_by_name)}"
        )
    return applications_by_name[name]


def add_validation_status(rules: DataFrame, reason: Column) -> DataFrame:
    """Add each rule's validation failure ``reason``, if any, and the resulting ``status``."""
    status = (
        F.when(~F.col("enabled"), DISABLED)
        .when(F.isnull(REASON_COLUMN), ACTIVE)
        .otherwise(INVALID)
    )
    return rules.withColumn(REASON_COLUMN, reason).withColumn("status", status)


def check_revisions(
    revisions: DataFrame, applications: Sequence[Application] = APPLICATIONS
) -> DataFrame:
    """Validate each revision, adding its ``status``, failure ``reason`` and ``replaced_at``.

    ``replaced_at`` is the earliest ``modified_at`` of any higher revision, or null for the latest.
    """
    allowed_fields = F.coalesce(
        *(
            F.when(F.col("application") == app.name, F.lit(list(app.fields)))
            for app in applications
        )
    )

    def is_known_field(field: Column) -> Column:
        return F.array_contains(allowed_fields, field).eqNullSafe(True)

    has_count_config = F.col("min_count").isNotNull() & is_known_field(
        F.col("group_field")
    )
    reason = first_failure_reason(
        application=allowed_fields.isNull(),
        **condition_error_checks(is_known_field),
        window=F.col("window_sec").isNotNull()
        & ~((F.col("window_sec") > 0) & has_count_config),
    )
    higher_revisions_window = (
        Window.partitionBy("policy_id")
        .orderBy(F.desc("revision_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replaced_at = F.min("modified_at").over(higher_revisions_window)
    return add_validation_status(revisions, reason).withColumn(
        "replaced_at", replaced_at
    )


def newest_revisions(
    revisions: DataFrame, applications: Sequence[Application] = APPLICATIONS
) -> DataFrame:
    """Return the latest revision of each policy, with its validation status."""
    return check_revisions(revisions, applications).filter(
        F.col("replaced_at").isNull()
    )


def filter_by_status(
    validated: DataFrame, application: Application, status: str
) -> DataFrame:
    """Filter validated revisions by application and status."""
    return validated.filter(
        (F.col("application") == application.name) & (F.col("status") == status)
    )


def get_active_policies(revisions: DataFrame, application: Application) -> DataFrame:
    """Return the currently active policies for an application."""
    return filter_by_status(
        newest_revisions(revisions, [application]), application, ACTIVE
    )
