"""Match events against any number of table-driven conditions in a single query plan.

Each condition is evaluated once per distinct field value rather than once per event. Equality
predicates use an equi-join; the others run over hash-partitioned buckets of values. The results
are then joined back to the events.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.functions.patterns import anchor_pattern, case_insensitive_pattern
from wardlight.functions.text import ascii_lower, fill_not_available
from wardlight.session import materialize, measured

# Equality operators, each with the normalization applied to the text before comparison.
_EQUALITY_NORMALIZERS: dict[str, Callable[[Column], Column]] = {
    "eq": lambda text: text,
    "ieq": ascii_lower,
}
# Unlike regexp_like, regexp_instr recompiles a pattern only when it differs from the previous one.
_STRING_PREDICATES: dict[str, Callable[[Column, Column], Column]] = {
    "ne": lambda text, operand: text != operand,
    "contains": F.contains,
    "icontains": lambda text, operand: ascii_lower(text).contains(operand),
    "regex": lambda text, operand: F.regexp_instr(text, operand) > 0,
}
PATTERN_OPERATORS = ("regex", "iregex")
OPERATORS = (*_EQUALITY_NORMALIZERS, *_STRING_PREDICATES, "iregex")

_BUNDLES_PER_TASK = 16

# Takes events and returns one row per matching (event, rule) pair.
Matcher = Callable[[DataFrame], DataFrame]


def field_as_string(field: str) -> Column:
    """Cast a field to string for matching: booleans become "true" or "false", and null "NA"."""
    return fill_not_available(F.col(field).cast("string"))


def named_field_as_string(name: str, fields: Sequence[str]) -> Column:
    """Return the field named in column ``name`` as a string, or null if not in ``fields``."""
    return F.coalesce(
        *(F.when(F.col(name) == field, field_as_string(field)) for field in fields)
    )


def condition_error_checks(is_known: Callable[[Column], Column]) -> dict[str, Column]:
    """Build checks on ``conditions`` for a malformed ``condition`` or an invalid ``pattern``."""

    def is_malformed(condition: Column) -> Column:
        has_predicate = (
            condition["op"].isin(*OPERATORS) & condition["value"].isNotNull()
        )
        return ~(is_known(condition["field"]) & has_predicate).eqNullSafe(True)

    def has_invalid_pattern(condition: Column) -> Column:
        return (
            condition["op"].isin(*PATTERN_OPERATORS)
            & anchor_pattern(condition["value"]).isNull()
        )

    checks = {"condition": is_malformed, "pattern": has_invalid_pattern}
    return {reason: F.exists("conditions", check) for reason, check in checks.items()}


def passed_tests(
    values: DataFrame, tests: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Pair each distinct ``text`` in ``values`` with the ``outcome`` of every matching predicate.

    Each row of ``tests`` is a predicate with an ``op`` and an ``operand``. It applies only to
    values with the same ``scope`` columns.
    """
    num_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text, op = F.col("text"), F.col("op")
    values = values.distinct()
    normalized_by_op = F.map_from_arrays(
        F.lit(list(_EQUALITY_NORMALIZERS)),
        F.array(*(f(text) for f in _EQUALITY_NORMALIZERS.values())),
    )
    equality_keys = values.select(
        "*", F.explode(normalized_by_op).alias("op", "operand")
    )

    bucket_id = F.pmod(F.xxhash64(text), F.lit(num_partitions * _BUNDLES_PER_TASK))
    # Keep the partition key non-nullable. Otherwise Spark adds a null filter that the equality
    # branch lacks, and computes the distinct values separately for each branch.
    buckets = (
        values.withColumn(
            "_lane", F.zeroifnull((bucket_id % num_partitions).cast("int"))
        )
        .repartition(num_partitions, "_lane", *scope)
        .groupBy("_lane", *scope, bucket_id)
        .agg(F.collect_list(text).alias("_texts"))
    )
    replicated_predicates = tests.filter(op.isin(*_STRING_PREDICATES)).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )

    def is_match(value: Column) -> Column:
        operand = F.col("operand")
        return F.coalesce(
            *(
                F.when(op == name, predicate(value, operand))
                for name, predicate in _STRING_PREDICATES.items()
            )
        )

    columns = [*scope, "text", "outcome"]
    matches = buckets.join(replicated_predicates, ["_lane", *scope])
    matches = matches.withColumn(
        "text", F.explode(F.filter("_texts", is_match))
    ).select(columns)
    return (
        equality_keys.join(tests, [*scope, "op", "operand"])
        .select(columns)
        .union(matches)
    )


def build_condition_matcher(
    rules: DataFrame, key: str, enumerated: Sequence[str] = ()
) -> Matcher:
    """Build a matcher that joins each event to its ``site``'s rules whose ``conditions`` it meets.

    Conditions must be valid. They are ORed within a field and ANDed across fields. ``key`` uniquely
    identifies a rule. Rules are read eagerly, which can overlap with computing the events. The
    matcher scans the events several times, so they should be materialized.

    ``enumerated`` lists low-cardinality fields and never affects the result. These fields are
    evaluated together as a prefilter, so only candidate events look up the remaining fields.
    """
    rules = measured(rules)
    predicates = _build_predicates(rules, key, enumerated)
    fields = sorted(
        row.field for row in predicates.select("field").distinct().collect()
    ) or ["site"]
    prefilter_fields = [field for field in fields if field in enumerated]
    remaining_fields = [field for field in fields if field not in enumerated]

    def match(events: DataFrame) -> DataFrame:
        candidates = (
            _filter_candidate_events(events, predicates, prefilter_fields)
            if prefilter_fields
            else events
        )
        candidates = (
            _with_predicate_outcomes(candidates, predicates, remaining_fields)
            if remaining_fields
            else candidates
        )
        outcome_columns = candidates.columns[len(events.columns) :]
        matched = candidates.withColumn(
            key, F.explode(_fully_matched_outcomes(outcome_columns, "fields")["rule"])
        ).drop(*outcome_columns)
        return matched.join(rules.drop("site", "conditions"), key)

    return match


def _filter_candidate_events(
    events: DataFrame, tests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Keep events whose enumerated ``fields`` satisfy some rule, and add those rules' outcomes."""
    columns = list(dict.fromkeys(["site", *fields]))
    combinations = _with_predicate_outcomes(
        materialize(events.select(columns).distinct()), tests, fields
    )
    matched_outcomes = _fully_matched_outcomes(
        combinations.columns[len(columns) :], "enumerated"
    )
    # A rule with no condition on these fields may match any event from its site.
    sites = tests.groupBy("site").agg(
        (F.min("outcome.enumerated") == 0).alias("_wants_any")
    )
    candidates = combinations.join(sites, "site").filter(
        F.col("_wants_any") | (F.size(matched_outcomes) > 0)
    )
    join_key = F.struct(*columns)
    lookup = measured(
        candidates.select(join_key.alias("_kind"), matched_outcomes.alias("_suited"))
    )
    return events.join(lookup, join_key == F.col("_kind")).drop("_kind")


def _with_predicate_outcomes(
    df: DataFrame, tests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add one column per field with the outcomes of the predicates that its value satisfies."""
    join_keys = [
        F.struct(
            "site", F.lit(field).alias("field"), field_as_string(field).alias("text")
        )
        for field in fields
    ]
    matches = passed_tests(
        df.select(F.inline(F.array(*join_keys))), tests, ["site", "field"]
    )
    join_key = F.struct("site", "field", "text").alias("_value")
    lookup = measured(
        matches.groupBy(join_key).agg(F.collect_set("outcome").alias("_passed"))
    )
    for i, join_key in enumerate(join_keys):
        joined = df.join(lookup, join_key == F.col("_value"), "left")
        df = joined.drop("_value").withColumnRenamed("_passed", f"_passed{i}")
    return df


def _fully_matched_outcomes(outcome_columns: Sequence[str], count: str) -> Column:
    """Return the outcomes present in as many columns as their struct field ``count`` requires."""

    def filter_fully_matched(outcomes: Column) -> Column:
        return F.filter(
            outcomes,
            lambda outcome, i: F.get(outcomes, i + outcome[count] - 1) == outcome,
        )

    return let(
        F.sort_array(
            F.concat(*(F.coalesce(name, F.array()) for name in outcome_columns))
        ),
        filter_fully_matched,
    )


def _build_predicates(
    rules: DataFrame, key: str, enumerated: Sequence[str]
) -> DataFrame:
    """Build one predicate per condition, whose outcome holds the rule key and ``fields`` count.

    A rule's ``enumerated`` fields together count as one in ``fields`` and are also counted
    separately.
    """
    site_condition = F.expr("named_struct('field', 'site', 'op', 'eq', 'value', site)")
    conditions = F.when(F.size("conditions") > 0, F.col("conditions")).otherwise(
        F.array(site_condition)
    )
    condition_fields = F.array_distinct(conditions["field"])
    outcome = F.struct(
        F.col(key).alias("rule"), F.size(condition_fields).alias("fields")
    )
    if enumerated:
        num_enumerated = F.size(
            F.array_intersect(condition_fields, F.lit(list(enumerated)))
        )
        num_fields = (
            F.size(condition_fields)
            - num_enumerated
            + F.least(num_enumerated, F.lit(1))
        )
        outcome = outcome.withField("fields", num_fields).withField(
            "enumerated", num_enumerated
        )
    op, value = F.col("op"), F.col("value")
    operand = (
        F.when(op == "regex", anchor_pattern(value))
        .when(op == "iregex", case_insensitive_pattern(anchor_pattern(value)))
        .when(op.isin("ieq", "icontains"), ascii_lower(value))
        .otherwise(value)
    )
    exploded = rules.withColumn("outcome", outcome).select(
        "site", "outcome", F.inline(conditions)
    )
    normalized_op = F.when(op == "iregex", "regex").otherwise(op)
    return exploded.withColumns({"operand": operand, "op": normalized_op}).drop("value")
