"""Change data capture (CDC): applying a change feed to a keyed table, and diffing snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREATE = "CREATE"
UPDATE = "UPDATE"
DELETE = "DELETE"
OPERATIONS = (CREATE, UPDATE, DELETE)


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str = "change_id",
    operation_col: str = "op",
) -> DataFrame:
    """Apply a change feed to ``target_df`` in ``sequence_col`` order.

    CREATE replaces the whole row, UPDATE upserts its non-null columns, and DELETE removes the row.
    Other operations are ignored, and duplicate changes are idempotent. A key's changes are
    collapsed by partial aggregation, because only the last CREATE or DELETE and each column's
    latest value since then matter.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    op = F.col(operation_col)

    def get_latest_value(field: str) -> Column:
        versioned_value = F.struct(
            F.col(sequence_col).alias("at"), F.col(field).alias("value")
        )
        sets_field = (op != DELETE) & F.col(field).isNotNull()
        return F.max_by(versioned_value, F.when(sets_field, F.col(sequence_col))).alias(
            f"_new_{field}"
        )

    net_changes_df = (
        changes_df.filter(op.isin(*OPERATIONS))
        .groupBy(*keys)
        .agg(
            F.max(F.when(op != UPDATE, F.col(sequence_col))).alias("_reset_at"),
            F.max_by(op == DELETE, sequence_col).alias("_deleted"),
            *map(get_latest_value, value_cols),
        )
    )

    def resolve_value(field: str) -> Column:
        latest = F.col(f"_new_{field}")
        reset_at = F.col("_reset_at")
        patched_value = F.coalesce(latest["value"], field)
        value_since_reset = F.when(latest["at"] >= reset_at, latest["value"])
        return (
            F.when(reset_at.isNull(), patched_value)
            .otherwise(value_since_reset)
            .alias(field)
        )

    merged_df = target_df.join(net_changes_df, list(keys), "full").filter(
        ~F.col("_deleted").eqNullSafe(True)
    )
    return merged_df.select(*keys, *map(resolve_value, value_cols)).select(
        target_df.columns
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per "added", "deleted" or "changed" key, listing the changed columns."""
    value_cols = sorted(name for name in old_df.columns if name not in keys)
    before, after = F.col("_before"), F.col("_after")
    joined_df = old_df.select(*keys, F.struct(*value_cols).alias("_before")).join(
        new_df.select(*keys, F.struct(*value_cols).alias("_after")), list(keys), "full"
    )
    in_both = before.isNotNull() & after.isNotNull()
    changed_cols = [
        F.when(in_both & ~before[name].eqNullSafe(after[name]), name)
        for name in value_cols
    ]
    change_kind = (
        F.when(in_both, "changed").when(before.isNull(), "added").otherwise("deleted")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys,
        change_kind.alias("change_kind"),
        F.array_compact(F.array(*changed_cols)).alias("changed_columns"),
    )
