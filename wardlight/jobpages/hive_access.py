"""Extract table and column accesses from Hive statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.text import ascii_lower
from wardlight.jobpages import sql_text
from wardlight.jobpages.sql_text import BLOCK_PREFIX, STAR
from wardlight.jobpages.status import JOB_KEY
from wardlight.session import materialize
from wardlight.sources.parsed import (
    ParseResult,
    first_failure_reason,
    is_blank,
    split_typed_rejects,
)


def _is_physical_table(source: Column) -> Column:
    return ~source.startswith(BLOCK_PREFIX)


def _resource_path(table: Column | str, column: Column | str) -> Column:
    return F.concat_ws("/", F.lit(""), "database", table, column).alias("resource")


def parse_statements(statements: DataFrame, once: bool = False) -> ParseResult:
    """Parse each statement into its ``command``, ``branches`` and referenced physical ``tables``.

    A branch is one flat query, ``(block, text, sources)``; the outermost block comes last.
    With ``once``, parsed rows and rejects are computed in a single materialised pass.
    """

    def parse_block(block: Column, block_index: Column) -> Column:
        def parse_branch(text: Column) -> Column:
            sources = sql_text.sources(text, block_index, F.col("_defined"))
            return F.struct(
                block_index.alias("block"), text.alias("text"), sources.alias("sources")
            )

        return F.transform(sql_text.branches(block), parse_branch)

    normalized_sql = F.col("_words")
    blocks = F.col("_blocks")
    parsed_df = with_columns_evaluated_once(
        statements, _words=sql_text.normalize_statement(F.col("statement"))
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        command=sql_text.statement_type(normalized_sql),
        _blocks=sql_text.extract_query_blocks(normalized_sql),
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df.withColumn("_defined", sql_text.extract_ctes(blocks)),
        branches=F.flatten(F.transform(blocks, parse_block)),
        is_partial=sql_text.is_compound(blocks),
    )
    tables = F.array_distinct(
        F.filter(F.flatten("branches.sources")["source"], _is_physical_table)
    )
    reject_reason = first_failure_reason(
        empty_statement=is_blank(normalized_sql),
        unsupported_statement=F.isnull("command"),
        unbalanced_parentheses=blocks.isNull(),
        no_table=F.size("tables") == 0,
    )
    parsed_df = parsed_df.withColumn("tables", tables)
    output_columns = parsed_df.drop(
        "statement", "_words", "_blocks", "_defined"
    ).columns
    return split_typed_rejects(
        parsed_df, reject_reason, statements.columns, output_columns, once
    )


def accesses(outlines: DataFrame) -> DataFrame:
    """Return one row per statement and accessed resource.

    A resource is ``/db/table/column``, or ``/db/table`` if none of the table's columns are used.
    Statements with subqueries, unions or lateral views are reported at table level only and flagged
    ``is_partial``; use :func:`column_lineage` to resolve their columns.
    """
    branch = F.col("branches")[0]
    source_columns = F.transform(
        sql_text.referenced_columns(branch["text"]),
        lambda column: sql_text.resolve_column_sources(column, branch["sources"]),
    )
    resolved_df = with_columns_evaluated_once(
        outlines,
        columns=F.when(F.col("is_partial"), F.array()).otherwise(
            F.flatten(source_columns)
        ),
    )
    resources = F.array_union(
        F.transform(
            "columns", lambda pair: _resource_path(pair["source"], pair["column"])
        ),
        F.transform(
            F.array_except("tables", "columns.source"),
            lambda table: _resource_path(table, F.lit(None)),
        ),
    )
    return resolved_df.select(
        *JOB_KEY,
        F.explode(resources).alias("resource"),
        "ts",
        "user_name",
        "command",
        "is_partial",
    )


def _build_column_lineage(outlines: DataFrame) -> DataFrame:
    """Return one lineage edge per block ``output`` and upstream ``(source, column)`` pair."""
    branches_df = outlines.select(
        *JOB_KEY,
        F.element_at("branches.block", -1).alias("last_block"),
        F.posexplode("branches").alias("branch_no", "branch"),
    )
    branches_df = with_columns_evaluated_once(
        branches_df, items=sql_text.items(F.col("branch.text"))
    )
    branches_df = branches_df.withColumn(
        "own_names", F.transform("items", sql_text.output_name)
    )

    # Union columns match by position and take the first branch's names, unless a star makes the
    # positions unknown.
    block_window = Window.partitionBy(*JOB_KEY, "branch.block").orderBy("branch_no")
    first_branch_names = F.first("own_names").over(block_window)
    has_star = F.exists(
        F.concat(first_branch_names, "own_names"), lambda name: name.eqNullSafe(STAR)
    )
    named_df = branches_df.withColumn(
        "names", F.when(has_star, F.col("own_names")).otherwise(first_branch_names)
    )

    item, branch = F.col("item"), F.col("branch")
    columns = sql_text.resolve_lateral_views(sql_text.mentions(item), branch["text"])
    source_columns = F.transform(
        columns,
        lambda column: sql_text.resolve_column_sources(column, branch["sources"]),
    )
    return named_df.select("*", F.posexplode("items").alias("position", "item")).select(
        *JOB_KEY,
        F.concat(F.lit(BLOCK_PREFIX), branch["block"]).alias("block"),
        (branch["block"] == F.col("last_block")).alias("is_outermost"),
        F.get("names", "position").alias("output"),
        "names",
        F.inline(
            F.array_union(F.flatten(source_columns), sql_text.subquery_outputs(item))
        ),
    )


def column_lineage(outlines: DataFrame) -> DataFrame:
    """Return the physical columns that each statement selects, at any nesting depth.

    Columns are traced through subqueries, CTEs, unions, stars and lateral views, using one join per
    nesting level. ``reaches_output`` distinguishes columns that feed the statement's result from
    those read only by an inner query. A table with no selected columns gets a table-level row.
    """
    outlines = materialize(outlines)
    edges_df = materialize(_build_column_lineage(outlines))
    references_df = edges_df.select(
        *JOB_KEY, "source", "column", F.col("is_outermost").alias("reaches_output")
    )
    resolved_df = references_df.filter(_is_physical_table(F.col("source")))
    while not (
        unresolved_df := references_df.filter(~_is_physical_table(F.col("source")))
    ).isEmpty():
        references_df = materialize(_resolve_lineage_step(unresolved_df, edges_df))
        resolved_df = resolved_df.union(
            references_df.filter(_is_physical_table(F.col("source")))
        )

    columns_df = resolved_df.groupBy(*JOB_KEY, "source", "column").agg(
        F.bool_or("reaches_output").alias("reaches_output")
    )
    tables_df = outlines.drop("branches").withColumn("source", F.explode("tables"))
    return tables_df.join(columns_df, [*JOB_KEY, "source"], "left").select(
        *JOB_KEY,
        _resource_path("source", "column"),
        "ts",
        "user_name",
        "command",
        F.col("is_partial").alias("is_nested"),
        F.coalesce("reaches_output", F.lit(False)).alias("reaches_output"),
    )


def _resolve_lineage_step(unresolved_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each reference to a block's output with that output's direct upstream columns."""
    requested_column = F.col("asked")
    output_column = F.col("output")
    via_star = (output_column == STAR) & (F.col("column") == STAR)
    is_explicit_output = F.array_contains(
        "names", ascii_lower(requested_column)
    ).eqNullSafe(True)
    return (
        unresolved_df.withColumnsRenamed({"source": "block", "column": "asked"})
        .join(edges_df, [*JOB_KEY, "block"])
        .filter(
            (requested_column == STAR)
            | (output_column == ascii_lower(requested_column))
            | (via_star & ~is_explicit_output)
        )
        .withColumn(
            "column", F.when(via_star, requested_column).otherwise(F.col("column"))
        )
        .select(unresolved_df.columns)
        .distinct()
    )
