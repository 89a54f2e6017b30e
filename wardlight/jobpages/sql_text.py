"""Column expressions that extract table and column names from Hive SQL text.

This uses pattern matching rather than a full grammar, since it only needs to recognise identifiers.
A statement is first normalised to space-separated tokens, with comments removed and every literal
replaced by ``0``. Subqueries are then extracted into numbered blocks, which leaves each block flat
enough for regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.binding import let
from wardlight.functions.patterns import regexp_extract_or_null
from wardlight.functions.text import ascii_lower

BLOCK_PREFIX = "#"
STAR = "*"

# Replaces whitespace inside quoted identifiers, because spaces delimit tokens.
_SPACE_PLACEHOLDER = "\x01"

_IDENTIFIER_PART = r"(?:`[^`]*+`|[\p{L}\p{N}_]++)"
_COMMENT = r"--[^\n]*+|/\*.*?(?:\*/|\z)"
_STRING = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'?|"[^"\\]*+(?:\\.[^"\\]*+)*+"?"""
_NUMBER = r"\d++(?:\.\d*+)?(?:e[+-]?\d++)?(?:bd|[lsyd])?(?![\p{L}\p{N}_])"
_TOKEN = rf"(?is){_COMMENT}|{_STRING}|{_NUMBER}|\.?{_IDENTIFIER_PART}(?:\.(?:{_IDENTIFIER_PART}|\*))*+|\S"

_IDENTIFIER = r"(?!0 )[`\p{L}\p{N}_]\S*+"
# Apart from "union", these are also valid column names, so they only match when a query follows.
_SET_OPERATOR = rf"(?:union|(?:intersect|except|minus)(?=(?: all| distinct)? (?:select |{BLOCK_PREFIX}\d)))"
_CLAUSE = r"(?:select|from|where|having|limit|window|insert|(?:group|order|sort|cluster|distribute) by)"
_UNTIL_NEXT_CLAUSE = rf"( .*?)(?<= )(?={_CLAUSE} |\z)"

# Keywords that precede an operand, and keywords that are never a column name or an alias.
_KEYWORDS_BEFORE_OPERAND = (
    "all|and|between|by|case|distinct|div|else|like|not|or|regexp|rlike|then|when"
)
_NON_COLUMN_KEYWORDS = (
    f"{_KEYWORDS_BEFORE_OPERAND}|current|current_date|current_timestamp|end|exists|false|in|interval|null"
    "|range|rows|true|unbounded"
)
_NON_ALIAS_KEYWORDS = (
    "anti|cross|full|inner|join|lateral|left|on|outer|right|semi|set|using"
)

_COLUMN = (
    rf"(?i)(?<=(?:\A| [-+*/%=<>!&|^~(\[{{;,]| (?:{_KEYWORDS_BEFORE_OPERAND})) )"
    rf"(?!(?:{_NON_COLUMN_KEYWORDS}) )({_IDENTIFIER}) (?![({{0] |by )"
)
_OUTPUT_NAME = rf"(?i)(?:\A|[\w`)\]])(?<! (?:{_KEYWORDS_BEFORE_OPERAND})) (?!(?:{_NON_COLUMN_KEYWORDS}) )({_IDENTIFIER}|\*) \z"
_SOURCE = (
    rf"(?i)(?:\A| ,| join)(?: [({{])* ({BLOCK_PREFIX}\d+|{_IDENTIFIER})(?: tablesample \([^()]*\))?"
    rf"(?: as)?(?: (?!(?:{_NON_ALIAS_KEYWORDS}) )({_IDENTIFIER}))?"
)
_ALIAS_LIST = r"(?i) as \( ([^()]*) \) \z"
_SCRIPT_OUTPUTS = r"(?i) using 0 as (?:\( )?(.*) \z"
_LATERAL_VIEW = (
    r"(?i) lateral view(?: outer)?( \S+ \([^()]*\) )(\S+)(?: as (\S+(?: , \S+)*))?"
)
_DDL_TABLE = (
    r"(?i)\A (?:create|drop|alter) (?:\w+ ){0,3}?(?:table|view) (?:if (?:not )?exists )?"
    rf"({_IDENTIFIER})"
)


def _extract_all(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _flat_map(elements: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(elements, func))


def _unquote(name: Column) -> Column:
    return F.translate(name, f"{_SPACE_PLACEHOLDER}`", " ")


def normalize_statement(statement: Column) -> Column:
    """Normalise a statement to space-separated tokens, with a leading and a trailing space."""

    def normalize_token(token: Column) -> Column:
        is_literal = token.rlike(rf"""(?i)\A(?:['"]|\..|{_NUMBER}\z)""")
        return F.when(is_literal, "0").otherwise(
            F.regexp_replace(token, r"\s", _SPACE_PLACEHOLDER)
        )

    tokens = F.filter(
        _extract_all(statement, _TOKEN, 0),
        lambda token: ~token.rlike(r"\A(?:--|/\*|;)"),
    )
    return F.concat(
        F.lit(" "), F.array_join(F.transform(tokens, normalize_token), " "), F.lit(" ")
    )


def statement_type(text: Column) -> Column:
    """Return the statement type, or null. Any statement that reads via a select list is a SELECT."""
    is_select = text.rlike(
        r"(?i)\A (?:select |(?:with|from|insert|create|\()(?= ).* select )"
    )
    keywords = ("UPDATE", "DELETE", "CREATE", "DROP", "ALTER")
    other_types = (
        F.when(text.rlike(rf"(?i)\A {keyword} "), keyword) for keyword in keywords
    )
    return F.coalesce(F.when(is_select, "SELECT"), *other_types)


def extract_query_blocks(text: Column) -> Column:
    """Return the text of every subquery, innermost first, followed by the outermost statement.

    A block references its nested blocks as ``#<index>``. Inside other parentheses, commas and
    clause keywords become ";" and nested parentheses become braces. Returns null if the parentheses
    are unbalanced.
    """

    def consume_segment(state: Column, segment: Column) -> Column:
        stack, blocks = state["unclosed"], state["blocks"]
        remainder = F.substr(segment, F.lit(2))
        inner, outer = F.get(stack, 0), F.get(stack, 1)
        is_block = (F.size(stack) == 2) | inner.rlike(
            rf"(?i)\A (?:select |with |from |{BLOCK_PREFIX}\d+ (?:{_SET_OPERATOR} |\z))"
        )
        masked = F.regexp_replace(
            F.translate(inner, ",()", ";{}"), f"(?i) {_CLAUSE} ", " ; "
        )
        replacement = F.when(
            is_block, F.concat(F.lit(BLOCK_PREFIX), F.size(blocks))
        ).otherwise(F.concat(F.lit("("), masked, F.lit(")")))
        popped_state = _parser_state(
            F.array_prepend(
                F.slice(stack, 3, F.size(stack)),
                F.concat(outer, replacement, remainder),
            ),
            F.when(is_block, F.array_append(blocks, inner)).otherwise(blocks),
        )
        pushed_state = _parser_state(F.array_prepend(stack, remainder), blocks)
        return F.when(segment.startswith("("), pushed_state).otherwise(popped_state)

    def finish(state: Column) -> Column:
        root_reference = F.concat(
            F.lit(BLOCK_PREFIX), F.size(state["blocks"]) - 1, F.lit(" ")
        )
        return F.when(state["unclosed"] == F.array(root_reference), state["blocks"])

    text = F.regexp_replace(text, r"(?i) (extract \() \w+ from ", " $1 ")
    segments = F.split(F.concat(F.lit("("), text, F.lit(") ")), r"(?<= )(?=[()] )")
    empty_state = _parser_state(F.array(F.lit("")), F.array())
    initial_state = empty_state.cast(
        "struct<unclosed array<string>, blocks array<string>>"
    )
    return F.aggregate(segments, initial_state, consume_segment, finish)


def _parser_state(stack: Column, blocks: Column) -> Column:
    return F.struct(stack.alias("unclosed"), blocks.alias("blocks"))


def is_compound(blocks: Column) -> Column:
    """Return whether a statement has a subquery, a set operation or a lateral view."""
    return (F.size(blocks) > 1) | blocks[0].rlike(
        rf"(?i) (?:{_SET_OPERATOR}|lateral view) "
    )


def branches(block: Column) -> Column:
    """Split a block on set operators, expanding a bare block reference to ``select * from #n``."""
    operands = F.split(block, rf"(?i)(?<= ){_SET_OPERATOR}(?: all| distinct)?(?= )")
    bare_block_pattern = (
        rf"(?i)\A(?: (?:insert|create) (?:(?!select )\S+ )*?| )({BLOCK_PREFIX}\d+ )\z"
    )
    return F.transform(
        operands,
        lambda operand: F.regexp_replace(
            operand, bare_block_pattern, " select * from $1"
        ),
    )


def extract_ctes(blocks: Column) -> Column:
    """Return a ``(name, block)`` pair for each CTE defined in a WITH clause."""
    cte_pattern = rf"(?i) (?:with|,) ({_IDENTIFIER}) as {BLOCK_PREFIX}(\d+)"
    text = F.array_join(blocks, "")
    return F.zip_with(
        _extract_all(text, cte_pattern, 1),
        _extract_all(text, cte_pattern, 2),
        lambda name, block_index: F.struct(
            ascii_lower(_unquote(name)).alias("name"),
            block_index.cast("int").alias("block"),
        ),
    )


def sources(branch: Column, block_index: Column, ctes: Column) -> Column:
    """Return the relations that a branch reads or modifies, as ``(source, handles)`` structs.

    ``source`` is a table name as written or a ``#<block>`` reference. ``handles`` holds the
    lower-case qualifiers that column references may use for it.
    """

    def resolve_source(identifier: Column, alias: Column) -> Column:
        table = _unquote(identifier)
        name = ascii_lower(table)
        matching_ctes = F.filter(
            ctes, lambda item: (item["name"] == name) & (item["block"] < block_index)
        )
        cte_reference = F.concat(
            F.lit(BLOCK_PREFIX), F.array_max(matching_ctes["block"])
        )
        qualifiers = F.when(
            alias != "", F.array(ascii_lower(_unquote(alias)))
        ).otherwise(F.array(name, F.substring_index(name, ".", -1)))
        return F.struct(
            F.coalesce(cte_reference, table).alias("source"),
            qualifiers.alias("handles"),
        )

    source_clause = F.coalesce(
        regexp_extract_or_null(branch, r"(?i)\A update( .*? )set "),
        regexp_extract_or_null(branch, rf"(?i)(?<! distinct) from{_UNTIL_NEXT_CLAUSE}"),
        F.concat(F.lit(" "), regexp_extract_or_null(branch, _DDL_TABLE)),
        F.lit(""),
    )
    return let(
        F.regexp_replace(source_clause, _LATERAL_VIEW, ""),
        lambda text: F.zip_with(
            _extract_all(text, _SOURCE, 1),
            _extract_all(text, _SOURCE, 2),
            resolve_source,
        ),
    )


def _split_select_list(listed: Column) -> Column:
    """Split a select list into items, with one item per output of a script or table function."""

    def expand_aliases(item: Column) -> Column:
        call = F.regexp_replace(item, _ALIAS_LIST, " ")
        aliases = _extract_all(
            regexp_extract_or_null(item, _ALIAS_LIST), rf"(?:\A|; )({_IDENTIFIER})"
        )
        aliased_items = F.transform(
            aliases, lambda name: F.concat(call, F.lit("as "), name, F.lit(" "))
        )
        return F.coalesce(aliased_items, F.array(item))

    script_outputs = F.translate(
        regexp_extract_or_null(listed, _SCRIPT_OUTPUTS), ",()", ";"
    )
    with_alias_list = F.concat(
        F.regexp_replace(listed, _SCRIPT_OUTPUTS, " as ( "),
        script_outputs,
        F.lit(" ) "),
    )
    return _flat_map(
        F.split(F.coalesce(with_alias_list, listed), r"(?<= ),(?= )"), expand_aliases
    )


def items(branch: Column) -> Column:
    """Return the text of each select item or UPDATE assignment target in a branch."""
    select_lists = _extract_all(
        branch, rf"(?i) select(?: distinct| all)?{_UNTIL_NEXT_CLAUSE}"
    )
    select_items = _flat_map(select_lists, _split_select_list)
    assignments = F.regexp_extract(
        branch, rf"(?i)\A update .*? set{_UNTIL_NEXT_CLAUSE}", 1
    )
    return F.concat(
        select_items, _extract_all(assignments, rf"(?:\A| ,)( {_IDENTIFIER} )=")
    )


def mentions(item: Column) -> Column:
    """Return the column references in a select item, including their qualifiers."""
    return F.when(item == f" {STAR} ", F.array(F.lit(STAR))).otherwise(
        F.transform(_extract_all(item, _COLUMN), _unquote)
    )


def output_name(item: Column) -> Column:
    """Return a select item's lower-case output name: "*" for a star, or null if it is unnamed."""
    return ascii_lower(
        F.substring_index(_unquote(regexp_extract_or_null(item, _OUTPUT_NAME)), ".", -1)
    )


def referenced_columns(branch: Column) -> Column:
    """Return the columns referenced by a branch's select items or assignment targets."""
    return _flat_map(items(branch), mentions)


def subquery_outputs(item: Column) -> Column:
    """Return a wildcard ``(source, column)`` pair for each subquery in a select item."""
    return F.transform(
        _extract_all(item, rf" ({BLOCK_PREFIX}\d+)"),
        lambda block: F.struct(block.alias("source"), F.lit(STAR).alias("column")),
    )


def resolve_lateral_views(columns: Column, branch: Column) -> Column:
    """Replace columns generated by a branch's lateral views with the views' input columns."""

    def resolve_view(references: Column, view: Column) -> Column:
        call, alias, outputs = (
            F.regexp_extract(view, _LATERAL_VIEW, group) for group in (1, 2, 3)
        )
        generated_columns = F.split(ascii_lower(_unquote(outputs)), " , ")

        def resolve_column(column: Column) -> Column:
            name = ascii_lower(column)
            is_generated = F.array_contains(generated_columns, name) | name.startswith(
                F.concat(ascii_lower(alias), F.lit("."))
            )
            return (
                F.when(is_generated, mentions(call))
                .when(column == STAR, F.array_append(mentions(call), column))
                .otherwise(F.array(column))
            )

        return _flat_map(references, resolve_column)

    views = F.reverse(_extract_all(branch, _LATERAL_VIEW, 0))
    return F.aggregate(views, columns.cast("array<string>"), resolve_view)


def resolve_column_sources(column: Column, candidate_sources: Column) -> Column:
    """Return the ``(source, column)`` pairs that a column reference may resolve to.

    A qualified column resolves to the source with that qualifier. Any other reference, including a
    struct field, is attributed to every source because table schemas are not available.
    """

    def make_pair(source: Column, path: Column) -> Column:
        name = F.substring_index(path, ".", 1)
        return F.struct(source["source"].alias("source"), name.alias("column"))

    def resolve_qualified(source: Column) -> Column:
        matching_qualifiers = F.filter(
            source["handles"],
            lambda name: ascii_lower(column).startswith(F.concat(name, F.lit("."))),
        )
        return make_pair(
            source, F.substr(column, F.length(F.get(matching_qualifiers, 0)) + 2)
        )

    qualified_pairs = F.filter(
        F.transform(candidate_sources, resolve_qualified),
        lambda p: p["column"].isNotNull(),
    )
    fallback_pairs = F.transform(
        candidate_sources, lambda source: make_pair(source, column)
    )
    return let(
        qualified_pairs,
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(fallback_pairs),
    )
