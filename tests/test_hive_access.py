"""Tests for extracting table and column accesses from synthetic Hive statements."""

from collections import defaultdict

import pytest

from tests.support import at, data_dir, make_df, rows, collect_tuples
from wardlight.jobpages import hive_access
from wardlight.plans.jobpages.queries import (
    hive_access_extract,
    hive_nested_column_access,
)

LONG_VALUE_LIST = ", ".join(f"'value {i}'" for i in range(20_000))

# (statement, command, resource paths relative to the database)
FLAT_QUERY_CASES = [
    ("select * from t where a = 1", "SELECT", "t/*"),
    (
        "SeLeCt DISTINCT A, concat(b, ' from ', lower(c)) label FROM db.T;",
        "SELECT",
        "db.T/A db.T/b db.T/c",
    ),
    (
        "select count(*), 1, 'x' sys, null n, date '2024-01-01' from t group by a",
        "SELECT",
        "t",
    ),
    (
        "-- select z from u\nselect a /* , b */ from t where c = 'it\\'s from u'",
        "SELECT",
        "t/a",
    ),
    (
        "select x.a, Y.b as c, d from t x left outer join u as y on x.id = y.id",
        "SELECT",
        "t/a t/d u/b u/d",
    ),
    ("select a.phone from t a, u b where a.phone = b.phone", "SELECT", "t/phone u"),
    (
        "select t.*, d.u.b from t join d.u on f(t.a, u.a) join v using (k, j)",
        "SELECT",
        "t/* d.u/b v",
    ),
    (
        'select a * 3, m["k"] v, s.field, r[0].z, -b, sort from t limit 2',
        "SELECT",
        "t/a t/m t/s t/r t/b t/sort",
    ),
    (
        "select case when a is not null and b in (1, 2) then c else d end e from t",
        "SELECT",
        "t/a t/b t/c t/d",
    ),
    (
        "select cast(a as decimal(9, 2)), extract(year from b), 1e3, 2nd from t",
        "SELECT",
        "t/a t/b t/2nd",
    ),
    (
        "select sum(a) over (partition by b order by c desc nulls last"
        " rows between unbounded preceding and current row) total from t",
        "SELECT",
        "t/a t/b t/c",
    ),
    ("select `from`, x.`union` from `my`.`t` x", "SELECT", "my.t/from my.t/union"),
    (
        "insert overwrite table o partition (m=1) select a, b from t",
        "SELECT",
        "t/a t/b",
    ),
    (
        "from t insert into o select a insert into p select b where c > 1",
        "SELECT",
        "t/a t/b",
    ),
    ("create table o as select a, max(b) as c from t group by a", "SELECT", "t/a t/b"),
    ("select explode(m) as (k, v) from t", "SELECT", "t/m"),
    ("select a, json_tuple(j, 'x', 'y') as (x, y) from t", "SELECT", "t/a t/j"),
    ("select transform(a,b) using 'x' as c, d from t", "SELECT", "t/a t/b"),
    ("select transform(a) using 'x' as (c int, d string) from t", "SELECT", "t/a"),
    ("select minus, ssn from t", "SELECT", "t/minus t/ssn"),
    ("select ssn, minus from t", "SELECT", "t/minus t/ssn"),
    ("select a from t tablesample (10 percent) s", "SELECT", "t/a"),
    (f"select a from t where b in ({LONG_VALUE_LIST})", "SELECT", "t/a"),
    ("update t set a = f(b, c = 1), d = 2 where e = 3", "UPDATE", "t/a t/d"),
    ("delete from d.t where a = 1", "DELETE", "d.t"),
    (
        "create external table if not exists t (a int comment 'from u', b string)",
        "CREATE",
        "t",
    ),
    ("DROP TABLE IF EXISTS t", "DROP", "t"),
    ("alter table t drop partition (ds='2024')", "ALTER", "t"),
]

# (statement, base tables, columns that reach the output, columns that are only read)
NESTED_QUERY_CASES = [
    ("select s.a from (select a, b from t where c = 1) s", "t", "t/a", "t/b"),
    ("select n from (select x + y as m, upper(z) n from t) s", "t", "t/z", "t/x t/y"),
    ("select a from (select * from (select * from t) i) o", "t", "t/a", "t/*"),
    ("select * from (select a, 1 one from t) s", "t", "t/a", ""),
    ("select a from t union all select b from u", "t u", "t/a u/b", ""),
    ("select a from t minus select b from u", "t u", "t/a u/b", ""),
    ("select v from (select a, explode(m) as (k, v) from t) s", "t", "t/m", "t/a"),
    ("select d from (select transform(a) using 'x' as c, d from t) s", "t", "t/a", ""),
    ("(select a from t) union (select b from u)", "t u", "t/a u/b", ""),
    (
        "select a from (select a, b from t union select c, d from u) s",
        "t u",
        "t/a u/c",
        "t/b u/d",
    ),
    (
        "select a, p from t lateral view explode(split(b, ',')) v as p",
        "t",
        "t/a t/b",
        "",
    ),
    (
        "select w.q from t lateral view outer explode(b) v as k, p lateral view explode(p) w as q",
        "t",
        "t/b",
        "",
    ),
    ("select a from t where b in (select c from u)", "t u", "t/a", "u/c"),
    ("select a, (select max(c) from u) m from t", "t u", "t/a u/c", ""),
    (
        "with t as (select a, b from t), v as (select a k from t) select k from v",
        "t",
        "t/a",
        "t/b",
    ),
    (
        "select s.a, u.b from (select a from t) s join u on s.a = u.a",
        "t u",
        "t/a u/b",
        "",
    ),
    ("select count(*) from (select 1 from t) s", "t", "", "t"),
    ("select n from (select *, b + 1 as n from t) s", "t", "t/b", "t/*"),
    ("update t set a = 1 where b in (select c from u)", "t u", "t/a", "u/c"),
]

REJECTED_STATEMENTS = {
    "": "empty_statement",
    "-- all on one line select a from t": "empty_statement",
    "analyze table t compute statistics": "unsupported_statement",
    "insert into t values (1)": "unsupported_statement",
    "select a from t where b in (1, 2": "unbalanced_parentheses",
    "select a) from (t": "unbalanced_parentheses",
    "select 1": "no_table",
    "create database d": "no_table",
}


@pytest.fixture(scope="module")
def outlines(spark):
    schema = """
        site string, job_id string, ts timestamp, user_name string, database string,
        statement string"""
    statements = [case[0] for case in FLAT_QUERY_CASES + NESTED_QUERY_CASES] + list(
        REJECTED_STATEMENTS
    )
    records = [("north", sql[:200], at(), "ana", "db", sql) for sql in statements]
    return hive_access.parse_statements(make_df(spark, schema, records))


def group_by_statement(accesses_df):
    rows_by_statement = defaultdict(list)
    for row in rows(accesses_df):
        rows_by_statement[row["job_id"]].append(
            {**row, "resource": row["resource"].removeprefix("/db/")}
        )
    return rows_by_statement


@pytest.fixture(scope="module")
def accesses(outlines):
    return group_by_statement(hive_access.accesses(outlines.rows))


@pytest.fixture(scope="module")
def lineage(outlines):
    return group_by_statement(hive_access.column_lineage(outlines.rows))


def brief(value):
    return value[:50]


@pytest.mark.parametrize("statement, command, resources", FLAT_QUERY_CASES, ids=brief)
def test_flat_statement_accesses_and_lineage(
    accesses, lineage, statement, command, resources
):
    actual = accesses[statement[:200]]
    assert sorted(row["resource"] for row in actual) == sorted(resources.split())
    assert {(row["command"], row["is_partial"]) for row in actual} == {(command, False)}
    assert sorted(row["resource"] for row in lineage[statement[:200]]) == sorted(
        resources.split()
    )


@pytest.mark.parametrize(
    "statement, tables, exposed, only_read", NESTED_QUERY_CASES, ids=brief
)
def test_nested_statement_accesses_and_lineage(
    accesses, lineage, statement, tables, exposed, only_read
):
    table_accesses = sorted(
        (row["resource"], row["is_partial"]) for row in accesses[statement]
    )
    assert table_accesses == [(table, True) for table in tables.split()]
    expected = [(name, True) for name in exposed.split()] + [
        (name, False) for name in only_read.split()
    ]
    assert sorted(
        (row["resource"], row["reaches_output"]) for row in lineage[statement]
    ) == sorted(expected)


def test_invalid_or_unsupported_statements_are_rejected(outlines):
    assert (
        dict(collect_tuples(outlines.rejects, "statement", "reason"))
        == REJECTED_STATEMENTS
    )


def test_lineage_only_refines_partial_accesses_in_sample_data(spark):
    access_rows = rows(hive_access_extract(spark, data_dir("sf0.01")))
    lineage_rows = rows(hive_nested_column_access(spark, data_dir("sf0.01")))

    def to_access_key(row):
        resource = row["resource"]
        return row["job_id"], (
            "/".join(resource.split("/")[:3]) if row["is_nested"] else resource
        )

    assert {to_access_key(row) for row in lineage_rows} == {
        (row["job_id"], row["resource"]) for row in access_rows
    }
    nested_rows = [row for row in lineage_rows if row["is_nested"]]
    assert nested_rows and all(row["resource"].count("/") == 3 for row in nested_rows)
