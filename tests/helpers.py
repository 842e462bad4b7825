"""Comparing Spark results with DuckDB reference SQL and with brute-force results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sensor_log", "sensor_rules", "submissions", "outbox_readings")


def duckdb_on(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    """Order rows by their exact (non-float) values first and by floats last.

    Floats from different engines may differ in their last bits, so they only
    break ties that the exact columns leave open.
    """
    exact, approximate = [], []
    for v in row:
        if v is None:
            exact.append((0, ""))
        elif isinstance(v, float):
            approximate.append((2, "") if math.isnan(v) else (1, f"{v:+.6e}"))
        elif isinstance(v, (int, bool)):
            exact.append((1, f"{int(v):+024d}"))
        else:
            exact.append((1, repr(v)))
    return exact + approximate


def values_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, columns, expected_rows, *, ordered=False, label=""):
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(exp), f"{label}: {len(got)} rows from Spark, {len(exp)} expected"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, gv, ev in zip(columns, g, e):
            assert values_equal(gv, ev), f"{label}: row {i} column {c}: {gv!r} != {ev!r}\n{g}\n{e}"


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain('formatted')`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)
