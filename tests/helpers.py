"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "tenants", "pupils", "roll_marks", "exam_marks", "fee_items", "fee_receipts", "lesson_plans",
    "snapshot_pushes", "change_log", "teacher_pushes", "sub_payments", "payment_reviews",
    "parent_payments", "parent_reviews",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df: DataFrame, con, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"


def parsed(text):
    return None if text is None else json.loads(text)
