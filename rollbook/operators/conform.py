"""Typing queued row objects to their target table's declared columns.

Each upsert row is a JSON object of column → value sent by a device.  A
conformed row has every declared column of the target table: a supplied value
cast to the column type, an omitted column its declared default (``as_of``
for times), and an explicit null kept as null.  A row is rejected when a
supplied value cannot be cast, or when a column that may not be null ends up
null.  All tables are conformed in one pass per table with built-in casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schema
from rollbook.operators.replay import operations, queued_records
from rollbook.settings import DEFAULT_AS_OF

_COMPLEX = ("array<", "map<", "struct<")


def default_value(c: schema.Col, as_of: str) -> Column:
    """What an omitted column takes; null where none is declared."""
    if isinstance(c.default, schema.Clock):
        t = F.lit(as_of).cast("timestamp")
        return (t + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(c.default.days))) if c.default.days else t
    if c.default is None:
        return F.lit(None).cast(c.type)
    return F.lit(c.default).cast(c.type)


def _cast(text: Column, c: schema.Col) -> Column:
    if c.type.startswith(_COMPLEX):
        return F.from_json(text, c.type)
    return text.try_cast(c.type)


def conform_rows(ops: DataFrame, table: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) for the upsert operations of one declared table.

    ``rows``: seq, idx, the record's school (``record_school``) and the table's
    typed columns.  ``rejects``: seq, idx, record_school, table_name, rule and
    the row as sent.
    """
    cols = schema.TABLES[table]
    fields = F.col("fields")
    ups = ops.filter((F.col("type") == F.lit("upsert")) & (F.col("table_name") == F.lit(table))).withColumnRenamed("school_id", "record_school")
    typed = []
    problems = []
    for c in cols:
        sent = F.map_contains_key(fields, c.name)
        value = F.when(sent, _cast(fields[c.name], c)).otherwise(default_value(c, as_of))
        typed.append(value.alias(c.name))
        problems.append(F.when(sent & fields[c.name].isNotNull() & value.isNull(), F.lit(f"type:{c.name}")))
        if not c.nullable:
            problems.append(F.when(value.isNull(), F.lit(f"not_null:{c.name}")))
    checked = ups.select("seq", "idx", "record_school", "fields", *typed, F.array_compact(F.array(*problems)).alias("_problems"))
    ok = F.size("_problems") == 0
    rows = checked.filter(ok).drop("fields", "_problems")
    rejects = checked.filter(~ok).select(
        "seq", "idx", "record_school", F.lit(table).alias("table_name"), F.col("_problems")[0].alias("rule"),
        F.to_json("fields").alias("row"),
    )
    return rows, rejects


def _typed_row(table: str, as_of: str) -> tuple[Column, Column]:
    """(row JSON, problems) of one declared table for the ``fields`` of the current row."""
    fields = F.col("fields")
    typed, problems = [], []
    for c in schema.TABLES[table]:
        sent = F.map_contains_key(fields, c.name)
        value = F.when(sent, _cast(fields[c.name], c)).otherwise(default_value(c, as_of))
        typed.append(value.alias(c.name))
        problems.append(F.when(sent & fields[c.name].isNotNull() & value.isNull(), F.lit(f"type:{c.name}")))
        if not c.nullable:
            problems.append(F.when(value.isNull(), F.lit(f"not_null:{c.name}")))
    return F.to_json(F.struct(*typed), {"ignoreNullFields": "false"}), F.array_compact(F.array(*problems))


def conform_change_rows(log: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) over every pending upsert of the queue, in one pass over the queue.

    Rows of all tables come back together as (table_name, seq, idx,
    record_school, row): ``row`` is the conformed row as JSON, nulls written
    out.  Rejects carry the first rule broken; rows for a table the schema does
    not declare are rejected as 'unknown table'.
    """
    ops = operations(queued_records(log)).filter(F.col("type") == F.lit("upsert"))
    # Only tables that the queue names are compiled; there are at most as many as declared.
    named = ops.filter(F.col("table_name").isin(*schema.TABLES)).select("table_name").distinct().collect()
    row, problems = F.lit(None).cast("string"), F.array(F.lit("unknown table"))
    for table in sorted(r["table_name"] for r in named):
        hit = F.col("table_name") == F.lit(table)
        typed, broken = _typed_row(table, as_of)
        row, problems = F.when(hit, typed).otherwise(row), F.when(hit, broken).otherwise(problems)
    checked = ops.select(
        "table_name", "seq", "idx", F.col("school_id").alias("record_school"), "fields",
        row.alias("row"), problems.alias("_problems"),
    )
    ok = F.size("_problems") == 0
    rows = checked.filter(ok).select("table_name", "seq", "idx", "record_school", "row")
    rejects = checked.filter(~ok).select(
        "seq", "idx", "record_school", "table_name", F.col("_problems")[0].alias("rule"), F.to_json("fields").alias("row")
    )
    return rows, rejects
