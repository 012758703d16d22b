"""Checking school documents against the tables: records a table would refuse, and records that never arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schema

# What each target table needs of a record: columns that may not be null and columns with declared values.
REQUIRED = {
    "attendance": ["learner_id", "adm"],
    "fee_payments": ["learner_id", "adm"],
    "summative_scores": ["learner_id", "adm"],
    "cocurricular_assignments": ["learner_id", "adm"],
    "pending_payments": ["adm", "payment_id", "txn_ref"],
    "library_loans": ["adm", "book_key"],
    "school_events": ["title", "event_date"],
}
LISTED = {"attendance": "status", "fee_payments": "mode", "pending_payments": "status", "library_loans": "status"}

_SCORE_ITEM = ["term", "exam_period_key", "subject", "task_name"]


def _item(target: str) -> Column:
    """What tells a record from others of its learner."""
    if target == "attendance":
        return F.col("date").cast("string")
    if target == "summative_scores":
        return F.concat_ws("/", *_SCORE_ITEM)
    return F.col("position").cast("string")


def with_broken_rules(rows: DataFrame, target: str, tenants: DataFrame) -> DataFrame:
    """``rows`` with ``rules``, the list of rules of the target table that each breaks; empty where it is accepted."""
    broken = [F.when(F.col(c).isNull(), f"missing:{c}") for c in REQUIRED[target]]
    if target in LISTED:
        column = next(c for c in schema.TABLES[target] if c.name == LISTED[target])
        broken.append(F.when(~F.col(column.name).isin(*column.allowed), f"domain:{column.name}"))
    broken.append(F.when(F.col("_school").isNull(), "reference:school_id"))
    schools = tenants.select(F.col("id").alias("_school")).distinct()
    return (
        rows.join(schools, F.col("school_id") == F.col("_school"), "left")
        .withColumn("rules", F.array_compact(F.array(*broken))).drop("_school")
    )


def refused_records(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per record and rule it breaks, from the checked rows of each target table."""
    parts = [
        rows.select(
            F.lit(target).alias("target"), "school_id", (F.col("adm") if "adm" in rows.columns else F.lit(None).cast("string")).alias("adm"),
            _item(target).alias("item"), F.explode("rules").alias("rule"),
        )
        for target, rows in checked.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _records(learners: DataFrame, attendance: DataFrame, scores: DataFrame) -> DataFrame:
    """Learners' names and grades, marks and scores alike: (entity, school_id, adm, fields, value)."""

    def part(rows: DataFrame, entity: str, fields: list[Column], value: str) -> DataFrame:
        return rows.select(F.lit(entity).alias("entity"), "school_id", "adm", F.array(*fields).alias("fields"), F.col(value).cast("string").alias("value"))

    return reduce(DataFrame.unionByName, [
        part(learners, "learner", [F.lit("name")], "name"),
        part(learners, "learner", [F.lit("grade")], "grade"),
        part(attendance, "attendance", [F.col("date").cast("string")], "status"),
        part(scores, "score", [F.col(c) for c in ["academic_year", *_SCORE_ITEM]], "raw_score"),
    ])


def unsynced_records(documents: tuple[DataFrame, DataFrame, DataFrame], stored: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Document records that the tables lack ('missing') or hold with other values only ('different').

    Both arguments are (learners, attendance, scores).  A stored row that no
    document mentions gives nothing, and repeated stored rows change nothing.
    """
    key = ["entity", "school_id", "adm", "fields"]
    known = _records(*stored).withColumnRenamed("value", "stored").withColumn("known", F.lit(True))
    return (
        _records(*documents).join(known, key, "left").groupBy(*key, "value")
        .agg(F.count("known").alias("known"), F.bool_or(F.col("known") & F.col("stored").eqNullSafe(F.col("value"))).alias("equal"))
        .where("not coalesce(equal, false)")
        .select(
            "entity", "school_id", "adm", F.array_join("fields", "/").alias("item"),
            F.when(F.col("known") > 0, "different").otherwise("missing").alias("state"), F.col("value").alias("document_value"),
        )
    )
