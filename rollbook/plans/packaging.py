"""Jobs that move documents between forms: packing, sectioning, typing queued rows and full ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook import schema
from rollbook.operators import conform, ingest, merges, packing
from rollbook.plans.common import documents_of, table
from rollbook.settings import DEFAULT_AS_OF

# The raw tables that hold declared tables; the rest start empty.
HELD_TABLES = {
    "learners": "pupils",
    "attendance": "roll_marks",
    "summative_scores": "exam_marks",
    "fee_structure": "fee_items",
    "fee_payments": "fee_receipts",
    "lesson_plans": "lesson_plans",
}


def pack_snapshots(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, version: str = "1") -> DataFrame:
    return packing.pack_snapshots(documents_of(spark, data_dir), as_of, version)


def split_sections(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, version: str = "1") -> DataFrame:
    return packing.split_sections(documents_of(spark, data_dir), as_of, version)


def conform_change_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return conform.conform_change_rows(table(spark, data_dir, "change_log"), as_of)[0]


def ingest_school_documents(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per push module: rows normalised and rejected, and the table's size before and after the merge."""
    state = {name: table(spark, data_dir, raw) for name, raw in HELD_TABLES.items()}
    # The raw marks hold corrections too; the table has one row per learner and day.
    state["attendance"] = merges.merge_attendance(state["attendance"].limit(0), state["attendance"])[1].drop("marks")
    store, _ = merges.teacher_store(table(spark, data_dir, "teacher_pushes"))

    def empty(name: str) -> DataFrame:
        return spark.createDataFrame([], schema.ddl(name))

    _, _, report = ingest.ingest_all(state, documents_of(spark, data_dir), store, empty, as_of)
    return report
