"""Export jobs: a folder's tables written back as the client's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import exports
from rollbook.plans.common import table


def export_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_learners(table(spark, data_dir, "pupils"))


def export_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_lessons(table(spark, data_dir, "lesson_plans"))


def export_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_attendance(table(spark, data_dir, "roll_marks"))


def export_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_scores(table(spark, data_dir, "exam_marks"))


def export_fee_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_fee_payments(table(spark, data_dir, "fee_receipts"))


def export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven documents per school.  The tables hold no education plans, so those two are empty."""
    docs = [
        export_learners(spark, data_dir),
        export_lessons(spark, data_dir),
        export_attendance(spark, data_dir),
        export_scores(spark, data_dir),
        export_fee_payments(spark, data_dir),
    ]
    return exports.export_all(table(spark, data_dir, "tenants"), docs)
