"""Reading the raw tables that the sync service lands, with explicit schemas.

Every reader passes a fixed schema, so a file with an extra or retyped column
fails loudly instead of silently changing a report, and Spark never has to
sample files to infer types.  Column pruning and filters still reach the
Parquet scan, because the schema only names the columns; Catalyst picks the
ones a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared columns of each raw table, in file order.
RAW_SCHEMAS: dict[str, str] = {
    "tenants": (
        "id string, name string, knec_code string, county string, sub_county string, phone string, "
        "email string, motto string, plan string, sub_status string, sub_expiry timestamp, "
        "created_at timestamp, updated_at timestamp, term1_start date, term1_end date, "
        "term2_start date, term2_end date, term3_start date, term3_end date"
    ),
    "pupils": (
        "id string, school_id string, adm string, name string, grade string, stream string, "
        "gender string, dob date, doa date, email string, nemis_no string, ass_no string, "
        "cert_file string, par_name string, par_phone string, par_email string, par_id_no string, "
        "remarks string, is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "roll_marks": (
        "id string, school_id string, learner_id string, adm string, date date, status string, "
        "recorded_by string, note string, created_at timestamp"
    ),
    "exam_marks": (
        "id string, school_id string, learner_id string, adm string, academic_year string, "
        "term string, exam_period_key string, subject string, task_name string, "
        "raw_score decimal(6,2), percentage decimal(5,2), max_score decimal(6,2), "
        "recorded_by string, created_at timestamp, updated_at timestamp"
    ),
    "fee_items": (
        "id string, school_id string, term string, academic_year string, name string, "
        "amount decimal(10,2), is_mandatory boolean, sort_order int, created_at timestamp"
    ),
    "fee_receipts": (
        "id string, school_id string, learner_id string, adm string, term string, "
        "academic_year string, amount decimal(10,2), mode string, txn_ref string, "
        "receipt_no string, payment_date date, recorded_by string, from_parent boolean, "
        "approved_at timestamp, created_at timestamp"
    ),
    "lesson_plans": (
        "id string, school_id string, user_id string, grade int, term string, subject string, "
        "week string, lesson_no string, date date, day string, theme string, strand string, "
        "substrand string, slo string, steps string, status string, is_deleted boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "snapshot_pushes": (
        "seq bigint, store_key string, payload string, client_time string, received_at timestamp"
    ),
    "change_log": (
        "seq bigint, school_id string, type string, table_name string, rows string, "
        "conflict array<string>, row_id string, status string, queued_at timestamp"
    ),
    "teacher_pushes": (
        "seq bigint, row_id string, user_id string, data_key string, payload string, "
        "school_id string, pushed_at timestamp"
    ),
    "sub_payments": (
        "id string, school_id string, mpesa_code string, mpesa_phone string, amount decimal(10,2), "
        "plan string, reference string, status string, submitted_at timestamp, "
        "verified_at timestamp, verified_by string, rejection_reason string, months_added int"
    ),
    "payment_reviews": (
        "seq bigint, payment_id string, action string, reviewer_id string, reason string, "
        "requested_at timestamp"
    ),
    "parent_payments": (
        "id string, school_id string, learner_id string, adm string, learner_name string, grade string, "
        "amount decimal(10,2), term string, academic_year string, mode string, txn_ref string, "
        "pay_phone string, status string, submitted_at timestamp, reviewed_at timestamp, "
        "reviewed_by string, rejection_note string"
    ),
    "parent_reviews": (
        "seq bigint, payment_id string, action string, reviewer_id string, note string, "
        "requested_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from ``data_dir``, typed by its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
