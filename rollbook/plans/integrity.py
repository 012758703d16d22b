"""Integrity and tenancy jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import integrity
from rollbook.plans.common import table

# The declared table each raw table holds.
DECLARED = {
    "tenants": "schools",
    "pupils": "learners",
    "roll_marks": "attendance",
    "exam_marks": "summative_scores",
    "fee_items": "fee_structure",
    "fee_receipts": "fee_payments",
    "lesson_plans": "lesson_plans",
    "sub_payments": "subscription_payments",
}

# References outside the declared schema: an admin review names a subscription payment.
EXTRA_REFERENCES = [("payment_reviews", "payment_id", "sub_payments")]

ALL_TABLES = [
    "tenants", "pupils", "roll_marks", "exam_marks", "fee_items", "fee_receipts", "lesson_plans",
    "snapshot_pushes", "change_log", "teacher_pushes", "sub_payments", "payment_reviews",
]

# The tenant the scoping job keeps when no list is given.
DEFAULT_SCOPE = ["7d3e9a40-5b1c-4f2e-9a6d-0c8b1e2f3a4d"]


def _state(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: table(spark, data_dir, n) for n in names}


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["tenants", "pupils", "roll_marks", "fee_items", "fee_receipts", "lesson_plans", "sub_payments"]
    return integrity.check_domains(_state(spark, data_dir, names), DECLARED)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["tenants", "pupils", "roll_marks", "exam_marks", "fee_items", "fee_receipts", "lesson_plans", "sub_payments"]
    return integrity.check_unique(_state(spark, data_dir, names), DECLARED)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["tenants", "pupils", "roll_marks", "exam_marks", "fee_items", "fee_receipts", "lesson_plans", "sub_payments", "payment_reviews"]
    return integrity.check_references(_state(spark, data_dir, names), DECLARED, EXTRA_REFERENCES)


def scope_to_schools(spark: SparkSession, data_dir: str, schools: list[str] | None = None) -> DataFrame:
    """Rows per table that belong to the listed schools (each restricted table counted)."""
    ids = DEFAULT_SCOPE if schools is None else schools
    wanted = spark.createDataFrame([(s,) for s in ids], "school_id string")
    scoped = integrity.scope_to_schools(_state(spark, data_dir, ALL_TABLES), wanted)
    counts = [df.select(F.lit(name).alias("table_name")).groupBy("table_name").count() for name, df in scoped.items()]
    out = spark.createDataFrame([(n,) for n in ALL_TABLES], "table_name string")
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    return out.join(found, "table_name", "left").select(
        "table_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows")
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes every learner who has left (inactive) with all their marks, scores and payments.

    Returns (table_name, action, rows): how many rows each table lost, had a
    reference blanked in, or kept because a reference refused the delete.
    """
    raw = _state(spark, data_dir, ["tenants", "pupils", "roll_marks", "exam_marks", "fee_receipts"])
    state = {DECLARED[n]: df for n, df in raw.items()}
    leavers = raw["pupils"].filter(F.col("is_active") == F.lit(False)).select("id")
    _, report = integrity.cascade_delete(state, "learners", leavers)
    return report


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

CHECK_DOMAINS_SQL = """
SELECT DISTINCT ON (table_name, row_id, rule) * FROM (
  SELECT 'tenants' AS table_name, id AS row_id, 'domain:plan' AS rule, plan AS value FROM tenants
    WHERE plan NOT IN ('starter', 'school', 'premium', 'term')
  UNION ALL SELECT 'tenants', id, 'domain:sub_status', sub_status FROM tenants
    WHERE sub_status NOT IN ('trial', 'active', 'expired', 'suspended')
  UNION ALL SELECT 'pupils', id, 'domain:grade', grade FROM pupils WHERE grade NOT IN ('7', '8', '9')
  UNION ALL SELECT 'roll_marks', id, 'domain:status', status FROM roll_marks WHERE status NOT IN ('P', 'A', 'H', 'E')
  UNION ALL SELECT 'fee_items', id, 'domain:term', term FROM fee_items WHERE term NOT IN ('1', '2', '3')
  UNION ALL SELECT 'fee_receipts', id, 'domain:mode', mode FROM fee_receipts
    WHERE mode NOT IN ('M-Pesa', 'Cash', 'Bank', 'Cheque', 'Other')
  UNION ALL SELECT 'lesson_plans', id, 'domain:grade', CAST(grade AS VARCHAR) FROM lesson_plans WHERE grade NOT IN (7, 8, 9)
  UNION ALL SELECT 'lesson_plans', id, 'domain:status', status FROM lesson_plans
    WHERE status NOT IN ('draft', 'submitted', 'approved', 'rejected')
  UNION ALL SELECT 'sub_payments', id, 'domain:status', status FROM sub_payments
    WHERE status NOT IN ('pending', 'verified', 'rejected')
)
"""

_PK = "SELECT '{t}' AS table_name, 'pk' AS rule, [id] AS key_value, count(*) AS occurrences FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [_PK.format(t=t) for t in ["tenants", "pupils", "roll_marks", "exam_marks", "fee_items", "fee_receipts", "lesson_plans", "sub_payments"]]
    + [
        "SELECT 'pupils', 'natural', [school_id, adm], count(*) FROM pupils WHERE school_id IS NOT NULL AND adm IS NOT NULL "
        "GROUP BY school_id, adm HAVING count(*) > 1",
        "SELECT 'roll_marks', 'natural', [school_id, learner_id, CAST(date AS VARCHAR)], count(*) FROM roll_marks "
        "WHERE school_id IS NOT NULL AND learner_id IS NOT NULL AND date IS NOT NULL "
        "GROUP BY school_id, learner_id, date HAVING count(*) > 1",
        "SELECT 'exam_marks', 'natural', [school_id, academic_year, term, exam_period_key, subject, task_name, learner_id], count(*) "
        "FROM exam_marks WHERE school_id IS NOT NULL AND academic_year IS NOT NULL AND term IS NOT NULL AND exam_period_key IS NOT NULL "
        "AND subject IS NOT NULL AND task_name IS NOT NULL AND learner_id IS NOT NULL "
        "GROUP BY school_id, academic_year, term, exam_period_key, subject, task_name, learner_id HAVING count(*) > 1",
    ]
)

_ORPHAN = "SELECT DISTINCT '{t}' AS table_name, CAST({first} AS VARCHAR) AS row_id, '{c}' AS \"column\", {c} AS value FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"

CHECK_REFERENCES_SQL = 'SELECT DISTINCT ON (table_name, row_id, "column") * FROM (\n' + "\nUNION ALL\n".join(
    [_ORPHAN.format(t=t, first="id", c="school_id", p="tenants") for t in ["pupils", "roll_marks", "exam_marks", "fee_items", "fee_receipts", "lesson_plans", "sub_payments"]]
    + [_ORPHAN.format(t=t, first="id", c="learner_id", p="pupils") for t in ["roll_marks", "exam_marks", "fee_receipts"]]
    + [_ORPHAN.format(t="payment_reviews", first="seq", c="payment_id", p="sub_payments")]
) + "\n)"

SCOPE_TO_SCHOOLS_SQL = """
WITH s AS (SELECT '7d3e9a40-5b1c-4f2e-9a6d-0c8b1e2f3a4d' AS id)
SELECT 'tenants' AS table_name, (SELECT count(*) FROM tenants WHERE id IN (SELECT id FROM s)) AS rows
UNION ALL SELECT 'pupils', (SELECT count(*) FROM pupils WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'roll_marks', (SELECT count(*) FROM roll_marks WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'exam_marks', (SELECT count(*) FROM exam_marks WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'fee_items', (SELECT count(*) FROM fee_items WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'fee_receipts', (SELECT count(*) FROM fee_receipts WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'lesson_plans', (SELECT count(*) FROM lesson_plans WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'snapshot_pushes', (SELECT count(*) FROM snapshot_pushes
  WHERE CASE WHEN strpos(store_key, '__') > 0 THEN store_key[:strpos(store_key, '__') - 1] ELSE store_key END IN (SELECT id FROM s))
UNION ALL SELECT 'change_log', (SELECT count(*) FROM change_log WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'teacher_pushes', (SELECT count(*) FROM teacher_pushes WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'sub_payments', (SELECT count(*) FROM sub_payments WHERE school_id IN (SELECT id FROM s))
UNION ALL SELECT 'payment_reviews', (SELECT count(*) FROM payment_reviews
  WHERE payment_id IN (SELECT id FROM sub_payments WHERE school_id IN (SELECT id FROM s)))
"""

# Deleting every inactive learner: the rows each table loses (ids counted once).
CASCADE_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT id FROM pupils WHERE is_active = false),
counts AS (
  SELECT 'learners' AS table_name, 'deleted' AS action, count(*) AS rows FROM gone
  UNION ALL SELECT 'attendance', 'deleted', count(DISTINCT id) FROM roll_marks WHERE learner_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'summative_scores', 'deleted', count(DISTINCT id) FROM exam_marks WHERE learner_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'fee_payments', 'deleted', count(DISTINCT id) FROM fee_receipts WHERE learner_id IN (SELECT id FROM gone)
)
SELECT * FROM counts WHERE rows > 0
"""
