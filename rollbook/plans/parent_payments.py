"""Jobs on payments that parents submit, and the SQL that states what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import parent_payments
from rollbook.plans.common import saved, table

# Columns of the outcome report; the written table has the request's own columns too.
OUTCOME = ["seq", "payment_id", "outcome", "school_id", "learner_id", "adm", "term", "academic_year", "amount", "mode", "txn_ref"]


def pending_payment_review(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reviews submitted payments; writes the outcomes, the submissions as they stand then and the fee payments made."""
    payments = table(spark, data_dir, "parent_payments")
    reviewed = parent_payments.review_payments(table(spark, data_dir, "parent_reviews"), payments, table(spark, data_dir, "pupils"))
    outcomes = saved(
        spark, output, outcomes=reviewed,
        parent_payments=parent_payments.reviewed_submissions(payments, reviewed),
        fee_payments=parent_payments.approved_payments(reviewed),
    )
    return outcomes.select(*OUTCOME)


def reused_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """M-Pesa codes claimed more than once in any schools."""
    return parent_payments.reused_codes(table(spark, data_dir, "fee_receipts"), table(spark, data_dir, "parent_payments"))


REUSED_PAYMENT_CODES_SQL = """
WITH claims AS (
  SELECT school_id, amount, mode, txn_ref, 1 AS r FROM fee_receipts
  UNION ALL SELECT school_id, amount, mode, txn_ref, 0 FROM parent_payments WHERE status = 'pending'
)
SELECT upper(trim(txn_ref)) AS code, sum(r)::BIGINT AS receipts, sum(1 - r)::BIGINT AS submissions,
       count(DISTINCT school_id) AS schools, sum(amount) AS claimed
FROM claims WHERE lower(mode) = 'm-pesa' AND trim(txn_ref) <> '' GROUP BY 1 HAVING count(*) > 1
"""
