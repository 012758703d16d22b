"""Payments that parents submit: reviewing them in request order, and codes that were used more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import schema

PAYMENT_MODES = next(c.allowed for c in schema.TABLES["fee_payments"] if c.name == "mode")


def _with_learners(payments: DataFrame, pupils: DataFrame) -> DataFrame:
    """Payments with ``learner``: the roster id they name or, if they name none, that of their school and admission number."""
    ids = pupils.select(F.col("id").alias("learner"))
    by_number = pupils.groupBy("school_id", "adm").agg(F.min("id").alias("learner"))
    named = payments.where("learner_id is not null").join(ids, F.col("learner_id") == F.col("learner"), "left")
    unnamed = payments.where("learner_id is null").join(by_number, ["school_id", "adm"], "left")
    return named.unionByName(unnamed)


def review_payments(reviews: DataFrame, payments: DataFrame, pupils: DataFrame) -> DataFrame:
    """Every review request with its ``outcome`` and, where approved, the fee payment it makes.

    Requests count in ``seq`` order.  Only the first that approves or rejects a
    pending payment decides it, and what a request would do alone doesn't depend
    on others; so the least such ``seq`` per payment settles all of them without
    going through the requests one by one.
    """
    submitted = _with_learners(payments, pupils).select(
        F.col("id").alias("payment_id"), F.lit(True).alias("found"), "status", "learner", "school_id", "adm", "term", "academic_year", "amount", "mode", "txn_ref"
    )
    alone = (
        F.when(F.col("found").isNull(), "not_found")
        .when(~F.col("status").eqNullSafe("pending"), "already_reviewed")
        .when(F.col("action") == "reject", "rejected")
        .when(~F.col("action").eqNullSafe("approve"), "unknown_action")
        .when(F.col("learner").isNull(), "no_learner")
        .when(~F.coalesce(F.col("mode").isin(*PAYMENT_MODES), F.lit(False)), "bad_mode")
        .otherwise("approved")
    )
    requests = reviews.join(submitted, "payment_id", "left").withColumn("alone", alone)
    deciding = requests.where(F.col("alone").isin("approved", "rejected")).groupBy("payment_id").agg(F.min("seq").alias("decided"))
    outcome = F.when(F.col("seq") > F.col("decided"), "already_reviewed").otherwise(F.col("alone"))
    year = F.coalesce("academic_year", F.year("requested_at").cast("string")).alias("academic_year")
    made = {"school_id": "school_id", "learner_id": "learner", "adm": "adm", "term": "term", "academic_year": year, "amount": "amount", "mode": "mode", "txn_ref": "txn_ref"}
    return requests.join(deciding, "payment_id", "left").withColumn("outcome", outcome).select(
        "seq", "payment_id", "outcome",
        *[F.when(F.col("outcome") == "approved", F.col(c) if isinstance(c, str) else c).alias(name) for name, c in made.items()],
        "reviewer_id", "note", "requested_at",
    )


def reviewed_submissions(payments: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``payments`` with status, time, reviewer and rejection note of the request that decided each."""
    decided = reviewed.where(F.col("outcome").isin("approved", "rejected")).select(
        F.col("payment_id").alias("id"), "outcome", "reviewer_id", "note", "requested_at"
    )
    new = {"status": "outcome", "reviewed_at": "requested_at", "reviewed_by": "reviewer_id", "rejection_note": "note"}
    changed = {old: F.when(F.col("outcome").isNotNull(), F.col(c)).otherwise(F.col(old)) for old, c in new.items()}
    return payments.join(decided, "id", "left").withColumns(changed).select(*payments.columns)


def approved_payments(reviewed: DataFrame) -> DataFrame:
    """The fee payments that approvals add; each keeps the id of the submission, so adding them twice can be noticed."""
    return reviewed.where("outcome = 'approved'").select(
        F.col("payment_id").alias("id"), "school_id", "learner_id", "adm", "term", "academic_year", "amount", "mode", "txn_ref",
        F.to_date("requested_at").alias("payment_date"), F.col("reviewer_id").alias("recorded_by"),
        F.lit(True).alias("from_parent"), F.col("requested_at").alias("approved_at"),
    )


def reused_codes(receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """M-Pesa codes that more than one fee payment or pending submission claims, in any school.

    Case and outer spaces of a code don't matter.
    """
    claim = ["school_id", "amount", "mode", "txn_ref"]
    claims = receipts.select(*claim, F.lit(True).alias("received")).unionByName(
        payments.where("status = 'pending'").select(*claim, F.lit(False).alias("received"))
    )
    return (
        claims.where(F.upper("mode") == "M-PESA").withColumn("code", F.upper(F.trim("txn_ref"))).where("code <> ''")
        .groupBy("code").agg(
            F.count_if("received").alias("receipts"), F.count_if(~F.col("received")).alias("submissions"),
            F.count_distinct("school_id").alias("schools"), F.sum("amount").cast("decimal(20,2)").alias("claimed"),
        )
        .where("receipts + submissions > 1")
    )
