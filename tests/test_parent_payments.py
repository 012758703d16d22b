"""Reviews of parents' payments against requests applied one at a time in plain Python."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from rollbook.operators.parent_payments import PAYMENT_MODES
from rollbook.plans.parent_payments import OUTCOME, pending_payment_review


def _one_by_one(reviews: list[dict], payments: list[dict], pupils: list[dict]) -> tuple[list[tuple], dict]:
    stored = {p["id"]: dict(p) for p in payments}
    ids = {p["id"] for p in pupils}
    by_number: dict = {}
    for p in sorted(pupils, key=lambda p: p["id"], reverse=True):
        by_number[p["school_id"], p["adm"]] = p["id"]
    rows = []
    for r in sorted(reviews, key=lambda r: r["seq"]):
        p, made = stored.get(r["payment_id"]), [None] * 8
        if p is None:
            outcome = "not_found"
        elif p["status"] != "pending":
            outcome = "already_reviewed"
        elif r["action"] == "reject":
            outcome = "rejected"
        elif r["action"] != "approve":
            outcome = "unknown_action"
        else:
            learner = by_number.get((p["school_id"], p["adm"])) if p["learner_id"] is None else p["learner_id"] if p["learner_id"] in ids else None
            outcome = "no_learner" if learner is None else "approved" if p["mode"] in PAYMENT_MODES else "bad_mode"
            if outcome == "approved":
                year = p["academic_year"] or str(r["requested_at"].year)
                made = [p["school_id"], learner, p["adm"], p["term"], year, p["amount"], p["mode"], p["txn_ref"]]
        if outcome in ("approved", "rejected"):
            p.update(status=outcome, reviewed_at=r["requested_at"], reviewed_by=r["reviewer_id"], rejection_note=r["note"])
        rows.append((r["seq"], r["payment_id"], outcome, *made))
    return rows, stored


def test_reviews_match_requests_applied_one_at_a_time(spark, data_root):
    for folder in [f for f in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")) if os.path.isdir(f)]:
        tables = [pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in ("parent_reviews", "parent_payments", "pupils")]
        want, stored = _one_by_one(*tables)
        output = tempfile.mkdtemp(prefix="reviews-") + "/out"
        got = pending_payment_review(spark, folder, output)
        assert got.columns == OUTCOME
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want
        assert {r["id"]: r.asDict() for r in spark.read.parquet(f"{output}/parent_payments").collect()} == stored
        made = spark.read.parquet(f"{output}/fee_payments").collect()
        assert sorted(r["id"] for r in made) == sorted(r[1] for r in want if r[2] == "approved")
        assert all(r["from_parent"] and r["approved_at"] is not None for r in made)
