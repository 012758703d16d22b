"""Lifecycle jobs: reference SQL for seeds and reviews, and a one-request-at-a-time replay of verifications."""

from __future__ import annotations

import calendar
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rollbook.plans import lifecycle
from tests.helpers import assert_same, duck

CASES = [
    (lifecycle.seed_exam_calendar, lifecycle.SEED_EXAM_CALENDAR_SQL),
    (lifecycle.seed_curriculum, lifecycle.SEED_CURRICULUM_SQL),
    (lifecycle.reject_payments, lifecycle.REJECT_PAYMENTS_SQL),
    (lifecycle.subscription_reviews, lifecycle.SUBSCRIPTION_REVIEWS_SQL),
    (lifecycle.seed_day_periods, lifecycle.SEED_DAY_PERIODS_SQL),
    (lifecycle.seed_activities, lifecycle.SEED_ACTIVITIES_SQL),
    (lifecycle.onboard_schools, lifecycle.ONBOARD_SCHOOLS_SQL),
]
PLANS = {"starter": 1, "school": 1, "premium": 1, "term": 4}


def _dirs(root):
    out = [os.path.join(root, "sf0.01"), os.path.join(root, "sf0.1")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lifecycle_matches_sql(spark, data_root, job, sql):
    for d in _dirs(data_root):
        assert_same(job(spark, d), duck(d), sql)


def _add_months(t: dt.datetime, n: int) -> dt.datetime:
    m = t.month - 1 + n
    y, m = t.year + m // 12, m % 12 + 1
    return t.replace(year=y, month=m, day=min(t.day, calendar.monthrange(y, m)[1]))


def _sequential(folder):
    schools = {r["id"]: r["sub_expiry"] for r in pq.read_table(os.path.join(folder, "tenants.parquet")).to_pylist()}
    pays = {r["id"]: dict(r) for r in pq.read_table(os.path.join(folder, "sub_payments.parquet")).to_pylist()}
    out = {}
    for q in sorted(pq.read_table(os.path.join(folder, "payment_reviews.parquet")).to_pylist(), key=lambda r: r["seq"]):
        p = pays.get(q["payment_id"])
        clock = q["requested_at"].replace(tzinfo=None)
        if q["action"] == "reject":
            if p is not None:
                p["status"] = "rejected"
            continue
        if q["action"] != "verify":
            continue
        if p is None:
            out[q["seq"]] = (False, "Payment not found", None)
        elif p["status"] != "pending":
            out[q["seq"]] = (False, "Payment already processed: " + p["status"], None)
        elif p["plan"] not in PLANS:
            out[q["seq"]] = (False, "Unknown plan", None)
        else:
            cur = schools.get(p["school_id"])
            cur = cur.replace(tzinfo=None) if cur is not None else clock
            expiry = _add_months(max(cur, clock), PLANS[p["plan"]])
            schools[p["school_id"]] = expiry
            p["status"] = "verified"
            out[q["seq"]] = (True, None, expiry)
    return out


def test_verify_matches_one_request_at_a_time(spark, data_root):
    for d in _dirs(data_root):
        got = {r.seq: (r.ok, r.error, r.new_expiry) for r in lifecycle.verify_subscriptions(spark, d).collect()}
        assert got == _sequential(d), d
