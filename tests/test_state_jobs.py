"""Cascading deletes, domain audits, queued-row typing and repeatable ingestion, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
from rollbook.operators import conform
from rollbook.plans.common import table


def test_queued_rows_are_typed_with_defaults_and_rejects(spark):
    rows = [
        {"id": "m1", "school_id": "s", "learner_id": "a", "adm": "A/1", "date": "2026-02-03", "status": "P"},
        {"id": "m2", "school_id": "s", "learner_id": "a", "adm": "A/1", "date": "3 Feb"},
        {"id": "m3", "school_id": "s", "learner_id": "a", "adm": "A/1", "date": "2026-02-04", "status": None},
    ]
    log = spark.createDataFrame(
        [(1, "s", "upsert", "attendance", json.dumps(rows), ["school_id", "learner_id", "date"], None, "pending", None)],
        "seq bigint, school_id string, type string, table_name string, rows string, conflict array<string>, row_id string, status string, queued_at timestamp",
    )
    good, bad = conform.conform_change_rows(log, "2026-03-10 00:00:00")
    typed = [json.loads(r.row) for r in good.collect()]
    assert [(t["id"], t["status"], t["created_at"][:10]) for t in typed] == [("m1", "P", "2026-03-10")]
    assert sorted((r.idx, r.rule) for r in bad.collect()) == [(1, "type:date"), (2, "not_null:status")]
