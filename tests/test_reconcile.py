"""Refused and unsynced records against plain-Python checks of the same normalised rows."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from rollbook.operators import documents as nd
from rollbook.plans import reconcile
from rollbook.plans.common import documents_of, table

ATTENDANCE = {"P", "A", "H", "E"}
LOANS = {"active", "returned", "overdue", "lost", "recovered"}


def _folders(root: str) -> list[str]:
    return [f for f in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(f)]


def test_refused_records(spark, data_root):
    for folder in _folders(data_root):
        output = tempfile.mkdtemp(prefix="refused-") + "/out"
        got = {tuple(r) for r in reconcile.refused_records(spark, folder, output=output).collect()}
        docs, pupils = documents_of(spark, folder), table(spark, folder, "pupils")
        schools = {r.id for r in table(spark, folder, "tenants").select("id").collect()}
        want, accepted = set(), defaultdict(int)

        def check(target, row, adm, item, rules):
            broken = [rule for rule, bad in {**rules, "reference:school_id": row.school_id not in schools}.items() if bad]
            want.update((target, row.school_id, adm, item, rule) for rule in broken)
            accepted[target] += not broken

        for r in nd.normalize_attendance(docs, pupils)[0].collect():
            check("attendance", r, r.adm, str(r.date), {"missing:learner_id": r.learner_id is None, "domain:status": r.status not in ATTENDANCE})
        for r in nd.normalize_loans(docs, pupils).collect():
            rules = {"missing:adm": r.adm is None, "missing:book_key": r.book_key is None, "domain:status": r.status not in LOANS}
            check("library_loans", r, r.adm, str(r.position), rules)
        for r in nd.normalize_events(docs).collect():
            check("school_events", r, None, str(r.position), {"missing:title": r.title is None, "missing:event_date": r.event_date is None})
        assert {g for g in got if g[0] in ("attendance", "library_loans", "school_events")} == want
        for target in ("attendance", "library_loans", "school_events"):
            assert spark.read.parquet(f"{output}/{target}").count() == accepted[target], target


def test_unsynced_records(spark, data_root):
    for folder in _folders(data_root):
        docs, pupils = documents_of(spark, folder), table(spark, folder, "pupils")
        stored = defaultdict(set)
        for r in pupils.collect():
            stored["learner", r.school_id, r.adm, "name"].add(r["name"])
            stored["learner", r.school_id, r.adm, "grade"].add(r.grade)
        for r in table(spark, folder, "roll_marks").collect():
            stored["attendance", r.school_id, r.adm, str(r.date)].add(r.status)

        def score(r):
            return "score", r.school_id, r.adm, "/".join([r.academic_year, r.term, r.exam_period_key, r.subject, r.task_name])

        for r in table(spark, folder, "exam_marks").where("subject is not null and task_name is not null and term is not null").collect():
            stored[score(r)].add(r.raw_score)
        current = {}
        for r in nd.normalize_learners(docs)[0].collect():
            current["learner", r.school_id, r.adm, "name"], current["learner", r.school_id, r.adm, "grade"] = r["name"], r.grade
        for r in nd.normalize_attendance(docs, pupils)[0].collect():
            current["attendance", r.school_id, r.adm, str(r.date)] = r.status
        for r in nd.normalize_scores(docs, pupils)[0].collect():
            current[score(r)] = r.raw_score
        want = {
            (*key, "different" if key in stored else "missing", None if value is None else str(value))
            for key, value in current.items() if value not in stored.get(key, ())
        }
        got = [tuple(r) for r in reconcile.unsynced_records(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_rosters_are_joined_without_passing_through_the_driver(spark, sf_tiny, capsys):
    docs, pupils = documents_of(spark, sf_tiny), table(spark, sf_tiny, "pupils")
    nd.with_learner_ids(docs.select("school_id", F.col("doc_key").alias("adm")), pupils).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
