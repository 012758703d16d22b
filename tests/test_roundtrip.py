"""Exports read back by the normalisers give the rows they were made from; search against brute force."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollbook.operators import documents as nd
from rollbook.plans import exports
from rollbook.plans.common import table


def _as_docs(exported):
    return exported.select("school_id", "doc_key", "json")


def test_learner_export_round_trip(spark, sf_small):
    pupils = table(spark, sf_small, "pupils")
    back, rejects = nd.normalize_learners(_as_docs(exports.export_learners(spark, sf_small)))
    cols = ["school_id", "adm", "name", "grade", "gender"]
    active = pupils.filter("is_active").filter(F.col("name") != "")
    # Blank optional fields read back as null, as the client's defaults say.
    blank_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if c == "gender" else F.col(c) for c in cols]
    want = {tuple(r) for r in active.select(*blank_to_null).collect()}
    got = {tuple(r) for r in back.select(*cols).collect()}
    assert got == want
    assert rejects.count() == pupils.filter("is_active").filter(F.col("name") == "").count()


def test_attendance_export_round_trip(spark, sf_small):
    marks = table(spark, sf_small, "roll_marks").dropDuplicates(["id"])
    latest = marks.groupBy("school_id", "adm", "date").agg(F.max_by("status", F.struct("created_at", "id")).alias("status"))
    pupils = table(spark, sf_small, "pupils")
    back, _ = nd.normalize_attendance(_as_docs(exports.export_attendance(spark, sf_small)), pupils)
    want = {tuple(r) for r in latest.filter(F.col("status") != "").collect()}
    got = {tuple(r) for r in back.select("school_id", "adm", "date", "status").collect()}
    assert got == want


def test_score_export_round_trip(spark, sf_small):
    scores = table(spark, sf_small, "exam_marks")
    leaf = scores.groupBy("school_id", "adm", "term", "exam_period_key", "subject", "task_name").agg(
        F.max_by("raw_score", F.struct("academic_year", "updated_at", "id")).alias("raw_score")
    )
    pupils = table(spark, sf_small, "pupils")
    back, _ = nd.normalize_scores(_as_docs(exports.export_scores(spark, sf_small)), pupils)
    cols = ["school_id", "adm", "term", "exam_period_key", "subject", "task_name", "raw_score"]
    simple = leaf.filter(~F.col("adm").contains("_") & ~F.col("exam_period_key").startswith("t"))
    want = {tuple(r) for r in simple.select(*cols).collect()}
    got = {tuple(r) for r in back.select(*cols).collect()}
    assert want <= got


def _trigrams(text):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    grams = set()
    for w in words:
        p = "  " + w + " "
        grams |= {p[i:i + 3] for i in range(len(p) - 2)}
    return grams


def _store_rows(packed, as_of="2026-12-01 00:00:00"):
    from pyspark.sql import functions as G

    return packed.select(
        G.monotonically_increasing_id().alias("seq"), "store_key", "payload", "client_time",
        G.lit(as_of).cast("timestamp").alias("received_at"),
    )


def test_packed_snapshots_unpack_to_the_same_documents(spark, sf_small):
    import json as j

    from rollbook.operators import packing
    from rollbook.plans.common import documents_of
    from rollbook.sources.snapshots import current_documents, snapshot_store

    docs = documents_of(spark, sf_small)
    for packed in (packing.pack_snapshots(docs), packing.split_sections(docs)):
        back = current_documents(snapshot_store(_store_rows(packed)))
        want = {(r.school_id, r.doc_key): j.loads(r.json) for r in packing.syncable(docs).collect()}
        got = {(r.school_id, r.doc_key): j.loads(r.json) for r in back.collect() if not r.doc_key.startswith("_")}
        assert got == want


def test_attendance_export_by_month_has_the_same_marks(spark, sf_small):
    import json as j

    from rollbook.operators import exports as ops

    marks = table(spark, sf_small, "roll_marks")
    whole = {r.school_id: j.loads(r.json) for r in ops.export_attendance(marks).collect()}
    merged = {}
    for r in ops.export_attendance(marks, by_month=True).collect():
        part = j.loads(r.json)
        assert all(day[:7] == r.section[len("att__"):] for day in part)
        merged.setdefault(r.school_id, {}).update(part)
    assert merged == whole


def test_score_export_by_term_has_the_same_leaves(spark, sf_small):
    import json as j

    from rollbook.operators import exports as ops

    scores = table(spark, sf_small, "exam_marks")
    whole = {r.school_id: j.loads(r.json) for r in ops.export_scores(scores).collect()}
    merged = {}
    for r in ops.export_scores(scores, by_term=True).collect():
        merged.setdefault(r.school_id, {}).update(j.loads(r.json))
    assert merged == whole
