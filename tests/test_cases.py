"""Hand-worked cases on small made-up inputs: one trap per test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from rollbook.operators import documents as nd
from rollbook.operators import integrity, lifecycle, merges
from rollbook.sources.snapshots import current_documents, snapshot_store
from rollbook.sources.tables import RAW_SCHEMAS

AS_OF = "2026-03-10 00:00:00"


def raw(spark, table, rows):
    """A raw table from dicts; columns not given are null."""
    schema = spark.createDataFrame([], RAW_SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def docs_of(spark, school, **documents):
    rows = [(school, k, json.dumps(v)) for k, v in documents.items()]
    return spark.createDataFrame(rows, "school_id string, doc_key string, json string")


def test_fee_amounts_read_like_parse_float(spark):
    d = docs_of(spark, "s", edu2_fs=[{"name": "a", "amt": "12x"}, {"name": "b", "amt": "1,200"}, {"name": "", "amt": ""}, {"amt": 750.5}])
    out = [(r.name, r.amount) for r in nd.normalize_fee_structure(d, AS_OF).orderBy("sort_order").collect()]
    assert out == [("a", Decimal("12.00")), ("b", Decimal("1.00")), ("Fee", Decimal("0.00")), ("Fee", Decimal("750.50"))]


def test_score_keys_split_on_underscores_and_keep_raw_zero(spark):
    d = docs_of(spark, "s", edu2_s={"A/1_t2_end_b": {"Maths": {"Task 1": {"raw": 0, "pct": 0}, "Task 2": None}}, "A/1_t2": {"Maths": {"T": {"raw": 1}}}})
    pupils = raw(spark, "pupils", [{"id": "a", "school_id": "s", "adm": "A/1"}])
    rows = nd.normalize_scores(d, pupils, AS_OF)[0].collect()
    assert [(r.term, r.exam_period_key, r.task_name, r.raw_score, r.max_score, r.learner_id) for r in rows] == [
        ("2", "end_b", "Task 1", Decimal("0.00"), Decimal("100.00"), "a")
    ]


def test_zero_copies_become_one(spark):
    d = docs_of(spark, "s", edu2_lib_books=[{"id": "b", "copies": 0}, {"id": "c", "copies": "0"}])
    assert [r.copies for r in nd.normalize_books(d).orderBy("position").collect()] == [1, 0]


def test_store_takes_last_arrival_not_latest_client_time(spark):
    pushes = raw(spark, "snapshot_pushes", [
        {"seq": 1, "store_key": "s", "payload": '{"edu2_l": [1]}', "client_time": "2026-06-01T00:00:00Z"},
        {"seq": 2, "store_key": "s", "payload": '{"edu2_l": [1, 2]}', "client_time": "2026-01-01T00:00:00Z"},
        {"seq": 3, "store_key": "s", "payload": "not json", "client_time": None},
    ])
    row = snapshot_store(pushes, AS_OF).collect()[0]
    assert (row.seq, row.pushes, json.loads(row.payload)) == (2, 2, {"edu2_l": [1, 2]})


def test_teacher_store_keeps_old_school_and_defaults_empty_payload(spark):
    pushes = raw(spark, "teacher_pushes", [
        {"seq": 1, "row_id": "u__k", "user_id": " Ann ", "data_key": "k", "payload": "[1]", "school_id": "s"},
        {"seq": 2, "row_id": "u__k", "user_id": "other", "data_key": "k2", "payload": None, "school_id": None},
        {"seq": 3, "row_id": None, "user_id": "x", "data_key": "k", "payload": "[9]", "school_id": "t"},
    ])
    store, rejects = merges.teacher_store(pushes)
    r = store.collect()[0]
    assert (r.user_id, r.data_key, r.school_id, r.payload, r.pushes) == ("ann", "k", "s", "[]", 2)
    assert rejects.count() == 1


def test_double_encoded_documents_unpack_once(spark):
    inner = json.dumps([{"adm": "A/1", "name": "Ann"}])
    store = snapshot_store(raw(spark, "snapshot_pushes", [
        {"seq": 1, "store_key": "s", "payload": json.dumps({"edu2_l": inner, "edu2_schoolName": "Hill School"})}
    ]), AS_OF)
    docs = {r.doc_key: r.json for r in current_documents(store).collect()}
    assert json.loads(docs["edu2_l"]) == [{"adm": "A/1", "name": "Ann"}]
    assert json.loads(docs["edu2_schoolName"]) == "Hill School"


def test_verify_adds_months_one_payment_at_a_time(spark):
    tenants = raw(spark, "tenants", [{"id": "s", "sub_expiry": None}])
    pays = raw(spark, "sub_payments", [
        {"id": "p1", "school_id": "s", "plan": "school", "status": "pending", "amount": Decimal("1")},
        {"id": "p2", "school_id": "s", "plan": "school", "status": "pending", "amount": Decimal("1")},
    ])
    clock = dt.datetime(2026, 1, 31, 9, 0)
    reqs = raw(spark, "payment_reviews", [
        {"seq": 1, "payment_id": "p1", "action": "verify", "reviewer_id": "r", "requested_at": clock},
        {"seq": 2, "payment_id": "p2", "action": "verify", "reviewer_id": "r", "requested_at": clock},
        {"seq": 3, "payment_id": "p2", "action": "verify", "reviewer_id": "r", "requested_at": clock},
        {"seq": 4, "payment_id": "zz", "action": "verify", "reviewer_id": "r", "requested_at": clock},
    ])
    out = {r.seq: (r.ok, r.error, r.new_expiry) for r in lifecycle.verify_outcomes(reqs, pays, tenants).collect()}
    assert out[1] == (True, None, dt.datetime(2026, 2, 28, 9, 0))
    assert out[2] == (True, None, dt.datetime(2026, 3, 28, 9, 0))
    assert out[3] == (False, "Payment already processed: verified", None)
    assert out[4] == (False, "Payment not found", None)


def test_purge_keeps_entry_expiring_exactly_now(spark):
    now = dt.datetime(2026, 3, 10)
    bin_rows = spark.createDataFrame([("s", now), ("s", now - dt.timedelta(seconds=1))], "school_id string, expires_at timestamp")
    kept, counts = lifecycle.purge_bin(bin_rows, AS_OF)
    assert kept.count() == 1
    assert counts.collect()[0].purged == 1


def test_onboarding_writes_67_rows_then_none(spark):
    schools = raw(spark, "tenants", [{"id": "s"}])
    first = lifecycle.onboard_schools(schools, None, AS_OF)
    assert sum(df.count() for df in first.values()) == 67
    state = {
        "activities": first["categories"].unionByName(first["items"]),
        "exam_periods": first["exam_periods"], "timetable_periods": first["timetable_periods"],
        "timetable_subjects": first["timetable_subjects"], "teaching_setup": first["teaching_setup"],
        "notifications": first["notifications"],
    }
    again = lifecycle.onboard_schools(schools, state, AS_OF)
    assert sum(df.count() for df in again.values()) == 0


def test_keys_with_a_null_part_never_conflict(spark):
    rows = raw(spark, "roll_marks", [
        {"id": "1", "school_id": "s", "learner_id": None, "date": dt.date(2026, 1, 5)},
        {"id": "2", "school_id": "s", "learner_id": None, "date": dt.date(2026, 1, 5)},
    ])
    assert integrity.check_unique({"roll_marks": rows}, {"roll_marks": "attendance"}).count() == 0


def test_references_without_a_parent_row(spark):
    """Two references of one table, with null, known and missing values; equal values of other references stay apart."""
    schools, pupils = raw(spark, "tenants", [{"id": "s"}, {"id": None}]), raw(spark, "pupils", [{"id": "p", "school_id": "s"}, {"id": "q", "school_id": "p"}])
    marks = raw(spark, "exam_marks", [
        {"id": "1", "school_id": "s", "learner_id": "p"}, {"id": "2", "school_id": "s", "learner_id": "s"},
        {"id": "3", "school_id": None, "learner_id": "gone"}, {"id": "4", "school_id": "t", "learner_id": None},
    ])
    state = {"tenants": schools, "pupils": pupils, "exam_marks": marks}
    found = integrity.check_references(state, {"tenants": "schools", "pupils": "learners", "exam_marks": "summative_scores"})
    assert sorted(map(tuple, found.collect())) == [
        ("exam_marks", "2", "learner_id", "s"), ("exam_marks", "3", "learner_id", "gone"), ("exam_marks", "4", "school_id", "t"),
        ("pupils", "q", "school_id", "p"),
    ]


def test_staff_subjects_in_both_shapes(spark):
    d = docs_of(spark, "s", edu2_staff=[
        {"id": "t1", "subjects": ["Maths"], "classOf": "7A"},
        {"id": "t2", "subjects": {"9": ["Art"], "7": ["English", "Music"]}, "classGrade": "8", "active": False},
        {"id": "t3"},
    ])
    out = [(r.staff_key, r.subjects, r.class_teacher_of, r.is_active, r.role) for r in nd.normalize_staff(d).orderBy("position").collect()]
    assert out == [
        ("t1", ["Maths"], "7A", True, "Teacher"),
        ("t2", ["English", "Music", "Art"], "8", False, "Teacher"),
        ("t3", [], None, True, "Teacher"),
    ]


def test_server_stamp_uses_receipt_time(spark):
    got = dt.datetime(2026, 2, 1, 8, 0)
    pushes = raw(spark, "snapshot_pushes", [{"seq": 1, "store_key": "s", "payload": "{}", "client_time": "garbage", "received_at": got}])
    assert snapshot_store(pushes, AS_OF).collect()[0].updated_at == dt.datetime(2026, 3, 10)
    assert snapshot_store(pushes, AS_OF, server_stamp=True).collect()[0].updated_at == got


def test_teacher_account_keeps_old_hash_and_resets_role(spark):
    from rollbook.operators import accounts

    old = spark.createDataFrame(
        [("id1", "ann", "h0", "Ann", None, None, "s", "hod", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
        "id string, username string, password_hash string, name string, tsc string, school string, "
        "school_id string, role string, created_at timestamp, updated_at timestamp",
    )
    # Made-up account updates: one with an empty hash and no role, one with no user name.
    updates = spark.createDataFrame(
        [(1, " Ann ", "", None, "T1", None, None, None, dt.datetime(2026, 2, 1)),
         (2, None, "h9", "X", None, None, None, None, dt.datetime(2026, 2, 2))],
        "seq bigint, username string, password_hash string, name string, tsc string, school string, "
        "school_id string, role string, requested_at timestamp",
    )
    merged, rejects = accounts.merge_teacher_profiles(old, updates)
    r = merged.collect()[0]
    assert (r.id, r.username, r.password_hash, r.name, r.tsc, r.school_id, r.role) == ("id1", "ann", "h0", "Ann", "T1", "s", "teacher")
    assert rejects.count() == 1
    found = accounts.lookup_teachers(merged, spark.createDataFrame([("ANN ",), ("bob",)], "username string")).collect()
    assert [(f.requested, f.username) for f in found] == [("ANN ", "ann")]
    assert "password_hash" not in found[0].asDict()


def test_verified_school_is_activated_and_notified(spark):
    tenants = raw(spark, "tenants", [{"id": "s", "plan": "starter", "sub_status": "expired", "sub_expiry": None}])
    pays = raw(spark, "sub_payments", [
        {"id": "p1", "school_id": "s", "plan": "term", "status": "pending", "amount": Decimal("12000")},
    ])
    clock = dt.datetime(2026, 1, 31, 9, 0)
    reqs = raw(spark, "payment_reviews", [{"seq": 1, "payment_id": "p1", "action": "verify", "reviewer_id": "r", "requested_at": clock}])
    school = lifecycle.activated_schools(reqs, pays, tenants).collect()[0]
    assert (school.plan, school.sub_status, school.sub_expiry) == ("term", "active", dt.datetime(2026, 5, 31, 9, 0))
    note = lifecycle.verification_notices(lifecycle.verify_outcomes(reqs, pays, tenants), reqs).collect()[0]
    assert note.title == "✅ Subscription Activated"
    assert note.body == "Your term plan payment of KES 12000.00 has been verified. Active until 31 May 2026."
