"""Document normalisers against a plain-Python reading of the same pushes.

The Python side rebuilds the snapshot store and the current documents with
``json`` and applies the documented rules row by row; Spark must give the
same rows over whole tables, odd rows included.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rollbook.plans import documents as jobs

YMD = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _dirs(root):
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def current_documents(folder):
    """(school, doc_key) → (value, seq) the way the store and documents are specified."""
    pushes = pq.read_table(os.path.join(folder, "snapshot_pushes.parquet")).to_pylist()
    store = {}
    for p in pushes:
        if isinstance(_loads(p["payload"]), dict):
            k = p["store_key"]
            if k not in store or p["seq"] > store[k]["seq"]:
                store[k] = p
    docs = {}
    for key, p in store.items():
        school = key.split("__", 1)[0]
        for dk, v in json.loads(p["payload"]).items():
            if isinstance(v, str) and isinstance(_loads(v), (list, dict)):
                v = json.loads(v)
            if (school, dk) not in docs or p["seq"] > docs[(school, dk)][1]:
                docs[(school, dk)] = (v, p["seq"])
    return docs


def roster(folder):
    out = {}
    for r in pq.read_table(os.path.join(folder, "pupils.parquet"), columns=["id", "school_id", "adm"]).to_pylist():
        if r["adm"] is not None:
            key = (r["school_id"], r["adm"])
            out[key] = min(out.get(key, r["id"]), r["id"])
    return out


def _date(text):
    if not isinstance(text, str) or not YMD.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _falsy(v):
    return v is None or v == "" or v is False or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def _text(v):
    if _falsy(v):
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (list, dict)) else str(v).lower() if isinstance(v, bool) else str(v)


@pytest.mark.parametrize("which", [0, 1])
def test_attendance_marks(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    ids = roster(folder)
    want = set()
    for (school, key), (v, _) in current_documents(folder).items():
        if key != "edu2_att" or not isinstance(v, dict):
            continue
        for day, marks in v.items():
            if not isinstance(marks, dict) or _date(day) is None:
                continue
            for adm, status in marks.items():
                if isinstance(status, str) and status != "":
                    want.add((school, adm, _date(day), status, ids.get((school, adm))))
    got = {tuple(r) for r in jobs.normalize_attendance(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_learners_last_object_per_admission_number_wins(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    want = {}
    for (school, key), (v, _) in current_documents(folder).items():
        if key != "edu2_l" or not isinstance(v, list):
            continue
        for e in v:
            if not isinstance(e, dict):
                continue
            adm, name = _text(e.get("adm")), _text(e.get("name"))
            if adm is None or name is None:
                continue
            grade = _text(e.get("grade")) or "7"
            want[(school, adm)] = (school, adm, _text(e.get("_sbId")), name, grade, _text(e.get("gender")), _date(_text(e.get("dob"))))
    got = {(r.school_id, r.adm): (r.school_id, r.adm, r.learner_id, r.name, r.grade, r.gender, r.dob)
           for r in jobs.normalize_learners(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_scores_take_first_configured_maximum(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    docs = current_documents(folder)
    ids = roster(folder)
    want = set()
    for (school, key), (v, _) in docs.items():
        if key != "edu2_s" or not isinstance(v, dict):
            continue
        configs = docs.get((school, "edu2_ec"), ({}, 0))[0]
        configs = configs if isinstance(configs, dict) else {}
        for skey, subjects in v.items():
            parts = skey.split("_")
            if len(parts) < 3 or not isinstance(subjects, dict):
                continue
            adm, term, period = parts[0], parts[1].replace("t", "", 1), "_".join(parts[2:])
            for subject, tasks in subjects.items():
                if not isinstance(tasks, dict):
                    continue
                for task, leaf in tasks.items():
                    if leaf is None:
                        continue
                    cfg = configs.get(f"t{term}_{period}", {})
                    cfg = cfg.get(subject) if isinstance(cfg, dict) else None
                    first = next((c for c in cfg if isinstance(c, dict) and c.get("name") == task), None) if isinstance(cfg, list) else None
                    mx = first.get("max") if first else None
                    mx = Decimal(str(mx)) if not _falsy(mx) and isinstance(mx, (int, float)) else Decimal(100)
                    raw = leaf.get("raw") if isinstance(leaf, dict) else None
                    raw = Decimal(str(raw)).quantize(Decimal("0.01")) if isinstance(raw, (int, float)) and not isinstance(raw, bool) else None
                    want.add((school, adm, term, period, subject, task, raw, mx.quantize(Decimal("0.01")), ids.get((school, adm))))
    got = {(r.school_id, r.adm, r.term, r.exam_period_key, r.subject, r.task_name, r.raw_score, r.max_score, r.learner_id)
           for r in jobs.normalize_scores(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_documents_are_the_latest_value_per_school_and_key(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    want = {k: (v, seq) for k, (v, seq) in current_documents(folder).items()}
    got = {(r.school_id, r.doc_key): (json.loads(r.json), r.seq) for r in jobs.snapshot_documents(spark, folder).collect()}
    assert got == want


def _store(folder):
    pushes = pq.read_table(os.path.join(folder, "snapshot_pushes.parquet")).to_pylist()
    store = {}
    for p in pushes:
        if isinstance(_loads(p["payload"]), dict):
            if p["store_key"] not in store or p["seq"] > store[p["store_key"]]["seq"]:
                store[p["store_key"]] = p
    return store


@pytest.mark.parametrize("which", [0, 1])
def test_section_sizes_count_compact_characters(spark, data_root, which):
    from rollbook.plans import reporting

    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    want = {k: len(json.dumps(json.loads(p["payload"]), separators=(",", ":"), ensure_ascii=False)) for k, p in _store(folder).items()}
    got = {r.store_key: r.payload_chars for r in reporting.section_sizes(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_snapshot_summary_counts_arrays_after_decoding_once(spark, data_root, which):
    from rollbook.plans import reporting

    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]

    def count(v):
        if isinstance(v, str) and isinstance(_loads(v), (list, dict)):
            v = json.loads(v)
        return len(v) if isinstance(v, list) else None

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    want = {}
    for k, p in _store(folder).items():
        m = json.loads(p["payload"])
        want[k] = (count(m.get("edu2_l")), count(m.get("edu2_staff")), count(m.get("edu2_lib_books")),
                   count(m.get("edu2_lib_loans")), count(m.get("edu2_events")), text(m.get("_version")), text(m.get("_pushed")))
    got = {r.store_key: (r.learners, r.staff, r.books, r.loans, r.events, r.version, r.pushed)
           for r in reporting.snapshot_summary(spark, folder).collect()}
    assert got == want


def _num(v):
    """``parseFloat(v) || 0`` for the values documents hold."""
    if _falsy(v):
        return Decimal("0.00")
    if isinstance(v, bool):
        return Decimal("0.00")
    if isinstance(v, (int, float)):
        return Decimal(str(v)).quantize(Decimal("0.01"))
    m = re.match(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", v) if isinstance(v, str) else None
    return Decimal(m.group(1)).quantize(Decimal("0.01")) if m else Decimal("0.00")


@pytest.mark.parametrize("which", [0, 1])
def test_fee_payments(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    ids = roster(folder)
    want = set()
    for (school, key), (v, _) in current_documents(folder).items():
        if key != "edu2_pays" or not isinstance(v, dict):
            continue
        for adm, items in v.items():
            if not isinstance(items, list):
                continue
            for pos, e in enumerate(items):
                e = e if isinstance(e, dict) else {}
                want.add((school, adm, pos, _text(e.get("_sbId")), _num(e.get("amt")),
                          _date(_text(e.get("date"))) or dt.date(2026, 12, 1), _text(e.get("mode")) or "M-Pesa",
                          _text(e.get("term")) or "1", _text(e.get("academicYear")) or "2026",
                          e.get("_fromParent") is True, ids.get((school, adm))))
    got = {(r.school_id, r.adm, r.position, r.payment_id, r.amount, r.payment_date, r.mode, r.term, r.academic_year,
            r.from_parent, r.learner_id) for r in jobs.normalize_fee_payments(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_exam_configs(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    want = set()
    for (school, key), (v, _) in current_documents(folder).items():
        if key != "edu2_ec" or not isinstance(v, dict):
            continue
        for ckey, subjects in v.items():
            if not isinstance(subjects, dict):
                continue
            head, _, rest = ckey.partition("_")
            m = re.search(r"_g([0-9]+)$", rest)
            grade = m.group(1) if m else None
            period = rest[: m.start()] if m else rest
            for subject, tasks in subjects.items():
                if not isinstance(tasks, list):
                    continue
                for pos, t in enumerate(tasks):
                    t = t if isinstance(t, dict) else {}
                    mx = t.get("max")
                    mx = Decimal(100) if _falsy(mx) else _num(mx)
                    want.add((school, ckey, subject, pos, head.replace("t", "", 1), period or None, grade,
                              _text(t.get("name")) if t.get("name") not in (None,) else None, mx.quantize(Decimal("0.01"))))
    got = {(r.school_id, r.config_key, r.subject, r.sort_order, r.term, r.exam_period_key, r.grade, r.task_name, r.max_score)
           for r in jobs.normalize_exam_configs(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_events(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    want = set()
    for (school, key), (v, _) in current_documents(folder).items():
        if key != "edu2_events" or not isinstance(v, list):
            continue
        for pos, e in enumerate(v):
            e = e if isinstance(e, dict) else {}
            want.add((school, pos, _text(e.get("id")), _text(e.get("title")), _date(_text(e.get("date"))), _text(e.get("type")) or "general"))
    got = {tuple(r) for r in jobs.normalize_events(spark, folder).collect()}
    assert got == want


def _items_of(folder, key):
    for (school, k), (v, _) in current_documents(folder).items():
        if k == key and isinstance(v, list):
            for pos, e in enumerate(v):
                yield school, pos, (e if isinstance(e, dict) else {})


def _truthy(v):
    return not _falsy(v)


def _int_or(v, default):
    """``v || default`` read as a number: a truthy value's leading number, else the default."""
    if not _truthy(v) or isinstance(v, bool):
        return default
    if isinstance(v, (int, float)):
        return int(v)
    m = re.match(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", v) if isinstance(v, str) else None
    return int(Decimal(m.group(1))) if m else default


@pytest.mark.parametrize("which", [0, 1])
def test_shelves_books_and_day_periods(spark, data_root, which):
    dirs = _dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no odd tables")
    folder = dirs[which]
    shelves = {(s, p, _text(e.get("id")), _text(e.get("name")), _text(e.get("colour")) or "#1b4332",
                _int_or(e.get("loanDays"), 14))
               for s, p, e in _items_of(folder, "edu2_lib_shelves")}
    assert {tuple(r) for r in jobs.normalize_shelves(spark, folder).collect()} == shelves
    books = {(s, p, _text(e.get("id")), _text(e.get("title")), _text(e.get("accessionNo")) or _text(e.get("accession")),
              _int_or(e.get("copies"), 1))
             for s, p, e in _items_of(folder, "edu2_lib_books")}
    got = {(r.school_id, r.position, r.book_key, r.title, r.accession_no, r.copies) for r in jobs.normalize_books(spark, folder).collect()}
    assert got == books
    periods = {(s, p, _text(e.get("id")), _text(e.get("name")), _text(e.get("timeFrom")), _text(e.get("timeTo")), _truthy(e.get("isBreak")))
               for s, p, e in _items_of(folder, "edu2_tt_periods")}
    assert {tuple(r) for r in jobs.normalize_timetable_periods(spark, folder).collect()} == periods
