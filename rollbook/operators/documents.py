"""Normalisation: the client's JSON documents turned into relational rows.

Every function takes ``docs`` (``school_id, doc_key, json``: the current value of
each document of each school, see ``sources.snapshots.current_documents``) and
returns typed rows.  Documents are parsed with ``from_json`` into VARIANT values
so that JavaScript's falsy defaults (missing, null, ``""``, ``0``, ``false``)
can be applied exactly; everything stays in built-in expressions, inside
whole-stage code generation, with no Python UDF.

Learner ids are attached with one equi-join against the roster reduced to one
row per (school, admission number), so the join never fans out.  Functions
that can set rows aside return ``(rows, rejects)``; rejects carry the school,
the document key, the position, a reason and the offending element as JSON.

Scale: one document is one row, exploded inside the task that holds it; the
only shuffles are the roster join and the per-key de-duplications.  A very
large school should push sectioned documents, which arrive as separate rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.jsvalues import (
    epoch_or_iso,
    is_truthy,
    js_is_true,
    js_not_false,
    js_opt,
    js_or,
    leading_number,
    vtext,
    vtype,
    ymd_date,
)
from rollbook.settings import DEFAULT_AS_OF

# Colour a shelf or timetable subject gets when the document gives none.
DEFAULT_COLOUR = "#1b4332"


def as_of_year(as_of: str = DEFAULT_AS_OF) -> str:
    """The school year stamped on rows whose documents carry none: the year of ``as_of``."""
    return str(_dt.datetime.fromisoformat(as_of).year)


def as_of_date(as_of: str = DEFAULT_AS_OF) -> Column:
    return F.lit(as_of).cast("timestamp").cast("date")


def field(e: Column, name: str) -> Column:
    """Member ``name`` of a variant object, null when absent or when ``e`` is not an object."""
    return F.try_variant_get(e, f"$['{name}']", "variant")


def doc_values(docs: DataFrame, doc_key: str) -> DataFrame:
    """(school_id, v): one document key, parsed to a variant."""
    return docs.filter(F.col("doc_key") == F.lit(doc_key)).select("school_id", F.try_parse_json("json").alias("v"))


def doc_items(docs: DataFrame, doc_key: str, pos_name: str = "position") -> DataFrame:
    """(school_id, position, e): elements of an array document with their zero-based index."""
    arr = F.from_json("json", "array<variant>")
    return docs.filter(F.col("doc_key") == F.lit(doc_key)).select(
        "school_id", F.posexplode(arr).alias(pos_name, "e")
    )


def doc_entries(docs: DataFrame, doc_key: str) -> DataFrame:
    """(school_id, k, v): members of an object document (values as variants)."""
    m = F.from_json("json", "map<string,variant>")
    return docs.filter(F.col("doc_key") == F.lit(doc_key)).select("school_id", F.explode(m).alias("k", "v"))


def entries_of(v: Column) -> Column:
    """A variant object as a map from member name to variant; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def items_of(v: Column) -> Column:
    """A variant array as an array of variants; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def learner_index(pupils: DataFrame) -> DataFrame:
    """One roster id per (school_id, adm): exact text, the least id when a number repeats.

    Joins with it shuffle: a roster sent whole to every task would pass through
    the driver, once for each document type.
    """
    return pupils.filter(F.col("adm").isNotNull()).groupBy("school_id", "adm").agg(F.min("id").alias("learner_id")).hint("merge")


def with_learner_ids(rows: DataFrame, pupils: DataFrame) -> DataFrame:
    """Adds ``learner_id``: the roster id of the row's school and exact admission number, else null."""
    return rows.join(learner_index(pupils), ["school_id", "adm"], "left")


def _reject(df: DataFrame, doc_key: str, reason: str, pos: str = "position", elem: str = "e") -> DataFrame:
    return df.select(
        "school_id", F.lit(doc_key).alias("doc_key"), F.col(pos).cast("int").alias("position"),
        F.lit(reason).alias("reason"), F.to_json(F.col(elem)).alias("json"),
    )


def unresolved(rows: DataFrame, doc_key: str, reason: str = "unknown learner") -> DataFrame:
    """Rows whose ``learner_id`` is null, in the reject layout, for tables that require one."""
    bad = rows.filter(F.col("learner_id").isNull())
    return bad.select(
        "school_id", F.lit(doc_key).alias("doc_key"),
        (F.col("position").cast("int") if "position" in rows.columns else F.lit(None).cast("int")).alias("position"),
        F.lit(reason).alias("reason"),
        F.to_json(F.struct(*[c for c in rows.columns if c != "learner_id"])).alias("json"),
    )


# --------------------------------------------------------------------------- people


def normalize_learners(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edu2_l`` → learner rows, one per (school, adm); the last object of a repeated adm wins."""
    items = doc_items(docs, "edu2_l")
    e = F.col("e")
    rows = items.select(
        "school_id", "position", "e",
        js_opt(field(e, "adm")).alias("adm"),
        js_opt(field(e, "_sbId")).alias("learner_id"),
        js_opt(field(e, "name")).alias("name"),
        js_or(field(e, "grade"), "7").alias("grade"),
        js_opt(field(e, "stream")).alias("stream"),
        js_opt(field(e, "gender")).alias("gender"),
        js_opt(field(e, "email")).alias("email"),
        js_opt(field(e, "nemisNo")).alias("nemis_no"),
        js_opt(field(e, "assNo")).alias("ass_no"),
        js_opt(field(e, "parName")).alias("par_name"),
        js_opt(field(e, "parPhone")).alias("par_phone"),
        js_opt(field(e, "parEmail")).alias("par_email"),
        ymd_date(js_opt(field(e, "dob"))).alias("dob"),
        ymd_date(js_opt(field(e, "doa"))).alias("doa"),
    )
    ok = F.col("adm").isNotNull() & F.col("name").isNotNull()
    rejects = _reject(rows.filter(~ok), "edu2_l", "missing adm or name")
    cols = ["learner_id", "name", "grade", "stream", "gender", "email", "nemis_no", "ass_no",
            "par_name", "par_phone", "par_email", "dob", "doa"]
    last = rows.filter(ok).groupBy("school_id", "adm").agg(
        F.max_by(F.struct(*cols), F.col("position")).alias("w")
    )
    return last.select("school_id", "adm", *[F.col(f"w.{c}").alias(c) for c in cols]), rejects


def _subjects(v: Column) -> Column:
    """Staff subjects: an array as given, or a map of grade to arrays joined in ascending grade order."""
    as_list = F.try_variant_get(v, "$", "array<string>")
    as_map = F.try_variant_get(v, "$", "map<string,array<string>>")
    by_grade = F.flatten(F.transform(F.array_sort(F.map_keys(as_map)), lambda k: F.coalesce(as_map[k], F.array().cast("array<string>"))))
    return F.coalesce(as_list, F.when(as_map.isNotNull(), by_grade), F.array().cast("array<string>"))


def normalize_staff(docs: DataFrame) -> DataFrame:
    """``edu2_staff`` → staff rows; subjects may be a list or a map of grade to lists."""
    e = F.col("e")
    return doc_items(docs, "edu2_staff").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("staff_key"),
        js_opt(field(e, "name")).alias("name"),
        js_opt(field(e, "tsc")).alias("tsc_number"),
        js_opt(field(e, "phone")).alias("phone"),
        js_opt(field(e, "email")).alias("email"),
        js_or(field(e, "role"), "Teacher").alias("role"),
        js_opt(field(e, "dept")).alias("department"),
        F.coalesce(js_opt(field(e, "classOf")), js_opt(field(e, "classGrade"))).alias("class_teacher_of"),
        _subjects(field(e, "subjects")).alias("subjects"),
        js_not_false(field(e, "active")).alias("is_active"),
    )


# --------------------------------------------------------------------------- attendance


def _attendance_marks(docs: DataFrame) -> DataFrame:
    days = doc_entries(docs, "edu2_att").select("school_id", F.col("k").alias("day"), F.col("v").alias("day_v"))
    marks = days.select("school_id", "day", F.explode(entries_of(F.col("day_v"))).alias("adm", "s"))
    return marks.filter((vtype(F.col("s")) == F.lit("STRING")) & (vtext(F.col("s")) != F.lit(""))).select(
        "school_id", "adm", "day", ymd_date(F.col("day")).alias("date"), vtext(F.col("s")).alias("status")
    )


def normalize_attendance(docs: DataFrame, pupils: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edu2_att`` (date → adm → status) → one mark per learner and day with a non-empty status.

    Marks under a date key that is not ``yyyy-MM-dd`` are rejected.  Marks of an
    unknown learner keep a null ``learner_id``; ``unresolved`` sets them aside
    for tables that require one.
    """
    marks = _attendance_marks(docs)
    bad_dates = marks.filter(F.col("date").isNull()).select(
        "school_id", F.lit("edu2_att").alias("doc_key"), F.lit(None).cast("int").alias("position"),
        F.lit("not a yyyy-MM-dd date").alias("reason"),
        F.to_json(F.struct("day", "adm", "status")).alias("json"),
    )
    rows = with_learner_ids(marks.filter(F.col("date").isNotNull()).drop("day"), pupils)
    rows = rows.select("school_id", "adm", "date", "status", "learner_id")
    return rows, bad_dates.unionByName(unresolved(rows, "edu2_att"))


# --------------------------------------------------------------------------- fees


def normalize_fee_structure(docs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``edu2_fs`` → fee items billed in term 1 of the current year, amounts read like ``parseFloat``."""
    e = F.col("e")
    amount = F.coalesce(F.when(is_truthy(field(e, "amt")), leading_number(field(e, "amt"))), F.lit(0))
    return doc_items(docs, "edu2_fs", "sort_order").select(
        "school_id", F.col("sort_order").cast("int").alias("sort_order"),
        F.lit("1").alias("term"), F.lit(as_of_year(as_of)).alias("academic_year"),
        js_or(field(e, "name"), "Fee").alias("name"),
        amount.cast("decimal(10,2)").alias("amount"),
    )


def _money(v: Column) -> Column:
    """``parseFloat(v) || 0`` as decimal(10,2)."""
    return F.coalesce(F.when(is_truthy(v), leading_number(v)), F.lit(0)).cast("decimal(10,2)")


def normalize_fee_payments(docs: DataFrame, pupils: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """``edu2_pays`` (adm → list of payments) → fee payment rows with learner ids."""
    per_learner = doc_entries(docs, "edu2_pays").select("school_id", F.col("k").alias("adm"), F.col("v"))
    items = per_learner.select("school_id", "adm", F.posexplode(items_of(F.col("v"))).alias("position", "e"))
    e = F.col("e")
    rows = items.select(
        "school_id", "adm", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "_sbId")).alias("payment_id"),
        _money(field(e, "amt")).alias("amount"),
        F.coalesce(ymd_date(js_opt(field(e, "date"))), as_of_date(as_of)).alias("payment_date"),
        js_or(field(e, "mode"), "M-Pesa").alias("mode"),
        js_opt(field(e, "txn")).alias("txn_ref"),
        js_opt(field(e, "rcptNo")).alias("receipt_no"),
        js_or(field(e, "term"), "1").alias("term"),
        js_or(field(e, "academicYear"), as_of_year(as_of)).alias("academic_year"),
        js_is_true(field(e, "_fromParent")).alias("from_parent"),
    )
    rows = with_learner_ids(rows, pupils).select(
        "school_id", "adm", "position", "payment_id", "amount", "payment_date", "mode", "txn_ref",
        "receipt_no", "term", "academic_year", "from_parent", "learner_id",
    )
    return rows, unresolved(rows, "edu2_pays")


def normalize_pending_payments(docs: DataFrame, pupils: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``edu2_pending_pays`` → parent-submitted payments awaiting approval; the year stays null."""
    e = F.col("e")
    submitted = F.when(is_truthy(field(e, "submittedAt")), epoch_or_iso(field(e, "submittedAt")))
    rows = doc_items(docs, "edu2_pending_pays").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("payment_id"),
        js_opt(field(e, "adm")).alias("adm"),
        js_opt(field(e, "learnerName")).alias("learner_name"),
        js_opt(field(e, "grade")).alias("grade"),
        _money(field(e, "amt")).alias("amount"),
        js_or(field(e, "term"), "1").alias("term"),
        F.lit(None).cast("string").alias("academic_year"),
        js_or(field(e, "mode"), "M-Pesa").alias("mode"),
        js_opt(field(e, "txn")).alias("txn_ref"),
        js_opt(field(e, "phone")).alias("pay_phone"),
        js_or(field(e, "status"), "pending").alias("status"),
        F.coalesce(submitted, F.lit(as_of).cast("timestamp")).alias("submitted_at"),
    )
    return with_learner_ids(rows, pupils).select(
        "school_id", "position", "payment_id", "adm", "learner_name", "grade", "amount", "term",
        "academic_year", "mode", "txn_ref", "pay_phone", "status", "submitted_at", "learner_id",
    )


# --------------------------------------------------------------------------- exams


def _strip_first_t(text: Column) -> Column:
    """The text with its first 't' removed, as ``'t2'.replace('t', '')`` does."""
    return F.regexp_replace(text, r"^([^t]*)t", "$1")


def normalize_exam_configs(docs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``edu2_ec`` (``tN_period[_gN]`` → subject → tasks) → one row per configured task."""
    keys = doc_entries(docs, "edu2_ec").select("school_id", F.col("k").alias("config_key"), F.col("v"))
    subjects = keys.select("school_id", "config_key", F.explode(entries_of(F.col("v"))).alias("subject", "tasks"))
    tasks = subjects.select(
        "school_id", "config_key", "subject", F.posexplode(items_of(F.col("tasks"))).alias("sort_order", "e")
    )
    e = F.col("e")
    head = F.substring_index(F.col("config_key"), "_", 1)
    rest = F.when(F.instr(F.col("config_key"), "_") > 0, F.expr("substr(config_key, instr(config_key, '_') + 1)"))
    grade = F.regexp_extract(rest, r"_g([0-9]+)$", 1)
    period = F.when(grade != F.lit(""), F.regexp_replace(rest, r"_g[0-9]+$", "")).otherwise(rest)
    max_score = F.coalesce(
        F.when(is_truthy(field(e, "max")), leading_number(field(e, "max"), "decimal(6,2)")), F.lit(100)
    )
    return tasks.select(
        "school_id", "config_key", "subject", F.col("sort_order").cast("int").alias("sort_order"),
        _strip_first_t(head).alias("term"),
        period.alias("exam_period_key"),
        F.when(grade != F.lit(""), grade).alias("grade"),
        vtext(field(e, "name")).alias("task_name"),
        max_score.cast("decimal(6,2)").alias("max_score"),
        F.lit(as_of_year(as_of)).alias("academic_year"),
    )


def normalize_exam_periods(docs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``edu2_exam_periods`` (period → {key, label}) → period rows, repeated for terms 1 to 3.

    Entries are read into a map of member texts, which keeps the order in which
    they were written; that order is ``sort_order``.
    """
    m = F.from_json("json", "map<string,string>")
    entries = docs.filter(F.col("doc_key") == F.lit("edu2_exam_periods")).select(
        "school_id", F.posexplode(m).alias("sort_order", "okey", "text")
    )
    v = F.try_parse_json(F.col("text"))
    period_key = F.coalesce(js_opt(field(v, "key")), F.col("okey"))
    rows = entries.select("school_id", "sort_order", period_key.alias("period_key"), field(v, "label").alias("label_v"))
    terms = F.array(F.lit("1"), F.lit("2"), F.lit("3"))
    return rows.select(
        "school_id", F.explode(terms).alias("term"), "period_key",
        F.coalesce(js_opt(F.col("label_v")), F.col("period_key")).alias("label"),
        F.col("sort_order").cast("int").alias("sort_order"),
        F.lit(as_of_year(as_of)).alias("academic_year"),
    )


def _score_leaves(docs: DataFrame) -> DataFrame:
    keys = doc_entries(docs, "edu2_s").select("school_id", F.col("k").alias("score_key"), F.col("v"))
    parts = F.split(F.col("score_key"), "_")
    keyed = keys.filter(F.size(parts) >= 3).select(
        "school_id", "v",
        parts[0].alias("adm"),
        _strip_first_t(parts[1]).alias("term"),
        F.array_join(F.slice(parts, 3, F.size(parts)), "_").alias("exam_period_key"),
    )
    subjects = keyed.select("school_id", "adm", "term", "exam_period_key", F.explode(entries_of(F.col("v"))).alias("subject", "tasks"))
    leaves = subjects.select(
        "school_id", "adm", "term", "exam_period_key", "subject",
        F.explode(entries_of(F.col("tasks"))).alias("task_name", "leaf"),
    )
    leaf = F.col("leaf")
    return leaves.filter(leaf.isNotNull() & (vtype(leaf) != F.lit("VOID"))).select(
        "school_id", "adm", "term", "exam_period_key", "subject", "task_name",
        F.try_variant_get(leaf, "$.raw", "decimal(6,2)").alias("raw_score"),
        F.try_variant_get(leaf, "$.pct", "decimal(5,2)").alias("percentage"),
    )


def _first_task_max(configs: DataFrame) -> DataFrame:
    """Per (school, config key, subject, task name): the maximum of the first task so named."""
    return configs.filter(F.col("task_name").isNotNull()).groupBy("school_id", "config_key", "subject", "task_name").agg(
        F.min_by("max_score", "sort_order").alias("cfg_max")
    )


def normalize_scores(docs: DataFrame, pupils: DataFrame, as_of: str = DEFAULT_AS_OF, grade_aware: bool = False) -> tuple[DataFrame, DataFrame]:
    """``edu2_s`` (``adm_tN_period`` → subject → task → {raw, pct}) → one score row per task.

    The maximum mark comes from the first configured task of that name in
    ``edu2_ec`` under ``t<term>_<period>``, else 100.  With ``grade_aware`` the
    key for the learner's grade (``..._g<grade>``) is tried first.
    """
    leaves = _score_leaves(docs).withColumn("academic_year", F.lit(as_of_year(as_of)))
    firsts = _first_task_max(normalize_exam_configs(docs, as_of))
    base_key = F.concat(F.lit("t"), F.col("term"), F.lit("_"), F.col("exam_period_key"))
    rows = leaves.withColumn("config_key", base_key)
    index = learner_index(pupils)
    if grade_aware:
        roster = index.join(pupils.select(F.col("id").alias("learner_id"), "grade"), "learner_id", "left")
        roster = roster.groupBy("school_id", "adm").agg(F.min_by("learner_id", "learner_id").alias("learner_id"), F.min_by("grade", "learner_id").alias("grade"))
        rows = rows.join(roster.hint("merge"), ["school_id", "adm"], "left")
        graded = firsts.withColumnRenamed("config_key", "grade_key").withColumnRenamed("cfg_max", "grade_max")
        rows = rows.withColumn("grade_key", F.concat(F.col("config_key"), F.lit("_g"), F.col("grade"))).join(
            graded, ["school_id", "grade_key", "subject", "task_name"], "left"
        )
    else:
        rows = rows.join(index, ["school_id", "adm"], "left")
    rows = rows.join(firsts, ["school_id", "config_key", "subject", "task_name"], "left")
    chosen = [F.col("grade_max"), F.col("cfg_max")] if grade_aware else [F.col("cfg_max")]
    max_score = F.coalesce(*chosen, F.lit(100)).cast("decimal(6,2)")
    cols = ["school_id", "adm", "term", "exam_period_key", "subject", "task_name", "academic_year"]
    if grade_aware:
        cols.append("grade")
    out = rows.select(*cols, "raw_score", "percentage", max_score.alias("max_score"), "learner_id")
    return out, unresolved(out, "edu2_s")


# --------------------------------------------------------------------------- library


def normalize_shelves(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return doc_items(docs, "edu2_lib_shelves").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("shelf_key"),
        js_opt(field(e, "name")).alias("name"),
        js_or(field(e, "colour"), DEFAULT_COLOUR).alias("colour"),
        F.coalesce(F.when(is_truthy(field(e, "loanDays")), leading_number(field(e, "loanDays"))), F.lit(14)).cast("int").alias("loan_days"),
    )


def normalize_books(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    copies = F.coalesce(F.when(is_truthy(field(e, "copies")), leading_number(field(e, "copies"))), F.lit(1))
    return doc_items(docs, "edu2_lib_books").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("book_key"),
        js_opt(field(e, "shelfId")).alias("shelf_key"),
        js_opt(field(e, "title")).alias("title"),
        js_opt(field(e, "author")).alias("author"),
        js_opt(field(e, "isbn")).alias("isbn"),
        F.coalesce(js_opt(field(e, "accessionNo")), js_opt(field(e, "accession"))).alias("accession_no"),
        copies.cast("int").alias("copies"),
        js_opt(field(e, "gradeLevel")).alias("grade_level"),
        js_opt(field(e, "subject")).alias("subject"),
    )


def normalize_loans(docs: DataFrame, pupils: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``edu2_lib_loans`` → loans; issue and due dates fall back to their alias fields, then to today."""
    e = F.col("e")
    today = as_of_date(as_of)
    issued = F.coalesce(js_opt(field(e, "issued")), js_opt(field(e, "issueDate")))
    due = F.coalesce(js_opt(field(e, "due")), js_opt(field(e, "dueDate")))
    rows = doc_items(docs, "edu2_lib_loans").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("loan_key"),
        js_opt(field(e, "bookId")).alias("book_key"),
        js_opt(field(e, "adm")).alias("adm"),
        js_opt(field(e, "learnerName")).alias("learner_name"),
        F.when(issued.isNull(), today).otherwise(ymd_date(issued)).alias("issue_date"),
        F.when(due.isNull(), today).otherwise(ymd_date(due)).alias("due_date"),
        ymd_date(js_opt(field(e, "returned"))).alias("returned_date"),
        js_or(field(e, "status"), "active").alias("status"),
    )
    return with_learner_ids(rows, pupils).select(
        "school_id", "position", "loan_key", "book_key", "adm", "learner_name", "issue_date", "due_date",
        "returned_date", "status", "learner_id",
    )


# --------------------------------------------------------------------------- timetable, activities, events


def normalize_timetable_periods(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return doc_items(docs, "edu2_tt_periods", "sort_order").select(
        "school_id", F.col("sort_order").cast("int").alias("sort_order"),
        js_opt(field(e, "id")).alias("period_key"),
        js_opt(field(e, "name")).alias("name"),
        js_opt(field(e, "timeFrom")).alias("time_from"),
        js_opt(field(e, "timeTo")).alias("time_to"),
        is_truthy(field(e, "isBreak")).alias("is_break"),
    )


def normalize_timetable_subjects(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return doc_items(docs, "edu2_tt_subjects").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("subject_key"),
        js_opt(field(e, "name")).alias("name"),
        js_opt(field(e, "short")).alias("short_code"),
        js_or(field(e, "colour"), DEFAULT_COLOUR).alias("colour"),
    )


def normalize_timetable_entries(docs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``edu2_tt_timetable`` → lesson slots; period and teacher ids are not in the document."""
    e = F.col("e")
    return doc_items(docs, "edu2_tt_timetable").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("entry_key"),
        js_or(field(e, "term"), "1").alias("term"),
        F.lit(as_of_year(as_of)).alias("academic_year"),
        js_opt(field(e, "day")).alias("day"),
        js_opt(field(e, "grade")).alias("grade"),
        js_opt(field(e, "stream")).alias("stream"),
        js_opt(field(e, "subject")).alias("subject"),
        js_opt(field(e, "teacher")).alias("teacher_name"),
        js_opt(field(e, "room")).alias("room"),
        F.lit(None).cast("string").alias("period_id"),
        F.lit(None).cast("string").alias("teacher_id"),
    )


def normalize_activities(docs: DataFrame, pupils: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """``cc_assignments`` → co-curricular assignments with learner ids; the item is not in the document."""
    e = F.col("e")
    rows = doc_items(docs, "cc_assignments").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("assignment_key"),
        js_opt(field(e, "adm")).alias("adm"),
        js_opt(field(e, "term")).alias("term"),
        js_or(field(e, "role"), "Member").alias("role"),
        F.lit(as_of_year(as_of)).alias("academic_year"),
        F.lit(None).cast("string").alias("item_id"),
    )
    rows = with_learner_ids(rows, pupils).select(
        "school_id", "position", "assignment_key", "adm", "term", "role", "academic_year", "item_id", "learner_id"
    )
    return rows, unresolved(rows, "cc_assignments")


def normalize_events(docs: DataFrame) -> DataFrame:
    e = F.col("e")
    return doc_items(docs, "edu2_events").select(
        "school_id", F.col("position").cast("int").alias("position"),
        js_opt(field(e, "id")).alias("event_key"),
        js_opt(field(e, "title")).alias("title"),
        ymd_date(js_opt(field(e, "date"))).alias("event_date"),
        js_or(field(e, "type"), "general").alias("event_type"),
    )


# --------------------------------------------------------------------------- learner references


def referenced_admissions(docs: DataFrame) -> DataFrame:
    """Distinct (school_id, adm) named anywhere in the current documents, empty adm excluded."""
    att = doc_entries(docs, "edu2_att").select("school_id", F.explode(F.map_keys(entries_of(F.col("v")))).alias("adm"))
    pays = doc_entries(docs, "edu2_pays").select("school_id", F.col("k").alias("adm"))
    scores = doc_entries(docs, "edu2_s").select("school_id", F.substring_index(F.col("k"), "_", 1).alias("adm"))
    parts = [att, pays, scores]
    for key in ("edu2_lib_loans", "edu2_pending_pays", "cc_assignments"):
        parts.append(doc_items(docs, key).select("school_id", vtext(field(F.col("e"), "adm")).alias("adm")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("adm").isNotNull() & (F.col("adm") != F.lit(""))).distinct()


def resolve_learner_ids(docs: DataFrame, pupils: DataFrame) -> DataFrame:
    """Every referenced (school, adm) with its roster learner id, null when the roster lacks it."""
    return with_learner_ids(referenced_admissions(docs), pupils).select("school_id", "adm", "learner_id")
