"""Export: relational rows turned back into the client's JSON documents.

Each export returns ``(school_id, doc_key, json, entries)``: one document per
school, as a device would store it, and how many entries it holds.

A document is one value per school, so its rows must meet in one place in the
end.  Nested documents are therefore built level by level: the innermost
objects are aggregated on the finest key (for example school and date), which
spreads a large school over many tasks, and only the small outer level is
grouped per school.  Array elements are written to JSON one row at a time and
joined as text after sorting on plain keys, so sorting never compares JSON or
variant values.  Nulls are written out, as the client expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WITH_NULLS = {"ignoreNullFields": "false"}

# Long.MAX_VALUE: sorts a missing time after every real one in "newest first" order.
_LAST = 9223372036854775807


def row_json(*cols: Column) -> Column:
    """One JSON object from the given named columns, nulls written out."""
    return F.to_json(F.struct(*cols), _WITH_NULLS)


def joined_array(sorted_items: Column) -> Column:
    """A JSON array text from an array of structs sorted on their leading fields, each with a ``j`` text."""
    return F.concat(F.lit("["), F.array_join(F.transform(sorted_items, lambda x: x["j"]), ","), F.lit("]"))


def json_string(text: Column) -> Column:
    """A text as a JSON string literal (quoted and escaped)."""
    wrapped = F.to_json(F.array(text))
    return wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))


def joined_object(entries: Column) -> Column:
    """A JSON object text from an array of structs ``(k, j)``: member name and member JSON."""
    members = F.transform(entries, lambda x: F.concat(json_string(x["k"]), F.lit(":"), x["j"]))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def _doc(df: DataFrame, doc_key: str) -> DataFrame:
    return df.select("school_id", F.lit(doc_key).alias("doc_key"), "json", F.col("entries").cast("bigint").alias("entries"))


def export_learners(pupils: DataFrame) -> DataFrame:
    """``edu2_l``: active learners ordered by admission number (binary text order), ties by id."""
    item = row_json(
        F.col("id").alias("_sbId"), "adm", "name", "grade", "stream", "gender",
        F.date_format("dob", "yyyy-MM-dd").alias("dob"), F.date_format("doa", "yyyy-MM-dd").alias("doa"),
        "email", F.col("nemis_no").alias("nemisNo"), F.col("ass_no").alias("assNo"),
        F.col("par_name").alias("parName"), F.col("par_phone").alias("parPhone"), F.col("par_email").alias("parEmail"),
    )
    rows = pupils.filter(F.col("is_active") == F.lit(True)).select(
        "school_id", F.struct(F.col("adm").cast("binary").alias("a"), F.col("id").alias("i"), item.alias("j")).alias("x")
    )
    per_school = rows.groupBy("school_id").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    return _doc(per_school.select("school_id", joined_array(F.col("xs")).alias("json"), F.size("xs").alias("entries")), "edu2_l")


# Lesson fields the client keeps but the table does not store.
_LESSON_FIELDS_NOT_STORED = [
    "time", "roll", "sle", "kiq", "resources", "orglearn", "intro", "extended", "conclusion",
    "reflect", "skill", "workdone", "asm", "attainment",
]


def export_lessons(lessons: DataFrame) -> DataFrame:
    """``lessons``: undeleted lesson plans, newest created first, ties by id; steps as parsed JSON."""
    steps = F.coalesce(F.try_parse_json("steps"), F.parse_json(F.lit("[]")))
    empty = F.parse_json(F.lit("[]"))
    item = row_json(
        "id", "grade", "term", "subject", "week", F.col("lesson_no").alias("lno"),
        F.date_format("date", "yyyy-MM-dd").alias("date"), "day", "theme", "strand", "substrand", "slo",
        steps.alias("steps"), empty.alias("matFiles"), empty.alias("evFiles"), "status",
        *[F.lit(None).cast("string").alias(c) for c in _LESSON_FIELDS_NOT_STORED],
    )
    newest = F.coalesce(-F.unix_micros("created_at"), F.lit(_LAST))
    rows = lessons.filter(F.col("is_deleted") == F.lit(False)).select(
        "school_id", F.struct(newest.alias("t"), F.col("id").alias("i"), item.alias("j")).alias("x")
    )
    per_school = rows.groupBy("school_id").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    return _doc(per_school.select("school_id", joined_array(F.col("xs")).alias("json"), F.size("xs").alias("entries")), "lessons")


def export_attendance(marks: DataFrame, by_month: bool = False) -> DataFrame:
    """``edu2_att``: date → adm → status; per (date, adm) the latest-created mark wins, then the greatest id.

    With ``by_month`` the document is split into one part per school and
    month, with a ``section`` column ``att__<yyyy-MM>`` as sectioned pushes use,
    so a large school's history never has to fit in one row.
    """
    once = marks.dropDuplicates(["id"])
    leaf = once.groupBy("school_id", "date", "adm").agg(
        F.max_by("status", F.struct("created_at", "id")).alias("status")
    )
    per_day = leaf.groupBy("school_id", "date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("adm", "status")))).alias("marks"),
        F.count(F.lit(1)).alias("n"),
    )
    keys = ["school_id", F.concat(F.lit("att__"), F.date_format("date", "yyyy-MM")).alias("section")] if by_month else ["school_id"]
    per_day = per_day.select(
        *keys, F.struct(F.date_format("date", "yyyy-MM-dd").alias("k"), F.to_json("marks", _WITH_NULLS).alias("j")).alias("x"), "n"
    )
    group = ["school_id", "section"] if by_month else ["school_id"]
    per_part = per_day.groupBy(*group).agg(F.array_sort(F.collect_list("x")).alias("xs"), F.sum("n").alias("entries"))
    out = per_part.select(*group, joined_object(F.col("xs")).alias("json"), "entries")
    if by_month:
        return out.select("school_id", "section", F.lit("edu2_att").alias("doc_key"), "json", F.col("entries").cast("bigint").alias("entries"))
    return _doc(out, "edu2_att")


def export_scores(scores: DataFrame, by_term: bool = False) -> DataFrame:
    """``edu2_s``: ``adm_t<term>_<period>`` → subject → task → {raw, pct}.

    The key carries no year, so per leaf the greatest academic year wins, then
    the latest update, then the greatest id.  With ``by_term`` the document is
    split into one part per school and term (section ``scores__t<term>``).
    """
    key = F.concat(F.col("adm"), F.lit("_t"), F.col("term"), F.lit("_"), F.col("exam_period_key"))
    leaf = scores.select("school_id", "term", key.alias("k"), "subject", "task_name", "academic_year", "updated_at", "id", "raw_score", "percentage").groupBy(
        "school_id", "term", "k", "subject", "task_name"
    ).agg(
        F.max_by(F.struct(F.col("raw_score").alias("raw"), F.col("percentage").alias("pct")), F.struct("academic_year", "updated_at", "id")).alias("v")
    )
    per_subject = leaf.groupBy("school_id", "term", "k", "subject").agg(
        F.map_from_entries(F.collect_list(F.struct("task_name", "v"))).alias("tasks"), F.count(F.lit(1)).alias("n")
    )
    per_key = per_subject.groupBy("school_id", "term", "k").agg(
        F.map_from_entries(F.collect_list(F.struct("subject", "tasks"))).alias("subjects"), F.sum("n").alias("n")
    )
    per_key = per_key.select("school_id", "term", F.struct(F.col("k"), F.to_json("subjects", _WITH_NULLS).alias("j")).alias("x"), "n")
    group = ["school_id", "term"] if by_term else ["school_id"]
    per_part = per_key.groupBy(*group).agg(F.array_sort(F.collect_list("x")).alias("xs"), F.sum("n").alias("entries"))
    out = per_part.select(*group, joined_object(F.col("xs")).alias("json"), "entries")
    if by_term:
        return out.select(
            "school_id", F.concat(F.lit("scores__t"), F.col("term")).alias("section"), F.lit("edu2_s").alias("doc_key"),
            "json", F.col("entries").cast("bigint").alias("entries"),
        )
    return _doc(out, "edu2_s")


def export_fee_payments(receipts: DataFrame) -> DataFrame:
    """``edu2_pays``: adm → payments, latest payment date first, ties by id; the year is not exported."""
    item = row_json(
        F.col("id").alias("_sbId"), F.col("amount").alias("amt"), F.date_format("payment_date", "yyyy-MM-dd").alias("date"),
        "mode", F.col("txn_ref").alias("txn"), F.col("receipt_no").alias("rcptNo"), "term", F.col("from_parent").alias("_fromParent"),
    )
    latest = F.coalesce(-F.unix_date("payment_date"), F.lit(1 << 30))
    rows = receipts.select("school_id", "adm", F.struct(latest.alias("t"), F.col("id").alias("i"), item.alias("j")).alias("x"))
    per_learner = rows.groupBy("school_id", "adm").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    per_learner = per_learner.select(
        "school_id", F.struct(F.col("adm").alias("k"), joined_array(F.col("xs")).alias("j")).alias("x"), F.size("xs").alias("n")
    )
    per_school = per_learner.groupBy("school_id").agg(F.array_sort(F.collect_list("x")).alias("xs"), F.sum("n").alias("entries"))
    return _doc(per_school.select("school_id", joined_object(F.col("xs")).alias("json"), "entries"), "edu2_pays")


def export_ieps(ieps: DataFrame) -> DataFrame:
    """``ieps``: undeleted individual education plans, newest first, times as epoch milliseconds."""
    item = row_json(
        "id", F.col("learner_name").alias("name"), "adm", "grade", "term",
        F.date_format("dob", "yyyy-MM-dd").alias("dob"), F.col("parent_name").alias("parent"), "contact",
        F.date_format("date", "yyyy-MM-dd").alias("date"), F.date_format("review_date", "yyyy-MM-dd").alias("review"),
        "challenges", "strengths", "goals", "strategies", "assessment", "progress", "remarks",
        F.col("parent_remarks").alias("parentremarks"),
        F.unix_millis("created_at").alias("createdAt"), F.unix_millis("updated_at").alias("updatedAt"),
    )
    newest = F.coalesce(-F.unix_micros("created_at"), F.lit(_LAST))
    rows = ieps.filter(F.col("is_deleted") == F.lit(False)).select(
        "school_id", F.struct(newest.alias("t"), F.col("id").alias("i"), item.alias("j")).alias("x")
    )
    per_school = rows.groupBy("school_id").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    return _doc(per_school.select("school_id", joined_array(F.col("xs")).alias("json"), F.size("xs").alias("entries")), "ieps")


def export_iep_logs(logs: DataFrame) -> DataFrame:
    """``iepLogs``: plan id → reviews, newest created first; logs of deleted plans included."""
    item = row_json(
        "id", F.date_format("review_date", "yyyy-MM-dd").alias("date"), F.col("reviewed_by").alias("by"), "notes",
        F.date_format("next_review", "yyyy-MM-dd").alias("nextDate"), F.unix_millis("created_at").alias("createdAt"),
    )
    newest = F.coalesce(-F.unix_micros("created_at"), F.lit(_LAST))
    rows = logs.select("school_id", "iep_id", F.struct(newest.alias("t"), F.col("id").alias("i"), item.alias("j")).alias("x"))
    per_plan = rows.groupBy("school_id", "iep_id").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    per_plan = per_plan.select("school_id", F.struct(F.col("iep_id").alias("k"), joined_array(F.col("xs")).alias("j")).alias("x"), F.size("xs").alias("n"))
    per_school = per_plan.groupBy("school_id").agg(F.array_sort(F.collect_list("x")).alias("xs"), F.sum("n").alias("entries"))
    return _doc(per_school.select("school_id", joined_object(F.col("xs")).alias("json"), "entries"), "iepLogs")


# The seven documents a full pull returns, with the value a school without rows gets.
EXPORTED_DOCUMENTS = [
    ("edu2_l", "[]"), ("lessons", "[]"), ("ieps", "[]"), ("iepLogs", "{}"),
    ("edu2_att", "{}"), ("edu2_s", "{}"), ("edu2_pays", "{}"),
]


def export_all(tenants: DataFrame, documents: list[DataFrame]) -> DataFrame:
    """Every school × the seven documents; a school without rows gets ``[]`` or ``{}`` and 0 entries.

    Each school row is expanded by a literal array of the seven keys (a narrow
    ``explode``, no join), then joined to the documents on (school, key).
    """
    grid = tenants.select(
        F.col("id").alias("school_id"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("doc_key"), F.lit(e).alias("empty")) for k, e in EXPORTED_DOCUMENTS])).alias("d"),
    ).select("school_id", "d.doc_key", "d.empty")
    found = documents[0]
    for d in documents[1:]:
        found = found.unionByName(d)
    out = grid.join(found, ["school_id", "doc_key"], "left")
    return out.select(
        "school_id", "doc_key",
        F.coalesce(F.col("json"), F.col("empty")).alias("json"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
    )
