"""Full ingestion: every school's current documents into the relational tables.

Each push module normalises one kind of document, maps its rows onto the
declared columns of its table and merges them into the existing table: a
stored row with the same merge key takes the columns that the document has and
keeps all others, its id and creation time among them; other rows stay as they
are (an absent document never deletes anything).  Ids written by devices are
only unique within a school, so the merge key is (school, id) unless the
documents hold the table's natural key.  A new row has the id its document
supplies, else one derived from the school and the row's natural key (or its
position in the document), so re-ingesting the same documents gives the same
tables.  One module's rejects never stop another module; learners are merged
first, and the rows that name them are resolved against the merged roster.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schema
from rollbook.operators import documents as nd
from rollbook.operators import teacher_docs as td
from rollbook.operators.conform import default_value
from rollbook.operators.rules import broken_rule
from rollbook.settings import checkpoint_root


def learner_roster(pupils: DataFrame) -> DataFrame:
    """The roster columns the normalisers read (id, school, admission number, grade)."""
    return pupils.select("id", "school_id", "adm", "grade")


@dataclass
class Module:
    name: str
    table: str
    build: Callable[..., DataFrame]
    renames: dict[str, str] = field(default_factory=dict)
    id_from: list[str] = field(default_factory=list)
    merge_on: list[str] = field(default_factory=lambda: ["school_id", "id"])
    needs_learner: bool = False


def _first(pair):
    return pair[0]


MODULES = [
    Module("learners", "learners", lambda d, p, s, a: _first(nd.normalize_learners(d)), {"learner_id": "id"}, ["adm"], ["school_id", "adm"]),
    Module("staff", "staff", lambda d, p, s, a: nd.normalize_staff(d), {"staff_key": "id"}, ["position"]),
    Module("attendance", "attendance", lambda d, p, s, a: _first(nd.normalize_attendance(d, p)), {}, ["adm", "date"], ["school_id", "learner_id", "date"], True),
    Module("fee_structure", "fee_structure", lambda d, p, s, a: nd.normalize_fee_structure(d, a), {}, ["academic_year", "term", "sort_order"]),
    Module("fee_payments", "fee_payments", lambda d, p, s, a: _first(nd.normalize_fee_payments(d, p, a)), {"payment_id": "id"}, ["adm", "academic_year", "position"], needs_learner=True),
    Module("pending_payments", "pending_payments", lambda d, p, s, a: nd.normalize_pending_payments(d, p, a), {"payment_id": "id"}, ["position"]),
    Module("scores", "summative_scores", lambda d, p, s, a: _first(nd.normalize_scores(d, p, a)), {},
           ["adm", "academic_year", "term", "exam_period_key", "subject", "task_name"],
           ["school_id", "academic_year", "term", "exam_period_key", "subject", "task_name", "learner_id"], True),
    Module("library_shelves", "library_shelves", lambda d, p, s, a: nd.normalize_shelves(d), {"shelf_key": "id"}, ["position"]),
    Module("library_books", "library_books", lambda d, p, s, a: nd.normalize_books(d), {"book_key": "id", "shelf_key": "shelf_id"}, ["position"]),
    Module("library_loans", "library_loans", lambda d, p, s, a: nd.normalize_loans(d, p, a), {"loan_key": "id", "book_key": "book_id"}, ["position"]),
    Module("timetable_periods", "timetable_periods", lambda d, p, s, a: nd.normalize_timetable_periods(d), {"period_key": "id"}, ["sort_order"]),
    Module("timetable_subjects", "timetable_subjects", lambda d, p, s, a: nd.normalize_timetable_subjects(d), {"subject_key": "id"}, ["position"]),
    Module("timetable_entries", "timetable_entries", lambda d, p, s, a: nd.normalize_timetable_entries(d, a), {"entry_key": "id"}, ["position"]),
    Module("cocurricular", "cocurricular_assignments", lambda d, p, s, a: _first(nd.normalize_activities(d, p, a)), {"assignment_key": "id"}, ["position"], needs_learner=True),
    Module("events", "school_events", lambda d, p, s, a: nd.normalize_events(d), {"event_key": "id"}, ["position"]),
    Module("lessons", "lesson_plans", lambda d, p, s, a: td.normalize_lessons(s, a), {"lesson_key": "id"}, ["row_id", "position"]),
    Module("ieps", "ieps", lambda d, p, s, a: td.normalize_ieps(s), {"iep_key": "id"}, ["row_id", "position"]),
    Module("iep_logs", "iep_logs", lambda d, p, s, a: td.normalize_iep_logs(s, td.normalize_ieps(s), a), {"log_key": "id"}, ["row_id", "iep_id", "position"]),
    Module("assessment_log", "cal_entries", lambda d, p, s, a: td.normalize_assessment_log(s, a), {"entry_key": "id"}, ["row_id", "position"]),
    Module("teaching_setup", "tpds_setup", lambda d, p, s, a: td.normalize_teaching_setup(s, a), {}, [], ["school_id"]),
    Module("submitted_docs", "submitted_documents", lambda d, p, s, a: td.normalize_submissions(s, a), {"submission_key": "id"}, ["row_id", "position"]),
    Module("exam_configs", "exam_configs", lambda d, p, s, a: nd.normalize_exam_configs(d, a), {}, ["config_key", "subject", "sort_order"],
           ["school_id", "academic_year", "term", "exam_period_key", "subject", "task_name"]),
    Module("exam_periods", "exam_periods", lambda d, p, s, a: nd.normalize_exam_periods(d, a), {}, ["academic_year", "term", "period_key"],
           ["school_id", "academic_year", "term", "period_key"]),
]


def _derived_id(table: str, parts: list[str]) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(table), F.col("school_id"), *[F.col(c).cast("string") for c in parts]), 256).substr(1, 32)


def to_table_rows(rows: DataFrame, m: Module, columns: list[str], as_of: str) -> tuple[DataFrame, list[str]]:
    """Normalised rows with all of the table's columns, and which of these the documents have.

    Other columns take their declared defaults, a missing id is derived, and
    ``_place`` orders rows as they stand in their document.
    """
    renamed = rows.withColumnsRenamed(m.renames)
    held = [c for c in columns if c in renamed.columns]
    if "id" not in renamed.columns:
        renamed = renamed.withColumn("id", F.lit(None).cast("string"))
    renamed = renamed.withColumn("id", F.coalesce(F.col("id"), _derived_id(m.table, m.id_from)))
    declared = {c.name: c for c in schema.TABLES[m.table]}
    out = []
    for c in columns:
        own, default = declared.get(c), F.lit(None).cast("string")
        if own:
            default = default_value(own, as_of)
        if c not in renamed.columns:
            out.append(default.alias(c))
        elif own:
            value = F.col(c).cast(own.type)
            out.append((value if own.nullable or own.default is None else F.coalesce(value, default)).alias(c))
        else:
            out.append(F.col(c))
    place = next((F.col(c) for c in ("position", "sort_order") if c in renamed.columns), F.lit(0))
    return renamed.select(*out, place.cast("int").alias("_place")), held


def merge_rows(target: DataFrame, incoming: DataFrame, keys: list[str], held: list[str], stamp: Column | None = None) -> DataFrame:
    """``target`` with the ``held`` columns of incoming rows of the same key, and with incoming rows of new keys.

    A stored row keeps its id, its creation time and every column not held;
    ``stamp`` becomes the ``updated_at`` of rows that are met.  Of incoming rows
    with one key the last in its document wins.  Stored rows are never merged
    with each other, and those with a null in their key stay as they are.
    """
    others = [c for c in target.columns if c not in keys]
    last = F.struct("_place", "id", F.xxhash64(*others))
    new = incoming.groupBy(*keys).agg(F.max_by(F.struct(*others), last).alias("_new"))
    both = target.select(*keys, F.struct(*others).alias("_old")).join(new, keys, "full")
    stored, met = F.col("_old").isNotNull(), F.col("_new").isNotNull()

    def merged(c: str) -> Column:
        old, sent = F.col("_old")[c], F.col("_new")[c]
        if c in held and c not in ("id", "created_at"):
            return F.when(met, sent).otherwise(old)
        if c == "updated_at" and stamp is not None:
            return F.when(met, stamp).otherwise(old)
        return F.when(stored, old).otherwise(sent)

    return both.select(*[F.col(c) if c in keys else merged(c).alias(c) for c in target.columns])


def ingest_all(state: dict[str, DataFrame], docs: DataFrame, teacher_store: DataFrame,
               empty: Callable[[str], DataFrame], as_of: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """(new state, rejects, report).  ``state`` maps declared table names to current tables;
    a table not in it starts empty (``empty(name)``).  Rows that their table would refuse are
    rejected, with the rule that they break."""
    # Every module reads the documents and the teacher store: materialise them once.
    checkpoint_root(docs.sparkSession)
    docs = docs.checkpoint()
    teacher_store = teacher_store.checkpoint()
    pupils = None
    new_state = dict(state)
    rejects, report = [], []
    for m in MODULES:
        target = new_state.get(m.table)
        if target is None:
            target = empty(m.table)
        rows, held = to_table_rows(m.build(docs, pupils, teacher_store, as_of), m, target.columns, as_of)
        needed = [*m.merge_on, *(["learner_id"] if m.needs_learner else [])]
        rule = F.coalesce(*[F.when(F.col(c).isNull(), f"not_null:{c}") for c in needed], broken_rule(m.table, target.columns))
        bad_cond = rule.isNotNull()
        bad = rows.filter(bad_cond)
        good = rows.filter(~bad_cond)
        stamp = F.lit(as_of).cast("timestamp") if m.table in schema.STAMPED_ON_UPDATE else None
        new_state[m.table] = merge_rows(target, good, m.merge_on, held, stamp)
        if m.table == "learners":
            new_state[m.table] = new_state[m.table].checkpoint()
            pupils = learner_roster(new_state[m.table])
        rejects.append(bad.select(F.lit(m.name).alias("module"), F.lit(m.table).alias("table_name"), "school_id", rule.alias("rule"),
                                  F.to_json(F.struct(*target.columns)).alias("row")))
        # Report rows: one tagged row per normalised, existing and merged row, summed per module below.
        tag = [F.lit(m.name).alias("module"), F.lit(m.table).alias("table_name")]
        report.append(rows.select(*tag, F.lit(1).alias("normalised"), bad_cond.cast("int").alias("rejected"),
                                  F.lit(0).alias("rows_before"), F.lit(0).alias("rows_after")))
        report.append(target.select(*tag, F.lit(0).alias("normalised"), F.lit(0).alias("rejected"),
                                    F.lit(1).alias("rows_before"), F.lit(0).alias("rows_after")))
        report.append(new_state[m.table].select(*tag, F.lit(0).alias("normalised"), F.lit(0).alias("rejected"),
                                                F.lit(0).alias("rows_before"), F.lit(1).alias("rows_after")))
    out_report = report[0]
    for r in report[1:]:
        out_report = out_report.unionByName(r)
    out_report = out_report.groupBy("module", "table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("normalised", "rejected", "rows_before", "rows_after")]
    )
    out_rejects = rejects[0]
    for r in rejects[1:]:
        out_rejects = out_rejects.unionByName(r)
    return new_state, out_rejects, out_report
