"""Jobs over the schools' current client documents.

Each job rebuilds the snapshot store from the pushes in a folder, unpacks the
current documents and runs one normaliser or report.  ``as_of`` stands in for
the clock wherever a document leaves a date or year to "today".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import documents as nd
from rollbook.operators import library, reports
from rollbook.plans.common import documents_of, saved, table
from rollbook.settings import DEFAULT_AS_OF


def snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents_of(spark, data_dir)


def normalize_learners(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The rows, written with the ``rejects`` that name no known learner or lack a key."""
    rows, rejects = nd.normalize_learners(documents_of(spark, data_dir))
    return saved(spark, output, learners=rows, rejects=rejects)


def resolve_learner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.resolve_learner_ids(documents_of(spark, data_dir), table(spark, data_dir, "pupils"))


def normalize_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.normalize_staff(documents_of(spark, data_dir))


def normalize_attendance(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The rows, written with the ``rejects`` that name no known learner or lack a key."""
    rows, rejects = nd.normalize_attendance(documents_of(spark, data_dir), table(spark, data_dir, "pupils"))
    return saved(spark, output, attendance=rows, rejects=rejects)


def normalize_fee_structure(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_fee_structure(documents_of(spark, data_dir), as_of)


def normalize_fee_payments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """The rows, written with the ``rejects`` that name no known learner or lack a key."""
    rows, rejects = nd.normalize_fee_payments(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of)
    return saved(spark, output, fee_payments=rows, rejects=rejects)


def normalize_pending_payments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_pending_payments(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of)


def normalize_scores(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """The rows, written with the ``rejects`` that name no known learner or lack a key."""
    rows, rejects = nd.normalize_scores(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of)
    return saved(spark, output, scores=rows, rejects=rejects)


def normalize_scores_grade_aware(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_scores(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of, grade_aware=True)[0]


def normalize_exam_configs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_exam_configs(documents_of(spark, data_dir), as_of)


def normalize_exam_periods(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_exam_periods(documents_of(spark, data_dir), as_of)


def normalize_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.normalize_shelves(documents_of(spark, data_dir))


def normalize_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.normalize_books(documents_of(spark, data_dir))


def normalize_loans(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_loans(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of)


def normalize_timetable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.normalize_timetable_periods(documents_of(spark, data_dir))


def normalize_timetable_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.normalize_timetable_subjects(documents_of(spark, data_dir))


def normalize_timetable_entries(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return nd.normalize_timetable_entries(documents_of(spark, data_dir), as_of)


def normalize_activities(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """The rows, written with the ``rejects`` that name no known learner or lack a key."""
    rows, rejects = nd.normalize_activities(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of)
    return saved(spark, output, activities=rows, rejects=rejects)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.normalize_events(documents_of(spark, data_dir))


def _library(spark: SparkSession, data_dir: str, as_of: str):
    docs = documents_of(spark, data_dir)
    pupils = table(spark, data_dir, "pupils")
    return nd.normalize_books(docs), nd.normalize_shelves(docs), nd.normalize_loans(docs, pupils, as_of)


def library_availability(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    books, shelves, loans = _library(spark, data_dir, as_of)
    return library.library_availability(books, shelves, loans)


def overdue_loans(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    books, _, loans = _library(spark, data_dir, as_of)
    return library.overdue_loans(loans, books, as_of)


def overdue_alerts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    books, _, loans = _library(spark, data_dir, as_of)
    return library.overdue_alerts(library.overdue_loans(loans, books, as_of), as_of)


def attendance_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    marks, _ = nd.normalize_attendance(documents_of(spark, data_dir), table(spark, data_dir, "pupils"))
    return reports.attendance_from_marks(marks)


def term_report_from_snapshots(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    scores, _ = nd.normalize_scores(documents_of(spark, data_dir), table(spark, data_dir, "pupils"), as_of)
    return reports.term_summary(scores.filter("learner_id is not null"))
