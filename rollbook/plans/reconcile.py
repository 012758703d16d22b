"""Jobs that check the current school documents against the tables they load into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import documents as nd
from rollbook.operators import reconcile
from rollbook.plans.common import documents_of, saved, table
from rollbook.settings import DEFAULT_AS_OF, checkpoint_root


def _documents_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current documents, unpacked once for all that read them."""
    checkpoint_root(spark)
    return documents_of(spark, data_dir).checkpoint()


def refused_records(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Records that their target tables refuse, written as ``refused``; the accepted ones are written under their tables' names."""
    docs, pupils, tenants = _documents_once(spark, data_dir), table(spark, data_dir, "pupils"), table(spark, data_dir, "tenants")
    rows = {
        "attendance": nd.normalize_attendance(docs, pupils)[0],
        "fee_payments": nd.normalize_fee_payments(docs, pupils, as_of)[0],
        "summative_scores": nd.normalize_scores(docs, pupils, as_of)[0],
        "cocurricular_assignments": nd.normalize_activities(docs, pupils, as_of)[0],
        "pending_payments": nd.normalize_pending_payments(docs, pupils, as_of),
        "library_loans": nd.normalize_loans(docs, pupils, as_of),
        "school_events": nd.normalize_events(docs),
    }
    checked = {target: reconcile.with_broken_rules(own, target, tenants) for target, own in rows.items()}
    accepted = {target: own.where("size(rules) = 0").drop("rules") for target, own in checked.items()}
    return saved(spark, output, refused=reconcile.refused_records(checked), **accepted)


def unsynced_records(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Learners, marks and scores in the documents that the tables lack or hold differently."""
    docs, pupils = _documents_once(spark, data_dir), table(spark, data_dir, "pupils")
    current = nd.normalize_learners(docs)[0], nd.normalize_attendance(docs, pupils)[0], nd.normalize_scores(docs, pupils, as_of)[0]
    return reconcile.unsynced_records(current, (pupils, table(spark, data_dir, "roll_marks"), table(spark, data_dir, "exam_marks")))
