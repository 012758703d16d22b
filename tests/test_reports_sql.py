"""Reports and store lookups against their reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import os

import pytest

from rollbook.plans import parent_payments, reporting, results
from tests.helpers import assert_same, duck

CASES = [
    (reporting.term_summary, reporting.TERM_SUMMARY_SQL),
    (reporting.band_scores, reporting.BAND_SCORES_SQL),
    (reporting.fee_balances, reporting.FEE_BALANCES_SQL),
    (reporting.fee_balances_with_unpaid, reporting.FEE_BALANCES_WITH_UNPAID_SQL),
    (reporting.attendance_summary, reporting.ATTENDANCE_SUMMARY_SQL),
    (reporting.scheme_of_work, reporting.SCHEME_OF_WORK_SQL),
    (reporting.platform_analytics, reporting.PLATFORM_ANALYTICS_SQL),
    (reporting.school_lesson_stats, reporting.SCHOOL_LESSON_STATS_SQL),
    (reporting.teacher_lesson_stats, reporting.TEACHER_LESSON_STATS_SQL),
    (reporting.change_backlog, reporting.CHANGE_BACKLOG_SQL),
    (reporting.sync_health, reporting.SYNC_HEALTH_SQL),
    (reporting.fetch_snapshots, reporting.FETCH_SNAPSHOTS_SQL),
    (reporting.last_push, reporting.LAST_PUSH_SQL),
    (reporting.attendance_by_term, reporting.ATTENDANCE_BY_TERM_SQL),
    (reporting.snapshot_learner_counts, reporting.SNAPSHOT_LEARNER_COUNTS_SQL),
    (reporting.snapshot_summary, reporting.SNAPSHOT_SUMMARY_SQL),
    (reporting.assemble_sections, reporting.ASSEMBLE_SECTIONS_SQL),
    (reporting.section_sizes, reporting.SECTION_SIZES_SQL),
    (results.learner_report_cards, results.LEARNER_REPORT_CARDS_SQL),
    (results.county_results, results.COUNTY_RESULTS_SQL),
    (parent_payments.reused_payment_codes, parent_payments.REUSED_PAYMENT_CODES_SQL),
]


def _dirs(root):
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, job, sql):
    for d in _dirs(data_root):
        assert_same(job(spark, d), duck(d), sql)
