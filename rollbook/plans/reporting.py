"""Report and lookup jobs: each reads a folder of tables and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import lookups, reports
from rollbook.plans.common import store_of, table
from rollbook.settings import DEFAULT_AS_OF


def term_summary(spark: SparkSession, data_dir: str, academic_year=None, term=None, exam_period_key=None) -> DataFrame:
    return reports.term_summary(table(spark, data_dir, "exam_marks"), academic_year, term, exam_period_key)


def band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.band_scores(table(spark, data_dir, "exam_marks"))


def fee_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fee_balances(table(spark, data_dir, "pupils"), table(spark, data_dir, "fee_receipts"), table(spark, data_dir, "fee_items"))


def fee_balances_with_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fee_balances(table(spark, data_dir, "pupils"), table(spark, data_dir, "fee_receipts"), table(spark, data_dir, "fee_items"), include_unpaid=True)


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attendance_summary(table(spark, data_dir, "roll_marks"), table(spark, data_dir, "pupils"))


def attendance_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attendance_by_term(table(spark, data_dir, "roll_marks"), table(spark, data_dir, "tenants"))


def scheme_of_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.scheme_of_work(table(spark, data_dir, "lesson_plans"))


def platform_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_analytics(table(spark, data_dir, "tenants"), table(spark, data_dir, "pupils"), table(spark, data_dir, "sub_payments"))


def school_lesson_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.school_lesson_stats(table(spark, data_dir, "lesson_plans"))


def teacher_lesson_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.teacher_lesson_stats(table(spark, data_dir, "lesson_plans"))


def sync_health(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.sync_health(
        table(spark, data_dir, "tenants"), store_of(spark, data_dir, as_of), table(spark, data_dir, "lesson_plans"), table(spark, data_dir, "pupils"), table(spark, data_dir, "roll_marks"), table(spark, data_dir, "exam_marks")
    )


def change_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.change_backlog(table(spark, data_dir, "change_log"))


def fetch_snapshots(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookups.fetch_snapshots(table(spark, data_dir, "tenants"), store_of(spark, data_dir, as_of))


def last_push(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookups.last_push(table(spark, data_dir, "tenants"), store_of(spark, data_dir, as_of))


def assemble_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.assemble_sections(table(spark, data_dir, "tenants"), store_of(spark, data_dir))


def section_sizes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookups.section_sizes(store_of(spark, data_dir, as_of))


def snapshot_learner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.snapshot_learner_counts(table(spark, data_dir, "tenants"), store_of(spark, data_dir))


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.snapshot_summary(store_of(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each report returns.  Percentages are rounded half up with integer
# arithmetic on hundredths, as a decimal engine would.

# 10 × percentage, rounded half up, from sums n and d kept in hundredths.
_PCT10 = """CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL
     WHEN ({n} >= 0) = ({d} > 0) THEN (2000 * abs({n}) + abs({d})) // (2 * abs({d}))
     ELSE -((2000 * abs({n}) + abs({d})) // (2 * abs({d}))) END"""

_BAND = """CASE WHEN {p} IS NULL THEN 'BE' WHEN {p} >= 750 THEN 'EE' WHEN {p} >= 500 THEN 'ME'
     WHEN {p} >= 250 THEN 'AE' ELSE 'BE' END"""

TERM_SUMMARY_SQL = f"""
WITH s AS (
  SELECT learner_id, academic_year, term, subject, min(school_id) AS school_id,
         sum(raw_score) AS total_raw, sum(max_score) AS total_max
  FROM exam_marks GROUP BY ALL
), p AS (
  SELECT *, {_PCT10.format(n="CAST(round(total_raw * 100) AS HUGEINT)", d="CAST(round(total_max * 100) AS HUGEINT)")} AS pct10 FROM s
)
SELECT learner_id, academic_year, term, subject, school_id, total_raw, total_max,
       CAST(pct10 / 10.0 AS DECIMAL(8,1)) AS percentage, {_BAND.format(p="pct10")} AS band
FROM p
"""

BAND_SCORES_SQL = """
SELECT id, percentage,
       CASE WHEN percentage IS NULL THEN 'BE' WHEN percentage >= 75 THEN 'EE' WHEN percentage >= 50 THEN 'ME'
            WHEN percentage >= 25 THEN 'AE' ELSE 'BE' END AS band
FROM exam_marks
"""

_FEE_PARTS = """
paid AS (
  SELECT r.learner_id, r.academic_year, r.term, sum(r.amount) AS total_paid
  FROM fee_receipts r WHERE r.learner_id IN (SELECT id FROM pupils) GROUP BY ALL
), billed AS (
  SELECT school_id, academic_year, term, sum(amount) AS total_billed FROM fee_items GROUP BY ALL
)"""

FEE_BALANCES_SQL = f"""
WITH {_FEE_PARTS}
SELECT p.learner_id, p.academic_year, p.term, u.school_id, u.adm, u.name, u.grade,
       p.total_paid, coalesce(b.total_billed, 0) AS total_billed,
       coalesce(b.total_billed, 0) - p.total_paid AS balance
FROM paid p JOIN pupils u ON u.id = p.learner_id
LEFT JOIN billed b ON b.school_id = u.school_id AND b.academic_year = p.academic_year AND b.term = p.term
"""

FEE_BALANCES_WITH_UNPAID_SQL = f"""
WITH {_FEE_PARTS},
keys AS (
  SELECT learner_id, academic_year, term FROM paid
  UNION
  SELECT u.id, b.academic_year, b.term FROM pupils u JOIN billed b ON b.school_id = u.school_id
)
SELECT k.learner_id, k.academic_year, k.term, u.school_id, u.adm, u.name, u.grade,
       coalesce(p.total_paid, 0) AS total_paid, coalesce(b.total_billed, 0) AS total_billed,
       coalesce(b.total_billed, 0) - coalesce(p.total_paid, 0) AS balance,
       p.total_paid IS NOT NULL AS paid_any
FROM keys k JOIN pupils u ON u.id = k.learner_id
LEFT JOIN paid p ON p.learner_id = k.learner_id AND p.academic_year = k.academic_year AND p.term = k.term
LEFT JOIN billed b ON b.school_id = u.school_id AND b.academic_year = k.academic_year AND b.term = k.term
"""

ATTENDANCE_SUMMARY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (id) * FROM roll_marks),
c AS (
  SELECT school_id, learner_id, count(*) AS total_days,
         count(*) FILTER (WHERE status = 'P') AS days_present, count(*) FILTER (WHERE status = 'A') AS days_absent,
         count(*) FILTER (WHERE status = 'H') AS half_days, count(*) FILTER (WHERE status = 'E') AS days_excused
  FROM once GROUP BY ALL
)
SELECT c.learner_id, c.school_id, u.adm, u.name, u.grade, total_days, days_present, days_absent, half_days, days_excused,
       CAST(({_PCT10.format(n="CAST((days_present * 2 + half_days) * 100 AS HUGEINT)", d="CAST(total_days * 200 AS HUGEINT)")}) / 10.0 AS DECIMAL(4,1)) AS attendance_pct
FROM c JOIN pupils u ON u.id = c.learner_id
"""

SCHEME_OF_WORK_SQL = """
WITH l AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(week), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(week) AS INTEGER) END AS week_num,
    CASE WHEN regexp_matches(trim(lesson_no), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(lesson_no) AS INTEGER) END AS lesson_num
  FROM lesson_plans WHERE is_deleted = false
)
SELECT id, school_id,
       row_number() OVER (PARTITION BY school_id ORDER BY grade NULLS LAST, term NULLS LAST, week_num NULLS LAST,
                                                          lesson_num NULLS LAST, id) AS position,
       grade, term, week, week_num, lesson_no, lesson_num, subject, theme, status, user_id
FROM l
"""

PLATFORM_ANALYTICS_SQL = """
WITH n AS (SELECT school_id, count(DISTINCT id) AS total_learners FROM pupils GROUP BY ALL),
r AS (SELECT school_id, sum(amount) AS verified_revenue FROM sub_payments WHERE status = 'verified' GROUP BY ALL)
SELECT t.id AS school_id, t.name AS school_name, t.county, t.plan, t.sub_status, t.sub_expiry, t.created_at AS registered_at,
       coalesce(n.total_learners, 0) AS total_learners, coalesce(r.verified_revenue, 0) AS verified_revenue,
       coalesce(r.verified_revenue, 0) * greatest(coalesce(n.total_learners, 0), 1) AS total_revenue
FROM tenants t LEFT JOIN n ON n.school_id = t.id LEFT JOIN r ON r.school_id = t.id
"""

_LESSON_COUNTS = """count(*) AS total_lessons, count(*) FILTER (WHERE status = 'approved') AS approved_lessons,
       count(*) FILTER (WHERE status = 'draft') AS draft_lessons, count(*) FILTER (WHERE status = 'rejected') AS rejected_lessons,
       max(updated_at) AS last_activity"""

SCHOOL_LESSON_STATS_SQL = f"SELECT school_id, {_LESSON_COUNTS} FROM lesson_plans GROUP BY ALL"

TEACHER_LESSON_STATS_SQL = f"SELECT school_id, user_id, {_LESSON_COUNTS} FROM lesson_plans WHERE user_id IS NOT NULL GROUP BY ALL"

CHANGE_BACKLOG_SQL = """
WITH once AS (SELECT DISTINCT ON (seq) * FROM change_log)
SELECT school_id, count(*) FILTER (WHERE status = 'pending') AS pending, count(*) AS total,
       min(queued_at) FILTER (WHERE status = 'pending') AS oldest_pending
FROM once GROUP BY ALL
"""

# The snapshot store: per exact key, the highest-seq push whose payload is a JSON object.
SNAPSHOT_STORE_SQL = """
WITH valid AS (
  SELECT * FROM snapshot_pushes
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY seq DESC) AS r, count(*) OVER (PARTITION BY store_key) AS pushes
  FROM valid
)
SELECT store_key,
       CASE WHEN strpos(store_key, '__') > 0 THEN store_key[:strpos(store_key, '__') - 1] ELSE store_key END AS school_id,
       CASE WHEN strpos(store_key, '__') > 0 THEN store_key[strpos(store_key, '__') + 2:] END AS section,
       payload,
       coalesce(CASE WHEN regexp_matches(client_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?$')
                     THEN TRY_CAST(client_time AS TIMESTAMPTZ)::TIMESTAMP END,
                TIMESTAMP '2026-12-01 00:00:00') AS updated_at,
       seq, pushes
FROM ranked WHERE r = 1
"""

SYNC_HEALTH_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL})
SELECT t.id AS school_id, t.name AS school_name, t.plan, t.sub_status,
       (SELECT updated_at FROM store s WHERE s.store_key = t.id) AS last_snapshot,
       (SELECT max(updated_at) FROM lesson_plans x WHERE x.school_id = t.id) AS last_lesson_save,
       (SELECT max(updated_at) FROM pupils x WHERE x.school_id = t.id) AS last_learner_update,
       (SELECT max(created_at) FROM roll_marks x WHERE x.school_id = t.id) AS last_attendance,
       (SELECT max(updated_at) FROM exam_marks x WHERE x.school_id = t.id) AS last_score_save
FROM tenants t
"""

FETCH_SNAPSHOTS_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL})
SELECT t.id AS school_id, s.payload, s.updated_at FROM tenants t LEFT JOIN store s ON s.store_key = t.id
"""

LAST_PUSH_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL})
SELECT t.id AS school_id, s.updated_at AS last_push FROM tenants t LEFT JOIN store s ON s.store_key = t.id
"""

ATTENDANCE_BY_TERM_SQL = f"""
WITH once AS (SELECT DISTINCT ON (id) * FROM roll_marks),
dated AS (
  SELECT m.learner_id, m.school_id, m.status,
         CASE WHEN m.date BETWEEN t.term1_start AND t.term1_end THEN '1'
              WHEN m.date BETWEEN t.term2_start AND t.term2_end THEN '2'
              WHEN m.date BETWEEN t.term3_start AND t.term3_end THEN '3' END AS term,
         CASE WHEN m.date BETWEEN t.term1_start AND t.term1_end THEN t.term1_start
              WHEN m.date BETWEEN t.term2_start AND t.term2_end THEN t.term2_start
              WHEN m.date BETWEEN t.term3_start AND t.term3_end THEN t.term3_start END AS term_start,
         CASE WHEN m.date BETWEEN t.term1_start AND t.term1_end THEN t.term1_end
              WHEN m.date BETWEEN t.term2_start AND t.term2_end THEN t.term2_end
              WHEN m.date BETWEEN t.term3_start AND t.term3_end THEN t.term3_end END AS term_end
  FROM once m JOIN tenants t ON t.id = m.school_id
), c AS (
  SELECT learner_id, school_id, term, term_start, term_end, count(*) AS total_days,
         count(*) FILTER (WHERE status = 'P') AS days_present, count(*) FILTER (WHERE status = 'A') AS days_absent,
         count(*) FILTER (WHERE status = 'H') AS half_days, count(*) FILTER (WHERE status = 'E') AS days_excused
  FROM dated WHERE term IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(({_PCT10.format(n="CAST((days_present * 2 + half_days) * 100 AS HUGEINT)", d="CAST(total_days * 200 AS HUGEINT)")}) / 10.0 AS DECIMAL(4,1)) AS attendance_pct
FROM c
"""

# Length of a payload member that is an array, or a string holding one; null otherwise.
_ARRAY_LEN = """CASE json_type(payload -> '{k}')
     WHEN 'ARRAY' THEN json_array_length(payload -> '{k}')
     WHEN 'VARCHAR' THEN CASE WHEN json_valid(payload ->> '{k}') AND json_type((payload ->> '{k}')::JSON) = 'ARRAY'
                              THEN json_array_length((payload ->> '{k}')::JSON) END END"""

SNAPSHOT_LEARNER_COUNTS_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL})
SELECT t.id AS school_id, coalesce(({_ARRAY_LEN.format(k="edu2_l")}), 0) AS learners
FROM tenants t LEFT JOIN store s ON s.store_key = t.id
"""

SNAPSHOT_SUMMARY_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL})
SELECT store_key,
       {_ARRAY_LEN.format(k="edu2_l")} AS learners, {_ARRAY_LEN.format(k="edu2_staff")} AS staff,
       {_ARRAY_LEN.format(k="edu2_lib_books")} AS books, {_ARRAY_LEN.format(k="edu2_lib_loans")} AS loans,
       {_ARRAY_LEN.format(k="edu2_events")} AS events,
       payload ->> '_version' AS version, payload ->> '_pushed' AS pushed
FROM store
"""

ASSEMBLE_SECTIONS_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL}),
sec AS (SELECT school_id, map(list(section), list(payload)) AS sections, count(*) AS n FROM store WHERE section IS NOT NULL GROUP BY school_id)
SELECT t.id AS school_id, coalesce(sec.sections, MAP {{}}) AS sections, coalesce(sec.n, 0) AS n_sections
FROM tenants t LEFT JOIN sec ON sec.school_id = t.id
"""

SECTION_SIZES_SQL = f"""
WITH store AS ({SNAPSHOT_STORE_SQL})
SELECT store_key, updated_at, length(json(payload)::VARCHAR) AS payload_chars FROM store
"""
