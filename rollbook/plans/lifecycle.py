"""Lifecycle jobs over a folder: onboarding defaults and subscription reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import lifecycle
from rollbook.plans.common import table
from rollbook.settings import DEFAULT_AS_OF

# The school year the exam calendar job seeds when none is given.
DEFAULT_SEED_YEAR = "2026"


def seed_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.seed_activities(table(spark, data_dir, "tenants"))


def seed_exam_calendar(spark: SparkSession, data_dir: str, academic_year: str = DEFAULT_SEED_YEAR) -> DataFrame:
    return lifecycle.seed_exam_calendar(table(spark, data_dir, "tenants"), academic_year)


def seed_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.seed_day_periods(table(spark, data_dir, "tenants"))


def seed_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.seed_curriculum(table(spark, data_dir, "tenants"))


def onboard_schools(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows written per school and target when every school in the folder is new."""
    schools = table(spark, data_dir, "tenants")
    return lifecycle.onboarding_counts(schools, lifecycle.onboard_schools(schools, None, as_of))


def verify_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.verify_outcomes(
        table(spark, data_dir, "payment_reviews"), table(spark, data_dir, "sub_payments"), table(spark, data_dir, "tenants")
    )


def reject_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.rejection_notices(table(spark, data_dir, "payment_reviews"), table(spark, data_dir, "sub_payments"))


def subscription_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reviewed_payments(table(spark, data_dir, "payment_reviews"), table(spark, data_dir, "sub_payments"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

SEED_EXAM_CALENDAR_SQL = """
SELECT t.id AS school_id, '2026' AS academic_year, term, period_key, label, sort_order
FROM tenants t, (VALUES ('1'), ('2'), ('3')) terms(term),
     (VALUES ('op', 'Opening Assessment', 1), ('mid', 'Mid-Term Test', 2), ('end', 'End of Term Exam', 3)) p(period_key, label, sort_order)
"""

SEED_CURRICULUM_SQL = """
SELECT t.id AS school_id, s.name, s.short_code, s.colour
FROM tenants t, (VALUES
  ('English', 'ENG', '#1e40af'), ('Kiswahili', 'KSW', '#065f46'), ('Mathematics', 'MAT', '#dc2626'),
  ('Integrated Science', 'SCI', '#7c3aed'), ('Health Education', 'HEA', '#0369a1'),
  ('Pre-Technical Studies', 'PTS', '#b45309'), ('Social Studies', 'SOC', '#0f766e'),
  ('Religious Education (CRE)', 'CRE', '#6d28d9'), ('Business Studies', 'BUS', '#be123c'),
  ('Agriculture & Nutrition', 'AGR', '#166534'), ('Creative Arts & Sports', 'CAS', '#c2410c'),
  ('Life Skills Education', 'LSE', '#0c4a6e')) s(name, short_code, colour)
"""

REJECT_PAYMENTS_SQL = """
SELECT r.seq, r.payment_id, p.school_id, 'error' AS type, '❌ Payment Not Verified' AS title,
       'Reason: ' || r.reason || '. Please visit the school office or contact support.' AS body,
       r.requested_at AS created_at
FROM payment_reviews r JOIN sub_payments p ON p.id = r.payment_id
WHERE r.action = 'reject'
"""

SUBSCRIPTION_REVIEWS_SQL = """
WITH r AS (
  SELECT r.*, p.status AS stored, p.plan,
         row_number() OVER (PARTITION BY r.payment_id ORDER BY r.seq) AS n
  FROM payment_reviews r JOIN sub_payments p ON p.id = r.payment_id
), changes AS (
  SELECT * FROM r
  WHERE action = 'reject'
     OR (action = 'verify' AND n = 1 AND stored = 'pending' AND plan IN ('starter', 'school', 'premium', 'term'))
), last AS (
  SELECT DISTINCT ON (payment_id) * FROM changes ORDER BY payment_id, seq DESC
)
SELECT p.id, p.school_id, p.plan,
       CASE WHEN l.seq IS NULL THEN p.status WHEN l.action = 'reject' THEN 'rejected' ELSE 'verified' END AS status,
       CASE WHEN l.seq IS NULL THEN p.verified_at ELSE l.requested_at END AS verified_at,
       CASE WHEN l.seq IS NULL THEN p.verified_by ELSE l.reviewer_id END AS verified_by,
       CASE WHEN l.seq IS NOT NULL AND l.action = 'reject' THEN l.reason ELSE p.rejection_reason END AS rejection_reason,
       l.seq IS NOT NULL AS changed
FROM sub_payments p LEFT JOIN last l ON l.payment_id = p.id
"""

SEED_DAY_PERIODS_SQL = """
SELECT t.id AS school_id, p.name, p.time_from, p.time_to, p.sort_order, p.is_break
FROM tenants t, (VALUES
  ('Period 1', '08:00:00', '08:40:00', 1, false), ('Period 2', '08:40:00', '09:20:00', 2, false),
  ('Period 3', '09:20:00', '10:00:00', 3, false), ('Break', '10:00:00', '10:20:00', 4, true),
  ('Period 4', '10:20:00', '11:00:00', 5, false), ('Period 5', '11:00:00', '11:40:00', 6, false),
  ('Period 6', '11:40:00', '12:20:00', 7, false), ('Lunch', '12:20:00', '13:00:00', 8, true),
  ('Period 7', '13:00:00', '13:40:00', 9, false), ('Period 8', '13:40:00', '14:20:00', 10, false),
  ('Period 9', '14:20:00', '15:00:00', 11, false), ('Period 10', '15:00:00', '15:40:00', 12, false)
) p(name, time_from, time_to, sort_order, is_break)
"""

SEED_ACTIVITIES_SQL = """
SELECT t.id AS school_id, 'category' AS kind, c.category, CAST(NULL AS VARCHAR) AS item, c.icon, c.css_class,
       c.sort_order, CAST(NULL AS BOOLEAN) AS is_custom
FROM tenants t, (VALUES
  ('Sports', '⚽', 'badge-sport', 1), ('Clubs and Societies', '🏛️', 'badge-club', 2), ('Leadership', '👑', 'badge-leadership', 3),
  ('Talent and Arts', '🎨', 'badge-art', 4), ('Environmental', '🌿', 'badge-env', 5), ('Technology', '💻', 'badge-tech', 6)
) c(category, icon, css_class, sort_order)
UNION ALL
SELECT t.id, 'item', i.category, i.item, NULL, NULL, NULL, false
FROM tenants t, (VALUES
  ('Sports', 'Football'), ('Sports', 'Volleyball'), ('Sports', 'Basketball'), ('Sports', 'Athletics'), ('Sports', 'Swimming'),
  ('Sports', 'Handball'), ('Sports', 'Rugby'), ('Sports', 'Badminton'), ('Sports', 'Table Tennis'), ('Sports', 'Chess'),
  ('Clubs and Societies', 'Debate Club'), ('Clubs and Societies', 'Drama Club'), ('Clubs and Societies', 'Science Club'),
  ('Clubs and Societies', 'Journalism Club'), ('Clubs and Societies', 'Environmental Club'), ('Clubs and Societies', 'Young Farmers'),
  ('Clubs and Societies', 'Red Cross'), ('Clubs and Societies', 'Scouts'), ('Clubs and Societies', 'Girl Guides'),
  ('Leadership', 'Head Boy'), ('Leadership', 'Head Girl'), ('Leadership', 'Deputy Head Boy'), ('Leadership', 'Deputy Head Girl'),
  ('Leadership', 'Class Captain'), ('Leadership', 'Class Secretary'), ('Leadership', 'Prefect')
) i(category, item)
"""

ONBOARD_SCHOOLS_SQL = """
SELECT t.id AS school_id, n.target, n.rows
FROM tenants t, (VALUES
  ('categories', 6), ('items', 26), ('exam_periods', 9), ('timetable_periods', 12), ('timetable_subjects', 12),
  ('teaching_setup', 1), ('notifications', 1)
) n(target, rows)
"""
