"""Report cards and county results over a folder of tables, and the SQL that states what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import results
from rollbook.plans.common import table


def learner_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's report card for each term with marks."""
    names = ("exam_marks", "pupils", "tenants", "roll_marks", "fee_items", "fee_receipts")
    return results.report_cards(*[table(spark, data_dir, name) for name in names])


def county_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """How results spread over the bands in each county."""
    return results.county_results(*[table(spark, data_dir, name) for name in ("exam_marks", "pupils", "tenants")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# Sums of marks are kept in hundredths (n, d); pct10 is ten times the percentage.

_PCT10 = "CAST((2000 * CAST({n} * 100 AS HUGEINT) + CAST({d} * 100 AS HUGEINT)) // nullif(2 * CAST({d} * 100 AS HUGEINT), 0) AS BIGINT)"
_BAND = "CASE WHEN pct10 >= 750 THEN 'EE' WHEN pct10 >= 500 THEN 'ME' WHEN pct10 >= 250 THEN 'AE' ELSE 'BE' END"

_SUBJECTS = f"""
subject_results AS (
  SELECT learner_id, academic_year, term, subject, {_PCT10.format(n="sum(raw_score)", d="sum(max_score)")} AS pct10
  FROM exam_marks WHERE learner_id IN (SELECT id FROM pupils) GROUP BY ALL
)"""

COUNTY_RESULTS_SQL = f"""
WITH {_SUBJECTS}, banded AS (SELECT *, {_BAND} AS band FROM subject_results)
SELECT t.county, p.grade, academic_year, term, subject, count(DISTINCT p.school_id) AS schools, count(*) AS learners,
       count(*) FILTER (band = 'EE') AS ee, count(*) FILTER (band = 'ME') AS me,
       count(*) FILTER (band = 'AE') AS ae, count(*) FILTER (band = 'BE') AS be,
       CAST(CAST((2 * sum(pct10) + count(pct10)) // nullif(2 * count(pct10), 0) AS BIGINT) / 10.0 AS DECIMAL(8,1)) AS mean_percentage
FROM banded JOIN pupils p ON p.id = learner_id LEFT JOIN tenants t ON t.id = p.school_id
GROUP BY ALL
"""

LEARNER_REPORT_CARDS_SQL = f"""
WITH {_SUBJECTS},
subjects AS (
  SELECT learner_id, academic_year, term,
         list({{'subject': subject, 'percentage': CAST(pct10 / 10.0 AS DECIMAL(8,1)), 'band': {_BAND}}} ORDER BY subject) AS subjects
  FROM subject_results GROUP BY ALL
), overall AS (
  SELECT learner_id, academic_year, term, {_PCT10.format(n="sum(raw_score)", d="sum(max_score)")} AS pct10 FROM exam_marks GROUP BY ALL
), terms AS (
  SELECT id AS school_id, '1' AS term, term1_start AS s, term1_end AS e FROM tenants
  UNION ALL SELECT id, '2', term2_start, term2_end FROM tenants
  UNION ALL SELECT id, '3', term3_start, term3_end FROM tenants
), days AS (
  SELECT p.id AS learner_id, t.term, count(m.id) AS n, 2 * count(*) FILTER (m.status = 'P') + count(*) FILTER (m.status = 'H') AS halves
  FROM pupils p JOIN terms t ON t.school_id = p.school_id
  LEFT JOIN (SELECT DISTINCT ON (id) * FROM roll_marks) m ON m.learner_id = p.id AND m.date BETWEEN t.s AND t.e
  GROUP BY ALL
)
SELECT o.learner_id, o.academic_year, o.term, p.school_id, p.adm, p.name, p.grade, subjects,
       CAST(pct10 / 10.0 AS DECIMAL(8,1)) AS percentage, {_BAND} AS band,
       CASE WHEN t.s IS NOT NULL THEN d.n END AS days_marked,
       CASE WHEN t.s IS NOT NULL AND d.n > 0 THEN CAST(((1000 * d.halves + d.n) // (2 * d.n)) / 10.0 AS DECIMAL(4,1)) END AS attendance_pct,
       coalesce((SELECT sum(amount) FROM fee_items f WHERE f.school_id = p.school_id AND f.academic_year = o.academic_year AND f.term = o.term), 0)
       - coalesce((SELECT sum(amount) FROM fee_receipts r WHERE r.learner_id = p.id AND r.academic_year = o.academic_year AND r.term = o.term), 0) AS fee_balance
FROM overall o JOIN subjects USING (learner_id, academic_year, term) JOIN pupils p ON p.id = o.learner_id
LEFT JOIN terms t ON t.school_id = p.school_id AND t.term = o.term AND t.e IS NOT NULL AND CAST(year(t.s) AS VARCHAR) = o.academic_year
LEFT JOIN days d ON d.learner_id = p.id AND d.term = o.term
"""
