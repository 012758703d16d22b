"""Results of learners put together for readers: report cards per term and band counts per county.

Each fact table is aggregated to one row per learner and term, or per school,
before it meets another, so no join multiplies marks by payments or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.grading import BANDS, LOWEST_BAND, band, percent_1dp

_TERM = ["learner_id", "academic_year", "term"]


def _subject_results(scores: DataFrame) -> DataFrame:
    """Summed marks per learner, year, term and subject, with percentage and band."""
    sums = scores.groupBy(*_TERM, "subject").agg(F.sum("raw_score").alias("raw"), F.sum("max_score").alias("most"))
    pct = percent_1dp(F.col("raw"), F.col("most"))
    return sums.withColumns({"percentage": pct, "band": band(pct)})


def _term_dates(tenants: DataFrame) -> DataFrame:
    """(school_id, academic_year, term, start, end) for the terms whose dates a school has set."""
    terms = [F.struct(F.lit(k).alias("term"), F.col(f"term{k}_start").alias("start"), F.col(f"term{k}_end").alias("end")) for k in "123"]
    return (
        tenants.select(F.col("id").alias("school_id"), F.inline(F.array(*terms)))
        .where("start is not null and end is not null")
        .withColumn("academic_year", F.year("start").cast("string"))
    )


def report_cards(
    scores: DataFrame, pupils: DataFrame, tenants: DataFrame, marks: DataFrame, fee_items: DataFrame, receipts: DataFrame
) -> DataFrame:
    """One report card per learner, year and term with marks: subjects, overall result, attendance and fee balance.

    Learners who aren't on the roster get none.  Attendance counts marks within
    the dates the school set for that term, copies of a mark once; it is null
    where no dates are set for that year.  The balance is what the school bills
    for the term less what the learner paid.
    """
    roster = pupils.select(F.col("id").alias("learner_id"), "school_id", "adm", "name", "grade")
    cards = _subject_results(scores).groupBy(*_TERM).agg(
        F.array_sort(F.collect_list(F.struct("subject", "percentage", "band"))).alias("subjects"),
        percent_1dp(F.sum("raw"), F.sum("most")).alias("percentage"),
    )
    terms = _term_dates(tenants)
    dated = marks.dropDuplicates(["id"]).select("learner_id", "date", "status").join(roster.select("learner_id", "school_id"), "learner_id")
    days = dated.join(terms, "school_id").where(F.col("date").between(F.col("start"), F.col("end"))).groupBy(*_TERM).agg(
        F.count("*").alias("days"), F.sum(F.when(F.col("status") == "P", 2).when(F.col("status") == "H", 1).otherwise(0)).alias("half_days")
    )
    billed = fee_items.groupBy("school_id", "academic_year", "term").agg(F.sum("amount").alias("billed"))
    paid = receipts.groupBy(*_TERM).agg(F.sum("amount").alias("paid"))
    return (
        cards.join(roster, "learner_id").join(days, _TERM, "left").join(paid, _TERM, "left")
        .join(terms, ["school_id", "academic_year", "term"], "left").join(billed, ["school_id", "academic_year", "term"], "left")
        .select(
            *_TERM, "school_id", "adm", "name", "grade", "subjects", "percentage", band(F.col("percentage")).alias("band"),
            F.when(F.col("start").isNotNull(), F.coalesce("days", F.lit(0))).cast("bigint").alias("days_marked"),
            percent_1dp(F.col("half_days"), 2 * F.col("days"), "decimal(4,1)").alias("attendance_pct"),
            (F.coalesce("billed", F.lit(0)) - F.coalesce("paid", F.lit(0))).cast("decimal(21,2)").alias("fee_balance"),
        )
    )


def county_results(scores: DataFrame, pupils: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per county, grade, year, term and subject: schools, learners, learners in each band and the mean percentage.

    Schools without a county, or missing from ``tenants``, are counted under a
    null county.  Results are summed per school first, so a large county is
    combined from few rows.
    """
    roster = pupils.select(F.col("id").alias("learner_id"), "school_id", "grade")
    bands = [name for name, _ in BANDS] + [LOWEST_BAND]
    group = ["grade", "academic_year", "term", "subject"]
    schools = _subject_results(scores).join(roster, "learner_id").groupBy("school_id", *group).agg(
        F.count("*").alias("learners"),
        *[F.count_if(F.col("band") == b).alias(b.lower()) for b in bands],
        F.sum("percentage").alias("total"), F.count("percentage").alias("rated"),
    )
    counties = tenants.select(F.col("id").alias("school_id"), "county")
    return schools.join(counties, "school_id", "left").groupBy("county", *group).agg(
        F.count("school_id").alias("schools"),
        *[F.sum(c).alias(c) for c in ["learners", *map(str.lower, bands)]],
        percent_1dp(F.sum("total"), 100 * F.sum("rated")).alias("mean_percentage"),
    )
