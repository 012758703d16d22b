"""Lifecycle jobs: onboarding defaults, subscription reviews and the recycle bin.

Seeding expands each school row by a literal array of default rows (a narrow
``explode``: no join, no shuffle) and then drops defaults the school already
has with a left anti join on the natural key, so reruns add nothing.

Subscription reviews are requests applied one at a time in ``seq`` order.
They are made set-based in two steps: a window per payment gives each
request the payment's status at that moment (only the first request on a
payment can find it pending), and an ordered fold per school adds the
months of its verified payments one at a time, because adding calendar
months is not associative (31 Jan + 1 month + 1 month is 28 Mar, + 2 months
is 31 Mar).  A school has one row per verified payment in that fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.settings import BIN_RETENTION_DAYS, DEFAULT_AS_OF

# Default co-curricular categories: name, icon, badge class, sort order.
ACTIVITY_CATEGORIES = [
    ("Sports", "⚽", "badge-sport", 1),
    ("Clubs and Societies", "🏛️", "badge-club", 2),
    ("Leadership", "👑", "badge-leadership", 3),
    ("Talent and Arts", "🎨", "badge-art", 4),
    ("Environmental", "🌿", "badge-env", 5),
    ("Technology", "💻", "badge-tech", 6),
]

# Default co-curricular items by category.
ACTIVITY_ITEMS = {
    "Sports": ["Football", "Volleyball", "Basketball", "Athletics", "Swimming", "Handball", "Rugby", "Badminton", "Table Tennis", "Chess"],
    "Clubs and Societies": ["Debate Club", "Drama Club", "Science Club", "Journalism Club", "Environmental Club", "Young Farmers", "Red Cross", "Scouts", "Girl Guides"],
    "Leadership": ["Head Boy", "Head Girl", "Deputy Head Boy", "Deputy Head Girl", "Class Captain", "Class Secretary", "Prefect"],
}

# Default exam periods of every term: key, label, sort order.
EXAM_PERIODS = [("op", "Opening Assessment", 1), ("mid", "Mid-Term Test", 2), ("end", "End of Term Exam", 3)]
TERMS = ["1", "2", "3"]

# Default school day: name, start, end, sort order, is a break.
DAY_PERIODS = [
    ("Period 1", "08:00:00", "08:40:00", 1, False),
    ("Period 2", "08:40:00", "09:20:00", 2, False),
    ("Period 3", "09:20:00", "10:00:00", 3, False),
    ("Break", "10:00:00", "10:20:00", 4, True),
    ("Period 4", "10:20:00", "11:00:00", 5, False),
    ("Period 5", "11:00:00", "11:40:00", 6, False),
    ("Period 6", "11:40:00", "12:20:00", 7, False),
    ("Lunch", "12:20:00", "13:00:00", 8, True),
    ("Period 7", "13:00:00", "13:40:00", 9, False),
    ("Period 8", "13:40:00", "14:20:00", 10, False),
    ("Period 9", "14:20:00", "15:00:00", 11, False),
    ("Period 10", "15:00:00", "15:40:00", 12, False),
]

# Default timetable subjects: name, short code, colour.
SUBJECTS = [
    ("English", "ENG", "#1e40af"),
    ("Kiswahili", "KSW", "#065f46"),
    ("Mathematics", "MAT", "#dc2626"),
    ("Integrated Science", "SCI", "#7c3aed"),
    ("Health Education", "HEA", "#0369a1"),
    ("Pre-Technical Studies", "PTS", "#b45309"),
    ("Social Studies", "SOC", "#0f766e"),
    ("Religious Education (CRE)", "CRE", "#6d28d9"),
    ("Business Studies", "BUS", "#be123c"),
    ("Agriculture & Nutrition", "AGR", "#166534"),
    ("Creative Arts & Sports", "CAS", "#c2410c"),
    ("Life Skills Education", "LSE", "#0c4a6e"),
]

# The notification a newly onboarded school receives; a platform passes its own wording.
WELCOME_TITLE = "🎉 Welcome!"
WELCOME_BODY = "Your school has been set up. Start by adding learners and lesson plans."

# Teaching setup of a new school: subject and grades.
SETUP_SUBJECT = "English"
SETUP_GRADES = [7, 8, 9]

# Subscription plans a payment may activate, and the months each adds.
PLAN_MONTHS = {"starter": 1, "school": 1, "premium": 1, "term": 4}

VERIFIED_TITLE = "✅ Subscription Activated"
REJECTED_TITLE = "❌ Payment Not Verified"


def _expand(schools: DataFrame, rows: list[tuple], fields: list[tuple[str, str]]) -> DataFrame:
    """Each school id × the literal rows, as a narrow explode."""
    lit_rows = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(r, fields)]) for r in rows])
    return schools.select(F.col("id").alias("school_id"), F.explode(lit_rows).alias("d")).select(
        "school_id", *[F.col(f"d.{n}").alias(n) for n, _ in fields]
    )


def _new_only(rows: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    if existing is None:
        return rows
    return rows.join(existing.select(*keys).distinct(), keys, "left_anti")


def seed_activities(schools: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Default categories and items per school, skipping (school, kind, category, item) already present."""
    cats = _expand(schools, ACTIVITY_CATEGORIES, [("category", "string"), ("icon", "string"), ("css_class", "string"), ("sort_order", "int")])
    cats = cats.select("school_id", F.lit("category").alias("kind"), "category", F.lit(None).cast("string").alias("item"),
                       "icon", "css_class", "sort_order", F.lit(None).cast("boolean").alias("is_custom"))
    pairs = [(c, i) for c, items in ACTIVITY_ITEMS.items() for i in items]
    items = _expand(schools, pairs, [("category", "string"), ("item", "string")])
    items = items.select("school_id", F.lit("item").alias("kind"), "category", "item", F.lit(None).cast("string").alias("icon"),
                         F.lit(None).cast("string").alias("css_class"), F.lit(None).cast("int").alias("sort_order"), F.lit(False).alias("is_custom"))
    rows = cats.unionByName(items)
    if existing is None:
        return rows
    key = F.concat_ws("\u0001", "school_id", "kind", "category", F.coalesce("item", F.lit("")))
    have = existing.select(key.alias("_k")).distinct()
    return rows.join(have, key == have["_k"], "left_anti")


def seed_exam_calendar(schools: DataFrame, academic_year: str, existing: DataFrame | None = None) -> DataFrame:
    """Opening, mid-term and end-of-term periods for each of three terms, skipping keys present."""
    rows = [(t, k, label, order) for t in TERMS for k, label, order in EXAM_PERIODS]
    out = _expand(schools, rows, [("term", "string"), ("period_key", "string"), ("label", "string"), ("sort_order", "int")])
    out = out.select("school_id", F.lit(academic_year).alias("academic_year"), "term", "period_key", "label", "sort_order")
    return _new_only(out, existing, ["school_id", "academic_year", "term", "period_key"])


def seed_day_periods(schools: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The default school day, skipping names a school already has."""
    out = _expand(schools, DAY_PERIODS, [("name", "string"), ("time_from", "string"), ("time_to", "string"), ("sort_order", "int"), ("is_break", "boolean")])
    return _new_only(out, existing, ["school_id", "name"])


def seed_curriculum(schools: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The twelve default timetable subjects, skipping names a school already has."""
    out = _expand(schools, SUBJECTS, [("name", "string"), ("short_code", "string"), ("colour", "string")])
    return _new_only(out, existing, ["school_id", "name"])


def teaching_setup_defaults(schools: DataFrame, academic_year: str, existing: DataFrame | None = None) -> DataFrame:
    out = schools.select(
        F.col("id").alias("school_id"), F.lit(SETUP_SUBJECT).alias("subject"), F.lit(academic_year).alias("academic_year"),
        F.array(*[F.lit(g) for g in SETUP_GRADES]).alias("grades"),
    )
    return _new_only(out, existing, ["school_id"])


def welcome_notifications(schools: DataFrame, as_of: str, existing: DataFrame | None = None,
                          title: str = WELCOME_TITLE, body: str = WELCOME_BODY) -> DataFrame:
    out = schools.select(
        F.col("id").alias("school_id"), F.lit("success").alias("type"), F.lit(title).alias("title"),
        F.lit(body).alias("body"), F.lit(False).alias("is_read"), F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    if existing is None:
        return out
    done = existing.filter(F.col("title") == F.lit(title)).select("school_id").distinct()
    return out.join(done, "school_id", "left_anti")


ONBOARD_TARGETS = ["categories", "items", "exam_periods", "timetable_periods", "timetable_subjects", "teaching_setup", "notifications"]


def onboard_schools(schools: DataFrame, state: dict[str, DataFrame] | None = None, as_of: str = DEFAULT_AS_OF,
                    welcome_title: str = WELCOME_TITLE, welcome_body: str = WELCOME_BODY) -> dict[str, DataFrame]:
    """All defaults a new school needs, per target table; schools already onboarded get none.

    ``state`` holds the existing rows of each target (absent means empty).  A
    school counts as onboarded once it has its welcome notification, so a
    second run adds nothing even for targets whose defaults were edited.
    """
    state = state or {}
    year = as_of[:4]
    fresh = schools
    if "notifications" in state:
        done = state["notifications"].filter(F.col("title") == F.lit(welcome_title)).select(F.col("school_id").alias("id")).distinct()
        fresh = schools.join(done, "id", "left_anti")
    acts = seed_activities(fresh, state.get("activities"))
    return {
        "categories": acts.filter(F.col("kind") == F.lit("category")),
        "items": acts.filter(F.col("kind") == F.lit("item")),
        "exam_periods": seed_exam_calendar(fresh, year, state.get("exam_periods")),
        "timetable_periods": seed_day_periods(fresh, state.get("timetable_periods")),
        "timetable_subjects": seed_curriculum(fresh, state.get("timetable_subjects")),
        "teaching_setup": teaching_setup_defaults(fresh, year, state.get("teaching_setup")),
        "notifications": welcome_notifications(fresh, as_of, state.get("notifications"), welcome_title, welcome_body),
    }


def onboarding_counts(schools: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """(school_id, target, rows) for every school and target, 0 where nothing was written."""
    grid = schools.select(F.col("id").alias("school_id"), F.explode(F.array(*[F.lit(t) for t in ONBOARD_TARGETS])).alias("target"))
    counts = None
    for t in ONBOARD_TARGETS:
        c = written[t].groupBy("school_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("target", F.lit(t))
        counts = c if counts is None else counts.unionByName(c)
    return grid.join(counts, ["school_id", "target"], "left").select(
        "school_id", "target", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


# ------------------------------------------------------------------ subscription reviews


def review_requests(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Every request with the payment's state at that moment and what the request does.

    Columns added: ``found``, ``status_before``, ``changes_to`` ('verified',
    'rejected' or null) and ``error`` (verify requests only).
    """
    pay = payments.select(
        F.col("id").alias("payment_id"), F.col("school_id").alias("pay_school"), F.col("plan").alias("pay_plan"),
        F.col("status").alias("stored_status"), F.col("amount").alias("pay_amount"), F.lit(True).alias("found"),
    )
    r = requests.join(pay, "payment_id", "left").withColumn("found", F.coalesce(F.col("found"), F.lit(False)))
    per_payment = Window.partitionBy("payment_id").orderBy("seq")
    first = F.row_number().over(per_payment) == 1
    known_plan = F.col("pay_plan").isin(list(PLAN_MONTHS))
    verify_ok = (F.col("action") == "verify") & F.col("found") & (F.col("stored_status") == "pending") & known_plan & first
    r = r.withColumn("changes_to", F.when(F.col("found") & (F.col("action") == "reject"), F.lit("rejected")).when(verify_ok, F.lit("verified")))
    before = F.last("changes_to", ignorenulls=True).over(per_payment.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("status_before", F.coalesce(before, F.col("stored_status")))
    error = (
        F.when(~F.col("found"), F.lit("Payment not found"))
        .when(F.col("status_before") != F.lit("pending"), F.concat(F.lit("Payment already processed: "), F.col("status_before")))
        .when(~known_plan, F.lit("Unknown plan"))
    )
    return r.withColumn("error", F.when(F.col("action") == "verify", error))


def _months(plan: Column) -> Column:
    expr = F.lit(1)
    for p, m in PLAN_MONTHS.items():
        if m != 1:
            expr = F.when(plan == F.lit(p), F.lit(m)).otherwise(expr)
    return expr


def verified_expiries(reviewed: DataFrame, schools: DataFrame) -> DataFrame:
    """(seq, new_expiry) of each successful verify: the school's expiry, as changed by its earlier
    verifies (null meaning the clock), or the clock if later, plus the plan's calendar months."""
    ok = reviewed.filter(F.col("changes_to") == F.lit("verified")).select(
        F.col("pay_school").alias("school_id"), "seq", F.col("requested_at").alias("clock"), _months(F.col("pay_plan")).alias("months")
    )
    start = schools.select(F.col("id").alias("school_id"), F.col("sub_expiry").alias("start"))
    steps = ok.groupBy("school_id").agg(F.array_sort(F.collect_list(F.struct("seq", "clock", "months"))).alias("steps")).join(start, "school_id", "left")
    init = F.struct(F.col("start").alias("cur"), F.array().cast("array<struct<seq:bigint,exp:timestamp>>").alias("out"))

    def step(acc, x):
        base = F.greatest(F.coalesce(acc["cur"], x["clock"]), x["clock"])
        new = base + F.make_interval(F.lit(0), x["months"])
        return F.struct(new.alias("cur"), F.array_append(acc["out"], F.struct(x["seq"].alias("seq"), new.alias("exp"))).alias("out"))

    folded = steps.select("school_id", F.aggregate("steps", init, step)["out"].alias("out"))
    return folded.select("school_id", F.explode("out").alias("o")).select("school_id", F.col("o.seq").alias("seq"), F.col("o.exp").alias("new_expiry"))


def verify_outcomes(requests: DataFrame, payments: DataFrame, schools: DataFrame) -> DataFrame:
    """One row per verify request: ok or the error, and for ok rows the school, plan, new expiry and message."""
    reviewed = review_requests(requests, payments)
    exp = verified_expiries(reviewed, schools).select("seq", "new_expiry")
    v = reviewed.filter(F.col("action") == "verify").join(exp, "seq", "left")
    ok = F.col("error").isNull()
    body = F.concat(
        F.lit("Your "), F.col("pay_plan"), F.lit(" plan payment of KES "), F.col("pay_amount").cast("decimal(10,2)").cast("string"),
        F.lit(" has been verified. Active until "), F.date_format("new_expiry", "dd MMM yyyy"), F.lit("."),
    )
    return v.select(
        "seq", "payment_id", ok.alias("ok"), "error",
        F.when(ok, F.col("pay_school")).alias("school_id"),
        F.when(ok, F.col("pay_plan")).alias("plan"),
        F.when(ok, F.col("new_expiry")).alias("new_expiry"),
        F.when(ok, body).alias("body"),
    )


def verification_notices(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """One success notification per successful verify request, created at the request's clock."""
    ok = outcomes.filter("ok").join(requests.select("seq", "requested_at"), "seq")
    return ok.select(
        "seq", "payment_id", "school_id", F.lit("success").alias("type"), F.lit(VERIFIED_TITLE).alias("title"),
        "body", F.col("requested_at").alias("created_at"),
    )


def rejection_notices(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """One error notification per reject request naming an existing payment (no status guard)."""
    pay = payments.select(F.col("id").alias("payment_id"), "school_id")
    rej = requests.filter(F.col("action") == "reject").join(pay, "payment_id", "inner")
    body = F.concat(F.lit("Reason: "), F.col("reason"), F.lit(". Please visit the school office or contact support."))
    return rej.select(
        "seq", "payment_id", "school_id", F.lit("error").alias("type"), F.lit(REJECTED_TITLE).alias("title"),
        body.alias("body"), F.col("requested_at").alias("created_at"),
    )


def reviewed_payments(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment after all requests: the last changing request sets status, time, reviewer and reason."""
    reviewed = review_requests(requests, payments).filter(F.col("changes_to").isNotNull())
    last = reviewed.groupBy("payment_id").agg(
        F.max_by(F.struct("changes_to", "requested_at", "reviewer_id", "reason", "action"), F.col("seq")).alias("w")
    )
    p = payments.join(last, payments["id"] == last["payment_id"], "left")
    changed = F.col("w").isNotNull()
    is_reject = F.col("w.action") == F.lit("reject")
    return p.select(
        "id", "school_id", "plan",
        F.when(changed, F.col("w.changes_to")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("w.requested_at")).otherwise(F.col("verified_at")).alias("verified_at"),
        F.when(changed, F.col("w.reviewer_id")).otherwise(F.col("verified_by")).alias("verified_by"),
        F.when(changed & is_reject, F.col("w.reason")).otherwise(F.col("rejection_reason")).alias("rejection_reason"),
        changed.alias("changed"),
    )


def activated_schools(requests: DataFrame, payments: DataFrame, schools: DataFrame) -> DataFrame:
    """Schools after all verifies: the last verified plan, status 'active' and the final expiry."""
    outcomes = verify_outcomes(requests, payments, schools).filter("ok")
    last = outcomes.join(requests.select("seq", "requested_at"), "seq").groupBy("school_id").agg(
        F.max_by(F.struct("plan", "new_expiry", "requested_at"), F.col("seq")).alias("w")
    )
    s = schools.join(last, schools["id"] == last["school_id"], "left").drop(last["school_id"])
    hit = F.col("w").isNotNull()
    cols = []
    for c in schools.columns:
        if c == "plan":
            cols.append(F.when(hit, F.col("w.plan")).otherwise(F.col("plan")).alias("plan"))
        elif c == "sub_status":
            cols.append(F.when(hit, F.lit("active")).otherwise(F.col("sub_status")).alias("sub_status"))
        elif c == "sub_expiry":
            cols.append(F.when(hit, F.col("w.new_expiry")).otherwise(F.col("sub_expiry")).alias("sub_expiry"))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("w.requested_at")).otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(c))
    return s.select(*cols)


# ------------------------------------------------------------------ recycle bin

# Microsecond ISO-8601 times in bin snapshots, so a restored row keeps its exact times.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def soft_delete_lessons(lessons: DataFrame, requests: DataFrame, bin_rows: DataFrame | None = None, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(lessons, new bin rows) for requests ``(request_id, lesson_id, user_id)``.

    Each known lesson is copied, as it was, into the bin as a JSON snapshot
    expiring after the retention period, then flagged deleted.  The bin row's
    id is the request id, so a replayed request adds nothing.  Unknown lesson
    ids do nothing.
    """
    now = F.lit(as_of).cast("timestamp")
    snap = F.to_json(F.struct(*[F.col(c) for c in lessons.columns]), {"timestampFormat": SNAPSHOT_TIME_FORMAT, "ignoreNullFields": "false"})
    reqs = requests.dropDuplicates(["request_id"])
    hit = reqs.join(lessons.select(F.col("id").alias("lesson_id"), F.col("school_id"), snap.alias("snapshot")), "lesson_id", "inner")
    new_bin = hit.select(
        F.col("request_id").alias("id"), F.col("lesson_id").alias("entity_id"), "school_id", "user_id",
        F.lit("lesson_plan").alias("entity_type"), "snapshot", now.alias("deleted_at"),
        (now + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(BIN_RETENTION_DAYS))).alias("expires_at"),
    )
    if bin_rows is not None:
        new_bin = new_bin.join(bin_rows.select("id"), "id", "left_anti")
    flagged = reqs.select(F.col("lesson_id").alias("_lid")).distinct()
    marked = lessons.join(flagged.withColumn("_hit", F.lit(True)), lessons["id"] == flagged["_lid"], "left")
    out = marked.select(*[
        F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_deleted"
        else F.when(F.col("_hit"), now).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c)
        for c in lessons.columns
    ])
    return out, new_bin


def purge_bin(bin_rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(kept entries, per-school counts): entries expiring strictly before ``as_of`` are dropped."""
    expired = F.col("expires_at") < F.lit(as_of).cast("timestamp")
    kept = bin_rows.filter(~F.coalesce(expired, F.lit(False)))
    counts = bin_rows.groupBy("school_id").agg(
        F.count_if(F.coalesce(expired, F.lit(False))).alias("purged"),
        F.count_if(~F.coalesce(expired, F.lit(False))).alias("kept"),
    )
    return kept, counts
