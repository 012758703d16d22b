"""Keyed merges of incoming rows into tables, and the two document stores.

Each merge returns the new table (Parquet tables have no in-place MERGE) and,
where rows can be refused, the rejects with the rule they broke.  The winner
per key is picked with ``max_by`` over an explicit ordering, which Spark
aggregates partially on the map side: a key with very many incoming rows
costs one partial row per task, never one task holding all of them.
Running the same merge twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schema
from rollbook.functions.jsvalues import decode_once, vtype


def _allowed(table: str, column: str) -> list[str]:
    return list(next(c.allowed for c in schema.TABLES[table] if c.name == column))


def split_by_rules(rows: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a row is rejected when any rule's condition is false or null.

    Rejects keep their columns plus ``rule``: the first rule broken.
    """
    broken = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        broken = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(broken)
    flagged = rows.withColumn("rule", broken)
    return flagged.filter(F.col("rule").isNull()).drop("rule"), flagged.filter(F.col("rule").isNotNull())


def merge_attendance(accepted: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted marks, attendance, rejects) after ``incoming`` marks join those accepted before.

    Marks whose status is not one of the declared codes are rejected and never
    win.  Accepted marks are kept by id, the latest row of a repeated one, and
    attendance is always derived from them: one row per (school_id, learner_id,
    date) with the latest mark, then the greatest id, and the number of marks.
    Merging marks again therefore changes nothing.
    """
    valid, rejects = split_by_rules(incoming, [("domain:status", F.col("status").isin(_allowed("attendance", "status")))])
    rest = [c for c in accepted.columns if c not in ("id", "created_at")]
    marks = (
        accepted.unionByName(valid.select(*accepted.columns)).groupBy("id")
        .agg(F.max(F.struct("created_at", *rest)).alias("latest")).select("id", "latest.*").select(*accepted.columns)
    )
    key = ["school_id", "learner_id", "date"]
    winner = F.struct("id", "adm", "status", "recorded_by", "note", "created_at")
    attendance = marks.groupBy(*key).agg(F.max_by(winner, F.struct("created_at", "id")).alias("w"), F.count("*").alias("marks"))
    return marks, attendance.select(*key, "w.*", "marks"), rejects


def merge_fee_payments(target: DataFrame, incoming: DataFrame, learners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments merged by id; a row breaking the table's rules is rejected with the rule named.

    Rules: mode is a declared payment mode, amount is present, and the learner
    exists.  The learner check is a left join against distinct learner ids, so
    it shuffles (or, when small, broadcasts) ids only.  Re-entered payments
    with new ids stay separate rows; an id seen again replaces the old row.
    """
    ids = learners.select(F.col("id").alias("_lid")).distinct()
    checked = incoming.join(ids, incoming["learner_id"] == ids["_lid"], "left")
    accepted, rejects = split_by_rules(checked, [
        ("domain:mode", F.col("mode").isin(_allowed("fee_payments", "mode"))),
        ("not_null:amount", F.col("amount").isNotNull()),
        ("reference:learner_id", F.col("_lid").isNotNull()),
    ])
    accepted = accepted.drop("_lid")
    rejects = rejects.drop("_lid")
    cols = [c for c in target.columns]
    merged = target.select(*cols, F.lit(0).alias("_new")).unionByName(accepted.select(*cols, F.lit(1).alias("_new")))
    out = merged.groupBy("id").agg(F.max_by(F.struct(*[c for c in cols if c != "id"]), F.col("_new")).alias("w"))
    return out.select("id", *[F.col(f"w.{c}").alias(c) for c in cols if c != "id"]), rejects


# ---------------------------------------------------------------- teacher document store


def split_teacher_pushes(pushes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a push needs a row id, a user and a data key."""
    return split_by_rules(pushes, [
        ("not_null:row_id", F.col("row_id").isNotNull()),
        ("not_null:user_id", F.col("user_id").isNotNull()),
        ("not_null:data_key", F.col("data_key").isNotNull()),
    ])


def teacher_partials(accepted: DataFrame) -> DataFrame:
    """Per row id: the first and last pushes' fields, the last known school and a count.

    The columns are chosen so that merging two partial results (an old store
    and new pushes) is the same aggregate again.
    """
    return accepted.groupBy("row_id").agg(
        F.min_by(F.struct("user_id", "data_key"), F.col("seq")).alias("first"),
        F.min("seq").alias("first_seq"),
        F.max_by(F.struct("payload", "pushed_at"), F.col("seq")).alias("last"),
        F.max("seq").alias("last_seq"),
        F.max_by("school_id", F.when(F.col("school_id").isNotNull(), F.col("seq"))).alias("school_id"),
        F.max(F.when(F.col("school_id").isNotNull(), F.col("seq"))).alias("school_seq"),
        F.count(F.lit(1)).alias("pushes"),
    )


def teacher_store(pushes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store, rejects) of per-teacher documents keyed by exact ``row_id``.

    The user (lower-cased, trimmed) and data key come from the first accepted
    push and never change; the payload and time from the last (``[]`` when
    the last payload is null); the school from the last push that named one.
    """
    accepted, rejects = split_teacher_pushes(pushes)
    return teacher_store_from_partials(teacher_partials(accepted)), rejects


def teacher_store_from_partials(p: DataFrame) -> DataFrame:
    return p.select(
        "row_id",
        F.lower(F.trim(F.col("first.user_id"))).alias("user_id"),
        F.col("first.data_key").alias("data_key"),
        F.coalesce(F.col("last.payload"), F.lit("[]")).alias("payload"),
        "school_id",
        F.col("last.pushed_at").alias("updated_at"),
        F.col("pushes").cast("bigint").alias("pushes"),
    )


def merge_teacher_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two partial teacher-store states combined: earliest first push, latest last push, counts added."""
    both = old.unionByName(new)
    return both.groupBy("row_id").agg(
        F.min_by("first", "first_seq").alias("first"),
        F.min("first_seq").alias("first_seq"),
        F.max_by("last", "last_seq").alias("last"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("school_id", "school_seq").alias("school_id"),
        F.max("school_seq").alias("school_seq"),
        F.sum("pushes").alias("pushes"),
    )


def fetch_teacher_documents(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested ``row_id``: the stored payload (exact key) and whether one was found."""
    s = store.select("row_id", "payload", F.lit(True).alias("found"))
    out = requests.select("row_id").distinct().join(s, "row_id", "left")
    return out.select("row_id", "payload", F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def submitted_documents_view(store: DataFrame) -> DataFrame:
    """Each teacher's submitted-documents payload, for administrators; ``items`` when it is an array."""
    rows = store.filter(F.col("data_key") == F.lit("submittedDocs"))
    v = F.try_parse_json(F.col("payload"))
    items = F.when(vtype(v).startswith("ARRAY"), F.json_array_length(F.col("payload"))).cast("int")
    return rows.select("row_id", "user_id", "school_id", "payload", "updated_at", items.alias("items"))


def teacher_documents(store: DataFrame, data_key: str) -> DataFrame:
    """Store rows of one data key with the payload decoded once when it is a string holding JSON."""
    rows = store.filter(F.col("data_key") == F.lit(data_key))
    return rows.select("row_id", "user_id", "school_id", "updated_at", decode_once(F.try_parse_json("payload")).alias("json"))
