"""The snapshot store and the current client documents it holds.

Schools push their documents as one JSON object per store key: the school id
for the whole-school snapshot, or ``<school>__<section>[__<sub>]`` for a
section.  The store keeps, per exact key, the valid push that arrived last
(highest ``seq``), replacing the whole payload; client clocks do not decide.

``current_documents`` then unpacks every stored payload into one row per
(school, document key), which is what the normalisers, the library reports
and the learner-id resolution read.

Scale: the store is one ``max_by`` aggregate on ``store_key``.  It combines
partially before the shuffle, so a key with very many pushes costs one row per
map task, not one task holding all its pushes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.jsvalues import iso_instant, vtype
from rollbook.settings import DEFAULT_AS_OF


def school_of_key(key: Column) -> Column:
    """Text before the first '__' of a store key, the whole key when it has none."""
    return F.substring_index(key, "__", 1)


def section_of_key(key: Column) -> Column:
    """Text after the first '__' of a store key (further '__' kept), null for a whole-school key."""
    pos = F.instr(key, "__")
    return F.when(pos > F.lit(0), key.substr(pos + F.lit(2), F.length(key)))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object; null and malformed text are false."""
    return F.coalesce(vtype(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))


def client_stamp(client_time: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """The client's push time read as an ISO-8601 instant, ``as_of`` when null or unreadable."""
    return F.coalesce(iso_instant(client_time), F.lit(as_of).cast("timestamp"))


def split_valid_pushes(pushes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): a push is valid when its payload is a JSON object."""
    flagged = pushes.withColumn("_valid", is_json_object(F.col("payload")))
    valid = flagged.filter(F.col("_valid")).drop("_valid")
    bad = flagged.filter(~F.col("_valid")).drop("_valid").withColumn(
        "reason", F.when(F.col("payload").isNull(), F.lit("null payload")).otherwise(F.lit("not a JSON object"))
    )
    return valid, bad


def snapshot_store(pushes: DataFrame, as_of: str = DEFAULT_AS_OF, server_stamp: bool = False) -> DataFrame:
    """Per exact store key, the last valid push: key parts, payload, time, seq and push count.

    ``updated_at`` is the winner's client time read as an ISO-8601 instant
    (``as_of`` when missing or unreadable); with ``server_stamp`` it is the time
    the service received the winning push instead, as when rows are written
    directly and the server stamps them.
    """
    valid, _ = split_valid_pushes(pushes)
    winners = valid.groupBy("store_key").agg(
        F.max_by(F.struct("payload", "client_time", "received_at", "seq"), F.col("seq")).alias("w"),
        F.count(F.lit(1)).alias("pushes"),
    )
    stamp = F.col("w.received_at") if server_stamp else client_stamp(F.col("w.client_time"), as_of)
    return winners.select(
        "store_key",
        school_of_key(F.col("store_key")).alias("school_id"),
        section_of_key(F.col("store_key")).alias("section"),
        F.col("w.payload").alias("payload"),
        stamp.alias("updated_at"),
        F.col("w.seq").alias("seq"),
        F.col("pushes"),
    )


def merge_into_store(store: DataFrame, pushes: DataFrame, as_of: str = DEFAULT_AS_OF, server_stamp: bool = False) -> DataFrame:
    """Fold new pushes into an existing store (same columns); the higher seq wins per key.

    Counting stays exact because the old row carries its push count forward.
    """
    fresh = snapshot_store(pushes, as_of, server_stamp)
    both = store.select(*fresh.columns).unionByName(fresh)
    merged = both.groupBy("store_key").agg(
        F.max_by(F.struct("school_id", "section", "payload", "updated_at", "seq"), F.col("seq")).alias("w"),
        F.sum("pushes").alias("pushes"),
    )
    return merged.select(
        "store_key", "w.school_id", "w.section", "w.payload", "w.updated_at", "w.seq",
        F.col("pushes").cast("bigint").alias("pushes"),
    )


def whole_school_rows(store: DataFrame) -> DataFrame:
    """Store rows of whole-school snapshots (no section)."""
    return store.filter(F.col("section").isNull())


def member_json(raw: Column, value: Column) -> Column:
    """JSON text of one payload member, a string holding an array or object decoded once.

    ``raw`` is the member as read into a string map (compact JSON in written
    order for objects and arrays, the content for strings); ``value`` is the
    same member as a variant, which tells strings from other values.
    """
    t = vtype(value)
    inner = F.try_parse_json(raw)
    holds_json = (t == F.lit("STRING")) & F.coalesce(
        vtype(inner).startswith("ARRAY") | vtype(inner).startswith("OBJECT"), F.lit(False)
    )
    return (
        F.when(holds_json, F.trim(raw))
        .when((t == F.lit("STRING")) | (t == F.lit("VOID")) | raw.isNull(), F.to_json(value))
        .otherwise(raw)
    )


def payload_members(store: DataFrame) -> DataFrame:
    """One row per member of every stored payload: store key, school, doc key, JSON, seq."""
    parsed = store.select(
        "store_key", "school_id", "seq",
        F.from_json("payload", "map<string,string>").alias("raw"),
        F.from_json("payload", "map<string,variant>").alias("typed"),
    )
    members = parsed.select("store_key", "school_id", "seq", "raw", F.explode("typed").alias("doc_key", "value"))
    return members.select(
        "school_id", "doc_key",
        member_json(F.element_at("raw", F.col("doc_key")), F.col("value")).alias("json"),
        "store_key", "seq",
    )


def current_documents(store: DataFrame) -> DataFrame:
    """The current value of every (school, document key) across whole-school and section rows.

    When several store rows carry the same document key for a school, the one
    with the highest seq supplies it.
    """
    members = payload_members(store)
    best = members.groupBy("school_id", "doc_key").agg(
        F.max_by(F.struct("json", "store_key", "seq"), F.col("seq")).alias("w")
    )
    return best.select("school_id", "doc_key", "w.json", "w.store_key", "w.seq")


def documents_for(docs: DataFrame, doc_key: str) -> DataFrame:
    """(school_id, json) of one document key."""
    return docs.filter(F.col("doc_key") == F.lit(doc_key)).select("school_id", "json")


def compact_payload_chars(payload: Column) -> Column:
    """Characters of a JSON object written compactly, members in their given order."""
    raw = F.from_json(payload, "map<string,string>")
    typed = F.from_json(payload, "map<string,variant>")
    keys = F.map_keys(typed)
    member_len = F.transform(
        keys,
        lambda k: F.length(F.to_json(F.struct(k.alias("k"))))
        - F.lit(5)
        + F.when(
            (vtype(typed[k]) == F.lit("STRING")) | (vtype(typed[k]) == F.lit("VOID")) | raw[k].isNull(),
            F.length(F.to_json(typed[k])),
        ).otherwise(F.length(raw[k])),
    )
    n = F.size(keys)
    total = F.aggregate(member_len, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (total + F.greatest(n - F.lit(1), F.lit(0)) + F.lit(2)).cast("bigint")
