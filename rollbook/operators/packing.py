"""Packing documents back into snapshot payloads: whole-school or by section.

A payload is one JSON object per (school[, section]) built from the
documents' JSON texts, members sorted by key, stamped with the push time
(``_pushed``) and the client version (``_version``).  Documents that never
leave a device are left out.  Routing a document to its section is a
``CASE`` expression over the document key, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.exports import joined_object, json_string
from rollbook.settings import DEFAULT_AS_OF

# Device-local document keys that a push never sends.
DEVICE_LOCAL_KEYS = [
    "edu2_supabase_cfg", "edu2_last_backup_time", "edu2_auth", "edu2_auth_ts",
    "edu2_current_user", "edu2_dark_mode", "jsms_apk_tip_shown",
]

# Section of each document key: exact keys, then key prefixes; anything else goes to 'core'.
SECTION_KEYS = {
    "finance": ["edu2_pays", "edu2_fs", "edu2_pending_pays", "edu2_rcpt_seq"],
    "events": ["edu2_events", "edu2_cal"],
    "att": ["edu2_att"],
    "scores": ["edu2_ec", "edu2_s", "edu2_rem", "edu2_exam_periods"],
    "cc": ["cc_assignments"],
}
SECTION_PREFIXES = {"timetable": "edu2_tt_", "library": "edu2_lib_", "cc": "jsms_c"}
DEFAULT_SECTION = "core"


def section_of(doc_key: Column, keys: dict[str, list[str]] | None = None, prefixes: dict[str, str] | None = None) -> Column:
    keys = SECTION_KEYS if keys is None else keys
    prefixes = SECTION_PREFIXES if prefixes is None else prefixes
    expr = None
    for section, names in keys.items():
        cond = doc_key.isin(names)
        expr = F.when(cond, F.lit(section)) if expr is None else expr.when(cond, F.lit(section))
    for section, prefix in prefixes.items():
        cond = doc_key.startswith(prefix)
        expr = F.when(cond, F.lit(section)) if expr is None else expr.when(cond, F.lit(section))
    return expr.otherwise(F.lit(DEFAULT_SECTION)) if expr is not None else F.lit(DEFAULT_SECTION)


def syncable(docs: DataFrame) -> DataFrame:
    """Documents a push sends: ``edu2_*`` and ``jsms_*`` keys (and co-curricular assignments), minus device-local ones."""
    key = F.col("doc_key")
    keep = (key.startswith("edu2_") | key.startswith("jsms_") | (key == F.lit("cc_assignments"))) & ~key.isin(DEVICE_LOCAL_KEYS)
    return docs.filter(keep)


def _push_time(as_of: str) -> Column:
    return F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def _stamps(as_of: str, version: str) -> list[Column]:
    return [
        F.struct(F.lit("_pushed").alias("k"), json_string(_push_time(as_of)).alias("j")),
        F.struct(F.lit("_version").alias("k"), json_string(F.lit(version)).alias("j")),
    ]


def _pack(docs: DataFrame, keys: list[str], as_of: str, version: str) -> DataFrame:
    grouped = docs.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("doc_key").alias("k"), F.col("json").alias("j")))).alias("m"))
    members = F.concat(F.col("m"), F.array(*_stamps(as_of, version)))
    return grouped.select(*keys, joined_object(members).alias("payload"), F.size("m").alias("documents"))


def pack_snapshots(docs: DataFrame, as_of: str = DEFAULT_AS_OF, version: str = "1") -> DataFrame:
    """One whole-school payload per school: (school_id, store_key, payload, client_time, documents)."""
    packed = _pack(syncable(docs), ["school_id"], as_of, version)
    return packed.select(
        "school_id", F.col("school_id").alias("store_key"), "payload",
        _push_time(as_of).alias("client_time"), "documents",
    )


def split_sections(docs: DataFrame, as_of: str = DEFAULT_AS_OF, version: str = "1",
                   keys: dict[str, list[str]] | None = None, prefixes: dict[str, str] | None = None) -> DataFrame:
    """One payload per (school, section): (school_id, section, store_key, payload, client_time, documents)."""
    routed = syncable(docs).withColumn("section", section_of(F.col("doc_key"), keys, prefixes))
    packed = _pack(routed, ["school_id", "section"], as_of, version)
    return packed.select(
        "school_id", "section", F.concat_ws("__", "school_id", "section").alias("store_key"), "payload",
        _push_time(as_of).alias("client_time"), "documents",
    )
