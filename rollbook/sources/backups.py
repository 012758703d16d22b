"""Reading school backup files: one JSON object per file, most values JSON-encoded a second time.

A backup names no school, so the school comes from the file's path: the
folder ``school_id=<id>`` when present (as Spark writes partitioned output),
else the file name without its extension.  Credential keys are dropped and
backup keys are renamed to the document keys the rest of the system uses;
keys not in the map keep their name.

Each file is read whole as one row (``wholetext``), so a file is one task's
input; backups are per school and bounded by a school's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.snapshots import member_json

# Backup key → document key.
BACKUP_KEYS = {
    "learners": "edu2_l",
    "staff": "edu2_staff",
    "attendance": "edu2_att",
    "exams": "edu2_ec",
    "scores": "edu2_s",
    "examPeriods": "edu2_exam_periods",
    "finance": "edu2_fs",
    "payments": "edu2_pays",
    "libShelves": "edu2_lib_shelves",
    "libBooks": "edu2_lib_books",
    "libLoans": "edu2_lib_loans",
    "ttPeriods": "edu2_tt_periods",
    "ttSubjects": "edu2_tt_subjects",
    "ttTimetable": "edu2_tt_timetable",
    "ttGrades": "edu2_tt_grades",
    "ttTeachers": "edu2_tt_teachers",
    "ttAssignments": "edu2_tt_assignments",
    "events": "edu2_events",
    "remarks": "edu2_rem",
    "calendar": "edu2_cal",
    "schoolName": "edu2_schoolName",
    "schoolSetup": "edu2_school_setup",
    "notifications": "edu2_notifications",
    "schoolDepts": "edu2_school_depts",
    "exportDate": "_pushed",
}

# Backup keys holding credentials; they never enter the documents.
CREDENTIAL_KEYS = ["teacherCreds", "parentCreds", "adminHash", "adminUsername", "adminEmail"]


def school_from_path(path):
    """``school_id=<id>`` folder of a path (URL-decoded), else the file name without extension."""
    decoded = F.url_decode(path)
    part = F.regexp_extract(decoded, r"school_id=([^/]+)/", 1)
    stem = F.regexp_extract(decoded, r"([^/]+?)(\.[^./]*)?$", 1)
    return F.when(part != F.lit(""), part).otherwise(stem)


def read_backups(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(school_id, doc_key, json) of every member of every backup file; ``json`` decoded once."""
    files = spark.read.text(paths, wholetext=True).select("value", F.col("_metadata.file_path").alias("path"))
    parsed = files.select(
        school_from_path(F.col("path")).alias("school_id"),
        F.from_json("value", "map<string,string>").alias("raw"),
        F.from_json("value", "map<string,variant>").alias("typed"),
    )
    members = parsed.select("school_id", "raw", F.explode("typed").alias("bkey", "v"))
    members = members.filter(~F.col("bkey").isin(CREDENTIAL_KEYS))
    mapping = F.create_map(*[F.lit(x) for kv in BACKUP_KEYS.items() for x in kv])
    return members.select(
        "school_id",
        F.coalesce(mapping[F.col("bkey")], F.col("bkey")).alias("doc_key"),
        member_json(F.element_at("raw", F.col("bkey")), F.col("v")).alias("json"),
    )
