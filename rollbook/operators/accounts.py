"""Teacher accounts: upserts on the normalised user name, and profile lookups.

An account update carries a user name, a password hash (an opaque string)
and optional profile fields.  Updates apply in ``seq`` order, but each field
only needs the last value that counts for it, so the whole history reduces
to one aggregate per user name with ``max_by``/``min_by`` (partially
aggregated before the shuffle):

- the user name is lower-cased and trimmed; a null user name or hash rejects
  the update;
- a non-empty hash replaces the old one, an empty one keeps it;
- name, TSC number, school and school id keep their last non-null value;
- the role is the last update's role, ``teacher`` when it gave none;
- the account id never changes once assigned.

Lookups never return the password hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.merges import split_by_rules

PROFILE_FIELDS = ["name", "tsc", "school", "school_id"]
DEFAULT_ROLE = "teacher"


def normalise_username(c):
    return F.lower(F.trim(c))


def merge_teacher_profiles(accounts: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts, rejects).  ``accounts``: id, username, password_hash, name, tsc, school,
    school_id, role, created_at, updated_at.  ``updates``: seq, username, password_hash,
    name, tsc, school, school_id, role, requested_at."""
    accepted, rejects = split_by_rules(updates, [
        ("not_null:username", F.col("username").isNotNull()),
        ("not_null:password_hash", F.col("password_hash").isNotNull()),
    ])
    new = accepted.select(
        F.col("seq").cast("bigint").alias("seq"), normalise_username(F.col("username")).alias("username"), "password_hash",
        *PROFILE_FIELDS, F.coalesce(F.col("role"), F.lit(DEFAULT_ROLE)).alias("role"),
        F.col("requested_at").alias("at"), F.lit(None).cast("string").alias("id"),
    )
    # An existing account sorts before every update of its user name.
    old = accounts.select(
        F.lit(None).cast("bigint").alias("seq"), "username", "password_hash", *PROFILE_FIELDS, "role",
        F.col("created_at").alias("at"), "id",
    ).withColumn("_old", F.lit(True))
    both = old.unionByName(new.withColumn("_old", F.lit(False)))
    order = F.when(F.col("_old"), F.lit(-1)).otherwise(F.col("seq"))
    merged = both.groupBy("username").agg(
        F.max_by("password_hash", F.when(F.length(F.col("password_hash")) > 0, order)).alias("hash_set"),
        F.min_by("password_hash", order).alias("hash_first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in PROFILE_FIELDS],
        F.max_by("role", order).alias("role"),
        F.max_by("id", F.when(F.col("id").isNotNull(), order)).alias("id"),
        F.min_by("at", order).alias("created_at"),
        F.max_by("at", order).alias("updated_at"),
    )
    return merged.select(
        F.coalesce(F.col("id"), F.sha2(F.concat(F.lit("teacher:"), F.col("username")), 256)).alias("id"),
        "username",
        F.coalesce(F.col("hash_set"), F.col("hash_first")).alias("password_hash"),
        *PROFILE_FIELDS, "role", "created_at", "updated_at",
    ), rejects


def lookup_teachers(accounts: DataFrame, usernames: DataFrame) -> DataFrame:
    """Profiles of the requested user names (as typed), matched after lower-casing and trimming.

    A name with no account gives no row.  The password hash is never returned.
    """
    wanted = usernames.select(F.col("username").alias("requested"), normalise_username(F.col("username")).alias("username")).distinct()
    return wanted.join(accounts.drop("password_hash"), "username", "inner").select(
        "requested", "id", "username", *PROFILE_FIELDS, "role"
    )
