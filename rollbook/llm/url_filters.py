"""Filtering captured pages by dated URL lists.

List entries come and go.  A page is judged by the entries that were in force
when it was fetched, so that a corpus can be rebuilt as it was, and pages aren't
lost to entries that were added later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str) -> Column:
    """Host of a URL in lower case, without user, port and a final dot; null when there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(entry, list, since, until): when each entry of each list was in force.

    ``changes`` has (entry, list, action, at): an "add" puts a host on a list, a
    "remove" takes it off.  ``until`` is null while it is in force.  Adding an
    entry that is in force, or removing one that isn't, changes nothing; of
    changes at the same time the removal counts.  Changes without an entry or
    time, or with another action, are ignored.
    """
    history = Window.partitionBy("entry", "list").orderBy("at")
    known = changes.where("entry is not null and at is not null and action in ('add', 'remove')")
    at_once = known.groupBy(F.rtrim(F.lower("entry"), F.lit(".")).alias("entry"), "list", "at").agg(F.max("action").alias("action"))
    return (
        at_once.withColumn("_before", F.lag("action", 1, "remove").over(history)).where("action <> _before")
        .select("entry", "list", "action", F.col("at").alias("since"), F.lead("at").over(history).alias("until"))
        .where("action = 'add'").drop("action")
    )


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with ``blocked``, ``matched_entry`` and ``lists``.

    An entry covers its host and all hosts below it.  The longest entry in force
    at the time of the fetch decides: the page is blocked unless that entry is
    on the list "allow".  ``lists`` has the sorted lists it is on.  Pages without a usable URL or
    time match nothing and aren't blocked.  Repeated captures are each judged.

    The changes of an entry become one row with its intervals, so a capture
    meets each entry once, however often that was added and removed.
    """
    spans = entry_intervals(changes).groupBy("entry").agg(F.collect_list(F.struct("list", "since", "until")).alias("spans"))
    # a.b.example gives a.b.example, b.example and example.
    names = F.split("_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    asked = (
        captures.select(F.monotonically_increasing_id().alias("_row"), F.struct(*captures.columns).alias("_capture"))
        .withColumn("_host", url_host("_capture.url"))
        .withColumn("entry", F.explode_outer(parents))
    )
    fetched = F.col("_capture.fetched_at")
    in_force = F.filter("spans", lambda s: (s["since"] <= fetched) & (s["until"].isNull() | (fetched < s["until"])))
    lists = F.array_sort(F.array_distinct(F.transform(in_force, lambda s: s["list"])))
    matched = asked.join(spans, "entry", "left").withColumn("lists", lists)
    hit = F.when(F.size("lists") > 0, F.struct(F.length("entry").alias("length"), "entry", "lists"))
    judged = matched.groupBy("_row").agg(F.first("_capture").alias("_capture"), F.max(hit).alias("hit"))
    kept = [c for c in captures.columns if c not in ("blocked", "matched_entry", "lists")]
    return judged.select(
        *[F.col("_capture")[c].alias(c) for c in kept],
        (F.col("hit").isNotNull() & ~F.coalesce(F.array_contains("hit.lists", "allow"), F.lit(False))).alias("blocked"),
        F.col("hit.entry").alias("matched_entry"), F.col("hit.lists").alias("lists"),
    )
