"""Finding license notices in documents.

Every pair of neighbouring words of a document is joined by hash to the places
where it stands in known notices.  Pairs that stem from one copy of a notice
have the same offset between their two places: they lie on one diagonal and
vote for it.  Words added to or missing from a copy move its later votes to a
nearby diagonal, so close diagonals are merged.  A span counts as found when
enough of the notice's pairs are there.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """Words that show a license, the share of their pairs needed, and how many words may be added or missing."""

    label: str
    words: str
    share: float = 0.6
    slack: int = 6


#: Names of licenses that count wherever their words stand in a row.
PHRASES = (
    Notice("mit", "mit license", 1.0, 0),
    Notice("apache", "apache license", 1.0, 0),
    Notice("gpl", "general public license", 1.0, 0),
)

#: Opening words of common license notices.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("cc", "licensed under cc by", 1.0, 0),
    Notice("cc", "this work is licensed under a creative commons attribution", 0.7, 2),
)

# Pairs of these words stand in any text and don't vote for a notice.
_FUNCTION_WORDS = set("a an and any are as at be by for from in is it may not of on or that the this to with you".split())

_DELIMITERS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _pairs(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """One row per voting pair of each notice: its words, hash and place, and how many pairs the notice has."""
    rows = []
    for k, notice in enumerate(notices):
        words = notice.words.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if notice.share == 1 or not {a, b} <= _FUNCTION_WORDS]
        rows += [
            F.struct(*[F.lit(v).alias(c) for c, v in dict(
                notice=k, label=notice.label, place=i, a=a, b=b, pairs=len(pairs), share=notice.share, slack=notice.slack).items()])
            for i, a, b in pairs
        ]
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("pair", F.xxhash64("a", "b"))


def _rising(votes: str) -> Column:
    """An array as long as the most votes of a span whose places in the notice rise from one to the next.

    Only these show the notice: its pairs in another order, or one pair many
    times, don't.  Item i is the least place at which i + 1 rising votes can
    end, so the array never outgrows the notice.  Votes are in order of the
    text, with places negated so that one pair of words adds one place at most.
    """

    def add(ends: Column, vote: Column) -> Column:
        place = -vote["place"]
        before = F.filter(ends, lambda end: end < place)
        return F.concat(before, F.array(place), F.slice(ends, F.size(before) + 2, F.size(ends) + 1))

    return F.aggregate(votes, F.array().cast("array<int>"), add)


def find_notices(documents: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """``documents`` without their text, with ``n_words`` and ``notices``: an array of (notice, label, first_word, last_word, score).

    ``notice`` is the index in ``notices``; words count from 0; ``score`` is the
    share of the notice's voting pairs that the span has in their order.  Words are runs of
    ASCII letters and digits and of non-ASCII characters; A-Z match a-z.

    Null and empty texts have no words and no notices.  Every row is searched
    by itself, also when rows are repeated or share an id.  All columns
    but the text are kept; they are shuffled, so pass only those needed.  Notices are a fixed
    list and are sent to every executor.
    """
    # The Kelvin sign is the one non-ASCII character whose lower case is an ASCII letter.
    text = F.lower(F.replace("text", F.lit("K"), F.lit("ĸ")))
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _DELIMITERS), "")
    kept = [c for c in documents.columns if c not in ("text", "n_words", "notices")]
    places = (
        documents.select(F.monotonically_increasing_id().alias("_row"), F.struct(F.lit(0), *kept).alias("_kept"), words.alias("_words"))
        .select("_row", "_kept", "_words", F.size("_words").cast("long").alias("n_words"), F.posexplode_outer("_words").alias("_at", "_word"))
        .withColumn("_next", F.get("_words", F.col("_at") + 1))
    )
    pairs = F.broadcast(_pairs(documents.sparkSession, notices))
    same = (F.xxhash64("_word", "_next") == F.col("pair")) & (F.col("_word") == F.col("a")) & (F.col("_next") == F.col("b"))
    # The first place of every document stays, so that none is lost.
    votes = places.join(pairs, same, "left").where("notice is not null or coalesce(_at, 0) = 0")

    key = ["_row", "_kept", "n_words", "notice", "label", "pairs", "share", "slack"]
    diagonals = votes.groupBy(*key, (F.col("_at") - F.col("place")).alias("_diagonal")).agg(
        F.collect_list(F.struct(F.col("_at").alias("at"), (-F.col("place")).alias("place"))).alias("_votes"), F.min("_at").alias("_first"), F.max("_at").alias("_last")
    )
    along = Window.partitionBy("_row", "notice").orderBy("_diagonal")
    apart = F.coalesce(F.col("_diagonal") - F.lag("_diagonal").over(along) > F.col("slack"), F.lit(False))
    spans = (
        diagonals.withColumn("_apart", apart.cast("int")).withColumn("_span", F.sum("_apart").over(along))
        .groupBy(*key, "_span")
        .agg(F.array_sort(F.flatten(F.collect_list("_votes"))).alias("_votes"), F.min("_first").alias("first_word"), (F.max("_last") + 1).alias("last_word"))
        .withColumn("score", F.size(_rising("_votes")) / F.col("pairs"))
    )
    found = F.when(
        F.col("score") >= F.col("share"), F.struct("notice", "label", *[F.col(c).cast("long").alias(c) for c in ("first_word", "last_word")], "score")
    )
    return (
        spans.groupBy("_row").agg(F.first("_kept").alias("_kept"), F.first("n_words").alias("n_words"), F.array_sort(F.collect_list(found)).alias("notices"))
        .select(*[F.col("_kept")[c].alias(c) for c in kept], "n_words", "notices")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses every document of a folder names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    plain names of licenses; ``labels`` adds those recognised by their notices;
    ``score`` is how completely the best one stands there.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_notices(documents, [*PHRASES, *NOTICES])
    names = F.filter("notices", lambda n: n["notice"] < len(PHRASES))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform(names, lambda n: n["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )
