"""Fuzzy name search by trigram similarity (Jaccard of trigram sets).

Candidates are found with an equi-join on (trigram) between the exploded
trigrams of the names and of the search terms, then shared trigrams are
counted per (term, learner); only pairs sharing at least one trigram are ever
formed, so no term is compared with every learner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.trigrams import trigrams


def fuzzy_search(rows: DataFrame, key: str, text: str, terms: list[str], threshold: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """(term, key, carried columns, text, similarity) for every row whose text is at least
    ``threshold`` similar to a term.  ``threshold`` must be positive: a pair sharing no
    trigram has similarity 0 and is never a match."""
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    carry = carry or []
    spark = rows.sparkSession
    q = spark.createDataFrame([(t,) for t in dict.fromkeys(terms)], "term string")
    q = q.select("term", trigrams(F.col("term")).alias("q_grams"))
    q_sizes = q.select("term", F.size("q_grams").alias("q_n"))
    q_grams = q.select("term", F.explode("q_grams").alias("gram"))
    r = rows.select(key, *carry, text, trigrams(F.col(text)).alias("r_grams"))
    r_sizes = r.select(key, F.size("r_grams").alias("r_n"))
    r_grams = r.select(key, F.explode("r_grams").alias("gram"))
    shared = r_grams.join(q_grams, "gram").groupBy("term", key).agg(F.count(F.lit(1)).alias("shared"))
    scored = shared.join(q_sizes, "term").join(r_sizes, key)
    sim = F.col("shared") / (F.col("q_n") + F.col("r_n") - F.col("shared"))
    hits = scored.select("term", key, sim.cast("double").alias("similarity")).filter(F.col("similarity") >= F.lit(threshold))
    return hits.join(r.select(key, *carry, text), key).select("term", key, *carry, text, "similarity")


def fuzzy_learner_search(pupils: DataFrame, terms: list[str], threshold: float = 0.3) -> DataFrame:
    found = fuzzy_search(pupils.withColumnRenamed("id", "learner_id"), "learner_id", "name", terms, threshold, ["school_id"])
    return found.select("term", "learner_id", "school_id", "name", "similarity")
