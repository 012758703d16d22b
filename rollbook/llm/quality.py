"""Rejecting texts that are broken, or unlike the other texts of their language and source.

Fixed rules reject what is too short or repeats itself.  The rest is judged by
what is usual where it comes from: for each language and source, the
minimum-covariance-determinant estimate finds the centre and spread of the most
alike three quarters of its texts, which junk can't shift, and texts too far
from the centre (by Mahalanobis distance) are rejected.

An estimate starts from medians and quartiles.  Each step then measures all
texts, and takes the mean and covariance of the nearest ones, until they no
longer draw together.  A step is two aggregates over a narrow table, for all
languages and sources at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.staging import columns_but, staged

#: Texts of fewer words, and texts of whose words more than a share stands in repeated runs of three, are rejected.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Of the texts of a language and source, the share that its estimate rests on.
CORE = 0.75

#: The share of ordinary texts that lies within the limit, if they are normally distributed.
WITHIN = 0.9999

#: What texts are compared by, each with a standard deviation that is always allowed.  Roots make small shares comparable.
STATISTICS = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_punctuation / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}

#: Steps after which estimates are used even if some still improve.
MOST_STEPS = 10

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_punctuation")
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())


def repeated_words(words: Sequence[bytes], run: int = 3) -> int:
    """How many words stand in runs of ``run`` words that occur more than once in the text."""
    runs = list(zip(*(words[i:] for i in range(run))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, end = Counter(runs), 0, 0
    for begin, own in enumerate(runs):
        if counts[own] > 1:
            covered += begin + run - max(begin, end)
            end = begin + run
    return covered


def _counts(text: bytes) -> tuple[int, ...]:
    """The values of ``_COUNTS``.  White space is ASCII white space; lines count if they have a word."""

    def how_many(characters: bytes, of: bytes) -> int:
        return len(of) - len(of.translate(None, characters))

    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), len(joined) - how_many(_CONTINUATION, joined), how_many(_SYMBOLS, joined), len(lines), len(lines) - len(set(lines)),
        repeated_words(words), how_many(_CAPITALS, joined), how_many(_PUNCTUATION, joined),
    )


def text_counts(documents: DataFrame) -> DataFrame:
    """``documents`` (text) with counts of words, characters, lines and repeats; null texts have none.

    Columns of the same names are replaced, all others are kept.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in _COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_counts(text) for text in texts], columns=list(_COUNTS))

    counts = count(F.coalesce("text", F.lit("")).cast("binary"))
    rows = documents.select(F.struct("*").alias("row"), counts.alias("counts"))
    return rows.select(*columns_but(documents, *_COUNTS), "counts.*")


def _chi_square(share: float, freedom: int) -> float:
    """The distance squared within which ``share`` of normal vectors lie (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * math.sqrt(spread)) ** 3


def _core_correction(core: float, freedom: int) -> float:
    """By what the covariance of the nearest ``core`` of normal vectors falls short of that of all."""
    spread = 2 / (9 * (freedom + 2))
    reached = (_chi_square(core, freedom) / (freedom + 2)) ** (1 / 3)
    return core / NormalDist().cdf((reached - 1 + spread) / math.sqrt(spread))


def _shaper(correction: float):
    """A column function from a flat covariance matrix to the matrix that turns offsets into distances, and its determinant."""
    allowed = np.diag(np.square(list(STATISTICS.values())))

    @F.pandas_udf("to_distance array<double>, log_determinant double")
    def shape(covariances: pd.Series) -> pd.DataFrame:
        rows = []
        for flat in covariances:
            lower = np.linalg.cholesky(correction * np.reshape(flat, allowed.shape) + allowed)
            rows.append((np.linalg.inv(lower).ravel(), 2 * np.log(np.diag(lower)).sum()))
        return pd.DataFrame(rows, columns=["to_distance", "log_determinant"])

    return shape


def _distance() -> Column:
    """The squared Mahalanobis distance of the vector ``x`` from ``centre``."""
    n = len(STATISTICS)
    offsets = [F.col("x")[i] - F.col("centre")[i] for i in range(n)]
    scaled = [sum((F.col("to_distance")[i * n + j] * offsets[j] for j in range(i + 1)), F.lit(0.0)) for i in range(n)]
    return sum((s * s for s in scaled), F.lit(0.0))


def usual_texts(vectors: DataFrame, core: float = CORE) -> DataFrame:
    """(origin, centre, to_distance, log_determinant): the robust estimate for each origin of ``vectors`` (origin, x)."""
    n = len(STATISTICS)
    x = [F.col("x")[i] for i in range(n)]
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75]) for c in x]
    # Quartiles of normal values are 1.349 standard deviations apart.
    squares = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) for i in range(n)]
    start = vectors.groupBy("origin").agg(*[q.alias(f"q{i}") for i, q in enumerate(quartiles)]).select(
        "origin", F.array(*[F.col(f"q{i}")[1] for i in range(n)]).alias("centre"),
        F.array(*[squares[i] if i == j else F.lit(0.0) for i in range(n) for j in range(n)]).alias("covariance"),
    )
    usual = staged(start.select("origin", "centre", _shaper(1.0)("covariance").alias("s")).select("origin", "centre", "s.*"), "usual-texts")
    shape = _shaper(_core_correction(core, n))
    for step in range(MOST_STEPS):
        measured = vectors.join(usual, "origin").select("origin", "x", _distance().alias("distance"))
        reach = measured.groupBy("origin").agg(F.percentile_approx("distance", core, F.lit(100_000)).alias("reach"))
        # Written, so that its true size tells Spark to send it to the vectors instead of gathering those by origin.
        reach = staged(reach, "reach-of-usual-texts")
        nearest = measured.join(reach, "origin").where("distance <= reach").groupBy("origin").agg(
            F.array(*[F.avg(c) for c in x]).alias("centre"),
            F.array(*[F.covar_pop(x[min(i, j)], x[max(i, j)]) for i in range(n) for j in range(n)]).alias("covariance"),
        )
        before, usual = usual, staged(
            nearest.select("origin", "centre", shape("covariance").alias("s")).select("origin", "centre", "s.*"), "usual-texts"
        )
        closer = usual.join(before.select("origin", F.col("log_determinant").alias("before")), "origin")
        if step and closer.where("log_determinant < before - 0.001").isEmpty():
            break
    return usual


def judge_texts(counted: DataFrame, core: float = CORE, within: float = WITHIN) -> DataFrame:
    """``counted``, a result of ``text_counts`` with ``lang`` and ``source``, with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` tells whether a text breaks a fixed rule; ``distance`` is
    how far from usual it is otherwise, and ``kept`` whether that is within the
    limit.  Columns of these names are replaced, all others are kept.

    A null language or source is one like any other.  However few texts one
    has, the deviations in ``STATISTICS`` are allowed, so a lone text is usual
    by itself.  Repeated rows count each and are judged alike.  ``counted`` is
    read once per step: write it first, without its texts if possible.
    """
    failed = F.expr(f"n_words < {LEAST_WORDS} or n_repeat_words > {MOST_REPEATED} * n_words")
    origin = F.concat_ws(" ", *[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in ("lang", "source")])
    x = F.when(~failed, F.array(*[F.expr(s) for s in STATISTICS]))
    rows = counted.select(F.struct("*").alias("row"), failed.alias("failed"), origin.alias("origin"), x.alias("x"))
    usual = usual_texts(rows.where("x is not null").select("origin", "x"), core)
    judged = rows.join(usual, "origin", "left").withColumn("distance", F.sqrt(_distance()))
    limit = math.sqrt(_chi_square(within, len(STATISTICS)))
    return judged.select(
        *columns_but(counted, "base_failed", "distance", "kept"), F.col("failed").alias("base_failed"), "distance",
        (~F.col("failed") & (F.col("distance") <= limit)).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a folder are fit for training, with the counts that decide it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    return judge_texts(staged(text_counts(documents).drop("text"), "text-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
