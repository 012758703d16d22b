"""A small convolutional text classifier for toxic documents.

Words are hashed to embeddings; filters one, two and three words wide slide
over them; the strongest response of each filter anywhere in the text feeds a
logistic unit.  The network is trained in numpy on a bounded sample of labelled
documents and applied to whole texts where they lie.  Its decision threshold
is calibrated for each language, which is guessed from the text itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.texts import words

#: Labelled documents used for training at most: the ones whose ids hash lowest.
TRAINING_ROWS = 12_000

_BITS = 18
_BUCKETS = 1 << _BITS
_SIZE = 4
_WIDTHS = (1, 2, 3)
_FILTERS = 4
_EPOCHS = 4
_BATCH = 128
_RATE = 0.05

# Frequent function words by which a text's language is guessed.
_FUNCTION_WORDS = {
    "en": "the of and to that is was for with",
    "de": "der die und das ist nicht ein eine mit von",
    "fr": "le les des et une est dans du pour qui",
    "es": "el los las que y en por con para una",
}


def hashed_words(text: bytes | None) -> np.ndarray:
    """A 32-bit hash per word of a text."""
    found = words(text)
    return np.fromiter(map(zlib.crc32, found), dtype=np.uint32, count=len(found))


def _buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places per word in the embedding table: words that share one seldom share both."""
    return hashes >> np.uint32(32 - _BITS), (hashes * np.uint32(2654435761)) >> np.uint32(32 - _BITS)


_LANGUAGE_OF = np.zeros(_BUCKETS, dtype=np.uint8)
for _k, _own in enumerate(_FUNCTION_WORDS.values()):
    _LANGUAGE_OF[_buckets(hashed_words(_own.encode()))[0]] = _k + 1


def guess_language(hashes: np.ndarray) -> int:
    """Index of the language with most function words in the text; 0 when none occurs."""
    counts = np.bincount(_LANGUAGE_OF[_buckets(hashes)[0]], minlength=len(_FUNCTION_WORDS) + 1)[1:]
    return int(counts.argmax()) + 1 if counts.any() else 0


@dataclass
class ToxicityModel:
    """Weights of a trained network: ``embedding`` per bucket; per width, ``filters`` of (word, size, filter)."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float
    thresholds: np.ndarray

    def pooled(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter, at least 0, and where it begins (-1: nowhere above 0)."""
        best = np.zeros((len(_WIDTHS), _FILTERS), dtype=np.float32)
        where = np.full((len(_WIDTHS), _FILTERS), -1)
        a, b = _buckets(hashes)
        vectors = self.embedding[a].astype(np.float32) + self.embedding[b]
        for k, (width, own) in enumerate(zip(_WIDTHS, self.filters)):
            n = len(vectors) - width + 1
            if n > 0:
                response = sum(vectors[j : j + n] @ own[j] for j in range(width))
                at = response.argmax(axis=0)
                top = response[at, np.arange(_FILTERS)]
                best[k], where[k] = np.maximum(top, 0), np.where(top > 0, at, -1)
        return best, where

    def logit(self, hashes: np.ndarray) -> float:
        return float((self.pooled(hashes)[0] * self.out).sum() + self.bias)

    def score(self, hashes: np.ndarray) -> float:
        """Likelihood that a text is toxic, scaled so that 0.5 is the threshold of its language."""
        return float(_sigmoid(self.logit(hashes) - self.thresholds[guess_language(hashes)]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _evidence(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log-odds of toxicity per bucket over clean and toxic texts, drawn to 0 where few texts have the bucket."""
    counts = np.zeros((2, _BUCKETS), dtype=np.float32)
    for hashes, y in zip(texts, toxic):
        for places in _buckets(hashes):
            counts[int(y), np.unique(places)] += 1
    base, prior = toxic.mean(), 5.0
    odds = (counts[1] + prior * base) / (counts[0] + prior * (1 - base))
    return np.log(odds * (1 - base) / base)


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> ToxicityModel | None:
    """Fit the network to hashed texts and 0/1 labels; None unless both labels occur.

    One embedding dimension starts from the evidence each bucket gives on its
    own, so that pooling finds telling words from the first step on.  A fifth
    of the texts is left out of the fit and sets the thresholds.
    """
    toxic = np.asarray(toxic, dtype=np.float32)
    if len(set(toxic)) < 2:
        return None
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held, fit = np.split(order, [len(order) // 5])
    if len(set(toxic[fit])) < 2:
        fit = order
    embedding = random.normal(0, 0.02, (_BUCKETS, _SIZE)).astype(np.float32)
    embedding[:, 0] = 0.25 * _evidence([texts[i] for i in fit], toxic[fit])
    filters = [random.normal(0, 0.1, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for own, width in zip(filters, _WIDTHS):
        own[:, 0] = random.uniform(0.5, 1, _FILTERS) / width
    model = ToxicityModel(embedding, filters, np.full((len(_WIDTHS), _FILTERS), 0.3, np.float32), -2.0, np.zeros(len(_FUNCTION_WORDS) + 1))
    for _ in range(_EPOCHS):
        for batch in np.array_split(random.permutation(fit), max(1, len(fit) // _BATCH)):
            _step(model, [texts[i] for i in batch], toxic[batch])
    model.embedding = model.embedding.astype(np.float16)
    logits = np.array([model.logit(t) for t in texts])
    languages = np.array([guess_language(t) for t in texts])
    check = held if len(set(toxic[held])) == 2 else order
    model.thresholds[:] = _threshold(logits[check], toxic[check])
    for k in range(len(model.thresholds)):
        own = check[languages[check] == k]
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 10:
            model.thresholds[k] = _threshold(logits[own], toxic[own])
    return model


def _step(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray) -> None:
    """One gradient step; only the words that filters responded to most are changed."""
    out, bias = np.zeros_like(model.out), 0.0
    moves = [np.zeros_like(f) for f in model.filters]
    for hashes, y in zip(texts, toxic):
        best, where = model.pooled(hashes)
        error = float(_sigmoid((best * model.out).sum() + model.bias) - y)
        out += error * best
        bias += error
        for k, width in enumerate(_WIDTHS):
            for f in np.flatnonzero(where[k] >= 0):
                a, b = _buckets(hashes[where[k, f] : where[k, f] + width])
                pull = error * model.out[k, f]
                moves[k][:, :, f] += pull * (model.embedding[a] + model.embedding[b])
                change = _RATE * pull * model.filters[k][:, :, f]
                np.subtract.at(model.embedding, a, change)
                np.subtract.at(model.embedding, b, change)
    rate = 4 * _RATE / len(texts)
    model.out -= rate * out
    model.bias -= rate * bias
    for own, move in zip(model.filters, moves):
        own -= rate * move


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut that gives toxic and clean texts the best mean accuracy, in the middle of its gap."""
    order = np.argsort(logits)
    x, y = logits[order], toxic[order]
    clean_below = np.concatenate(([0], np.cumsum(1 - y))) / max(1, (1 - y).sum())
    toxic_below = np.concatenate(([0], np.cumsum(y))) / max(1, y.sum())
    cut = int(np.argmax(clean_below - toxic_below))
    return float((x[max(cut - 1, 0)] + x[min(cut, len(x) - 1)]) / 2)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Train on labelled documents that aren't held out, ``training_rows`` at most.

    Only hashed words and labels reach the driver.  Labels other than 0 and 1
    are ignored.  None when the labels left aren't of both kinds.
    """
    sample = (
        labels.where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: hashed_words(t).tobytes()), "binary")
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "toxic", hashed(F.col("text").cast("binary")).alias("words")).toPandas().sort_values(["doc_id", "words"])
    )
    return train([np.frombuffer(w, dtype=np.uint32) for w in rows["words"]], rows["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1; 0.5 and more is toxic.

    Reads nothing but the whole text.  Null and empty texts get the score of a
    text without any telling word; without a model every score is 0.
    """
    if model is None:
        return documents.withColumn("toxicity", F.lit(0.0))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(hashed_words(t)) for t in texts], dtype=float)

    return documents.withColumn("toxicity", score(F.col("text").cast("binary")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a classifier trained on the folder's labels, with the documents held out of training marked."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
