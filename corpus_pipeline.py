"""The steps from raw documents to training shards, in order.

Each step takes what the one before kept: toxic documents go, one document of
each group of near copies stays, documents that contain benchmark passages go,
sources are mixed to their target weights, and the mix is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import find_benchmark_passages
from rollbook.llm.mixing import mix_sources
from rollbook.llm.near_copies import drop_near_copies
from rollbook.llm.sharding import deal_to_shards
from rollbook.llm.staging import staged
from rollbook.llm.toxicity import fit_toxicity, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier trained on the folder's labels doesn't find toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the least id.

    Null and empty texts stay; of repeated rows one stays.
    """
    return drop_near_copies(docs).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages don't make up a twentieth."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("not contaminated").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the default mix of sources, repeated for each epoch they are taken in."""
    return mix_sources(docs).select(*COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with the shard and place in it of every document."""
    return deal_to_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents of a folder; each result is written before the next step reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = staged(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
