"""Mixing sources to target weights.

Target weights are set on a tree of domains, languages and sources.  A token
budget flows down the tree by weight.  A source gives at most a few epochs of
its text; what it can't fill goes to its siblings first, and only what a whole
branch can't fill goes to the branches beside it.  Each source then gives whole
epochs, and from one more epoch, in an order of its own seed, the documents up
to the rest of its budget.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.staging import columns_but, staged

#: Times a document is repeated at most.
MAX_EPOCHS = 4

#: Domains of the known sources; others fall under "other".
DOMAINS = {
    **{f"src{i}": "web" for i in range(10)},
    **{f"src{i}": "reference" for i in range(10, 15)},
    **{f"src{i}": "books" for i in range(15, 20)},
}

#: Shares of a parent's tokens, by path.  Nodes without one share the rest by size; if these shares leave
#: no rest, such nodes keep their part by size and the others divide what is left.
WEIGHTS = {
    "web": 0.6, "reference": 0.2, "books": 0.2,
    **{f"{domain}/{lang}": share for domain in ("web", "reference", "books") for lang, share in (("en", 0.55), ("de", 0.17), ("fr", 0.17), ("es", 0.11))},
    **{f"web/{lang}/src0": 0.45 for lang in ("en", "de", "fr", "es")},
}

LEVELS = ["domain", "lang", "source"]


def _lookup(values: Mapping[str, object], key: Column) -> Column:
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.create_map(*pairs)[key] if pairs else F.lit(None)


def _rests(weights: Mapping[str, float]) -> dict[str, float]:
    """What the given weights leave of each parent, by its path; nothing where only rounding leaves a trace."""
    given = defaultdict(list)
    for path, weight in weights.items():
        given["/".join(path.split("/", len(LEVELS) - 1)[:-1])].append(weight)
    rests = {parent: 1 - math.fsum(own) for parent, own in given.items()}
    return {parent: rest if rest > 1e-9 else 0.0 for parent, rest in rests.items()}


def _with_weights(nodes: DataFrame, parents: list[str], path: list[str], weights: Mapping[str, float]) -> DataFrame:
    """Adds each node's share of its parent.

    Nodes without a given weight divide by size what the given weights leave,
    or, if these leave nothing, the part that such nodes have of all tokens
    wanted.  The given weights are scaled to what remains, so only a weight of
    0 leaves a node out.
    """
    siblings = Window.partitionBy(F.lit(0), *parents)
    rest = F.coalesce(_lookup(_rests(weights), F.concat_ws("/", *parents)), F.lit(1.0))
    free = F.sum(F.when(F.col("_given").isNull(), F.col("tokens"))).over(siblings)
    wanted = F.sum(F.when(F.coalesce("_given", F.lit(1.0)) > 0, F.col("tokens"))).over(siblings)
    by_size = F.coalesce(F.try_divide(free, wanted), F.lit(0.0))
    return (
        nodes.withColumn("_given", _lookup(weights, F.concat_ws("/", *path)).cast("double"))
        .withColumn("_free", F.when(rest > 0, rest).otherwise(by_size))
        .withColumn("weight", F.coalesce(
            F.when(F.col("_given").isNull(), F.col("_free") * F.try_divide(F.col("tokens"), free))
            .otherwise((1 - F.col("_free")) * F.try_divide(F.col("_given"), F.sum("_given").over(siblings))),
            F.lit(0.0),
        ))
        .drop("_given", "_free")
    )


def _fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Splits each parent's ``budget`` among its nodes by weight, none above its ``room``.

    Nodes are taken in the order in which a rising level fills them; the level
    at the first node that isn't filled holds for all after it.
    """
    siblings = Window.partitionBy(F.lit(0), *parents)
    filled_at, names = F.col("room") / F.col("weight"), LEVELS[: len(parents) + 1]
    rising = siblings.orderBy(filled_at, *names)
    falling = siblings.orderBy(filled_at.desc(), *[F.desc(c) for c in names])
    taken = F.coalesce(F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        nodes.where("weight > 0 and room > 0")
        .withColumn("_level", (F.col("budget") - taken) / weight_left)
        .withColumn("_full", F.col("room") <= F.col("weight") * F.col("_level"))
        .withColumn("_rank", F.row_number().over(rising))
        .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct("_rank", "_level"))).over(siblings)["_level"])
        .withColumn("budget", F.when(F.col("_full"), F.col("room")).otherwise(F.col("weight") * F.col("_level")))
        .drop("_level", "_full", "_rank")
    )


def source_budgets(
    sources: DataFrame, weights: Mapping[str, float] = WEIGHTS, budget: int | None = None, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """(domain, lang, source, tokens, budget): the tokens to take from each source.

    ``sources`` holds one row per domain, language and source with its
    ``tokens``.  Without a ``budget``, as many tokens as there are.  Sources
    with weight 0 or without tokens are left out; all others get a token at
    least.  Works on one small row per source.
    """
    nodes = _with_weights(sources.select(*LEVELS, F.col("tokens").cast("double")), LEVELS[:2], LEVELS, weights)
    leaves = nodes.withColumn("room", F.when(F.col("weight") > 0, max_epochs * F.col("tokens")).otherwise(0.0))
    branches = [leaves]
    for depth in (2, 1):
        sums = branches[0].groupBy(*LEVELS[:depth]).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
        weighed = _with_weights(sums, LEVELS[: depth - 1], LEVELS[:depth], weights)
        branches.insert(0, weighed.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)))
    everything = Window.partitionBy(F.lit(0))
    wanted = F.sum("tokens").over(everything) if budget is None else F.lit(float(budget))
    filled = _fill(branches[0].withColumn("budget", F.least(wanted, F.sum("room").over(everything))), [])
    for depth in (1, 2):
        filled = _fill(branches[depth].join(filled.select(*LEVELS[:depth], "budget"), LEVELS[:depth]), LEVELS[:depth])
    whole = F.greatest(F.round("budget"), F.signum("budget")).cast("long")
    return filled.select(*LEVELS, F.col("tokens").cast("long"), whole.alias("budget"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    domains: Mapping[str, str] = DOMAINS,
    seed: int = 1,
) -> DataFrame:
    """The mix: rows of ``documents``, each once per epoch it is taken in, with ``domain`` and ``epoch``, from 1.

    Tokens are runs of non-space characters.  The last epoch of a source stops
    with the document that reaches its budget.  Null languages and sources
    count as "unknown" in weights.  Sources without any token (and so without
    anything to train on) are left out.  Rows that share a ``doc_id`` are taken
    or left together.  All other columns are kept.

    Only token counts are shuffled, never texts: a source's last epoch is cut by
    sums over many ranges of the seeded order, then exactly within one range.
    """
    lang, source = F.coalesce("lang", F.lit("unknown")), F.coalesce("source", F.lit("unknown"))
    leaf = dict(zip(LEVELS, (F.coalesce(_lookup(domains, source), F.lit("other")), lang, source)))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    counted = staged(
        documents.select(*[column.alias(level) for level, column in leaf.items()], "doc_id", tokens.alias("n")), "token-counts"
    )
    sizes = staged(counted.groupBy(*LEVELS).agg(F.sum("n").alias("tokens")), "source-sizes")
    plan = staged(
        source_budgets(sizes, weights, budget, max_epochs).select(
            *LEVELS, F.expr("budget div tokens").alias("whole"), (F.col("budget") % F.col("tokens")).alias("rest")
        ),
        "source-budgets",
    )

    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    ordered = (
        counted.join(plan.where("rest > 0"), LEVELS)
        .select(*LEVELS, "rest", "doc_id", "n", place.alias("place"))
        .withColumn("range", F.shiftright("place", 52))
    )
    by_range = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_range = (
        ordered.groupBy(*LEVELS, "range", "rest").agg(F.sum("n").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(by_range), F.lit(0)))
        .where("before < rest and before + n >= rest").drop("n", "rest")
    )
    in_range = Window.partitionBy(*LEVELS).orderBy("place", "doc_id")
    cuts = (
        ordered.join(cut_range, [*LEVELS, "range"])
        .withColumn("until", F.col("before") + F.sum("n").over(in_range))
        .where("until >= rest")
        .groupBy(*LEVELS).agg(F.min(F.struct("place", "doc_id")).alias("_cut"))
    )
    takes = staged(plan.join(cuts, LEVELS, "left").drop("rest"), "source-cuts")

    rows = documents.select(F.struct("*").alias("row"), "doc_id", *[column.alias(level) for level, column in leaf.items()])
    in_last = F.coalesce(F.struct(place.alias("place"), "doc_id") <= F.col("_cut"), F.lit(False))
    taken = rows.join(takes, LEVELS).withColumn("epochs", (F.col("whole") + in_last.cast("long")).cast("int")).where("epochs > 0")
    return taken.select(*columns_but(documents, "domain", "epoch"), "domain", F.explode(F.sequence(F.lit(1), "epochs")).alias("epoch"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder mixed to the default weights: ids, where each comes from and the epoch it is taken in."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(documents).select("doc_id", "domain", "lang", "source", "epoch")
