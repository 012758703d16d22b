"""Dealing rows to shards on a consistent-hash ring with bounded loads.

Rows and many virtual nodes of every shard are hashed to places on a ring.  A
row belongs to the first node clockwise from it; where that node's shard is
full, rows wait and go on to the next one.  Capacities add up to the number of
rows, so shards end within one row of each other, yet most rows stay with the
node they hash to, and most keep their shard when shards are added.

Rows served in ring order take consecutive runs of places, so only counts per
stretch of the ring decide which run goes where; the rows themselves are
numbered within their stretch and look their run up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
NODES_PER_SHARD = 64

#: Stretches of equal length that the ring is cut into.
STRETCHES = 1 << 14


def _ring(spark: SparkSession, shards: int, nodes_per_shard: int) -> DataFrame:
    """(place, shard, node): the virtual nodes, numbered clockwise."""
    nodes = spark.range(shards * nodes_per_shard).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(STRETCHES)).alias("place"), (F.col("id") % 1).alias("all"),
        F.floor(F.col("id") / nodes_per_shard).cast("int").alias("shard"),
    )
    clockwise = Window.partitionBy("all").orderBy("place", "shard")
    return nodes.select("place", "shard", (F.row_number().over(clockwise) - 1).alias("node"))


# Walks the ring twice.  At each node the waiting rows take what room its shard has left.
_SERVE = """
aggregate(
  nodes,
  named_struct('room', room, 'waiting', 0L, 'served', 0L,
               'runs', cast(array() as array<struct<first: bigint, n: bigint, shard: int, slot: bigint>>)),
  (s, node) -> named_struct(
    'room', transform(s.room, (r, i) -> if(i = node.shard, r - least(r, s.waiting + node.n), r)),
    'waiting', s.waiting + node.n - least(s.room[node.shard], s.waiting + node.n),
    'served', s.served + least(s.room[node.shard], s.waiting + node.n),
    'runs', if(least(s.room[node.shard], s.waiting + node.n) = 0, s.runs, concat(s.runs, array(named_struct(
      'first', s.served, 'n', least(s.room[node.shard], s.waiting + node.n),
      'shard', node.shard, 'slot', room[node.shard] - s.room[node.shard]))))),
  s -> s.runs)
"""


def deal_to_shards(
    rows: DataFrame, key: Sequence[str] = ("doc_id",), shards: int = SHARDS, nodes_per_shard: int = NODES_PER_SHARD
) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the row's place in its shard, gapless from 0.

    Shard sizes differ by one row at most.  All columns are kept, but ``shard``
    and ``slot`` are replaced if present.  Rows with equal keys, null ones
    included, are neighbours on the ring and are dealt like any others; choose
    a key that few rows share, as rows with one key are numbered by one task.
    An empty table stays empty.
    """
    spark = rows.sparkSession
    place = F.xxhash64(*key)
    rows = rows.drop("shard", "slot").withColumn("_stretch", F.pmod(place, F.lit(STRETCHES)))
    counts = rows.groupBy("_stretch").agg(F.count("*").alias("n"))

    # What follows works on tables of a fixed size: one row per node or stretch.
    ring = _ring(spark, shards, nodes_per_shard)
    node_at = ring.groupBy("place").agg(F.min("node").alias("node"))
    onward = Window.partitionBy("all").orderBy("stretch")
    backward = Window.partitionBy("all").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_node = F.last("node", ignorenulls=True).over(backward)
    stretches = (
        spark.range(STRETCHES).select(F.col("id").alias("stretch"), (F.col("id") % 1).alias("all"))
        .join(counts, F.col("stretch") == F.col("_stretch"), "left")
        .join(node_at, F.col("stretch") == F.col("place"), "left")
        .select(
            "stretch", F.coalesce("n", F.lit(0)).alias("n"),
            F.coalesce(F.sum("n").over(onward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            # Beyond the last node the ring begins again.
            F.coalesce(next_node, F.lit(shards * nodes_per_shard)).alias("node"),
        )
    )
    loads = stretches.groupBy("node").agg(F.sum("n").alias("n"), F.min("before").alias("before"))
    twice = ring.select("node", "shard").unionAll(ring.select(F.col("node") + shards * nodes_per_shard, "shard"))
    nodes = twice.join(loads, "node", "left").select("node", "shard", F.coalesce("n", F.lit(0)).alias("n"))
    runs = (
        nodes.agg(F.array_sort(F.collect_list(F.struct("node", "shard", "n"))).alias("nodes"), F.sum("n").alias("total"))
        .withColumn("room", F.expr(f"transform(sequence(0, {shards - 1}), i -> total div {shards} + if(i < total % {shards}, 1L, 0L))"))
        .select(F.expr(_SERVE).alias("runs"))
    )
    # For the rows of each node, the runs that they are served in.
    served = loads.where("n > 0").join(F.broadcast(runs)).select(
        "node", F.expr("filter(runs, r -> r.first < before + n and r.first + r.n > before)").alias("_runs")
    )
    plan = stretches.where("n > 0").join(served, "node").select(
        F.col("stretch").alias("_stretch"), F.col("before").alias("_before"), "_runs"
    )

    within = Window.partitionBy("_stretch").orderBy(place, *key)
    numbered = rows.withColumn("_number", F.row_number().over(within) - 1).join(F.broadcast(plan), "_stretch")
    number = F.col("_before") + F.col("_number")
    return (
        numbered.withColumn("_number", number)
        .withColumn("_run", F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_number")), -1))
        .withColumn("shard", F.col("_run.shard"))
        .withColumn("slot", F.col("_run.slot") + F.col("_number") - F.col("_run.first"))
        .drop("_stretch", "_before", "_runs", "_run", "_number")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of a folder, with the size and checksum a loader verifies it by.

    ``law`` names what holds for the shards: their row counts are at most one
    apart.  As counts depend on all rows, ``grown_shard`` is null.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return deal_to_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
