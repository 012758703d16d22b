"""Logged conversations: dropping snapshots that a longer log continues, and rendering the rest.

A chat service that logs the whole conversation after every turn leaves many
logs that are only the beginning of another one.  Each turn gets a hash of all
turns up to it; a conversation whose last hash is found inside a longer
conversation is a snapshot of it and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How a turn is written, with the places of its role and text.
TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def _clean(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies): conversations of ``turns`` (conv_id, turn, role, text) that no longer one begins with.

    Of equal conversations the one with the least id is returned, ``copies``
    says how many there are.  Turns are ordered by number, then role and text;
    null numbers come first.  A turn logged twice counts once.  A null role is
    "unknown", a null text is empty; turns without a conversation are ignored.

    Only hashes are shuffled.  A prefix's hash is the exclusive or of hashes of
    its turns with their positions, two of 64 bits, so it rolls along the turns
    of a conversation without a copy of what came before.
    """
    marked = _clean(turns).select("conv_id", "turn", "role", F.md5("text").alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "position", "role", "text")).over(so_far)

    prefixes = (
        marked.withColumn("position", F.row_number().over(order))
        .withColumn("is_last", F.lead("role").over(order).isNull())
        .select("conv_id", "is_last", F.col("position").alias("n_turns"), rolling(1).alias("h1"), rolling(2).alias("h2"))
    )
    # Both sides have one row per prefix, however many conversations share it.
    prefix = ["n_turns", "h1", "h2"]
    whole = prefixes.where("is_last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = prefixes.where("not is_last").select(*prefix).distinct()
    return whole.join(continued, prefix, "left_anti").select("conv_id", "n_turns", "copies")


def render_conversations(turns: DataFrame, marks: tuple[str, str, str] = TURN) -> DataFrame:
    """(conv_id, n_turns, copies, text): the maximal conversations as training text, one row each.

    Where a role or text contains one of the ``marks`` that begin and end turns,
    a space is put after the mark's first character, so that nothing a user
    writes reads as a turn of its own.
    """
    before, between, after = marks

    def harmless(text: str) -> Column:
        out = F.col(text)
        for mark in (before.strip(), after.strip()):
            if len(mark) > 1:
                out = F.replace(out, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return out

    line = F.concat(F.lit(before), harmless("role"), F.lit(between), harmless("text"), F.lit(after))
    kept = maximal_conversations(turns)
    return (
        _clean(turns).join(kept, "conv_id").groupBy("conv_id", "n_turns", "copies")
        .agg(F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), "role", F.md5("text").alias("key"), line.alias("line")))).alias("lines"))
        .select("conv_id", "n_turns", "copies", F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("text"))
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The conversations of a folder as training texts, without those that a longer one begins with."""
    return render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
