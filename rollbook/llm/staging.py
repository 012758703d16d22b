"""Intermediate tables that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.settings import new_work_dir

#: Rows of a few numbers each that a join may send to every executor.
BROADCAST_ROWS = 1_000_000

# Bits in which keys are marked, 4 MB in all.
_MARKS = 1 << 25


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on any one executor, and
    Spark plans their joins from its true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns_but(table: DataFrame, *replaced: str, of: str = "row") -> list[Column]:
    """Fields of the struct column ``of``, which holds rows of ``table``, less those with one of the ``replaced`` names.

    Keeping rows in a struct while columns are added lets a table have columns of any name.
    """
    return [F.col(of)[c].alias(c) for c in table.columns if c.lower() not in replaced]


def sent_if_small(table: DataFrame) -> DataFrame:
    """A table of narrow rows, marked for broadcast if it has at most ``BROADCAST_ROWS``; larger ones are joined by shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among those of ``keys``, and the others, which surely match none.

    Only the first part then has to be moved for a join, which matters where
    rows hold texts.  Keys are hashed to the bits of a table of fixed size that
    every executor gets.  More keys than bits would only move more rows.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(_MARKS))
    part, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = F.broadcast(keys.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.ascii(F.decode(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
    marked = (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(marks, marked, "left_semi"), rows.join(marks, marked, "left_anti")
