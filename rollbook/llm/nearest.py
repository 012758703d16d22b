"""Exact top-k search by inner product on a bit-sliced index.

Vectors are quantised to integers.  Rows are dealt to blocks; in a block, each
bit of each dimension is one bitmap over its rows.  A query's scores for all
rows of a block are the sum of these bitmaps, shifted by its own bits, formed
with full adders on whole bitmaps.  The best rows are then read off the sum
from its most significant slice down; where the last places are tied, the
smaller ids win.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 20

#: Steps per unit to which vector components are rounded down.
SCALE = 64

#: Every so-manieth id is a query.
QUERY_EVERY = 20

#: Rows in a block, and queries answered over it by one call, about.
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 14


class BitSlices:
    """Bitmaps over the rows of a matrix of integers, one per column and bit, and their complements."""

    def __init__(self, codes: np.ndarray):
        self.rows = len(codes)
        self.offset = codes.min(axis=0) if len(codes) else np.zeros(codes.shape[1], dtype=np.int64)
        shifted = codes - self.offset
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        # One bit at a time, as each takes a byte until it is packed.
        self.planes = np.stack([self._packed((shifted.T >> bit & 1).astype(bool)) for bit in range(self.bits)], axis=1)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        """Booleans along the last axis as 64-bit words."""
        packed = np.packbits(bits, axis=-1, bitorder="little")
        return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])).view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest bit first, of the inner product of every row with ``query``, less a constant.

        Negative components multiply the complement, so that all terms add up.
        """
        waiting: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        signed = np.where((query < 0)[:, None, None], ~self.planes, self.planes)
        for shift in range(int(size.max(initial=0)).bit_length()):
            chosen = signed[(size >> shift) & 1 == 1]
            for bit in range(self.bits):
                if len(chosen):
                    waiting.setdefault(shift + bit, []).append(chosen[:, bit])
        slices, weight = [], 0
        while waiting:
            column = np.concatenate(waiting.pop(weight)) if weight in waiting else np.zeros((1, self.planes.shape[-1]), np.uint64)
            while len(column) > 1:
                if len(column) == 2:
                    a, b = column
                    column, carry = (a ^ b)[None], (a & b)[None]
                else:
                    n = len(column) // 3 * 3
                    a, b, c = column[0:n:3], column[1:n:3], column[2:n:3]
                    half = a ^ b
                    column, carry = np.concatenate((half ^ c, column[n:])), (a & b) | (half & c)
                waiting.setdefault(weight + 1, []).append(carry)
            slices.append(column[0])
            weight += 1
        return slices

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Indices of the ``k`` allowed rows that score highest, ties to the first; all when there are fewer."""
        sure, tied = np.zeros(self.planes.shape[-1], np.uint64), self._packed(allowed)
        for bits in reversed(self.scores(query)):
            ahead = tied & bits
            n = int(np.bitwise_count(sure | ahead).sum())
            if n <= k:
                sure, tied = sure | ahead, tied & ~bits
                if n == k:
                    break
            else:
                tied = ahead
        chosen, rest = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied))
        return np.concatenate((chosen, rest[: k - len(chosen)]))


def _matrix(codes: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(codes), width), dtype=np.int64)
    for i, row in enumerate(codes):
        out[i, : len(row)] = row
    return out


def top_by_inner_product(vectors: DataFrame, is_query: str, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows with the highest integer inner product.

    ``vectors`` has (vec_id, embedding); rows for which the SQL condition
    ``is_query`` holds are searched for among all rows but themselves.
    Components x count as floor(scale * x).  Ties go to the smaller id, and a
    query with fewer than ``k`` other rows gets them all.

    Vectors that are null or have null or non-finite components take no part;
    the shorter of two vectors is filled up with zeros.  Of rows that share an
    id, the one with the least vector counts.  Vectors so long that a score
    might not fit into 64 bits are an error.

    Blocks of rows meet blocks of queries in one task each, so memory doesn't
    depend on the size of the table.  Each block pair returns ``k`` rows per
    query at most.
    """
    usable = F.expr("embedding is not null and forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))")
    vectors = vectors.where("vec_id is not null").where(usable)
    # No inner product exceeds the larger of two squared lengths.
    longest = vectors.agg(F.max(F.expr(f"aggregate(embedding, 0d, (sum, x) -> sum + power(abs(double(x)) * {scale} + 1, 2))"))).first()[0]
    if longest and longest >= 2.0**62:
        raise ValueError("vectors are too long for scores of 64 bits; choose a smaller scale")
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    coded = vectors.select("vec_id", codes.alias("codes")).groupBy("vec_id").agg(F.min("codes").alias("codes"))
    n, n_queries = coded.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    blocks, query_blocks = n // BLOCK_ROWS + 1, n_queries // BLOCK_QUERIES + 1

    def dealt(own: int, others: int, names: list[str]) -> list:
        """Puts a row in one block of its kind and pairs it with every block of the other."""
        return [F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1])]

    rows = coded.select("vec_id", "codes", *dealt(blocks, query_blocks, ["rows", "queries"]))
    queries = coded.where(is_query).select("vec_id", "codes", *dealt(query_blocks, blocks, ["queries", "rows"]))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        width = max([0, *rows["codes"].map(len), *queries["codes"].map(len)])
        ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["codes"], width)
        index, found = BitSlices(matrix), {"query_id": [], "vec_id": [], "score": []}
        for query_id, query in zip(queries["vec_id"], _matrix(queries["codes"], width)):
            best = index.top(query, k, ids != query_id)
            for column, values in zip(found.values(), (np.full(len(best), query_id), ids[best], matrix[best] @ query)):
                column.append(values)
        return pd.DataFrame({name: np.concatenate([np.empty(0, np.int64), *values]) for name, values in found.items()})

    found = (
        rows.groupBy("rows", "queries").cogroup(queries.groupBy(F.col("rows").cast("long"), F.col("queries").cast("int")))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding of a folder."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_by_inner_product(vectors, f"vec_id % {QUERY_EVERY} = 0")
