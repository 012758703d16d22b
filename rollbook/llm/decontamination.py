"""Finding benchmark passages in training documents.

Every run of 13 words of a benchmark item (or the whole item, when shorter) is
a pattern; all patterns are searched at once with the Wu-Manber algorithm over
words.  A table says, for each pair of neighbouring words, how far the search
may jump before any pattern can end, so most words of a clean document are
never looked at.  Where no jump is allowed, the pair and the first word of the
window select the few passages to compare word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.staging import columns_but
from rollbook.llm.texts import words

#: Words of a window; items with fewer words are one window.
WINDOW = 13

#: A document is contaminated when windows cover at least one in so many of its words.
ONE_WORD_IN = 20

#: Item words searched for in one pass over the documents; more items take more passes.
WORDS_PER_PASS = 2_000_000

_FOUND = "n_words long, hits array<int>, items array<string>"


class _Patterns:
    """Search tables for the windows of ``size`` words of some items: (item id, words)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.size, self.items, self.block = size, items, min(2, size)
        self.jump: dict[tuple, int] = {}
        self.ends: dict[tuple, dict[bytes, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, item) in enumerate(items):
            for end in range(self.block, len(item) + 1):
                key = tuple(item[end - self.block : end])
                self.jump[key] = min(self.jump.get(key, size), max(size - end, 0))
                if end >= size:
                    self.ends[key][item[end - size]].append((k, end))

    def search(self, text: list[bytes], hits: set[int], found: set[str]) -> None:
        """Add the positions of covered words and the ids of the items found in ``text``."""
        size, block, jump = self.size, self.block, self.jump
        far, end = size - block + 1, size
        while end <= len(text):
            step = jump.get(tuple(text[end - block : end]), far)
            if not step:
                begin = end - size
                for k, at in self.ends[tuple(text[end - block : end])].get(text[begin], ()):
                    item_id, item = self.items[k]
                    if text[begin:end] == item[at - size : at]:
                        hits.update(range(begin, end))
                        found.add(item_id)
            end += step or 1


def _scanner(items: list[tuple[str, list[bytes]]], window: int):
    """A column function from a text (as binary) to its words, covered positions and found items."""

    @F.pandas_udf(_FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_size = defaultdict(list)
        for item in items:
            by_size[min(window, len(item[1]))].append(item)
        tables = [_Patterns(own, size) for size, own in by_size.items()]
        for texts in batches:
            rows = []
            for text in texts:
                text, hits, found = words(text), set(), set()
                for table in tables:
                    table.search(text, hits, found)
                rows.append((len(text), sorted(hits), sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def _passes(benchmark: DataFrame, words_per_pass: int) -> list[list[tuple[str, list[bytes]]]]:
    """Item ids with their words, in lists of about ``words_per_pass`` words."""
    passes, size = [[]], 0
    rows = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text")
    )
    for row in rows.toLocalIterator():
        if item := words(row["text"]):
            if size and size + len(item) > words_per_pass:
                passes, size = [*passes, []], 0
            passes[-1].append((row["id"], item))
            size += len(item)
    return passes


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_word_in: int = ONE_WORD_IN, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """``documents`` with what they contain of the items of ``benchmark`` (item_id, text).

    Adds ``n_words``; ``n_hit``, the words covered by found windows;
    ``found_items``, the sorted ids of the items found; and ``contaminated``,
    whether windows cover at least one in
    ``one_word_in`` words.  Columns of the same
    names are replaced, all others are kept.

    Null and empty texts have no words and are clean.  Items without an id or
    without words are ignored; items that share an id count as one; repeated
    documents each get their own row.  Case is ignored for A-Z.

    Documents are scanned where they lie, without a shuffle.  Benchmarks are
    read to the driver in parts of ``words_per_pass`` words, each searched for
    in a pass of its own; only documents in which a later pass finds something
    are joined to the result of the first.
    """
    text, key = F.col("text").cast("binary"), F.sha2(F.coalesce("text", F.lit("")), 256)
    first, *more = _passes(benchmark, words_per_pass)
    out = documents.select(F.struct("*").alias("row"), _scanner(first, window)(text).alias("found"), *([key.alias("key")] if more else []))
    for items in more:
        extra = documents.select(key.alias("key"), _scanner(items, window)(text).alias("more")).where("size(more.hits) > 0").dropDuplicates(["key"])
        out = out.join(extra, "key", "left").select("row", "key", _merged("found", "more").alias("found"))
    n_hit = F.size("found.hits").cast("long")
    new = {
        "n_words": F.col("found.n_words"), "n_hit": n_hit, "found_items": F.col("found.items"),
        "contaminated": (n_hit > 0) & (one_word_in * n_hit >= F.col("found.n_words")),
    }
    return out.select(*columns_but(documents, *new), *[column.alias(name) for name, column in new.items()])


def _merged(found: str, more: str) -> Column:
    def union(field: str) -> Column:
        return F.array_sort(F.array_union(f"{found}.{field}", F.coalesce(f"{more}.{field}", F.array())))

    return F.struct(F.col(f"{found}.n_words").alias("n_words"), union("hits").alias("hits"), union("items").alias("items"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of a folder consists of its benchmark's passages, one row per document.

    ``items_sha256`` identifies the set of items found without listing them.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), "contaminated",
    )
