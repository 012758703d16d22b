"""Joining documents whose sets of word shingles are nearly equal (by Jaccard similarity).

Sets that are similar enough share one of the rarest few shingles of each, so
only these are indexed.  The documents that share one form a list, and lists
are compared member by member with a *hub*: the member in which the shingle
stands nearest to the front, which is most often the text that the others were
copied from.  Sizes, the places of the common shingle and counts over parts of
the hash range rule most other pairs out; what remains is compared once.

After that, lists whose members are all in one group are done, however long
they are, so a group of many copies costs little more than its size.  The
others go on with more hubs, until every two members that aren't in one group
have been compared or ruled out.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.staging import columns_but, split_by_keys, staged
from rollbook.llm.texts import shingle_set
from rollbook.operators.components import connected_components

#: Hash ranges in which shingles are counted, a power of two.  Passages shared by many documents must
#: stand out against the shingles that fall into one range by chance, or unlike documents meet in more lists.
COUNTERS = 1 << 24

# Slices of the hash range whose counters are added up together.
_SLICES = 1 << 10

# Parts of the hash range in which a set's own shingles are counted.
_PARTS = 32

#: How many times more hubs each round has than the one before.
MORE_HUBS = 16


def _least_common(size: Column, other: Column, percent: int) -> Column:
    """Shingles that two sets must share to be linked: 100 * common >= percent * union."""
    return F.ceil(percent * (size + other) / (100 + percent))


def _prefix_length(size: int, percent: int) -> int:
    """Of the rarest shingles, how many must be indexed so that linked sets meet."""
    return size - -(-percent * size // 100) + 1


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts of one slice, most of them 0 or 1: a bit for each that isn't 0, then what these have above 1."""
    return zlib.compress(np.packbits(counts > 0).tobytes() + (counts[counts > 0] - 1).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    data, bits = zlib.decompress(packed), COUNTERS // _SLICES // 8
    counts = np.unpackbits(np.frombuffer(data, dtype=np.uint8, count=bits)).astype(np.uint16)
    counts[counts > 0] += np.frombuffer(data, dtype=np.uint16, offset=bits)
    return counts


def _shingle_counts(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """How common the shingles of each hash range are over the whole table, on a logarithmic scale of one byte.

    Counts are added up in slices of the hash range, so no task holds more than its own counters.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype=np.uint16)
        for batch in batches:
            for text in batch["text"]:
                at = _counter(shingle_set(text, shingle_words))
                counts[at] += counts[at] < np.iinfo(np.uint16).max
        yield pd.DataFrame({"slice": range(_SLICES), "counts": [_packed(own) for own in counts.reshape(_SLICES, -1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(lambda: np.zeros(COUNTERS // _SLICES, dtype=np.uint32))
        for batch in batches:
            for k, packed in zip(batch["slice"], batch["counts"]):
                sums[k] += _unpacked(packed)
        levels = [np.round(8 * np.log2(own + 1.0)).astype(np.uint8).tobytes() for own in sums.values()]
        yield pd.DataFrame({"slice": list(sums), "counts": levels})

    schema = "slice int, counts binary"
    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, schema)
    levels = np.zeros((_SLICES, COUNTERS // _SLICES), dtype=np.uint8)
    for row in counted.repartition("slice").mapInPandas(add, schema).collect():
        levels[row["slice"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return levels.reshape(-1)


def _indexed(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each row's id with keys equal for equal texts and equal sets, its set's size and counts by part, and its rarest shingles."""
    counts = documents.sparkSession.sparkContext.broadcast(_shingle_counts(documents, shingle_words))

    @F.pandas_udf("size long, set_key binary, parts array<int>, prefix array<long>")
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, shingle_words)
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                parts = np.bincount((shingles >> np.uint64(65 - _PARTS.bit_length())).astype(np.int64), minlength=_PARTS)
                rarest = np.lexsort((shingles, counts.value[_counter(shingles)]))[: _prefix_length(len(shingles), percent)]
                rows.append((len(shingles), key, parts, shingles[rarest].view(np.int64)))
            yield pd.DataFrame(rows, columns=["size", "set_key", "parts", "prefix"])

    text = F.col("text").cast("binary")
    return documents.select("doc_id", _text_key().alias("text_key"), F.inline(F.array(index(text))))


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _shared_lists(sets: DataFrame) -> DataFrame:
    """(shingle, node, size, place, rank, length, hub_node, hub_size, hub_place): members of lists with a common rare shingle, and each list's first hub."""
    # One window gives all of it, so that postings, the largest table here, are moved once.  In this order of
    # columns, the bytes that differ from row to row stand together, and shuffled rows compress better.
    postings = sets.select("node", "size", F.posexplode("prefix").alias("place", "shingle")).select("shingle", "place", "size", "node")
    members = Window.partitionBy("shingle").orderBy("place", "node")
    whole = members.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hub = [F.first(c).over(whole).alias(f"hub_{c}") for c in ("node", "size", "place")]
    return postings.select("*", F.row_number().over(members).alias("rank"), F.count("*").over(whole).alias("length"), *hub).where("length > 1")


def _candidates(lists: DataFrame, first: int, last: int, percent: int) -> DataFrame:
    """(a, b): members of different groups, one of them the ``first`` to ``last`` hub of a list of both, that may be similar."""
    if last == 1:
        met = lists.withColumn("hub_component", F.col("hub_node"))
    else:
        hubs = lists.where(f"rank > {first} and rank <= {last}").select(
            "shingle", *[F.col(c).alias(f"hub_{c}") for c in ("node", "size", "place", "component")]
        )
        met = lists.join(hubs, "shingle")
    needed = _least_common(F.col("size"), F.col("hub_size"), percent)
    return (
        met.where("component <> hub_component and (place > hub_place or place = hub_place and node > hub_node)")
        .where(100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
        .where(F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place")) >= needed)
        .select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b")).distinct()
    )


def _links(pairs: DataFrame, rows: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs of nodes that are similar.  Only texts of pairs that counts don't rule out are moved."""

    @F.pandas_udf("long")
    def common(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        # Pairs of one hub follow each other.
        shingles = lru_cache(maxsize=4)(lambda text: shingle_set(text, shingle_words))
        for a, b in batches:
            yield pd.Series([len(np.intersect1d(shingles(x), shingles(y), assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    compared, _ = split_by_keys(rows.select("node", "size", "parts", "text_key"), nodes, "node")
    for side in ("a", "b"):
        pairs = pairs.join(compared.select(F.col("node").alias(side), F.struct("size", "parts", "text_key").alias(f"set_{side}")), side)
    needed = _least_common(F.col("set_a.size"), F.col("set_b.size"), percent)
    possible = F.aggregate(F.zip_with("set_a.parts", "set_b.parts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    keys = [F.col(f"set_{side}.text_key").alias(f"key_{side}") for side in ("a", "b")]
    pairs = staged(pairs.where(possible >= needed).select("a", "b", needed.alias("needed"), *keys), "possible-pairs")
    if pairs.isEmpty():
        return pairs.select("a", "b")
    texts = documents.select(_text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    texts, _ = split_by_keys(texts, pairs.select(F.explode(F.array("key_a", "key_b")).alias("text_key")), "text_key")
    texts = texts.dropDuplicates(["text_key"])
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_key").alias(f"key_{side}"), F.col("text").alias(f"text_{side}")), f"key_{side}")
    return pairs.where(common("text_a", "text_b") >= F.col("needed")).select("a", "b")


def _first_of_each_set(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """One of the ``rows`` for each set.  Only rows whose set is repeated have to be moved for that."""
    repeated, single = split_by_keys(rows, sets.where("times > 1"), "set_key")
    return single.unionByName(repeated.join(sets.select("node"), "node", "left_semi"))


def _unfinished(lists: DataFrame, groups: DataFrame, hubs: int) -> DataFrame:
    """What is left of the lists, each member with its group, when the first ``hubs`` members were compared with all others.

    These members are done, and so are lists whose other members are all in one group.
    """
    left = lists.where((F.col("rank") > hubs) & (F.col("length") > hubs + 1)).select("shingle", "node", "size", "place", "rank", "length")
    left = left.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unlike = left.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return left.join(unlike.select("shingle"), "shingle", "left_semi")


def _linked_sets(documents: DataFrame, rows: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, component) for the sets that are linked with others."""
    lists = staged(_shared_lists(_first_of_each_set(rows, sets)).withColumn("component", F.col("node")), "shared-lists")
    compared, links, groups, first, hubs = None, None, None, 0, 1
    while True:
        pairs = _candidates(lists, first, first + hubs, percent)
        pairs = staged(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs-to-compare")
        found = staged(_links(pairs, rows, documents, shingle_words, percent), "links")
        compared, links = (pairs, found) if compared is None else (compared.unionAll(pairs), links.unionAll(found))
        if groups is None or not found.isEmpty():
            groups = staged(connected_components(links), "linked-sets")
        first, hubs = first + hubs, hubs * MORE_HUBS
        lists = staged(_unfinished(lists, groups, first), "shared-lists")
        if lists.isEmpty():
            return groups


def _grouped(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, text_key, size, component_id, set_key) of every row."""
    rows = staged(_indexed(documents, shingle_words, percent).withColumn("node", F.monotonically_increasing_id()), "shingle-index")
    # Of rows with equal sets, the first stands for all.
    firsts = [F.min("doc_id").alias("least_id"), F.min("node").alias("node"), F.count("*").alias("times")]
    sets = staged(rows.where("size > 0").groupBy("set_key").agg(*firsts), "shingle-sets")
    groups = _linked_sets(documents, rows, sets, shingle_words, percent)
    named = sets.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    names = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "group").select("set_key", "group", "component_id")
    # A group can hold a large part of all rows; Spark splits such a partition when it joins.
    return rows.select("doc_id", "text_key", "size", "set_key").join(named, "set_key", "left")


def group_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of near copies that each row of ``documents`` (doc_id, text) is in.

    Texts are split at white space, with A-Z in lower case.  A document's set
    has its distinct runs of ``shingle_words`` words; a shorter text is one
    run.  Two documents are linked when at least ``percent`` per cent of their
    joint shingles are common; a group is whatever links connect, named by its
    least id.

    Null and empty texts have no shingles and are alone.  Each row is treated
    by itself, so repeated rows stay, in one group, and rows that share an id
    can be in different ones.  Rows without an id are grouped like others; a
    group in which no row has one has a null name.
    """
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return _grouped(documents, shingle_words, percent).select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def drop_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` (doc_id, text) with one row of each group of near copies: that with the least id.

    See ``group_near_copies`` for what a group is.  Null and empty texts all
    stay.  Rows are told apart by id and text: of repeated rows one stays, a
    text that shares its id with a dropped one is judged by itself, and rows
    without an id stay only where no other row of their group has one.
    All columns are kept.
    """
    rows = _grouped(documents, shingle_words, percent).where("size > 0")
    members = staged(rows.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("times")), "group-members")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first")
    kept = members.groupBy("group").agg(first).select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    # An id and a text are in one group only; joined by these, even a group with most rows is spread over many tasks.
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    judged = members.join(kept, same, "left").select("doc_id", "text_key", "times", F.isnull("key").alias("gone"))
    judged = staged(judged.where("gone or times > 1"), "repeated-texts")
    told = documents.select(F.struct("*").alias("row"), "doc_id", _text_key().alias("text_key"))
    doubtful, clear = split_by_keys(told, judged, "text_key")
    doubtful = doubtful.join(judged.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "gone"), same, "left")
    # Rows that aren't repeated are told apart by a number of their own.
    own = F.when(F.isnull("gone"), F.monotonically_increasing_id()).alias("own")
    once = doubtful.where("gone is null or not gone").select("row", "doc_id", "text_key", own).dropDuplicates(["doc_id", "text_key", "own"])
    return clear.select("row").unionAll(once.select("row")).select(*columns_but(documents))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents of a folder: four-word shingles, 85 per cent in common."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_copies(documents, shingle_words=4, percent=85)
