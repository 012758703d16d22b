"""A Merkle manifest of a dataset: one digest for all rows, and short proofs that a row belongs to it.

Rows are leaves.  Within a group, such as a language, they are in order of
their ids, and every two neighbours are hashed to a node until one is left;
the groups' last nodes are joined to the root in the same way.

Nodes are kept in logs in postorder, that is, in the order in which they are
finished when leaves are appended one by one.  Builders work side by side,
each on one aligned run of ``SPAN`` leaves; their last nodes are the leaves of
the builders above them.  Where a node stands in its log follows from its level
and its last leaf, so a proof's siblings are read from the log directly,
without a search and without a join per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.staging import staged

#: Leaves below one builder, a power of two.
SPAN = 1 << 10

# Siblings met on the way up from a leaf.
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and itself; a minus for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return _digest(F.concat(*parts))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def postorder_log(leaves: Sequence[str], levels: int) -> list[str]:
    """The digests of a tree with ``levels`` levels above its leaves, one after the other as they are finished."""
    log, left, last = [], [""] * levels, len(leaves) - 1
    for place, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            if (place >> level) % 2:
                node = hashlib.sha256((left[level] + node).encode()).hexdigest()
            elif place == last:
                node = hashlib.sha256(node.encode()).hexdigest()
            else:
                left[level] = node
                break
            log.append(node)
    return log


def _log_writer():
    @F.pandas_udf("array<string>")
    def write(leaves: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([postorder_log(own, n) for own, n in zip(leaves, levels)])

    return write


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, leaf, row) with ``place``, from 0 in each tree in order of id, and ``n``, the tree's leaves.

    Leaves are sorted in ranges over all trees, so a large tree is spread over
    many tasks; only one count per tree and range is brought together.
    """
    order = ["tree", "id", "leaf", "tie"]
    leaves = staged(leaves.withColumn("tie", F.monotonically_increasing_id()), "manifest-leaves")
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = staged(ordered.withColumn("range", F.shiftright("at", 33)).drop("id", "tie"), "manifest-order")
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ordered.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("count")).select(
        "tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("n")
    )
    return ordered.join(ranges, ["tree", "range"]).select("tree", (F.col("at") + F.col("shift")).alias("place"), "n", "leaf", "row")


def append_logs(leaves: DataFrame, span: int = SPAN) -> list[DataFrame]:
    """The logs of all builders over ``leaves`` (tree, id, leaf, row), a table for each layer of them from the bottom up.

    A row (tree, run, leaves, levels, log) is one builder's work.  In the last
    table each tree has one builder, whose log ends with the tree's root.
    """
    numbered, write, layers = _numbered(leaves), _log_writer(), []
    while True:
        runs = numbered.groupBy("tree", F.expr(f"place div {span}").alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves"), F.first("n").alias("n")
        )
        height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
        runs = runs.withColumn("levels", F.least(height, F.lit(span.bit_length() - 1)))
        layers.append(staged(runs.withColumn("log", write("leaves.leaf", "levels")), "manifest-log"))
        if layers[-1].where(F.col("n") > span).isEmpty():
            return layers
        numbered = layers[-1].select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("n") / span).alias("n"), _last_node().alias("leaf"), F.lit(None).alias("row")
        )


def _last_node() -> Column:
    return F.element_at("log", -1)


def _paths_in_log() -> Column:
    """For each leaf of a builder, the leaf and its siblings up to the builder's last node."""
    sibling = "(shiftright(i, level) ^ 1)"
    last = f"(least(shiftleft({sibling} + 1, level), size(leaves)) - 1)"
    # All nodes below and before a node are finished before it: two for each leaf up to its last, less those still open.
    node = f"2 * {last} - bit_count({last}) + level"
    found = f"if(shiftleft({sibling}, level) < size(leaves), log[{node}], '')"
    step = f"if({sibling} % 2 = 0, struct({found} as left, '' as right), struct('' as left, {found} as right))"
    steps = f"if(levels = 0, array(), transform(sequence(0, levels - 1), level -> {step}))"
    return F.expr(f"transform(leaves, (leaf, i) -> struct(leaf as leaf, cast({steps} as {_PATH}) as path))")


def _proofs(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, place, leaf, row, path, ...) of every leaf; ``roots`` (tree, above, ...) has what lies above each tree."""
    above = roots.withColumn("run", F.lit(0).cast("long"))
    carried = [c for c in roots.columns if c not in ("tree", "above")]
    for depth, layer in enumerate(reversed(layers), 1):
        found = (
            layer.select("tree", "run", _paths_in_log().alias("paths")).join(above, ["tree", "run"])
            .select("tree", "above", *carried, F.inline("paths"))
            .select("tree", "leaf.*", F.concat("path", "above").alias("path"), *carried)
        )
        if depth < len(layers):
            above = staged(found.select("tree", F.col("place").alias("run"), F.col("path").alias("above"), *carried), "manifest-paths")
    return found


def row_proofs(leaves: DataFrame, span: int = SPAN) -> DataFrame:
    """(row, leaf, subroot, root, path): a proof for each of the ``leaves`` (tree, id, leaf, row).

    ``leaf`` is a row's digest, see ``row_digest``; ``row`` can hold anything
    that is needed of the row itself.  ``path`` has the sibling to the left or
    right at each level up to the root, with empty texts where there is none:
    ``folded`` makes the root of it again.

    Trees are joined in the order of their names, bytewise and null first.
    Within a tree, null ids come first and rows that share an id are ordered by
    their digests, so the root doesn't depend on how the table is stored.
    Repeated rows have a leaf each.  An empty table has no root and no proofs.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    layers = append_logs(named, span)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), _last_node().alias("leaf"), F.col("tree").alias("row"))
    top = append_logs(subroots, span)
    end = top[-1].select("tree", F.array().cast(_PATH).alias("above"), _last_node().alias("root"))
    roots = _proofs(top, end).select(F.col("row").alias("tree"), F.col("path").alias("above"), F.col("leaf").alias("subroot"), "root")
    return _proofs(layers, staged(roots, "manifest-roots")).select("row", "leaf", "subroot", "root", "path")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and the siblings on its path lead to; equal to the manifest's root only for unchanged rows."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: _digest(F.concat(step["left"], node, step["right"])))


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents of a folder, checked against a copy in which about one in seven has a wrong ``n_chars``.

    ``verified`` tells which documents of the copy the manifest accepts: it
    finds every change, and accepts all others.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")

    def digest(n_chars: Column) -> Column:
        return row_digest("doc_id", "source", "lang", n_chars, "text")

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = documents.select("*", digest(F.col("n_chars")).alias("leaf")).select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), "leaf",
        F.struct("doc_id", F.when(changed, digest(F.col("n_chars") + 1)).otherwise(F.col("leaf")).alias("copy")).alias("row"),
    )
    return row_proofs(leaves).select(
        "row.doc_id", "leaf", "subroot", "root",
        _digest(F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")).alias("proof_sha256"),
        folded("row.copy", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
