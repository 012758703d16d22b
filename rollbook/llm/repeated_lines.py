"""Finding lines that repeat across documents, exactly or within a few typing errors.

If two lines are at most k edits apart, then of k + 1 segments that one is cut
into, at least one stands unchanged in the other, shifted by few characters.
Lines are therefore indexed by their segments and looked up by the substrings
that could be such a segment of a line of the same or slightly smaller length.

Lines that meet under a key are first compared with one of them, the hub.
Those found equal enough form groups, and only lines of different groups are
compared again, so a line with thousands of variants isn't paired with each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.staging import sent_if_small, staged
from rollbook.operators.components import connected_components

#: Most edits (characters changed, added or missing) between lines that count as equal.
EDITS = 2

#: Characters that lines must have for each edit; those with fewer must be equal in every character.
LENGTH_PER_EDIT = 12

# Their counts tell most different lines apart without comparing them.
_LETTERS = "etaoinshrdlucmfwypvbgk ."


def _keys(line: str, edits: int) -> Column:
    """(key, indexed): hashes of the substrings by which a line is looked up; those it is indexed by are marked."""
    size = F.length(line)
    keys = []
    for shorter in range(edits + 1):
        # The other line's length, and its segments: all but the last have the same length.
        length = size - shorter
        width = F.floor(length / (edits + 1)).cast("int")
        for i in range(edits + 1):
            segment = length - width * edits if i == edits else width
            low = max(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            for shift in range(low, high + 1):
                text = F.substring(line, width * i + 1 + shift, segment)
                keys.append(F.struct(F.xxhash64(length, F.lit(i), text).alias("key"), F.lit(shorter == 0 and shift == 0).alias("indexed")))
    return F.array(*keys)


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once: a filter on them isn't moved before them, which would repeat their expressions."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _shared_start(a: Column, b: Column, step: int = 16) -> Column:
    """Characters at the start of two texts that are equal, in whole steps."""
    pieces = F.sequence(F.lit(0), F.floor(F.greatest(F.length(a), F.length(b)) / step).cast("int"))
    unequal = F.transform(pieces, lambda i: F.substr(a, i * step + 1, F.lit(step)) != F.substr(b, i * step + 1, F.lit(step)))
    found = F.array_position(unequal, True).cast("int")
    return F.when(found > 0, (found - 1) * step).otherwise(F.least(F.length(a), F.length(b)))


def within_edits(pairs: DataFrame, a: str, b: str, edits: int) -> DataFrame:
    """Rows of ``pairs`` whose texts ``a`` and ``b`` are at most ``edits`` edits apart.

    Equal ends are cut off first.  The rest is compared with a banded
    bit-parallel automaton held in one number: for each count of edits, a group
    of bits says on which diagonals, up to ``edits`` off the main one, the
    texts agree so far; all of them advance at once with each character.
    """
    rest = _computed(pairs.where(F.abs(F.length(a) - F.length(b)) <= edits), _a=F.col(a), _b=F.col(b))
    for _ in range(2):
        rest = _computed(rest, _cut=_shared_start(F.col("_a"), F.col("_b")))
        rest = _computed(rest.withColumnsRenamed({"_a": "_x", "_b": "_y"}), **{
            c: F.reverse(F.substr(F.col(was), F.col("_cut") + 1)) for c, was in (("_a", "_x"), ("_b", "_y"))
        }).drop("_x", "_y", "_cut")
    group = 3 * edits + 2  # the band and bits that are always cleared, so that shifts can't reach the next group
    groups = range(edits + 1)
    band = sum(((1 << (2 * edits + 1)) - 1) << (group * e) for e in groups)
    start = sum(1 << (group * e + edits + d) for e in groups for d in range(e + 1))
    in_all_groups = sum(1 << (group * e) for e in groups)
    equal = " + ".join(f"if(get(_others, i + {d}) <=> x, {1 << (d + edits)}L, 0L)" for d in range(-edits, edits + 1))
    # Same diagonal when characters are equal; else one edit more: changed, or missing in the second text.
    step = f"((s & e) | shiftleft(s | shiftright(s, 1), {group}))"
    # Added in the second text: a diagonal and an edit further, up to as often as there are edits.
    added = " | ".join(f"shiftleft({step}, {n * (group + 1)})" for n in groups)
    final = f"aggregate(transform(_chars, (x, i) -> ({equal}) * {in_all_groups}L), {start}L, (s, e) -> ({added}) & {band}L)"
    chars = {"_chars": "_a", "_others": "_b"}
    split = {name: F.when(F.length(c) > 0, F.split(F.col(c), "")).otherwise(F.array().cast("array<string>")) for name, c in chars.items()}
    last = F.lit(group * edits + edits) + F.length("_b") - F.length("_a")
    return (
        _computed(_computed(rest, **split), _state=F.expr(final))
        .where(F.expr("_state").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), last)) != 0)
        .drop("_a", "_b", "_chars", "_others", "_state")
    )


def _compared(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The pairs (a, b) of line ids whose lines are within ``edits`` edits."""
    first = texts.select(F.col("id").alias("a"), F.col("line").alias("line_a"), F.col("letters").alias("letters_a"))
    second = texts.select(F.col("id").alias("b"), F.col("line").alias("line_b"), F.col("letters").alias("letters_b"))
    both = pairs.join(first, "a").join(second, "b").where(_letters_apart("letters_a", "letters_b") <= edits)
    return within_edits(both, "line_a", "line_b", edits).select("a", "b")


def _letter_counts(line: str) -> Column:
    return F.array(*[F.length(line) - F.length(F.replace(line, F.lit(x))) for x in _LETTERS])


def _letters_apart(a: str, b: str) -> Column:
    """The least edits between lines with these letter counts, as an edit adds one letter and takes one away at most."""
    more = [F.greatest(F.col(x)[i] - F.col(y)[i], F.lit(0)) for x, y in ((a, b), (b, a)) for i in range(len(_LETTERS))]
    return F.greatest(sum(more[: len(_LETTERS)], F.lit(0)), sum(more[len(_LETTERS) :], F.lit(0)))


def _links(lines: DataFrame, edits: int) -> DataFrame:
    """(a, b): links that connect all lines (id, line) at most ``edits`` edits apart."""
    keys = lines.select("id", F.inline(_keys("line", edits)))
    hubs = staged(
        keys.groupBy("key").agg(F.min(F.when(F.col("indexed"), F.col("id"))).alias("hub"), F.min("id").alias("low"), F.max("id").alias("high"))
        .where("hub is not null and low < high").select("key", "hub"),
        "line-hubs",
    )
    met = staged(keys.join(sent_if_small(hubs), "key").distinct(), "line-keys")
    ids = sent_if_small(staged(met.select("id").distinct(), "line-ids"))
    texts = staged(
        lines.join(ids, "id", "left_semi").dropDuplicates(["id"]).select("id", "line", _letter_counts("line").alias("letters")),
        "line-texts",
    )
    with_hub = met.where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    links = staged(_compared(with_hub, texts, edits), "line-links")

    known = connected_components(links).withColumnRenamed("node", "id")
    members = (
        met.join(known, "id", "left").join(texts.select("id", "letters"), "id")
        .select("key", "id", "indexed", "letters", F.coalesce("component", "id").alias("component"))
    )
    open_keys = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    members = staged(members.join(open_keys, "key", "left_semi"), "line-members")
    a, b = members.where("indexed").alias("a"), members.alias("b")
    apart = (F.col("a.component") != F.col("b.component")) & (_letters_apart("a.letters", "b.letters") <= edits)
    others = a.join(b, (F.col("a.key") == F.col("b.key")) & apart).select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()
    return links.unionByName(_compared(others, texts, edits))


def line_groups(lines: DataFrame, edits: int = EDITS, length_per_edit: int = LENGTH_PER_EDIT) -> DataFrame:
    """(id, group): for lines (id, line) that are like others, the least id of the lines that links connect.

    ``id`` must be a number that equal lines share.  Lines are linked when at
    most ``edits`` edits apart, and at most one for every ``length_per_edit``
    characters of the shorter line.  Lines without links are left out.
    """
    size, links = F.length("line"), []
    for allowed in range(min(1, edits), edits + 1):
        own = lines.where(size >= allowed * length_per_edit)
        if allowed < edits:
            # Longer lines may have more edits and are only needed here as partners of shorter ones.
            own = own.where(size < (allowed + 1) * length_per_edit + allowed)
        links.append(_links(own, allowed))
    groups = connected_components(reduce(DataFrame.unionByName, links))
    return groups.select(F.col("node").alias("id"), F.col("component").alias("group"))


def repeated_lines(documents: DataFrame, edits: int = EDITS, length_per_edit: int = LENGTH_PER_EDIT) -> DataFrame:
    """(doc_id, text_key, n_lines, repeated): for each text, the numbers of the lines that repeat an earlier one.

    Of lines that are alike, the one in the document with the least id stays,
    there the first.  Lines end at line feeds and count from 0.  Empty lines
    never repeat anything.  A null text has no lines, an empty one has one.
    ``text_key`` is a hash of the text: rows with equal ids and texts give one
    row, rows with equal ids and different texts one each.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode_outer(F.split("text", "\n")).alias("number", "line"))
    lines = texts.select("doc_id", "text_key", "number", F.when(F.col("line") != "", F.xxhash64("line")).alias("id"), "line")
    groups = staged(line_groups(lines.where("id is not null").select("id", "line"), edits, length_per_edit), "line-groups")
    placed = lines.drop("line").join(groups, "id", "left").select(
        "doc_id", "text_key", "number", F.coalesce("group", "id").alias("group"), F.struct("doc_id", "number", "text_key").alias("place")
    )
    first = placed.where("group is not null").groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = F.when(F.col("place") > F.col("first"), F.col("number"))
    return (
        placed.join(first, "group", "left").groupBy("doc_id", "text_key")
        .agg(F.count_distinct("number").alias("n_lines"), F.array_sort(F.collect_set(again)).alias("repeated"))
    )


def drop_repeated_lines(documents: DataFrame, edits: int = EDITS, length_per_edit: int = LENGTH_PER_EDIT) -> DataFrame:
    """``documents`` without the lines that repeat earlier ones; see :func:`repeated_lines`.  All rows and columns stay."""
    found = repeated_lines(documents, edits, length_per_edit).where("size(repeated) > 0").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("repeated").alias("_repeated")
    )
    same = documents["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(documents["text"]) == F.col("_text_key"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_repeated", i))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return documents.join(found, same, "left").withColumn("text", text).select(*documents.columns)


def document_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a folder, how many lines it has and which repeat a line of an earlier document or of its own."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return repeated_lines(documents).select("doc_id", "n_lines", F.size("repeated").alias("n_repeated"), "repeated")
