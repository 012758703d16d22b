"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in three at two random places and written with its middle last,
between marks that name the parts.  Cuts are chosen between words or between
characters, but texts are stored and joined as UTF-8 bytes.  ``ByteOffsets``
converts between the two from the few characters that take more than one byte,
so a mostly ASCII text needs neither decoding nor an offset per character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.staging import columns_but
from rollbook.llm.texts import IS_SPACE

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

#: Of 100 texts, how many are rearranged, and how many of those put the suffix first.
RATE = 50
SUFFIX_FIRST = 80


class ByteOffsets:
    """Converts places in a UTF-8 text between characters and bytes.

    Keeps only the places of multibyte characters and the bytes that they and
    those before them take beyond one each.
    """

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._bytes]
        self._excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self._chars = self._bytes - self._excess[:-1]

    def to_bytes(self, chars):
        """Bytes before the character at each place."""
        return chars + self._excess[np.searchsorted(self._chars, chars)]

    def to_chars(self, offsets):
        """Characters before each byte offset, which must not lie within a character."""
        return offsets - self._excess[np.searchsorted(self._bytes, offsets)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the words of a text end, each with the white space before it; trailing space is a word."""
    space = np.append(IS_SPACE[data], True)
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(data)) if len(data) and space[-2] else ends


def _cutter(at_words: bool):
    """A column function from a text (as binary) and two random numbers to the lengths of its prefix and middle.

    ``n`` is how many units the text has; it can be cut before the first of them and after each.
    """

    @F.pandas_udf("n long, prefix_bytes long, middle_bytes long, prefix_chars long, middle_chars long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, first, second in batches:
            rows = []
            for text, a, b in zip(texts, first, second):
                data = np.frombuffer(text, dtype=np.uint8)
                offsets = ByteOffsets(data)
                if at_words:
                    ends = np.append(0, word_ends(data))
                    n = len(ends) - 1
                    places = ends[np.sort([a % (n + 1), b % (n + 1)])]
                    chars = offsets.to_chars(places)
                else:
                    n = int(offsets.to_chars(len(data)))
                    chars = np.sort([a % (n + 1), b % (n + 1)])
                    places = offsets.to_bytes(chars)
                rows.append((n, places[0], places[1] - places[0], chars[0], chars[1] - chars[0]))
            yield pd.DataFrame(rows, columns=["n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars"])

    return cut


def fill_in_middle(
    documents: DataFrame, seed: int = 42, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
    at_words: bool = True, marks: Sequence[str] = MARKS,
) -> DataFrame:
    """``documents`` (doc_id, text) with ``fim_text``, the text to train on, and how it was made.

    ``fim_form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or
    "plain" (unchanged); ``fim_units`` counts the text's words, or its
    characters unless ``at_words``; ``prefix_chars`` and ``middle_chars`` are
    null for plain texts.  Columns of the same names are replaced, all others
    are kept.

    All choices follow from ``seed`` and ``doc_id``, so reruns and repeated
    rows agree; rows without an id share their choices.  Null texts count as
    empty.  Empty texts, and texts that contain a mark, stay plain, so
    ``restored_text`` can always undo the change.  Texts are transformed where they
    lie, without a shuffle.
    """
    if len({m[:1] for m in marks}) != 1 or any(m[0] in m[1:] for m in marks) or len(set(marks)) != 3:
        raise ValueError("marks must be three different texts that start with one character found nowhere else in them")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    cut = _cutter(at_words)(text.cast("binary"), first, second)
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(text, F.lit(mark))
    form = (
        F.when((text == "") | marked | (third % 100 >= rate), "plain")
        .when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    )

    def part(begin: Column, length: Column) -> Column:
        return F.substring(text.cast("binary"), (begin + 1).cast("int"), length.cast("int")).cast("string")

    p, s, m = (F.lit(mark) for mark in marks)
    first_cut, second_cut = F.col("cut.prefix_bytes"), F.col("cut.prefix_bytes") + F.col("cut.middle_bytes")
    prefix, middle = part(F.lit(0), first_cut), part(first_cut, F.col("cut.middle_bytes"))
    suffix = part(second_cut, F.octet_length(text))
    new = {
        "fim_text": F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(text),
        "fim_form": F.col("form"),
        "fim_units": F.col("cut.n"),
        "prefix_chars": F.when(F.col("form") != "plain", F.col("cut.prefix_chars")),
        "middle_chars": F.when(F.col("form") != "plain", F.col("cut.middle_chars")),
    }
    rows = documents.select(F.struct("*").alias("row"), text.alias("text"), cut.alias("cut"), form.alias("form"))
    return rows.select(*columns_but(documents, *new), *[column.alias(name) for name, column in new.items()])


def restored_text(output: Column | str, form: Column | str, marks: Sequence[str] = MARKS) -> Column:
    """The original text, from the text to train on and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    p, s, m = marks

    def between(begin: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), begin, -1)

    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )


def middle_filling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document of a folder is rearranged, with checksums of the result and of the text restored from it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(documents).select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text("fim_text", "fim_form").cast("binary"), 256).alias("restored_sha256"),
    )
