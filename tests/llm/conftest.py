"""Small tables of made-up documents that the tests of text operators share."""

from __future__ import annotations

import random

import pytest

#: Columns whose names operators might use themselves.
CLASHING = "row string, whole string, tree string, leaf string, kept string, counts string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts of many shapes in a few languages, with nulls, empty and long texts, repeated rows and ids, and clashing columns."""
    rng = random.Random(11)
    words = ["the", "river", "Éa", "ñu", "漢字", "😀", "a", "kettle,", "#", "|"]
    spaces = [" ", " ", " ", "\n", "\t ", "  ", " "]
    texts = ["".join(rng.choice(words) + rng.choice(spaces) for _ in range(rng.choice([1, 3, 20, 90]))) for _ in range(90)]
    texts += [None, "", " \n ", "word", " word", "a <P> b", "é" * 70_000, "long text " * 30_000, "same line\nsame line\n\n\nsame line"]
    rows = [
        (i, t, rng.choice(["en", "en", "en", "de", "", None]), rng.choice(["src0", "src1", None]), rng.choice([None, 7]), *"abcdef")
        for i, t in enumerate(texts)
    ]
    rows += [rows[0], (1, "another text with a known id", "en", "src0", 28, *"abcdef"), (None, "no id", "en", None, 5, *"abcdef")]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}").repartition(3)
