"""Counts of texts against regular expressions, and verdicts on planted junk."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from rollbook.llm.quality import STATISTICS, judge_texts, quality_verdicts, text_counts, usual_texts


def _expected(text: str | None) -> tuple:
    """(words, their characters, symbols, repeated lines, words in repeated runs, whether a fixed rule is broken)."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_and_fixed_rules(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = quality_verdicts(spark, str(tmp_path)).drop("distance")
    assert got.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = got.collect()
    assert sorted((tuple(r)[:7] for r in rows), key=repr) == sorted(((r["doc_id"], *_expected(r["text"])) for r in odd_documents.collect()), key=repr)
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_junk_is_far_from_what_is_usual(spark):
    """One source writes long words, another short ones; both carry made-up junk, and each other's texts."""
    rng = random.Random(4)

    def text(size: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(size - 1, size + 1))) for _ in range(rng.randint(60, 200)))

    rows = [(i, text(size), "en", source, True) for source, size in (("short", 4), (None, 14)) for i in range(150)]
    rows += [(i, f"{text(4)} ".replace(" ", " | "), "en", "short", False) for i in range(30)]
    rows += [(i, text(4), "en", None, False) for i in range(30)] + [(1, text(14), "en", "alone", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, usual boolean")
    judged = judge_texts(text_counts(docs)).collect()
    assert [r["kept"] for r in judged] == [r["usual"] for r in judged] and len(judged) == len(rows)
    assert judge_texts(text_counts(docs.limit(0))).count() == 0
    assert judge_texts(text_counts(docs.limit(3).selectExpr("doc_id", "'too short' text", "lang", "source"))).where("kept").count() == 0


def test_estimate_ignores_outliers(spark):
    """A few vectors lie far away; centre and covariance are those of the rest."""
    rng, n = np.random.default_rng(1), len(STATISTICS)
    spread = rng.normal(size=(n, n))
    good, bad = rng.normal(size=(4000, n)) @ spread.T + 3, rng.normal(size=(150, n)) + 40
    vectors = spark.createDataFrame([("a", [float(v) for v in x]) for x in (*good, *bad)], "origin string, x array<double>")
    [row] = usual_texts(vectors).collect()
    assert np.allclose(row["centre"], good.mean(axis=0), atol=0.2)
    inverse = np.linalg.inv(np.reshape(row["to_distance"], (n, n)))
    want = np.cov(good.T) + np.diag(np.square(list(STATISTICS.values())))
    assert np.linalg.norm(inverse @ inverse.T - want) < 0.15 * np.linalg.norm(want)
