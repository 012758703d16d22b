"""Rearranged texts against a plain-Python version that works on characters."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from rollbook.llm.fill_in_middle import ByteOffsets, fill_in_middle, middle_filling_digests, restored_text


def _expected(doc_id, text, at_words=True):
    """(units, form, prefix's and middle's length, output) of a document."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text) if at_words else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return len(units), "plain", None, None, text
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_words", [True, False])
def test_texts_are_cut_and_restored(odd_documents, at_words):
    out = fill_in_middle(odd_documents, at_words=at_words)
    assert [c for c in odd_documents.columns if c not in out.columns] == []
    rows = out.withColumn("restored", restored_text("fim_text", "fim_form")).collect()
    assert len(rows) == odd_documents.count() and {r["fim_form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        got = (r["fim_units"], r["fim_form"], r["prefix_chars"], r["middle_chars"], r["fim_text"])
        assert got == _expected(r["doc_id"], r["text"], at_words)
        assert r["restored"] == (r["text"] or "") and r["row"] == "a"


def test_other_marks_and_rates(odd_documents):
    marks = ("\u0001pre", "\u0001suf", "\u0001mid")
    out = fill_in_middle(odd_documents, rate=100, suffix_first=0, marks=marks)
    rows = out.withColumn("restored", restored_text("fim_text", "fim_form", marks)).collect()
    assert all(r["fim_form"] == ("psm" if r["text"] else "plain") and r["restored"] == (r["text"] or "") for r in rows)
    assert fill_in_middle(odd_documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(odd_documents, marks=("<a", "<a<", "<b"))


def test_byte_and_character_places():
    text = "aé漢b😀c"
    offsets = ByteOffsets(np.frombuffer(text.encode(), dtype=np.uint8))
    places = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in places])
    assert (offsets.to_bytes(places) == in_bytes).all() and (offsets.to_chars(in_bytes) == places).all()


def test_digests_of_a_folder(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")

    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    want = sorted(
        [(r["doc_id"], *e[:4], digest(e[4]), digest(r["text"])) for r in odd_documents.collect() for e in [_expected(r["doc_id"], r["text"])]], key=repr
    )
    got = middle_filling_digests(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == want
