"""Trigram sets of names and search terms, as built-in array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a Unicode letter or digit separates words.
_SEPARATORS = r"[^\p{L}\p{N}]+"


def trigrams(text: Column) -> Column:
    """Distinct trigrams of a text: lower-cased words, each padded with two spaces before and one after."""
    words = F.filter(F.split(F.lower(text), _SEPARATORS), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))
