"""Splitting texts into words inside Python tasks, on UTF-8 bytes.

On bytes, ``lower()`` changes A-Z only, which is what every operator here means
by lower case, and no character is decoded.
"""

from __future__ import annotations

import re

import numpy as np

# Runs of ASCII letters, digits and any non-ASCII character.
_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Which bytes are white space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = 1 << 16


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text; none for a null one."""
    return _WORDS.findall(text.lower()) if text else []


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STEPS), _powers(_INVERSE, _STEPS)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of them don't cancel out (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-word shingles of a text split at white space.

    A text of fewer than n words, but not none, has its whole word sequence as
    its one shingle.  Words are hashed all at once: a running polynomial over
    the bytes gives each word's hash as a difference of two sums.
    """
    global _UP, _DOWN
    data = np.frombuffer((text or b"").lower(), dtype=np.uint8)
    letter = np.concatenate(([False], ~IS_SPACE[data], [False]))
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.empty(0, dtype=np.uint64)
    if len(data) > len(_UP):
        _UP, _DOWN = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _UP[: len(data)], dtype=np.uint64)))
    word = _mix((sums[end] - sums[begin]) * _DOWN[begin] + (end - begin).astype(np.uint64))
    n = min(n, len(word))
    out = np.full(len(word) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + word[i : len(word) - n + 1 + i]
    return np.unique(_mix(out))
