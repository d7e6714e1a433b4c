"""Hashes of words and of word shingles, computed on whole texts with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Only A to Z are lower-cased, so results do not
depend on a locale or a Unicode version.  Hashes have 64 bits; two different
shingles of one corpus share one with a probability of about n*n / 2**65.
"""

from __future__ import annotations

import numpy as np

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20260302).integers(1, 2**63, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = np.empty(0, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 256), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; an empty array without words."""
    if not text:
        return _EMPTY
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = np.flatnonzero(~_WHITE[raw])
    if not len(inside):
        return _EMPTY
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(first, append=len(inside))
    position = np.arange(len(inside)) - np.repeat(first, lengths)
    values = _BYTE_VALUES[raw[inside]] * _powers_up_to(int(lengths.max()))[position]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words (or null) has none.
    """
    words = word_hashes(text)
    if not len(words):
        return _EMPTY
    width = min(size, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + last])
    return np.unique(total)
