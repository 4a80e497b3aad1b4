"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased, other letters stay as
they are. Hashing runs over a text's bytes at once, so a text costs a few
array operations instead of a Python step per word.
"""

from __future__ import annotations

import re

import numpy as np

_GAP = re.compile(rb"[\t-\r ]")
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers = np.ones((2, 1), np.uint64)


def _scales(n: int) -> np.ndarray:
    """Powers 0..n of an odd number and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        factors = np.empty((2, max(n + 1, 4096)), np.uint64)
        factors[:, 0] = 1
        factors[0, 1:], factors[1, 1:] = _STEP, pow(_STEP, -1, 1 << 64)
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def _hash_piece(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, np.uint8)
    edge = np.ones(len(b) + 2, bool)
    edge[1:-1] = _IS_GAP[b]
    bounds = np.flatnonzero(edge[1:] != edge[:-1])
    start, end = bounds[::2], bounds[1::2]
    up, down = _scales(len(b))
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_CODES[b] * up[: len(b)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word in order; an empty array for NULL or a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    pieces, at = [], 0
    while len(data) - at > _PIECE:
        gap = _GAP.search(data, at + _PIECE)
        if gap is None:
            break
        pieces.append(_hash_piece(data[at : gap.start()]))
        at = gap.start()
    pieces.append(_hash_piece(data[at:]))
    return np.concatenate(pieces)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of ``words`` consecutive words.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    w = word_hashes(text)
    if not len(w):
        return w
    width = min(words, len(w))
    h = np.full(len(w) - width + 1, width, np.uint64)
    for k in range(width):
        h *= np.uint64(_STEP)
        h += w[k : len(w) - width + 1 + k]
    return distinct(mix(h))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted different values of ``x``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x
