"""64-bit hashes of the words of a text, computed for whole texts at a time.

A word's hash is a polynomial in its bytes, so every word of a text comes from
one running sum over the text.  Letters A-Z count as a-z.  Words are what lies
between the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= SLICE + 1:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def _slices(data: bytes):
    """Pieces of about ``SLICE`` bytes that end where a word ends."""
    at = 0
    while len(data) - at > SLICE:
        cut = max(data.rfind(b" ", at, at + SLICE), data.rfind(b"\n", at, at + SLICE)) + 1
        if cut <= at:
            later = [x for x in (data.find(b" ", at), data.find(b"\n", at)) if x >= 0]
            cut = min(later) + 1 if later else len(data)
        yield data[at:cut]
        at = cut
    yield data[at:]


def scan(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, word starts, word ends, word hashes) of consecutive parts of ``text``."""
    for piece in _slices(text.encode("utf-8", "surrogatepass")):
        data = np.frombuffer(piece, dtype=np.uint8)
        starts, ends = word_bounds(data)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
        yield data, starts, ends, mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def word_hashes(text: str) -> np.ndarray:
    """The hash of every word of ``text``, in order."""
    return np.concatenate([hashes for _, _, _, hashes in scan(text)])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    if not len(words):
        return words
    factors = powers(0xD6E8FEB86659FD93, size + 1)[1:]
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, len(words))):
        total += words[k: k + n] * factors[k]
    return np.unique(mix(total + np.uint64(min(size, len(words)))))
