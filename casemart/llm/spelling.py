"""A letter model: the probability of a word's spelling, for words too rare to have one of their own.

Bytes fall into a small number of symbols.  Each symbol depends on the two
before it in the word; the end of the word is a symbol too.
"""

from __future__ import annotations

import numpy as np

# 0 ends a word, then letters, one symbol for digits, four marks, other ASCII, the
# lead byte of Latin letters, other lead bytes, and pairs of continuation bytes.
SYMBOL = np.full(256, 32, dtype=np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[48:58] = 27
SYMBOL[[46, 44, 33, 124]] = [28, 29, 30, 31]
SYMBOL[192:256] = 34
SYMBOL[195] = 33
SYMBOL[128:192] = 35 + np.arange(64) // 2
SYMBOL[[9, 10, 11, 12, 13, 32]] = 0
SYMBOLS = 67

# Capitals count as small letters, so they add no byte to choose from.
_choices = np.bincount(np.delete(SYMBOL, np.arange(65, 91)), minlength=SYMBOLS)
_choices[0] = 1
BYTE_SHARE = -np.log(_choices)


def contexts(data: np.ndarray) -> np.ndarray:
    """The three-symbol code at every byte of ``data`` and after its last."""
    symbols = np.zeros(len(data) + 3, dtype=np.int32)
    symbols[2:-1] = SYMBOL[data]
    one = symbols[1:-1]
    two = np.where(one == 0, 0, symbols[:-2])
    return (two * SYMBOLS + one) * SYMBOLS + symbols[2:]


def log_probabilities(counts: np.ndarray, strength: float = 4.0) -> np.ndarray:
    """Natural log-probability of a byte for every three-symbol code.

    Each context leans on the next shorter one with ``strength`` counts.
    """
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    one = three.sum(axis=(0, 1)) + 1.0
    two = three.sum(axis=0)
    p1 = one / one.sum()
    p2 = (two + strength * p1) / (two.sum(axis=1, keepdims=True) + strength)
    p3 = (three + strength * p2) / (three.sum(axis=2, keepdims=True) + strength)
    return (np.log(p3) + BYTE_SHARE).reshape(-1)
