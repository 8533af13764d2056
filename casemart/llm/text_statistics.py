"""Dense statistics of whole texts, as features for classifiers."""

from __future__ import annotations

from collections import Counter

import numpy as np

NAMES = (
    "log_words", "word_length", "distinct_share", "top_word_share", "repeat_share", "line_repeat_share",
    "capital_share", "digit_share", "mark_share", "exclaim_rate", "symbol_rate", "bar_rate", "stop_rate",
    "long_word_share", "symbol_word_share",
)

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def statistics(text: str) -> list[float]:
    """The statistics of ``NAMES``, in that order; all zero for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(NAMES)
    bytes_ = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    total = int(bytes_.sum())
    letters = max(1, int(bytes_[_LETTERS].sum()))
    counts = Counter(words)
    lines = text.split("\n")
    repeated = sum(map(str.__eq__, words, words[1:]))
    exclaim = int(bytes_[33] + bytes_[63])
    symbols = int(bytes_[[35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 94, 95, 96, 126]].sum())
    marks = int(bytes_[33:48].sum() + bytes_[58:65].sum() + bytes_[91:97].sum() + bytes_[123:127].sum())
    return [
        float(np.log1p(n)), total / n, len(counts) / n ** 0.75, counts.most_common(1)[0][1] / n, repeated / n,
        1 - len(set(lines)) / len(lines), int(bytes_[65:91].sum()) / letters, int(bytes_[48:58].sum()) / total,
        marks / total, exclaim / n, symbols / n, int(bytes_[124]) / n, int(bytes_[46]) / n,
        sum(c for w, c in counts.items() if len(w) > 20) / n,
        sum(c for w, c in counts.items() if not w[-1].isalnum() and w[-1] not in ".,;:!?)\"'") / n,
    ]
