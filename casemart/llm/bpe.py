"""Byte-pair tokenizer files: splitting texts, counting tokens by merging, and token ids.

Handles ``tokenizers`` files whose text is composed, lower-cased and split into
words before merging, with a word end on the last symbol.  Words are looked up
once per Python worker; each memory is emptied when it is full.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

CHUNKS_KEPT = 400_000
WORDS_KEPT = 100_000
LONGEST_KEPT = 64

# Lower-case letters of Western and Central European languages, each one composed character.
LETTERS = "a-zß-öø-ÿāăąćĉċčďđēĕėęěĝğġģĥħĩīĭįıĳĵķĸĺļľŀłńņňŉŋōŏőœŕŗřśŝşšţťŧũūŭůűųŵŷźżžſ"
# Words of text in ASCII and these letters; any other text is split by the library.
SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\t-\r {LETTERS}0-9]+")
EUROPEAN = re.compile(rf"[\x00-\x7f{LETTERS}]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def merged_length(word: str, ranks: dict[tuple[str, str], int], symbols: list[str]) -> int:
    """Symbols left of ``word`` after merging: the initial ones minus one for each merge.

    Adjacent pairs wait in a heap by rank and place.  Merging one joins its
    right symbol to the left in a linked list and queues the two new pairs.
    """
    parts: list[str | None] = [symbols[b] for b in word.encode("utf-8")]
    n = count = len(parts)
    parts[-1] += "</w>"
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := (parts[i], parts[i + 1])) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or parts[i] != pair[0] or parts[j] != pair[1]:
            continue
        parts[i] = pair[0] + pair[1]
        parts[j] = None
        count -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (p := (parts[i], parts[k])) in ranks:
                heapq.heappush(heap, (ranks[p], i, p))
        if (h := before[i]) >= 0 and (p := (parts[h], parts[i])) in ranks:
            heapq.heappush(heap, (ranks[p], h, p))
    return count


class WordBpe:
    """One tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.ranks = {tuple(m): i for i, m in enumerate(parsed["model"]["merges"])}
        self.symbols = byte_symbols()
        self.chunk_counts: dict[str, int] = {}
        self.word_counts: dict[str, int] = {}
        self.chunk_ids: dict[str, bytes] = {}
        self.word_ids: dict[str, bytes] = {}
        self.library = Tokenizer.from_str(definition)
        # The first step alone: the next one would replace letters by symbols for their bytes.
        first = {**parsed, "pre_tokenizer": parsed["pre_tokenizer"]["pretokenizers"][0]}
        self.splitter = Tokenizer.from_str(json.dumps(first)).pre_tokenizer

    def words(self, text: str) -> list[str]:
        """The words that are merged separately, in order."""
        lower = text.lower()
        if not lower.isascii() and not EUROPEAN.fullmatch(lower):
            return [word for word, _ in self.splitter.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        return [lower] if lower.isalpha() else SPLIT.findall(lower)

    def count(self, text: str) -> int:
        """Number of tokens of ``text``; a special string inside it is one token."""
        return sum(_looked_up(text.split(" "), self.chunk_counts, self._chunk_count))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(_looked_up(text.split(" "), self.chunk_ids, self._chunk_ids))

    # No word, special string or composed character spans a space, so that
    # what lies between spaces can be tokenized on its own.
    def _pieces(self, chunk: str) -> list[str]:
        """Text between special strings at even places, special strings at odd ones."""
        return self.special_split.split(chunk) if self.special_split.search(chunk) else [chunk]

    def _chunk_count(self, chunk: str) -> int:
        pieces = self._pieces(chunk)
        return len(pieces) // 2 + sum(
            _remembered(w, self.word_counts, self._merged) for p in pieces[::2] for w in self.words(p))

    def _chunk_ids(self, chunk: str) -> bytes:
        if not self.special_split.search(chunk):
            words = self.words(chunk)
            if len(words) == 1:
                return _remembered(words[0], self.word_ids, self._library_ids)
            return b"".join([_remembered(w, self.word_ids, self._library_ids) for w in words])
        return b"".join(
            self.special[p].to_bytes(4, "little") if k % 2
            else b"".join([_remembered(w, self.word_ids, self._library_ids) for w in self.words(p)])
            for k, p in enumerate(self._pieces(chunk)))

    def _merged(self, word: str) -> int:
        return merged_length(word, self.ranks, self.symbols)

    def _library_ids(self, word: str) -> bytes:
        symbols = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode("utf-8")])
        return array("I", [token.id for token in self.library.model.tokenize(symbols)]).tobytes()


def _remembered(key: str, known: dict, find: Callable):
    found = known.get(key)
    if found is None:
        found = find(key)
        if len(key) <= LONGEST_KEPT:
            if len(known) > WORDS_KEPT:
                known.clear()
            known[key] = found
    return found


def _looked_up(keys: list[str], known: dict, find: Callable) -> list:
    """``find`` of every key, through ``known``; long keys are not kept there."""
    new = set(keys).difference(known)
    if not new:
        return list(map(known.__getitem__, keys))
    if len(known) > CHUNKS_KEPT:
        known.clear()
        new = set(keys)
    known.update([(k, find(k)) for k in new])
    found = list(map(known.__getitem__, keys))
    for k in new:
        if len(k) > LONGEST_KEPT:
            del known[k]
    return found


_loaded: dict[int, WordBpe] = {}


def load(definition: str) -> WordBpe:
    """The tokenizer of this definition, kept for the life of the Python worker."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordBpe(definition)
    return _loaded[key]
