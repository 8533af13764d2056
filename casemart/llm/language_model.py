"""Log-probabilities of whole documents under a recurrent language model, beside a word-frequency base.

Word frequencies, and how often letters follow each other, are counted over all
training documents.  Frequent words make the vocabulary of a small recurrent
network.  A rarer word is predicted by its last letter first, and then by its
count or, where that is small or unknown, by the letter model's probability of
its spelling.  The network learns from every training text: tasks train copies
of it side by side, whose weights are averaged several times on the way.  Then
it scores every document from start to end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import spelling
from casemart.llm.hashing import scan
from casemart.llm.recurrent import ClassFactoredGru
from casemart.llm.tables import saved, text_or_empty

CLASSES = 40
CLASS_WORDS = 50
# Words whose counts travel with the model; the counts of all others are joined.
FREQUENT_WORDS = 200_000
# Fewer training words than this are gone through again, and are not split among tasks.
TASK_WORDS = 400_000
MOST_ROUNDS = 20
# How often the copies are averaged while they go through a large corpus once.
AVERAGES = 10
# Bytes of text that a task counts at once, whatever the texts' number and length.
COUNTED_BYTES = 1 << 21
# Trained copies that one task averages before the driver sees them.
COPIES_TOGETHER = 32
# Words that a task holds at once, and the parts of them that it trains on side by side:
# fewer in a small corpus, for more updates.
HELD_WORDS = 1_000_000
TOGETHER = 128
FEW_TOGETHER = 48
SMOOTHING = 0.1
DISCOUNT = 0.75
# Keeps the logarithm of a spelling's probability finite.
LEAST_SHARE = 1e-300

# Stands for the end of a text among the word hashes.
END = np.uint64(0x0123456789ABCDEF)


def count_words(texts: DataFrame) -> DataFrame:
    """(spelled, key, last, n): how often each word hash, and each three-symbol code, occurs in ``text``.

    ``last`` is the symbol that a word ends with.
    Letters are counted once for each word of a text, so that frequent words do
    not outweigh the rare ones that the letter model is for.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = np.zeros(spelling.SYMBOLS ** 3, dtype=np.int64)
        found, lasts, codes, held, n_texts = [], [], [], 0, 0

        # Words go out as they are; Spark adds them up.  Letters are few enough to stay.
        def counted() -> pd.DataFrame:
            nonlocal letters, held
            words, place, counts = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            last = np.concatenate(lasts)[place]
            letters += np.bincount(np.concatenate(codes), minlength=len(letters))
            for part in (found, lasts, codes):
                part.clear()
            held = 0
            return pd.DataFrame({"spelled": False, "key": words.view(np.int64), "last": last, "n": counts})

        for batch in batches:
            n_texts += len(batch)
            for text in batch["text"]:
                for data, starts, ends, hashes in scan(text):
                    found.append(hashes)
                    lasts.append(spelling.SYMBOL[data[ends - 1]])
                    _, first = np.unique(hashes, return_index=True)
                    inside = np.zeros(len(data) + 2, dtype=np.int8)
                    inside[starts[first]] = 1
                    inside[ends[first] + 1] -= 1
                    codes.append(spelling.contexts(data)[np.cumsum(inside[:-1], dtype=np.int8) > 0])
                    held += len(data)
                    if held >= COUNTED_BYTES:
                        yield counted()
        if found:
            yield counted()
        seen = np.flatnonzero(letters)
        yield pd.DataFrame({"spelled": [False], "key": [END.astype(np.int64)], "last": [0], "n": [n_texts]})
        yield pd.DataFrame({"spelled": True, "key": seen, "last": 0, "n": letters[seen]})

    counted = texts.select("text").mapInPandas(run, "spelled boolean, key long, last long, n long")
    return counted.where("n > 0").groupBy("spelled", "key").agg(F.max("last").alias("last"), F.sum("n").alias("n"))


class TextCounts(NamedTuple):
    """What is read from a text: the sums are over its words and its end."""

    numbers: np.ndarray           # the network's number of each word
    n_known: int                  # words with a known count
    frequent_score: float         # sum of log10(count + smoothing) over them
    within: float                 # log-probability within their kinds of the words outside the vocabulary
    rare: np.ndarray              # distinct words without a count here, as signed hashes
    repeats: np.ndarray
    spelled: np.ndarray           # what the letter model adds to the probability of each within its kind


@dataclass
class Vocabulary:
    """All that a task needs to read texts."""

    frequent: np.ndarray          # hashes of frequent words in ascending order
    counts: np.ndarray            # how often each occurs
    numbers: np.ndarray           # the network's number of each, -1 outside its vocabulary
    end_count: int
    end_number: int
    letters: np.ndarray           # log-probability of each three-symbol code
    of_last: np.ndarray           # words outside the vocabulary, by last symbol
    unseen: np.ndarray            # share of them that is left to the letter model
    spelled_last: np.ndarray      # log-share of last symbols in the letter model

    def read(self, text: str) -> TextCounts:
        """The words of a text and its end, as the network and the base need them."""
        numbers, n_known, frequent_score, within = [], 0, 0.0, 0.0
        rare, repeats, by_letters = [], [], []
        for data, starts, ends, found in scan(text):
            # Each distinct word is looked up once.
            words, first, inverse, times = np.unique(
                found, return_index=True, return_inverse=True, return_counts=True)
            place = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            known = self.frequent[place] == words
            counts = np.where(known, self.counts[place], 0)
            number = np.where(known, self.numbers[place], -1)
            other = np.flatnonzero(number < 0)
            start, end = starts[first[other]], ends[first[other]]
            last = spelling.SYMBOL[data[end - 1]]
            sums = np.zeros(len(data) + 2)
            np.cumsum(self.letters[spelling.contexts(data)], out=sums[1:])
            spelled = np.exp(sums[end + 1] - sums[start] - self.spelled_last[last])
            spelled = self.unseen[last] * spelled + LEAST_SHARE
            counted = (counts[other] - DISCOUNT) / self.of_last[last]
            here = known[other]
            within += float(np.log(counted[here] + spelled[here]) @ times[other[here]])
            number[other] = CLASSES * CLASS_WORDS + last
            numbers.append(number[inverse])
            n_known += int(times[known].sum())
            frequent_score += float(np.log10(counts[known] + SMOOTHING) @ times[known])
            rare.append(words[~known])
            repeats.append(times[~known])
            by_letters.append(spelled[~here])
        numbers.append(np.array([self.end_number]))
        n_known += self.end_count > 0
        frequent_score += float(np.log10(self.end_count + SMOOTHING))
        return TextCounts(np.concatenate(numbers), n_known, frequent_score, within,
                          np.concatenate(rare).view(np.int64), np.concatenate(repeats), np.concatenate(by_letters))


def fit(frequent: pd.DataFrame, by_last: np.ndarray, distinct: np.ndarray,
        letter_counts: np.ndarray) -> tuple[Vocabulary, ClassFactoredGru]:
    """The vocabulary and an untrained network, from counts over all training texts.

    ``frequent`` has (key, last, n); ``by_last`` counts all words by last
    symbol, and ``distinct`` the different ones.
    """
    size = CLASSES * CLASS_WORDS
    ranked = frequent.sort_values(["n", "key"], ascending=[False, True])
    top = ranked.head(size)
    frequency = np.zeros(size)
    frequency[: len(top)] = top["n"]

    def summed(rows: pd.DataFrame, values) -> np.ndarray:
        return np.bincount(rows["last"].to_numpy(np.int64), weights=values, minlength=spelling.SYMBOLS)

    of_last = np.maximum(by_last - summed(top, top["n"]), 0) + 1.0
    # Every counted word outside the vocabulary leaves its discount to words never seen.
    unseen = (1 + DISCOUNT * np.maximum(distinct - summed(top, None), 0)) / of_last
    lasts = letter_counts.reshape([spelling.SYMBOLS] * 3)[:, :, 0].sum(axis=0) + 1.0
    network = ClassFactoredGru(CLASS_WORDS, frequency, of_last - 1.0)

    keys = ranked["key"].to_numpy(np.int64).view(np.uint64)
    counts = ranked["n"].to_numpy(np.int64)
    numbers = np.where(np.arange(len(ranked)) < size, np.arange(len(ranked)), -1)
    at_end = np.flatnonzero(keys == END)
    order = np.argsort(keys)
    if not len(keys):
        # Nothing to learn from: a hash that no word has keeps look-ups simple.
        keys, counts, numbers, order = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, -1), np.zeros(1, int)
    vocabulary = Vocabulary(
        keys[order], counts[order], numbers[order], int(counts[at_end].sum()),
        int(numbers[at_end[0]]) if len(at_end) else 0, spelling.log_probabilities(letter_counts), of_last, unseen,
        np.log(lasts / lasts.sum()))
    return vocabulary, network


def train(network: ClassFactoredGru, texts: DataFrame, total: int) -> None:
    """Fit ``network`` on every row of ``texts``, (row, numbers) with ``total`` words in all."""
    session = texts.sparkSession
    parts = max(1, min(AVERAGES, total // TASK_WORDS))
    # A small corpus is gone through more often.
    rounds = min(MOST_ROUNDS, max(1, -(-TASK_WORDS // max(1, total))))
    together = TOGETHER if total > TASK_WORDS else FEW_TOGETHER
    for part in range(parts):
        start = session.sparkContext.broadcast(network)

        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # A worker's later tasks start from the same broadcast network.
            copy, seen = deepcopy(start.value), 0
            for words, ends in runs(batches):
                copy.train(words, ends, texts=together, rounds=rounds)
                seen += len(words)
            if seen:
                yield pd.DataFrame({"words": [seen], "learnt": [copy.learnt().tobytes()]})

        here = texts.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).select("row", "numbers")
        # Neither the order of the files nor that of the rows decides what is learnt last.
        tasks = max(1, total // parts // TASK_WORDS)
        shares = here.coalesce(tasks).sortWithinPartitions(F.xxhash64("row"))
        copies = saved(shares.mapInPandas(run, "words long, learnt binary"), "network")
        mark = F.xxhash64("learnt")
        means = copies.repartition(-(-tasks // COPIES_TOGETHER), mark).sortWithinPartitions(mark).mapInPandas(
            averaged, copies.schema)
        for mean in averaged(pd.DataFrame([row.asDict()]) for row in means.orderBy(mark).toLocalIterator()):
            network.take(np.frombuffer(mean["learnt"][0], np.float32))


def averaged(copies: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row (words, learnt): the mean of all copies, each weighted by the words it has learnt from."""
    mean, seen = 0.0, 0
    for batch in copies:
        for words, learnt in zip(batch["words"], batch["learnt"]):
            seen += words
            mean = mean + (np.frombuffer(learnt, np.float32) - mean) * np.float32(words / seen)
    if seen:
        yield pd.DataFrame({"words": [seen], "learnt": [mean.tobytes()]})


def runs(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers of whole texts joined to long runs, and where in them texts end."""
    held, size = [], 0
    for batch in batches:
        for numbers in batch["numbers"]:
            held.append(np.frombuffer(numbers, np.int16))
            size += len(held[-1])
            if size >= HELD_WORDS:
                yield joined(held)
                held, size = [], 0
    if held:
        yield joined(held)


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.zeros(sum(map(len, texts)), dtype=bool)
    ends[np.cumsum([len(t) for t in texts]) - 1] = True
    return np.concatenate(texts).astype(np.int64), ends


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs``, learnt from the rows where ``held_out`` is false.

    Columns: id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Scores are log10 probabilities of the whole text and its end.  A null or
    empty text is its end alone.  Repeated rows count and are scored each on
    its own.

    The network learns from every training text at every size.  Fewer than
    ``TASK_WORDS`` words are gone through up to ``MOST_ROUNDS`` times by one
    task; more are gone through once, by tasks whose copies are averaged up to
    ``AVERAGES`` times.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       text_or_empty(text_col).alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = saved(count_words(training), "word-counts")
    words = counts.where("not spelled").select("key", "last", "n")
    distinct, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    # The smallest count that leaves no more than FREQUENT_WORDS words.
    least, above = 1, 0
    for n, of in words.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT_WORDS + 1).collect():
        above += of
        if above > FREQUENT_WORDS:
            least = n + 1
            break
    frequent = words.where(F.col("n") >= least).toPandas()
    letters = np.zeros(spelling.SYMBOLS ** 3, dtype=np.int64)
    for key, n in counts.where("spelled").select("key", "n").toPandas().itertuples(index=False):
        letters[key] = n
    by_last, distinct_by_last = np.zeros(spelling.SYMBOLS), np.zeros(spelling.SYMBOLS)
    for last, n, different in words.groupBy("last").agg(F.sum("n"), F.count(F.lit(1))).collect():
        by_last[last], distinct_by_last[last] = n, different
    vocabulary, network = fit(frequent, by_last, distinct_by_last, letters)
    reader = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(texts: pd.Series) -> pd.DataFrame:
        found = [reader.value.read(t) for t in texts]
        return pd.DataFrame([
            (r.numbers.astype(np.int16).tobytes(), len(r.numbers), r.n_known, r.frequent_score, r.within, r.rare,
             r.repeats, r.spelled) for r in found],
            columns=["numbers", "n_tokens", "n_frequent", "frequent_score", "within", "rare", "repeats", "spelled"])

    reads = F.pandas_udf(read, "numbers binary, n_tokens long, n_frequent long, frequent_score double, within double, "
                               "rare array<long>, repeats array<long>, spelled array<double>")
    texts = saved(rows.select("id", "held_out", reads("text").alias("r")).select(
        F.monotonically_increasing_id().alias("row"), "id", "held_out", "r.*"), "texts")
    train(network, texts.where(~F.col("held_out")), total)
    trained = docs.sparkSession.sparkContext.broadcast(network)

    def run(numbers: pd.Series) -> pd.Series:
        return pd.Series(trained.value.score_texts([np.frombuffer(n, np.int16).astype(np.int64) for n in numbers]))

    likelihood = F.pandas_udf(run, "double")("numbers") + F.col("within")
    scored = saved(texts.select("row", "id", "held_out", "n_tokens", "n_frequent", "frequent_score",
                                likelihood.alias("likelihood")), "scores")

    # Rare words look up their counts in a join and come back as sums for each row.
    rare = texts.select("row", F.explode(F.arrays_zip("rare", "repeats", "spelled")).alias("w")).select(
        "row", F.col("w.rare").alias("key"), F.col("w.repeats").alias("repeats"), F.col("w.spelled").alias("spelled"))
    of_last = F.array(*[F.lit(float(n)) for n in vocabulary.of_last])
    counts_of_rare = words.where(F.col("n") < least).select(
        "key", "n", ((F.col("n") - DISCOUNT) / F.get(of_last, F.col("last").cast("int"))).alias("counted"))
    counted = rare.join(counts_of_rare, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("repeats")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("repeats") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score"),
        F.sum(F.col("repeats") * F.log(F.coalesce("counted", F.lit(0.0)) + F.col("spelled"))).alias("rare_within"))
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(counted, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * scale)
        .alias("base_score"),
        ((F.col("likelihood") + F.coalesce("rare_within", F.lit(0.0))) / float(np.log(10))).alias("score"))
