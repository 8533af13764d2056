"""Quality rules judged for whole hosts as well as for single texts, in DataFrame operations only.

Every text is measured and held against simple rules.  Failures are counted by
host.  A host with few texts says little about itself, so its failure rate is
drawn towards what hosts usually show: a beta prior, fitted to the rates of all
hosts.  Where the rate that results is too high, all texts of the host go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.tables import WORD_PATTERN, saved, text_or_empty
from casemart.operators.lookups import maybe_broadcast

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8

FEWEST_WORDS = 20
MOST_REPEATED = 0.30
MOST_SYMBOLS = 0.10
MOST_REPEATED_LINES = 0.30
WORD_LENGTHS = (3, 10)

# Share of failing texts from which a host's other texts are not trusted either.
WORST_RATE = 0.5
# Texts that the prior counts for at most: hosts that differ no more than by chance.
STRONGEST_PRIOR = 1e6


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of the words lie in a window of ``WINDOW_WORDS`` words found twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = bound(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)])))

    # Equal windows stand side by side once sorted.
    def places(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, k: w["window"].eqNullSafe(F.get(ordered, k - 1)["window"])
                         | w["window"].eqNullSafe(F.get(ordered, k + 1)["window"]))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    # Windows that overlap share words, which count once.
    def covered(at: Column) -> Column:
        none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(at, none, lambda sum_, i: F.struct(
            (sum_["words"] + F.least(F.lit(WINDOW_WORDS), i - sum_["last"])).alias("words"), i.alias("last")),
            lambda sum_: sum_["words"])

    def count(found: Column) -> Column:
        marked = F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            covered(bound(F.sort_array(marked), places)))

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(bound(windows, count)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, host, n_symbols, n_lines, n_dup_lines, n_words, word_chars, n_repeat_words) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_or_empty(text_col).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = rows.select(
        "id", "host", F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))).alias("lines"),
        bound(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"))).alias("words"))
    return counted.select("id", "host", "n_symbols", "lines.*", "words.*")


def base_failed() -> Column:
    """Rules that no text may fail: too few words, or too many of them repeated."""
    return (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))


def failed() -> Column:
    """All rules: besides the base ones, symbols, repeated lines and the mean length of words."""
    shortest, longest = WORD_LENGTHS
    return (base_failed() | (F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"))
            | (F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines"))
            | (F.col("word_chars") < shortest * F.col("n_words")) | (F.col("word_chars") > longest * F.col("n_words")))


def host_rates(measured: DataFrame) -> DataFrame:
    """(host, texts, failures, failure_rate) of every host; the rate is drawn towards the prior.

    The prior has the mean of the hosts' own rates.  It counts for as many
    texts as explain why those rates differ by more than chance.  A single
    host keeps its own rate.
    """
    hosts = saved(measured.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(failed().cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("texts")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(rate * (1 - rate) / F.col("texts"))).first()
    if spread is None:
        strength = 0.0
    elif spread - chance <= mean * (1 - mean) / STRONGEST_PRIOR:
        strength = STRONGEST_PRIOR
    else:
        strength = max(0.0, mean * (1 - mean) / (spread - chance) - 1)
    expected = (mean or 0.0) * strength
    return hosts.withColumn("failure_rate", (F.col("failures") + expected) / (F.col("texts") + strength))


def judge(docs: DataFrame, worst_rate: float = WORST_RATE, id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source") -> DataFrame:
    """Measures of every row of ``docs``, and whether it is kept.

    Columns: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_rejected, kept.  A row goes if it fails a base rule
    itself, or if its host's failure rate exceeds ``worst_rate``.  Null texts
    count as empty and fail.  Rows without a host are judged on their own.
    Repeated rows count and are judged each on its own.
    """
    measured = saved(measure(docs, id_col, text_col, host_col), "measures")
    rejected = host_rates(measured).where(F.col("failure_rate") > worst_rate).select(
        "host", F.lit(True).alias("rejected"))
    rejected = saved(rejected, "rejected-hosts")
    joined = measured.join(maybe_broadcast(rejected, rejected.count()), "host", "left")
    host_rejected = F.coalesce("rejected", F.lit(False))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), host_rejected.alias("host_rejected"),
        (~base_failed() & ~host_rejected).alias("kept"))
