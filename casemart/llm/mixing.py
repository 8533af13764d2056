"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

A source's target is a share of the mix by its weight, but at most twice its
size; what a capped source leaves is shared again among the others.  Every
document of a source is expected ``target / size`` times.  The expected copies
are summed along the source in order of document size, and one random offset
is added.  A document is emitted once for each whole number its part of the sum
crosses.  As the order follows size, the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm.tables import WORD_PATTERN, saved, text_or_empty
from casemart.operators.lookups import maybe_broadcast

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_COPIES = 2
SALTS = 64
REPEATS_AT_ONCE = 65_536


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources given as (source, source_size).

    Sources in code-point order, null last, weigh 3, 1, 2 and again.  The
    common rate per weight rises until the capped and the other sources
    together reach the mix; each pass settles at least one source.
    """
    # One row per source: a short list, whatever the number of documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), F.pmod(place - 1, F.lit(len(WEIGHTS))) + 1)
    weighed = saved(sizes.withColumn("weight", weight), "sources")
    most = F.col("source_size") * float(MOST_COPIES)
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * MIX_SHARE
    rate = 0.0
    while True:
        above = most <= F.col("weight") * rate
        capped, weights = weighed.agg(
            F.coalesce(F.sum(F.when(above, most)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))).first()
        if not weights or (total - capped) / weights <= rate:
            break
        rate = (total - capped) / weights
    return weighed.withColumn("target", F.least(most, F.col("weight") * rate))


def mix(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """(id, source, digest, size, source_size, target, copies, taken) of every row of ``docs``.

    ``size`` is the number of words, zero for null texts; ``taken`` is the
    words the mix takes, repeats counted, at most twice the size.  Repeated
    rows are sampled each on its own.  The result depends on the rows and the
    seed only, not on how the rows are stored or dealt, so reruns agree.
    """
    text = text_or_empty(text_col)
    sized = saved(docs.groupBy(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        F.xxhash64(text).alias("digest")).agg(F.count(F.lit(1)).alias("rows")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")))

    # Within a source the order is by size class, then salt, then size.  Each
    # of these parts is numbered on its own and starts where the last one ends.
    part = ["source", "class", "salt"]
    dealt = sized.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4)).withColumn(
        "salt", F.pmod(F.xxhash64("id", "digest"), F.lit(SALTS)))
    parts = dealt.groupBy(*part).agg(F.sum("rows").alias("n"))
    before = Window.partitionBy("source").orderBy("class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    up_to = Window.partitionBy(*part).orderBy("size", "id", "digest").rowsBetween(Window.unboundedPreceding, 0)
    numbered = dealt.withColumn("end", F.sum("rows").over(up_to))
    keys = [numbered[k].eqNullSafe(starts[k]) for k in part]
    both = numbered.join(starts, keys[0] & keys[1] & keys[2]).drop(*[starts[k] for k in part])

    # Repeated rows get a place each, in runs short enough for one array.
    run = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(REPEATS_AT_ONCE).cast("long")))
    each = F.explode(F.sequence(F.col("run") + 1, F.least(F.col("run") + REPEATS_AT_ONCE, F.col("rows"))))
    both = both.withColumn("run", run).withColumn("repeat", each)

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    last = F.col("before") + F.col("end") - F.col("rows") + F.col("repeat")
    crossed = F.floor(last * copies + offset) - F.floor((last - 1) * copies + offset)
    return both.withColumn("copies", F.least(crossed, F.lit(MOST_COPIES)).cast("long")).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "digest", "size", "source_size", "target",
        "copies", (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them: not at all, once or twice.

    Rows that share id, source and text are taken equally often.
    """
    taken = saved(mix(docs, seed, id_col, text_col, source_col).groupBy(
        F.col(id_col).alias("at"), F.col(source_col).alias("from"), F.col("digest").alias("of")).agg(
        F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0"), "taken")
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.xxhash64(text_or_empty(text_col)).alias("digest"))
    same = (F.col("id").eqNullSafe(F.col("at")) & F.col("source").eqNullSafe(F.col("from"))
            & (F.col("digest") == F.col("of")))
    found = whole.join(maybe_broadcast(taken, taken.count()), same)
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
