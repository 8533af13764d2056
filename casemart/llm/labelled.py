"""Labelled training rows for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.tables import saved, text_or_empty

# Most labelled documents that a classifier is fitted on.
TRAINING_ROWS = 20_000
# Share of them that the rarer label fills if it can, however rare it is.
RARE_SHARE = 0.1


def weighted(train: DataFrame) -> DataFrame:
    """``train`` with a column ``weight``, 1 where it brings none."""
    return train if "weight" in train.columns else train.withColumn("weight", F.lit(1.0))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int = TRAINING_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label, weight) of at most ``rows`` labelled documents that are not held out.

    The rows are picked by a hash of their ids, from each label by its share,
    but of the rarer one at least ``RARE_SHARE`` of all if there are as many.
    ``weight`` is the number of labelled documents that a row stands for.  Labels
    are 1 above zero and else 0.  Null labels count as none; of several labels
    for one id the highest holds, and of several texts each.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~held_out).groupBy(
        F.col(id_col).alias("id")).agg((F.max(label) > 0).cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rare = min(counts, key=counts.get, default=0.0)
    of_rare = min(counts.get(rare, 0), int(rows * max(RARE_SHARE, counts.get(rare, 0) / max(1, sum(counts.values())))))
    picked = known.withColumn("weight", F.lit(1.0)).limit(0)
    for value, count in counts.items():
        n = of_rare if value == rare else min(count, rows - of_rare)
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(n)
        picked = picked.unionByName(some.withColumn("weight", F.lit(count / max(1, n))))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return saved(texts.join(F.broadcast(picked), "id"), "labelled")
