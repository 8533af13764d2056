"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents that
it keeps; the last returns the pieces of the packed sequences.  ``run`` writes
each result to the shared folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import jobs, mixing, near_duplicates, packing, quality, token_counts
from casemart.llm.tables import read, saved


def whole(docs: DataFrame) -> DataFrame:
    """The texts, with all columns apart in ``row``, where no new column can replace one."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.fit_toxicity(docs, read(spark, folder, "labels"))
    return model.score(whole(docs)).where(F.col("score") < jobs.DECISION).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules do not reject."""
    rules = jobs.fit_quality(docs, read(spark, folder, "labels"))
    return quality.score(whole(docs), rules).where(F.col("score") >= jobs.DECISION).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, none or up to two times."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the packed training sequences."""
    return packing.pack(docs, token_counts.definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near-dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
