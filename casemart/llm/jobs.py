"""Corpus jobs: each takes a Spark session and a folder of tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import (
    ball_tree, host_rules, language_model, licences, mixing, near_duplicates, packing, quality, simhash, token_counts,
    toxicity, vector_codes,
)
from casemart.llm.labelled import training_rows
from casemart.llm.tables import held_out, read, saved
from casemart.operators.lookups import maybe_broadcast

# Score from which a document counts as toxic, or as good.
DECISION = 0.3


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on labelled rows outside the held-out quarter."""
    return toxicity.fit(training_rows(docs, labels, "toxic", held_out("doc_id", 4, 2)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityRules:
    """Fit on labelled rows outside the held-out fifth."""
    return quality.fit(training_rows(docs, labels, "quality", held_out("doc_id", 5, 0)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(docs, read(spark, folder, "labels")).score(docs)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, fit_quality(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds one sequence."""
    return token_counts.count_tokens(read(spark, folder, "documents"), token_counts.definition())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, among all vectors."""
    return ball_tree.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack(read(spark, folder, "documents"), token_counts.definition())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence it is, and those its lines are."""
    return licences.scan_licences(read(spark, folder, "documents"), licences.known_digests(spark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def fingerprinted_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, compared."""
    return simhash.fingerprint_edits(read(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them."""
    return language_model.score_documents(read(spark, folder, "documents"), held_out("doc_id", 10, 0))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable vector, its error, that of all vectors of its label, and a digest of the codebooks."""
    found = vector_codes.encode(read(spark, folder, "embeddings"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    coded = saved(found.rows.where("code is not null").select(
        "row.vec_id", "row.label", F.array_join(digits, "").alias("code"), "error"), "codes")
    labels = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    labels = maybe_broadcast(labels.withColumnRenamed("label", "of"), labels.count())
    entries = ",".join(map(str, found.codebooks.ravel().tolist()))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether it is kept beside its host."""
    return host_rules.judge(read(spark, folder, "documents"))
