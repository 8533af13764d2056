"""Documents and lines that are, word for word, a known licence text or notice.

A text is brought to a canonical form: lower case, no copyright lines, no
punctuation, one spelling where licences vary.  The digest of the whole
canonical text is then looked up among the digests of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.licence_texts import LICENCES
from casemart.llm.tables import text_or_empty

# Spellings that licence guidelines treat as equal, the second form being kept.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "labour": "labor", "licence": "license", "licenced": "licensed", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "wilfull",
}


# A line that opens with a copyright claim, or says no more than that all rights are reserved.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:copyright\s*(?:\(c\)|©|[\d<\[{])|©|all rights reserved[^\p{L}\n]*$)[^\n]*$")


def canonical(text: Column) -> Column:
    """Words of ``text`` in canonical form, one space between them."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    spelling = F.create_map(*[F.lit(x) for pair in EQUIVALENT.items() for x in pair])
    return F.array_join(F.transform(words, lambda w: F.coalesce(spelling[w], w)), " ")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, licences: tuple[tuple[str, str], ...] = LICENCES) -> DataFrame:
    """(digest, licence) of every known text; of equal texts the first name stays."""
    table = spark.createDataFrame(licences, "licence string, text string")
    return table.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chars, text_digest, licence, line_licences) of every row of ``docs``.

    ``licence`` names the licence that the whole text is, else null;
    ``line_licences`` lists those that whole lines of it are, without repeats.
    Null and empty texts match nothing.  ``known`` is (digest, licence), one
    row for each digest; being a list of licences it is small.
    """
    text = text_or_empty(text_col)
    whole = F.struct(F.lit(True).alias("whole"), digest(text).alias("digest"))
    lines = F.transform(F.array_distinct(F.split(text, r"\r?\n")),
                        lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.char_length(text).cast("long").alias("n_chars"), F.concat(F.array(whole), lines).alias("parts"))
    parts = rows.select("row", "id", "n_chars", F.explode("parts").alias("part"))
    named = parts.select("row", "id", "n_chars", "part.*").join(F.broadcast(known), "digest", "left")
    return named.groupBy("row", "id", "n_chars").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
    ).drop("row").withColumnRenamed("id", id_col)
