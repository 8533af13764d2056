"""Toxicity scores: boosted trees over dense features of whole texts, calibrated by isotonic regression.

The features are densities of insults, from a short list and from word
beginnings that the labelled texts show to be telling, how near they stand to a
second person, and rates of capitals, punctuation and disguised spelling.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm.labelled import weighted
from casemart.llm.tables import saved, text_or_empty
from casemart.llm.text_statistics import statistics

# Common insults in four languages.
INSULTS = frozenset((
    "asshole", "bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot",
    "idiots", "imbecile", "jerk", "loser", "losers", "moron", "morons", "pathetic", "pig", "scum", "stupid", "trash",
    "ugly", "vermin", "worthless",
    "arschloch", "depp", "dumm", "dummkopf", "ekelhaft", "schwein", "trottel", "versager", "widerlich",
    "abruti", "connard", "crétin", "débile", "imbécile", "minable", "ordure", "salaud",
    "asqueroso", "basura", "cerdo", "estúpido", "idiota", "imbécil", "inútil", "payaso",
))
SECOND_PERSON = frozenset((
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "ton", "vous",
    "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros", "eres",
))
DISGUISE = str.maketrans("01345@$!", "oieasasi")
WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"\b[^\W\d_]+[0134578@$*!]+[^\W\d_]+\b")

BEGINNINGS = (4, 5, 7)
MARKERS = 300
MARKER_TEXTS = 4
MARKER_LIFT = 10.0
NEAR_WORDS = 5
FOLDS = 2


def beginnings(words: Iterable[str]) -> set[str]:
    return {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


def features(text: str, markers: dict[str, float]) -> list[float]:
    """Feature values of one text; ``markers`` maps word beginnings to weights."""
    words = WORDS.findall(text.lower())
    n = max(1, len(words))
    counts = Counter(words)
    insults = {w: c for w, c in counts.items() if w in INSULTS}
    telling = {w: m for w in counts if (m := max((markers.get(w[:k], 0.0) for k in BEGINNINGS), default=0.0)) > 0}
    disguised = DISGUISED.findall(text)
    hidden = sum(w.lower().translate(DISGUISE) in INSULTS for w in disguised)
    near = 0
    if insults or telling:
        addressed = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        hits = np.array([i for i, w in enumerate(words) if w in insults or w in telling])
        if len(addressed):
            place = np.searchsorted(addressed, hits)
            after = np.abs(addressed[np.minimum(place, len(addressed) - 1)] - hits)
            before = np.abs(addressed[np.maximum(place - 1, 0)] - hits)
            near = int((np.minimum(after, before) <= NEAR_WORDS).sum())
    return [
        sum(insults.values()) / n, float(len(insults)), sum(counts[w] for w in telling) / n, float(len(telling)),
        sum(m * counts[w] for w, m in telling.items()) / n, max(telling.values(), default=0.0), near / n,
        len(disguised) / n, float(hidden), *statistics(text),
    ]


def find_markers(train: DataFrame) -> list[dict[str, float]]:
    """Word beginnings that toxic texts hold far more often, with their log ratios.

    One set for each fold of the training rows, learnt from the other rows
    only, and a last one learnt from all.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, label, fold in zip(batch["text"], batch["label"], batch["fold"]):
                seen.update((b, int(label), int(fold)) for b in beginnings(set(WORDS.findall(text.lower()))))
            yield pd.DataFrame([(*k, c) for k, c in seen.items()], columns=["term", "label", "fold", "n"])

    totals = {(int(r["label"]), r["fold"]): r["count"] for r in train.groupBy("label", "fold").count().collect()}
    cells = [(label, fold) for label in (0, 1) for fold in range(FOLDS)]
    counted = train.select("text", "label", "fold").mapInPandas(count, "term string, label int, fold int, n long")
    table = saved(counted.groupBy("term").agg(*[
        F.sum(F.when((F.col("label") == a) & (F.col("fold") == b), F.col("n")).otherwise(0)).alias(f"n{a}{b}")
        for a, b in cells]), "beginnings")
    out = []
    for left_out in [*range(FOLDS), None]:
        used = [f for f in range(FOLDS) if f != left_out]
        sums = [sum((F.col(f"n{label}{f}") for f in used), F.lit(0)) for label in (0, 1)]
        of = [sum(totals.get((label, f), 0) for f in used) + 1.0 for label in (0, 1)]
        lift = ((sums[1] + 0.5) / of[1]) / ((sums[0] + 0.5) / of[0])
        best = table.where((sums[1] >= MARKER_TEXTS) & (lift >= MARKER_LIFT)).select(
            "term", F.log(lift).alias("weight"), sums[1].alias("n")).orderBy(
            (F.col("weight") * F.log1p("n")).desc(), "term").limit(MARKERS)
        out.append({r["term"]: r["weight"] for r in best.collect()})
    return out


def _features_column(markers: list[dict[str, float]], text, fold):
    def run(texts: pd.Series, folds: pd.Series) -> pd.Series:
        return pd.Series([features(t, markers[f]) for t, f in zip(texts, folds)])

    return array_to_vector(F.pandas_udf(run, "array<double>")(text, fold))


class ToxicityModel:
    """Markers, trees and calibration, fitted on labelled texts."""

    def __init__(self, markers: dict[str, float], trees: GBTClassificationModel | None,
                 calibration: IsotonicRegressionModel | None, rate: float):
        self.markers, self.trees, self.calibration, self.rate = markers, trees, calibration, rate

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with a column ``score`` from 0 to 1; null texts count as empty."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(float(self.rate)))
        vector = _features_column([self.markers], text_or_empty(text_col), F.lit(0))
        kept = [c for c in docs.columns if c != "score"]
        rows = docs.select(F.struct(*kept).alias("row"), vector.alias("features"))
        return _calibrated(self.trees.transform(rows), self.calibration).select("row.*", "score")


def _calibrated(predicted: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """Column ``score``: the calibrated probability, equal steps of it ordered by the trees' own."""
    raw = predicted.withColumn("raw", vector_to_array("probability")[1]).drop("prediction")
    steps = calibration.transform(raw)
    return steps.withColumn("score", F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), 0.98 * F.col("prediction") + 0.02 * F.col("raw"))))


def fit(train: DataFrame, trees: int = 20, depth: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit on rows (id, text, label) and perhaps weight, a bounded table.

    Three quarters of the rows of each label fit the trees and the rest the
    calibration; fewer than four rows do both.  Without rows of both labels
    every score is the share of toxic rows.
    """
    folded = weighted(train).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
    seen = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(seen) < 2:
        return ToxicityModel({}, None, None, seen.get(1.0, 0) / max(1, sum(seen.values())))
    markers = find_markers(folded)
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id", F.lit(seed)), "id"))
    rows = saved(folded.select(
        "label", "weight", place.alias("place"),
        vector_to_array(_features_column(markers, F.col("text"), F.col("fold"))).alias("values")),
        "features").select("label", "weight", "place", array_to_vector("values").alias("features"))
    few = max(seen.values()) < 4
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, subsamplingRate=0.8, seed=seed,
                          weightCol="weight").fit(rows.where(F.lit(few) | (F.col("place") % 4 > 0)).coalesce(4))
    held = model.transform(rows.where(F.lit(few) | (F.col("place") % 4 == 0))).select(
        "label", "weight", vector_to_array("probability")[1].alias("raw")).coalesce(1)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(held)
    return ToxicityModel(markers[-1], model, calibration, 0.0)
