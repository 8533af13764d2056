"""Quality scores by a sparse ensemble of rules, compiled into Spark columns.

Small boosted trees are fitted on statistics of labelled texts.  Every path
from a root to a node is a rule, a conjunction of comparisons.  A logistic
regression with a lasso penalty keeps the rules that carry weight.  What is
left is a short readable formula over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.labelled import weighted
from casemart.llm.tables import saved, text_or_empty
from casemart.llm.text_statistics import NAMES, statistics

# A comparison: statistic, threshold, and whether it lies above it.
Condition = tuple[str, float, bool]


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules and the intercept of their logistic sum."""

    intercept: float
    rules: tuple[tuple[frozenset[Condition], float], ...]

    def score(self) -> Column:
        """The score as a column over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset[Condition]) -> Column:
    """Whether every comparison of the rule is true."""
    out = F.lit(True)
    for name, threshold, above in sorted(rule):
        out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return out


def with_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` as a struct ``row``, and the statistics of every text."""

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=list(NAMES), dtype="float64")

    values = F.pandas_udf(run, ", ".join(f"{n} double" for n in NAMES))(text_or_empty(text_col))
    return docs.select(F.struct(*keep).alias("row"), values.alias("values")).select("row", "values.*")


def paths(node, above: frozenset[Condition] = frozenset()) -> list[frozenset[Condition]]:
    """The rules of all nodes below ``node`` of a fitted tree.

    Of several bounds on one statistic in the same direction the tightest holds.
    """
    if node.subtreeDepth() == 0:
        return []
    name, threshold = NAMES[node.split().featureIndex()], float(node.split().threshold())
    out = []
    for child, side in ((node.leftChild(), False), (node.rightChild(), True)):
        same = [t for n, t, s in above if n == name and s == side]
        bound = (max if side else min)([*same, threshold])
        rule = frozenset(c for c in above if (c[0], c[2]) != (name, side)) | {(name, bound, side)}
        out += [rule, *paths(child, rule)]
    return out


def fit(train: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 3) -> QualityRules:
    """Fit on rows (id, text, label) and perhaps weight, a bounded table.

    Without rows of both labels every score is the share of good rows, and
    without any rows it is 1, as nothing speaks against a text.
    """
    rows = saved(with_statistics(weighted(train), keep=("label", "weight")).select("row.*", *NAMES), "statistics")
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return QualityRules(-50.0 if 0.0 in seen else 50.0, ())
    rows = rows.coalesce(4)
    ready = VectorAssembler(inputCols=list(NAMES), outputCol="features").transform(rows)
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, subsamplingRate=0.7, seed=seed,
                            weightCol="weight").fit(ready)
    found = dict.fromkeys(rule for tree in boosted.trees for rule in paths(tree._call_java("rootNode")))
    rules = sorted(found, key=lambda rule: (len(rule), sorted(rule)))
    marks = rows.select("label", "weight", F.array(*[holds(r).cast("double") for r in rules]).alias("marks"))
    marks = saved(marks, "rules").coalesce(4)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60,
                               weightCol="weight")
    model = lasso.fit(marks.select("label", "weight", array_to_vector("marks").alias("features")))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return QualityRules(float(model.intercept), tuple((r, w) for r, w in weights if w))


def score(docs: DataFrame, rules: QualityRules, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; null texts count as empty."""
    kept = tuple(c for c in docs.columns if c != "score")
    return with_statistics(docs, text_col, kept).select("row.*", rules.score().alias("score"))
