"""Risk model: the chance that a confirmed case dies of COVID-19.

A logistic regression (Spark ML, trained with distributed tree aggregation)
on the flat age, sex and the six comorbidity texts.  Features are built with
built-in expressions; the fitted pipeline is saved with its feature list so
the same columns are used when scoring.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.ages import flat_band_of
from casemart.vocabulary import AGE_COL, COMORBIDITY_COLS, LINE_COL, SEX_COL

NUMERIC_FEATURES = ("idade", "idade_quadrado", "sexo_m", "sexo_f") + tuple(
    f"com_{c[len('Comorbidade'):].lower()}" for c in COMORBIDITY_COLS
)
BAND_FEATURE = "faixa_vetor"
FEATURES = NUMERIC_FEATURES + (BAND_FEATURE,)


def is_holdout(line: Column) -> Column:
    """Rows held out for scoring: line ids divisible by 5."""
    return (line % 5) == 0


def case_features(flat: DataFrame) -> DataFrame:
    """Confirmed cases aged 0 to 119 with the model's features and the label ``flag_obito``."""
    cases = flat.where((F.col("flag_confirmado") == 1) & flat_band_of(F.col(AGE_COL)).isNotNull())
    sex = F.upper(F.trim(F.col(SEX_COL)))
    comorbidity = {}
    for c, name in zip(COMORBIDITY_COLS, NUMERIC_FEATURES[4:]):
        value = F.upper(F.trim(F.col(c))) if c in flat.columns else F.lit(None)
        comorbidity[name] = F.when(value == F.lit("SIM"), 1.0).otherwise(0.0)
    age = F.col(AGE_COL).cast("double")
    return cases.select(
        F.col(LINE_COL),
        F.col("flag_obito").cast("double").alias("flag_obito"),
        age.alias("idade"),
        (age * age / F.lit(100.0)).alias("idade_quadrado"),
        F.least(F.floor(age / 10), F.lit(8)).cast("double").alias("faixa_indice"),
        F.when(sex.isin("M", "MASCULINO"), 1.0).otherwise(0.0).alias("sexo_m"),
        F.when(sex.isin("F", "FEMININO"), 1.0).otherwise(0.0).alias("sexo_f"),
        *[v.alias(k) for k, v in comorbidity.items()],
    )


def death_risk_pipeline(reg_param: float = 1e-4, max_iter: int = 100) -> Pipeline:
    encoder = OneHotEncoder(inputCols=["faixa_indice"], outputCols=[BAND_FEATURE], dropLast=False,
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="flag_obito", regParam=reg_param,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[encoder, assembler, lr])


def train_death_risk(cases: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on feature rows from :func:`case_features`."""
    return death_risk_pipeline(**params).fit(cases)


def score_death_risk(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """``linha`` and ``probabilidade`` (of death) for each feature row, in [0, 1]."""
    scored = model.transform(cases)
    return scored.select(LINE_COL, vector_to_array(F.col("probability"))[1].alias("probabilidade"))


def save_model(model: PipelineModel, path: str, spark: SparkSession,
               features: Sequence[str] = FEATURES) -> None:
    """Save the fitted pipeline and, beside it, the feature list it expects."""
    model.save(path)
    meta = json.dumps({"features": list(features), "label": "flag_obito"})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(f"{path}/features")


def load_feature_list(spark: SparkSession, path: str) -> list[str]:
    """The feature list saved with a model by :func:`save_model`."""
    return json.loads(spark.read.text(f"{path}/features").first()[0])["features"]


def death_risk_model(flat: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on cases whose line is not held out, score every held-out case (repeats included)."""
    cases = case_features(flat)
    model = train_death_risk(cases.where(~is_holdout(F.col(LINE_COL))))
    if model_path:
        save_model(model, model_path, flat.sparkSession)
    return score_death_risk(model, cases.where(is_holdout(F.col(LINE_COL))))
