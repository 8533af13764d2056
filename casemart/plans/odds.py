"""How much each comorbidity raises the odds that a confirmed case dies, at equal profile and other comorbidities.

The model gives every patient profile a term of its own, however many there
are.  Facts are first added up to one row per profile and combination of
comorbidities.  For given comorbidity terms the best term of a profile follows
from its own rows, so the driver only ever sees sums over all profiles: six
slopes and a six-by-six curvature for each step of Newton's method.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.plans.star import Tables
from casemart.vocabulary import COMORBIDITY_DIM_COLS, COMORBIDITY_LABELS, DIM_COMORBIDITY, FACT, YES

STEPS = 40
HALVINGS = 80
# Curvature below which a direction has no maximum: about a millionth of one case.
FLAT = 1e-6
INTERVAL = 1.96


def profile_terms(rows: pd.DataFrame, given: np.ndarray) -> np.ndarray:
    """For every row the term of its profile that makes expected deaths equal the deaths there were."""
    place, profiles = pd.factorize(rows["sk_perfil"])
    n, deaths = rows["n"].to_numpy(), np.bincount(place, rows["deaths"], len(profiles))
    reach = np.abs(given).max() + math.log(n.sum() + 1) + 1
    low, high = np.full(len(profiles), -reach), np.full(len(profiles), reach)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        few = np.bincount(place, n / (1 + np.exp(-(middle[place] + given))), len(profiles)) < deaths
        low, high = np.where(few, middle, low), np.where(few, high, middle)
    return ((low + high) / 2)[place]


def slopes(cells: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log-likelihood in the comorbidity terms, at the best profile terms."""
    k = len(terms)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One partition's sums over profiles and comorbidities, not facts.
        rows = pd.concat([b for b in batches if len(b)] or [pd.DataFrame()])
        if not len(rows):
            return
        has = rows[list(COMORBIDITY_DIM_COLS)].to_numpy(dtype=float)
        given = has @ terms
        odds = np.exp(-(profile_terms(rows, given) + given))
        expected = rows["n"].to_numpy() / (1 + odds)
        weight = expected * odds / (1 + odds)
        place, profiles = pd.factorize(rows["sk_perfil"])
        shared = np.stack([np.bincount(place, weight * x, len(profiles)) for x in has.T])
        total = np.maximum(np.bincount(place, weight, len(profiles)), 1e-300)
        curve = (has * weight[:, None]).T @ has - (shared / total) @ shared.T
        slope = has.T @ (rows["deaths"].to_numpy() - expected)
        yield pd.DataFrame({"at": range(k + k * k), "value": np.concatenate([slope, curve.ravel()])})

    sums = cells.mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(k + k * k)
    for row in sums:
        found[row["at"]] = row["value"]
    return found[:k], found[k:].reshape(k, k)


def fit(cells: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms of greatest likelihood and their standard errors; NaN where no finite value is best."""
    terms = np.zeros(len(COMORBIDITY_DIM_COLS))
    slope, curve = slopes(cells, terms)
    for _ in range(STEPS):
        step = np.linalg.pinv(curve, rcond=1e-12, hermitian=True) @ slope
        # A term without a maximum grows by about one a step until its curvature is gone.
        terms = terms + step / max(1.0, np.abs(step).max())
        slope, curve = slopes(cells, terms)
        if np.abs(step).max() < 1e-9:
            break
    values, directions = np.linalg.eigh(curve)
    flat = values < FLAT
    fixed = (np.abs(directions[:, flat]) < 1e-3).all(axis=1)
    inverse = (directions[:, ~flat] / values[~flat]) @ directions[:, ~flat].T
    return np.where(fixed, terms, np.nan), np.where(fixed, np.sqrt(np.maximum(np.diag(inverse), 0)), np.nan)


def comorbidity_death_odds(tables: Tables) -> DataFrame:
    """Six rows: cases and deaths with each comorbidity, its odds ratio and the 95 % interval.

    The three are null where the facts don't fix one finite value: nobody, or
    everybody, has the comorbidity; all or none of them die; or it always comes
    with another one.
    """
    facts = tables[FACT].where("flag_confirmado = 1").groupBy("sk_perfil", "sk_como").agg(
        F.count(F.lit(1)).alias("n"), F.sum("flag_obito_covid").alias("deaths"))
    flags = tables[DIM_COMORBIDITY].select(
        "sk_como", *[(F.col(c) == YES).cast("int").alias(c) for c in COMORBIDITY_DIM_COLS])
    cells = facts.join(flags, "sk_como").groupBy("sk_perfil", *COMORBIDITY_DIM_COLS).agg(
        F.sum("n").alias("n"), F.sum("deaths").alias("deaths"))
    counts = cells.agg(*[F.sum(F.col(c) * F.col(v)).alias(f"{c}_{v}") for c in COMORBIDITY_DIM_COLS
                         for v in ("n", "deaths")]).first()
    # Where all or none die, a profile says nothing about comorbidities.
    telling = cells.groupBy("sk_perfil").agg(F.sum("n").alias("all"), F.sum("deaths").alias("dead")).where(
        "dead > 0 and dead < all").select("sk_perfil")
    cells = cells.join(telling, "sk_perfil").repartition("sk_perfil").persist()
    try:
        terms, errors = fit(cells)
    finally:
        cells.unpersist()
    rows = []
    for label, c, term, error in zip(COMORBIDITY_LABELS, COMORBIDITY_DIM_COLS, terms.tolist(), errors.tolist()):
        ratios = [None] * 3 if math.isnan(term) else [
            math.exp(term + z * error) for z in (0, -INTERVAL, INTERVAL)]
        rows.append((label, counts[f"{c}_n"] or 0, counts[f"{c}_deaths"] or 0, *ratios))
    return tables[FACT].sparkSession.createDataFrame(
        rows, "comorbidade string, casos long, obitos long, razao_chances double, inferior double, superior double")
