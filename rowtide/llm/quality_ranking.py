"""A quality score learnt from preferences between documents (Bradley-Terry).

A document labelled good is preferred to one labelled bad.  The chance that the first of a pair
wins is the logistic function of the difference of their scores, and the score is linear in the
documents' features, so fitting is logistic regression on feature differences.  Preferences fix
the order of scores but no zero point: the cut between bad and good is the score quantile that
parts the labelled documents best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.labelled import chosen
from rowtide.llm.saved import saved
from rowtide.llm.text_statistics import COUNTS, shares, text_counts
from rowtide.sources.tables import read_table


@dataclass
class Ranking:
    """Feature scaling, weights and the score at which good and bad documents part."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return _bent((features - self.center) / self.scale) @ self.weights

    def score(self, features: np.ndarray, at_cut: float) -> np.ndarray:
        """Scores from 0 to 1 that rise with the raw score and are ``at_cut`` at the cut."""
        z = (self.raw(features) - self.cut) / self.spread + np.log(at_cut / (1 - at_cut))
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _bent(z: np.ndarray) -> np.ndarray:
    """Both the value and its distance from the usual, so that too much and too little can hurt."""
    z = np.clip(z, -8, 8)
    return np.concatenate([z, np.abs(z), np.minimum(np.abs(z), 1)], axis=1)


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = 40_000,
                steps: int = 400, ridge: float = 1e-3, seed: int = 0) -> Ranking:
    """Fit weights on random (good, bad) pairs and choose the cut.

    With only one kind of label there is no preference: all weights are 0 and every document
    scores above the cut if the label is good, below it if bad.
    """
    center = np.median(features, axis=0) if len(features) else np.zeros(features.shape[1])
    scale = (features.std(axis=0) if len(features) else np.zeros(features.shape[1])) + 1e-6
    x = _bent((features - center) / scale)
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(x.shape[1])
    if not len(best) or not len(worst):
        return Ranking(center, scale, weights, 5.0 if len(worst) else -5.0, 1.0)
    rng = np.random.default_rng(seed)
    difference = x[rng.choice(best, pairs)] - x[rng.choice(worst, pairs)]
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):  # Adam
        lose = 1 / (1 + np.exp(np.clip(difference @ weights, -40, 40)))
        gradient = ridge * weights - difference.T @ lose / pairs
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.05 * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    raw = x @ weights
    quantiles = np.unique(np.quantile(raw, np.linspace(0, 1, 501)))
    middle = (quantiles[1:] + quantiles[:-1]) / 2 if len(quantiles) > 1 else quantiles
    balance = [(raw[good] >= q).mean() + (raw[~good] < q).mean() for q in middle]
    at_best = middle[np.isclose(balance, max(balance))]
    return Ranking(center, scale, weights, float(np.median(at_best)),
                   float(max(raw.std(), 1e-6)) / 3)


def quality_scores(counts: DataFrame, labelled: DataFrame, threshold: float = 0.3,
                   most_labelled: int = 20_000) -> DataFrame:
    """Add ``score`` and ``predicted`` to a table of text counts.

    ``labelled`` has ``doc_id`` and a 0/1 ``quality`` to learn from; rows with a null label are
    left out, and about ``most_labelled`` rows at most, chosen by a hash of the id, are used.  Every
    row of ``counts`` is scored.
    """
    known = chosen(labelled.where("quality is not null").select("doc_id", "quality"), most_labelled)
    sample = counts.join(F.broadcast(known), "doc_id").toPandas().sort_values("doc_id")
    ranking = fit_ranking(shares({c: sample[c].to_numpy() for c in COUNTS}),
                          sample["quality"].to_numpy().astype(int) == 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["score"] = ranking.score(shares({c: rows[c].to_numpy() for c in COUNTS}), threshold)
            rows["predicted"] = (rows["score"] >= threshold).astype("int32")
            yield rows

    return counts.mapInPandas(score, counts.withColumn("score", F.lit(0.0))
                              .withColumn("predicted", F.lit(0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; labels of a fifth of the ids are held out for checking."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    counts = saved(text_counts(read_table(spark, folder, "documents")))
    learn = read_table(spark, folder, "labels").where(~held_out)
    return quality_scores(counts, learn).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
