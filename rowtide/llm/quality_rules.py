"""Quality rules joined with an isolation forest over rule statistics.

A tree of the forest splits a small sample at random values of random features until rows stand
alone.  Unusual rows stand alone after few splits, so a short mean path marks an anomaly.  The
path length below which a document is rejected comes from all labelled rows.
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
from rowtide.llm.text_statistics import COUNTS, text_counts
from rowtide.sources.tables import read_table


def rule_statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the rules look at: shares of symbols and capitals, of words that repeat the one
    before, and of words that are one symbol.  Texts people write have little of any."""
    words = np.maximum(counts["n_words"], 1)
    letters = np.maximum(counts["word_chars"], 1)
    return np.stack([counts["n_symbols"] / letters, counts["n_upper"] / letters,
                     counts["n_stutters"] / words, counts["n_bare_symbols"] / words], axis=1)


def usual_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
    n = np.asarray(n, float)
    safe = np.maximum(n, 2)
    return np.where(n <= 1, 0.0, 2 * (np.log(safe - 1) + 0.5772156649) * (n > 2)
                    + (n == 2) - 2 * (safe - 1) / safe * (n > 2))


@dataclass
class Forest:
    """Trees as arrays: node i splits at ``value[i]`` of ``feature[i]`` into 2i + 1 and 2i + 2."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over the trees."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(path) + 1)) - 1):
                inner = feature[node] >= 0
                right = rows[everyone, feature[node]] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return total / max(len(self.path), 1)


def fit_forest(rows: np.ndarray, trees: int = 200, sample: int = 256, depth: int = 8,
               seed: int = 0) -> Forest:
    """Grow isolation trees; each sees ``sample`` rows drawn at random."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1)
    value, path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees if len(rows) else 0):
        waiting = [(0, 0, rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)])]
        while waiting:
            node, level, part = waiting.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            wide = np.flatnonzero(high > low)
            if level == depth or not len(wide):
                path[t, node] = level + usual_path(len(part))
                continue
            f = rng.choice(wide)
            at = rng.uniform(low[f], high[f])
            right = part[:, f] >= at
            if right.all():  # the draw fell on the smallest value
                at = np.nextafter(low[f], high[f])
                right = part[:, f] >= at
            feature[t, node], value[t, node] = f, at
            waiting += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
    return Forest(feature, value, path)


def least_path(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float) -> float:
    """The cut that rejects most bad rows while it loses at most ``most_lost`` of the good.

    ``good`` and ``bad`` count the rows with each of the ascending ``paths``.
    """
    if not good.sum() or not bad.sum():
        return -1.0
    candidates = np.concatenate([[-1.0], (paths[1:] + paths[:-1]) / 2])
    lost = (np.cumsum(good) - good) / good.sum()
    caught = (np.cumsum(bad) - bad) / bad.sum()
    return float(candidates[np.argmax(np.where(lost <= most_lost, caught - lost, -1))])


def rule_verdicts(documents: DataFrame, labels: DataFrame, trees: int = 200, tree_rows: int = 256,
                  most_lost: float = 0.005) -> DataFrame:
    """Per document: text counts, ``base_failed``, ``path`` and ``kept``.

    The base rules reject texts under 20 words and texts of which over 30 % lies in repeated
    eight-word windows.  Each of the forest's ``trees`` sees ``tree_rows`` rows, drawn from all
    labelled ones; the cut is chosen on every labelled row, and ``most_lost`` is the share of good
    rows that it may reject.  Null and empty texts have no words and fail.  Without labels of both
    kinds the forest rejects nothing.
    """
    counts = saved(text_counts(documents))
    known = saved(counts.where("n_words >= 20").join(
        labels.where("quality is not null").select("doc_id", "quality"), "doc_id"))
    drawn = chosen(known, trees * tree_rows).toPandas().sort_values("doc_id")
    forest = fit_forest(rule_statistics({c: drawn[c].to_numpy() for c in COUNTS}), trees, tree_rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            paths = forest.paths(rule_statistics({c: rows[c].to_numpy() for c in COUNTS}))
            # Steps of a thousandth of a split keep the table of paths small.
            yield pd.DataFrame({"path": np.round(paths, 3), "good": rows["quality"].astype(int) == 1})

    paths = (known.mapInPandas(measure, "path double, good boolean").groupBy("path")
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
             .toPandas().sort_values("path"))
    cut = least_path(paths["path"].to_numpy(), paths["good"].to_numpy(), paths["bad"].to_numpy(), most_lost)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["base_failed"] = (rows["n_words"] < 20) | (
                100 * rows["n_repeat_words"] > 30 * rows["n_words"])
            rows["path"] = forest.paths(rule_statistics({c: rows[c].to_numpy() for c in COUNTS}))
            rows["kept"] = ~rows["base_failed"] & (rows["path"] >= cut)
            yield rows

    return counts.mapInPandas(judge, counts.withColumns({
        "base_failed": F.lit(True), "path": F.lit(0.0), "kept": F.lit(True)}).schema)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return rule_verdicts(read_table(spark, folder, "documents"),
                         read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
