"""Scoring documents by masked pseudo-likelihood.

A small network sees two words on either side of a masked word and predicts the masked one.  The
sum of the log-probabilities of all words of a document, each masked in turn, is the document's
pseudo-log-likelihood.  Predicting goes in two steps, as usual for large vocabularies: the
network gives the word's class, and the corpus counts give the word within its class.

Everything is learnt from all documents.  Each task trains on its own texts from common weights,
and the weights are averaged by the number of words learnt from, for a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.saved import with_workers
from rowtide.llm.word_arrays import Hasher, Runs, mixed, text_blocks
from rowtide.sources.tables import read_table

SLOTS = 1 << 16  # words are told apart by 16 bits of their hash
CLASSES = 128
FREQUENT = 4000  # this many of the most frequent words have a vector of their own
EMPTY = FREQUENT + CLASSES  # stands for places before the first and after the last word
REACH = (-2, -1, 1, 2)
WIDTH, HIDDEN = 16, 32
SHAPES = {"vectors": (EMPTY + 1, WIDTH), "inner": (len(REACH) * WIDTH, HIDDEN), "inner_bias": (HIDDEN,),
          "outer": (HIDDEN, CLASSES), "outer_bias": (CLASSES,)}


@dataclass
class Vocabulary:
    """For each slot: its class, its chance within the class, and the vector that stands for it."""

    class_of: np.ndarray
    log_share: np.ndarray
    vector_of: np.ndarray


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Classes of near equal weight, from the most frequent words on."""
    counts = counts + 0.5
    order = np.argsort(-counts, kind="stable")
    filled = np.cumsum(counts[order]) - counts[order] / 2
    class_of = np.empty(SLOTS, np.int64)
    class_of[order] = (filled / filled[-1] * (CLASSES - 1e-6)).astype(int).clip(0, CLASSES - 1)
    weight = np.bincount(class_of, counts, CLASSES)
    vector_of = FREQUENT + class_of
    vector_of[order[:FREQUENT]] = np.arange(FREQUENT)
    return Vocabulary(class_of, np.log(counts / weight[class_of]), vector_of)


def first_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: (rng.standard_normal(shape) / np.sqrt(shape[0] if name != "vectors" else 4)
                   * (len(shape) > 1)).astype(np.float32) for name, shape in SHAPES.items()}


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in SHAPES])


def shaped(values: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {name: part.reshape(shape).astype(np.float32)
            for (name, shape), part in zip(SHAPES.items(), np.split(values, ends))}


def word_slots(words: Runs) -> np.ndarray:
    return (words.hash >> np.uint64(48)).astype(np.int64)


def surroundings(words: Runs, slots: np.ndarray, known: Vocabulary) -> np.ndarray:
    """The vectors around each word, within its text."""
    own = known.vector_of[slots]
    out = np.full((len(own), len(REACH)), EMPTY)
    for k, step in enumerate(REACH):
        here, there = slice(max(-step, 0), -step if step > 0 else None), slice(max(step, 0), step if step < 0 else None)
        same = words.row[here] == words.row[there]
        out[here, k] = np.where(same, own[there], EMPTY)
    return out


def forward(weights: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Network input, hidden values and log-probabilities of the classes."""
    x = weights["vectors"][around].reshape(len(around), -1)
    hidden = np.tanh(x @ weights["inner"] + weights["inner_bias"])
    scores = hidden @ weights["outer"] + weights["outer_bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return x, hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def learn(weights: dict[str, np.ndarray], around: np.ndarray, classes: np.ndarray,
          rate: float, batch: int = 256) -> None:
    """One pass of gradient steps over masked words, in place."""
    for k in range(0, len(classes), batch):
        near, right = around[k:k + batch], classes[k:k + batch]
        x, hidden, scores = forward(weights, near)
        wrong = np.exp(scores)
        wrong[np.arange(len(right)), right] -= 1
        wrong *= rate / batch
        back = (wrong @ weights["outer"].T) * (1 - hidden**2)
        into = (back @ weights["inner"].T).reshape(-1, WIDTH)
        weights["outer"] -= hidden.T @ wrong
        weights["outer_bias"] -= wrong.sum(axis=0)
        weights["inner"] -= x.T @ back
        weights["inner_bias"] -= back.sum(axis=0)
        np.subtract.at(weights["vectors"], near.ravel(), into)


def _slot_counts(texts: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(word_slots(Hasher(block).words()), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counts = np.zeros(SLOTS)
    for r in texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[r.slot] = r.n  # one row for each slot at most
    return counts


def _trained(texts: DataFrame, known: Vocabulary, weights: np.ndarray, rate: float, share: float,
             turn: int) -> np.ndarray:
    """Weights after every task has learnt from its texts, averaged."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, learnt = shaped(weights), 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words = Hasher(block).words()
                slots = word_slots(words)
                draw = mixed(words.hash + np.arange(len(slots), dtype=np.uint64) + np.uint64(turn))
                masked = np.flatnonzero(draw < np.uint64(int(share * 2**64)))
                learn(own, surroundings(words, slots, known)[masked], known.class_of[slots[masked]], rate)
                learnt += len(masked)
        if learnt:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(weights))), pa.array(flat(own).astype(float) * learnt),
                 pa.array(np.full(len(weights), learnt))], names=["i", "weighted", "learnt"])

    rows = texts.mapInArrow(train, "i long, weighted double, learnt long").groupBy("i").agg(
        (F.sum("weighted") / F.sum("learnt")).alias("value")).toPandas()  # one row for each weight
    out = weights.copy()
    out[rows["i"].to_numpy()] = rows["value"].to_numpy()
    return out


def likelihoods(documents: DataFrame, passes: int = 2, rate: float = 0.5, share: float = 0.15) -> DataFrame:
    """Per document: ``n_words``, ``log_likelihood`` (a sum, in nats) and ``per_word``, its mean.

    Every pass masks the fraction ``share`` of all words for learning; scoring masks each word.
    Null and empty texts have no words, a sum of 0 and no mean.  Repeated rows score alike.
    """
    texts = with_workers(documents).select("text")
    known = vocabulary(_slot_counts(texts))
    weights = flat(first_weights())
    for turn in range(passes):
        weights = _trained(texts, known, weights, rate / (turn + 1), share, turn)
    shared = documents.sparkSession.sparkContext.broadcast((known, shaped(weights)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        for batch in batches:
            counts, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(1)):
                words = Hasher(block).words()
                slots = word_slots(words)
                around, classes = surroundings(words, slots, known), known.class_of[slots]
                told = known.log_share[slots]
                for k in range(0, len(slots), 8192):
                    scores = forward(weights, around[k:k + 8192])[2]
                    told[k:k + 8192] += scores[np.arange(len(scores)), classes[k:k + 8192]]
                here = slice(block.first_row, block.first_row + block.rows)
                counts[here] = words.per_row(block.rows)
                sums[here] = np.bincount(words.row, told, block.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(sums)], names=["doc_id", "n_words", "log_likelihood"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema[0].dataType.simpleString()
    return (rows.mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double")
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how well its words fit their surroundings."""
    return likelihoods(read_table(spark, folder, "documents"))
