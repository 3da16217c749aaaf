"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

The search is exact.  Rows lie in blocks of one label or few, ordered by the length of their
vectors, so a block whose longest vector cannot reach the wanted score is never visited.  Within a
block each coordinate has a list of its values in order.  A vector that reaches the score must have
each coordinate in a range that follows from the anchor's own one.  The ranges of the anchor's
largest coordinates are looked up in the lists, and only rows within all of them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.meetings import answers, matrix, usable_vectors
from rowtide.llm.near_vectors import best
from rowtide.llm.saved import saved
from rowtide.sources.tables import read_table

FOUND = pa.list_(pa.struct([("less", pa.int64()), ("vec_id", pa.int64())]))
FOUND_SQL = "array<struct<less:bigint,vec_id:bigint>>"


class CoordinateLists:
    """A block's vectors, with the order of their values in each coordinate."""

    def __init__(self, rows: pa.Table, focus: int = 4):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.focus = matrix(rows["embedding"]), focus
        lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.longest = lengths.max()
        self.unit = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0, kind="stable")
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def ranges(self, unit: np.ndarray, cosine: float) -> Iterator[tuple[int, float, float]]:
        """For the largest coordinates, where a vector that has this cosine at least must lie."""
        for k in np.argsort(-np.abs(unit), kind="stable")[:self.focus]:
            own = unit[k]
            reach = np.sqrt(max((1 - cosine**2) * (1 - own**2), 0)) + 1e-9
            yield (k, -1.1 if -own >= cosine else own * cosine - reach,
                   1.1 if own >= cosine else own * cosine + reach)

    def candidates(self, asked: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that can have an inner product of ``least`` or more; None if too few can be ruled out."""
        length = np.sqrt(asked @ asked)
        if least <= 0 or not length:
            return None
        if least > length * self.longest * (1 + 1e-9):
            return np.zeros(0, np.int64)
        ranges = list(self.ranges(asked / length, min(least / (length * self.longest), 1.0)))
        cuts = [(np.searchsorted(self.values[:, k], low), np.searchsorted(self.values[:, k], high, "right"), k)
                for k, low, high in ranges]
        a, b, first = min(cuts, key=lambda c: c[1] - c[0])
        if b - a > len(self.ids) // 4:
            return None
        rows = self.order[a:b, first]
        for k, low, high in ranges:
            rows = rows[(self.unit[rows, k] >= low) & (self.unit[rows, k] <= high)]
        return rows

    def reaching(self, asked: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per anchor, the rows with an inner product of ``least`` or more, and these products."""
        found = [self.candidates(a, t) for a, t in zip(asked, least)]
        whole = [i for i, rows in enumerate(found) if rows is None]
        products = iter(asked[whole] @ self.vectors.T)
        for a, t, rows in zip(asked, least, found):
            scores = next(products) if rows is None else self.vectors[rows] @ a
            near = np.flatnonzero(scores >= t)
            yield near if rows is None else rows[near], scores[near].astype(np.int64)

    def listed(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[dict]:
        top = best(scores, self.ids[rows], k)
        return [{"less": -s, "vec_id": i} for s, i in zip(scores[top].tolist(), self.ids[rows][top].tolist())]


def positives_in(rows: pa.Table, k: int):
    """Answers anchors with the ``k`` best rows of their own label."""
    block = CoordinateLists(rows)
    start = np.arange(0, len(block.ids), max(1, len(block.ids) // 256))

    def answer(anchors: pa.RecordBatch) -> pa.RecordBatch:
        asked, label = matrix(anchors.column("embedding")), anchors.column("label").to_numpy()
        own, found = anchors.column("vec_id").to_numpy(), []
        for first in range(0, len(own), 256):
            part = slice(first, first + 256)
            # The k-th best of a few rows is a score that the k best of all reach.
            some = np.where((block.labels[start] == label[part, None]) & (block.ids[start] != own[part, None]),
                            asked[part] @ block.vectors[start].T, -np.inf)
            least = -np.partition(-some, k - 1, axis=1)[:, k - 1] if len(start) >= k else np.full(len(some), -np.inf)
            for i, (near, scores) in enumerate(block.reaching(asked[part], least), first):
                right = (block.labels[near] == label[i]) & (block.ids[near] != own[i])
                found.append(block.listed(near[right], scores[right], k))
        return pa.RecordBatch.from_arrays([anchors.column("vec_id"), pa.array(found, FOUND)], names=["anchor_id", "found"])

    return answer


def negatives_in(rows: pa.Table, k: int, percent: int):
    """Answers anchors with the ``k`` best rows of other labels below each of their positives."""
    block = CoordinateLists(rows)

    def answer(anchors: pa.RecordBatch) -> pa.RecordBatch:
        asked, label = matrix(anchors.column("embedding")), anchors.column("label").to_numpy()
        own, positives, out = anchors.column("vec_id").to_pylist(), anchors.column("positives").to_pylist(), []
        lowest = np.array([min(-p["less"] for p in found) for found in positives]) * (percent / 100)
        for first in range(0, len(own), 256):
            part = slice(first, first + 256)
            for i, (near, scores) in enumerate(block.reaching(asked[part], lowest[part] - 1e-6), first):
                other = block.labels[near] != label[i]
                near, scores = near[other], scores[other]
                for p in positives[i]:
                    within = (scores <= -p["less"]) & (100 * scores >= -percent * p["less"])
                    if within.any():
                        out.append((own[i], p["vec_id"], -p["less"], block.listed(near[within], scores[within], k)))
        columns = list(zip(*out)) or [[]] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], FOUND)],
                                          names=["anchor_id", "positive_id", "positive_score", "found"])

    return answer


def merged(k: int) -> Column:
    return F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, block_rows: int = 8_192) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score no more than the positive.

    ``rows`` has ``vec_id``, ``embedding`` with whole numbers as components, and ``label``.  A score
    is the inner product with the anchor; scores must stay below 2 ** 53, where they are exact.
    Higher scores come first, ties go to the smaller id.  An anchor's positives are its best
    ``positives`` rows of the same label.  Negatives score at least ``percent`` of the positive's
    score; a positive with a score below 0 has none.  Rows with a null label, or with a vector that
    is null, has null, infinite or undefined components or an unusual size, take no part.  Repeated
    rows count each for itself, but never as neighbours of their own id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    rows = usable_vectors(rows.where("label is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"), "embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x))
    blocks = rows.count() // block_rows + 1
    rows = saved(rows.withColumn("length", length).repartitionByRange(blocks, "label", F.desc("length"), "vec_id")
                 .withColumn("block", F.spark_partition_id().cast("long")))
    bounds = saved(rows.groupBy("block").agg(F.min("label").alias("first"), F.max("label").alias("last"),
                                             F.max("length").alias("longest")))
    last = bounds.agg(F.max("block")).first()[0] or 0
    asking = lambda anchors: (anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last))))
                              .join(bounds, "block"))
    columns = ["block", "vec_id", "label", "embedding"]
    anchors = rows.where(is_anchor).drop("block")
    same = (answers(rows.select(columns), asking(anchors).where("label between first and last").select(columns),
                    lambda table: positives_in(table, positives), f"anchor_id long, found {FOUND_SQL}")
            .groupBy("anchor_id").agg(merged(positives).alias("found")))
    same = saved(same.select(F.col("anchor_id").alias("vec_id"), F.filter("found", lambda p: p.less <= 0).alias("positives"))
                 .where(F.size("positives") > 0))
    worst = -F.element_at("positives", -1).less
    other = asking(anchors.dropDuplicates(["vec_id"]).join(same, "vec_id")).where(
        "first <> label or last <> label").where(F.col("length") * F.col("longest") * 1.000001 >= worst * percent / 100)
    none = F.lit(None).cast(same.schema["positives"].dataType)
    found = answers(rows.select(*columns, none.alias("positives")), other.select(*columns, "positives"),
                    lambda table: negatives_in(table, negatives, percent),
                    f"anchor_id long, positive_id long, positive_score long, found {FOUND_SQL}")
    return (found.groupBy("anchor_id", "positive_id", "positive_score").agg(merged(negatives).alias("found"))
            .select("*", F.posexplode("found").alias("at", "one"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("one.less")).alias("negative_score")))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for every hundredth embedding, with components in steps of 1/256.

    Every seventh row gets the next label, so that near rows with a wrong label occur.
    """
    rows = read_table(spark, folder, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("embedding"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
