"""Vectors with the largest inner product to a query, found by multiprobe p-stable hashing.

A hash function projects a vector onto a random direction and cuts the line into cells.  Several
functions together give a vector its bucket, and several tables of buckets are drawn anew.  The
projections of two vectors differ by a normal variable whose spread is their distance, so for each
cell around a query's own one the chance that it holds a neighbour is known.  A query visits
buckets in the order of these chances until it has found a neighbour with the wanted probability.
What it finds in all tables is ranked by the exact inner product.

The largest inner product is the smallest distance once all vectors have one length.  One more
component makes up what a vector lacks to the length of its band; a band holds lengths that
differ by a factor of two at most, so a few long vectors do not push the others together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.meetings import answers, matrix, usable_vectors
from rowtide.llm.saved import saved, with_workers
from rowtide.llm.word_arrays import mixed
from rowtide.sources.tables import read_table

STEP = np.uint64(0xD1342543DE82EF95)
FOUND = "array<struct<less:double,vec_id:bigint>>"
MOST_COST = 2_000
_erf = np.frompyfunc(math.erf, 1, 1)


def bands(lengths: np.ndarray) -> np.ndarray:
    """Band b holds lengths of 2 ** (b - 0.5) to 2 ** (b + 0.5)."""
    return np.floor(np.log2(lengths) + 0.5).astype(np.int64)


class Tables:
    """Random cells for vectors of one size, ``functions`` to a bucket."""

    def __init__(self, size: int, tables: int, functions: int, width: float = 2.0, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tables, self.functions, self.width = tables, functions, width
        self.directions = rng.normal(size=(size + 1, tables * functions))
        self.shift = rng.uniform(0, width, tables * functions)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        at = (vectors @ self.directions + self.shift) / self.width
        return at.reshape(len(vectors), self.tables, self.functions)

    def _first(self, band: np.ndarray) -> np.ndarray:
        start = band.astype(np.uint64)[:, None] * np.uint64(1000) + np.arange(self.tables, dtype=np.uint64)
        return mixed(start + np.uint64(1))

    def paths(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector and table, the part of the bucket that the first 0, 1, 2 ... functions give."""
        length = np.sqrt((vectors**2).sum(axis=1))
        band = bands(length)
        unit = vectors / 2.0 ** (band + 0.5)[:, None]
        rest = np.sqrt(np.maximum(1 - (unit**2).sum(axis=1), 0))
        cells = np.floor(self._places(np.column_stack([unit, rest]))).astype(np.int64).astype(np.uint64)
        keys = [self._first(band)]
        for k in range(self.functions):
            keys.append(mixed(keys[-1] * STEP + cells[:, :, k]))
        return np.stack(keys, axis=2).view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector, its bucket in each table."""
        return self.paths(vectors)[:, :, -1]

    def visits(self, query: np.ndarray, band: int, level: float, chance: float,
               taken: list[np.ndarray]) -> np.ndarray:
        """Buckets of a band with the best chances to hold a vector of score ``level``.

        As many as together hold it with the given ``chance``, less those without any vector.  The
        score is the inner product with the query at length 1.  ``taken`` has the sorted paths that
        vectors have, by the number of functions.  Only these are followed, as the number of all
        cells near a query grows much faster than the table.
        """
        unit = np.append(query / np.sqrt(query @ query), 0.0)
        away = math.sqrt(max(2 - 2 * level / 2.0 ** (band + 0.5), 1e-4))
        miss = (1 - chance) ** (1 / self.tables)
        first, out = self._first(np.array([band]))[0], []
        for table, places in enumerate(self._places(unit[None])[0]):
            cells = np.floor(places)[:, None] + np.arange(-4, 5)
            edges = (np.concatenate([cells, cells[:, -1:] + 1], axis=1) - places[:, None]) * (self.width / away)
            shares = np.diff(_erf(edges / math.sqrt(2)).astype(float), axis=1) / 2
            # A bucket's chance is a product, so its logarithm is a sum of costs, in steps of 2 %.
            costs = np.minimum(-np.log(np.maximum(shares, 1e-12)) / 0.02, MOST_COST - 1).astype(np.int64)
            limit, least = dearest(costs, shares, 1 - miss), costs.min(axis=1, initial=MOST_COST)
            keys, spent = first[table:table + 1], np.zeros(1, np.int64)
            for k, cell in enumerate(cells.astype(np.int64).astype(np.uint64)):
                spent = spent[:, None] + costs[k]
                row, column = np.nonzero(spent + least[k + 1:].sum() <= limit)
                keys, spent = mixed(keys[row] * STEP + cell[column]), spent[row, column]
                there = among(keys.view(np.int64), taken[k + 1])
                keys, spent = keys[there], spent[there]
            out.append(keys)
        return np.concatenate(out).view(np.int64)


def dearest(costs: np.ndarray, shares: np.ndarray, chance: float) -> int:
    """The cost up to which buckets together have the given chance, without listing the buckets."""
    mass = np.zeros(MOST_COST)
    mass[0] = 1
    for row, share in zip(costs.tolist(), shares.tolist()):
        before, mass = mass, np.zeros(MOST_COST)
        for cost, part in zip(row, share):
            mass[cost:] += before[:MOST_COST - cost] * part
    return int(np.searchsorted(np.cumsum(mass), chance))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def taken_paths(vectors: DataFrame, hashes: Tables) -> list[np.ndarray]:
    """The paths of all vectors, by the number of functions.  They are far fewer than the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64)] * (hashes.functions + 1)
        for batch in batches:
            if batch.num_rows:
                paths = hashes.paths(matrix(batch.column(0)))
                found = [np.union1d(known, paths[:, :, k]) for k, known in enumerate(found)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])), pa.array(np.concatenate(found))],
            names=["functions", "path"])

    rows = vectors.select("embedding").mapInArrow(run, "functions long, path long").distinct().toPandas()
    return [np.sort(rows["path"][rows["functions"] == k].to_numpy()) for k in range(hashes.functions + 1)]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; of equal ones the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def usual_level(vectors: DataFrame, queries: DataFrame, k: int, sample: int) -> float:
    """A score that the ``k`` nearest of nine in ten queries reach, from ``sample`` queries and all rows."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    asked = np.array([r.embedding for r in some], float)
    asked /= np.sqrt((asked**2).sum(axis=1))[:, None]
    ids = np.array([r.vec_id for r in some])

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.full((len(asked), k), -np.inf)
        for batch in batches:
            scores = asked @ matrix(batch.column(1)).T if batch.num_rows else most[:, :0]
            scores[ids[:, None] == batch.column(0).to_numpy()[None]] = -np.inf
            most = -np.partition(-np.concatenate([most, scores], axis=1), k - 1, axis=1)[:, :k]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(asked)), pa.int32()), pa.array(list(most))],
                                         names=["query", "most"])

    tops = vectors.mapInArrow(top, "query int, most array<double>").groupBy("query").agg(
        F.element_at(F.sort_array(F.flatten(F.collect_list("most")), asc=False), k).alias("level"))
    return float(np.quantile([r.level for r in tops.collect()], 0.1, method="lower"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, chance: float = 0.97, tables: int = 2,
            bucket_rows: int = 1_000, block_rows: int = 8_192, sample: int = 64) -> DataFrame:
    """Per query its ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have a ``vec_id`` and an ``embedding``.  Nearness is the inner product in double
    precision; ties go to the smaller id.  A query's own id is no candidate, and repeated rows count
    once.  Vectors that are null, zero, or hold null, infinite or undefined components take no part;
    nor do those whose length is not the most frequent one.

    A true neighbour is found with a probability of about ``chance``.  ``sample`` queries tell how
    near neighbours usually are.  Buckets hold ``bucket_rows`` rows on average and lie in blocks.  A
    block with more than ``block_rows`` rows is cut into parts that the same queries visit, so copies
    of one vector in any number do not meet in one task.  A table that fits a bucket is searched whole.
    """
    spark = vectors.sparkSession
    some = F.exists("embedding", lambda x: x != 0)
    usable = lambda rows: usable_vectors(rows.select(F.col("vec_id").cast("long"), "embedding"), "embedding").where(some)
    vectors, queries = with_workers(usable(vectors)), usable(queries)
    rows, size = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    schema = f"query_id long, found {FOUND}"
    if not rows or queries.isEmpty():
        return ranked(spark.createDataFrame([], schema), k)
    hashes = Tables(size, tables, max(0, math.ceil(math.log2(rows / bucket_rows))))
    level = usual_level(vectors, queries, k, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch.column(1))
                lists = pa.array(list(hashes.buckets(found)), pa.list_(pa.int64()))
                band = pa.array(bands(np.sqrt((found**2).sum(axis=1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, band, lists],
                                                 names=["vec_id", "embedding", "band", "buckets"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = saved(vectors.mapInArrow(place, f"vec_id long, embedding {kind}, band long, buckets array<long>"))
    # Lengths are floating-point numbers, so there are some two thousand bands at most.
    used = sorted(r.band for r in placed.select("band").distinct().collect())

    taken = taken_paths(placed, hashes)
    blocks = max(1, rows * tables // block_rows)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            who, where, lists = [], [], []
            for k, vector in enumerate(matrix(batch.column(1))):
                found = np.concatenate([hashes.visits(vector, band, level, chance, taken) for band in used])
                found = found[np.argsort(found % blocks, kind="stable")]
                names, start = np.unique(found % blocks, return_index=True)
                who += [k] * len(names)
                where += names.tolist()
                lists += np.split(found, start[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(where, pa.int64()), *(c.take(pa.array(who, pa.int64())) for c in batch.columns),
                 pa.array(lists, pa.list_(pa.int64()))], names=["block", "vec_id", "embedding", "buckets"])

    indexed = placed.select("vec_id", "embedding", F.explode("buckets").alias("bucket")).select(
        F.pmod("bucket", F.lit(blocks)).alias("block"), "vec_id", "embedding", F.array("bucket").alias("buckets"))
    sizes = saved(indexed.groupBy("block").agg(F.ceil(F.count("*") / block_rows).alias("parts")))
    place_in = (F.col("block") + blocks * F.col("part")).alias("block")
    columns = [place_in, "vec_id", "embedding", "buckets"]
    indexed = indexed.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).select(columns)
    asked = (queries.dropDuplicates(["vec_id"])
             .mapInArrow(visit, f"block long, vec_id long, embedding {kind}, buckets array<long>").join(sizes, "block")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(columns))
    return ranked(answers(indexed, asked, lambda table: searcher(table, k), schema), k)


def searcher(rows: pa.Table, k: int):
    """Answers queries from a block's rows: the ``k`` best of the buckets that each one visits."""
    bucket = rows["buckets"].combine_chunks().flatten().to_numpy()
    order = np.argsort(bucket, kind="stable")
    # A row is here once for each of its buckets, but has one score.
    ids, row, column = np.unique(rows["vec_id"].to_numpy(), return_index=True, return_inverse=True)
    vectors, column = matrix(rows["embedding"]), column[order]
    ordered, vectors = vectors[order], vectors[row]
    names, start = np.unique(bucket[order], return_index=True)
    end = np.append(start[1:], len(order))

    def answer(queries: pa.RecordBatch) -> pa.RecordBatch:
        asked, own = matrix(queries.column("embedding")), queries.column("vec_id").to_numpy()
        lists = queries.column("buckets")
        owner = np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy()))
        visited = lists.flatten().to_numpy()
        there = np.isin(visited, names)  # other buckets have no rows here
        owner, visited = owner[there], visited[there]
        found = []
        for first in range(0, len(own), 256):
            last = min(first + 256, len(own))
            scores = np.full((last - first, len(ids)), -np.inf)
            here = (owner >= first) & (owner < last)
            by = np.argsort(visited[here], kind="stable")
            wanted, who = visited[here][by], owner[here][by] - first
            places = np.searchsorted(names, wanted)
            edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                rows_of = slice(start[places[a]], end[places[a]])
                scores[who[a:b, None], column[rows_of]] = asked[first + who[a:b]] @ ordered[rows_of].T
            scores[own[first:last, None] == ids[None]] = -np.inf
            least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for query, line, bound in zip(range(first, last), scores, least):
                # Products of matrices round by place; summed row by row, equal vectors tie.
                near = np.flatnonzero((line > -np.inf) & (line >= bound - 1e-9 * abs(bound)))
                exact = (vectors[near] * asked[query]).sum(axis=1)
                top = best(exact, ids[near], k)
                found.append([{"less": -s, "vec_id": i} for s, i in zip(exact[top].tolist(), ids[near][top].tolist())])
        return pa.RecordBatch.from_arrays(
            [queries.column("vec_id"), pa.array(found, pa.list_(pa.struct([("less", pa.float64()), ("vec_id", pa.int64())])))],
            names=["query_id", "found"])

    return answer


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Merge what blocks and tables found: the ``k`` best of each query."""
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k)
    return found.groupBy("query_id").agg(merged.alias("found")).select(
        "query_id", F.posexplode("found").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.less")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search the 20 nearest embeddings of every twentieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
