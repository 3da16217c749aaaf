"""Groups of documents whose sets of five-word shingles are similar (Jaccard), without loss.

Two sets with a Jaccard similarity of t share at least the fraction t of either.  So a document
whose shingles mostly occur nowhere else has no partner, and most documents end there: one
shuffle of shingle hashes counts in how many different sets each shingle occurs.

The few documents left are split into families that share one of their rarest shingles, which
any two similar sets do.  A family is compared with one of its members first.  Only members that
this leaves unlinked search the family's inverted index, for sets that occur in at least T of
their lists (DivideSkip): the short lists are merged and counted, and the sets that could still
reach T are looked up in the long lists by binary search.  Equal sets count as one set
throughout, and a large family is searched in chunks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.linked import components
from rowtide.llm.saved import saved, with_workers
from rowtide.llm.word_arrays import Hasher, mixed, text_blocks, window_hashes
from rowtide.sources.tables import read_table

CHUNK = 4096
#: Bytes of text whose shingles one task counts, about eight million of them.
PART_BYTES = 50_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles, ASCII letters lower-cased.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    for block in text_blocks(column):
        words = Hasher(block, lower=True).words()
        hashes, first = window_hashes(words, size)
        counts = words.per_row(block.rows)
        word_at = np.concatenate([[0], np.cumsum(counts)])
        ends = np.searchsorted(first, word_at)
        for row in range(block.rows):
            if counts[row] >= size:
                yield np.unique(hashes[ends[row]:ends[row + 1]])
            elif counts[row]:
                whole = words.hash[word_at[row]:word_at[row + 1]]
                steps = np.arange(1, len(whole) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(len(whole) << 8 | 1)
                yield mixed((mixed(whole) * steps).sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, np.uint64)


ARRIVALS = "part int, docs array<long>, doc_names array<long>, doc_sizes array<int>, " \
    "owners array<long>, counts array<int>, tokens array<long>"
FOUND = "name long, doc_id long, n int, tokens array<long>, sets array<int>"


def _spread(documents: DataFrame, size: int, parts: int) -> DataFrame:
    """Documents and shingles dealt to ``parts`` parts; a set of shingles goes by a name, its hash.

    ``docs``, ``doc_names`` and ``doc_sizes`` list documents with their sets' names and sizes.
    ``owners`` and ``counts`` say how many of the ``tokens``, the shingles in this part of the
    hash range, belong to which set.
    """
    width = np.uint64(2**64 // parts + 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            sizes = np.array([len(s) for s in sets], np.int32)
            names = np.array([int(mixed(s).sum(dtype=np.uint64)) ^ len(s) for s in sets],
                             np.uint64).view(np.int64)
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            doc_part = (mixed(docs.astype(np.int64).view(np.uint64)) // width).astype(np.int64)
            _, once = np.unique(names, return_index=True)  # copies in a batch travel once
            tokens = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in once)])
            owner = np.repeat(names[once], sizes[once])
            part = (tokens // width).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in np.union1d(part, doc_part):
                here, own = order[edges[p]:edges[p + 1]], np.flatnonzero(doc_part == p)
                starts = _starts(owner[here])
                rows.append((p, docs[own], names[own], sizes[own], owner[here[starts]],
                             np.diff(starts, append=len(here)), tokens[here].view(np.int64)))
            kinds = [pa.int32(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(),
                                                 pa.int64(), pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                names=["part", "docs", "doc_names", "doc_sizes", "owners", "counts", "tokens"])

    return with_workers(documents).select("doc_id", "text").mapInArrow(spread, ARRIVALS)


def _starts(runs: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.zeros(0, np.int64)


def _find_shared(table: pa.Table) -> pa.Table:
    """One part's documents, and per set its shingles that other sets have too.

    ``sets`` says in how many sets each of these shingles occurs.
    """
    flat = {c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            for c in table.column_names if c != "part"}
    token, owner = flat["tokens"], np.repeat(flat["owners"], flat["counts"])
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    some = np.append(token[1:] == token[:-1], False)
    some[1:] |= some[:-1].copy()
    token, owner = token[some], owner[some]
    order = np.lexsort((owner, token))  # copies from different batches count once
    token, owner = token[order], owner[order]
    new = np.append(True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1]))[:len(token)]
    token, owner = token[new], owner[new]
    starts = _starts(token)
    sets = np.diff(starts, append=len(token))
    sets = np.repeat(sets, sets)
    token, owner, sets = (x[sets > 1] for x in (token, owner, sets))
    order = np.argsort(owner, kind="stable")
    token, owner, sets = token[order], owner[order], sets[order]
    starts = _starts(owner)
    ends = pa.array(np.append(starts, len(owner)), pa.int32())
    names, docs = ["name", "doc_id", "n", "tokens", "sets"], len(flat["docs"])
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    listed = [pa.array(flat["doc_names"], kinds[0]), pa.array(flat["docs"], kinds[1]),
              pa.array(flat["doc_sizes"], kinds[2]), pa.nulls(docs, kinds[3]), pa.nulls(docs, kinds[4])]
    shared = [pa.array(owner[starts], kinds[0]), pa.nulls(len(starts), kinds[1]),
              pa.nulls(len(starts), kinds[2]), pa.ListArray.from_arrays(ends, pa.array(token, pa.int64())),
              pa.ListArray.from_arrays(ends, pa.array(sets, pa.int32()))]
    return pa.concat_tables([pa.table(listed, names=names), pa.table(shared, names=names)])


def search(tokens: list[np.ndarray], sizes: np.ndarray, queries: np.ndarray, group: np.ndarray,
           percent: int) -> np.ndarray:
    """Join the groups of similar sets: every query against all sets.

    ``tokens`` holds each set's shared shingles, ``sizes`` the full sizes; ``group`` gives groups
    known to be linked and is returned with more of them joined.
    """
    flat = np.concatenate([np.zeros(0, np.int64), *tokens])
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    order = np.lexsort((owner, flat))
    flat, owner = flat[order], owner[order]
    group = group.copy()
    for q in queries:
        need = -(-percent * int(sizes[q]) // 100)  # T: any partner shares so many shingles
        start, end = np.searchsorted(flat, tokens[q]), np.searchsorted(flat, tokens[q], "right")
        by_length = np.argsort(end - start, kind="stable")
        longest = int((end - start).max()) if len(start) else 0
        aside = min(need - 1, int(need / (0.0085 * np.log2(longest + 1) + 1)))
        short, long = by_length[:len(by_length) - aside], by_length[len(by_length) - aside:]
        merged = np.concatenate([np.zeros(0, np.int64), *(owner[start[k]:end[k]] for k in short)])
        found, hits = np.unique(merged, return_counts=True)
        keep = (hits >= need - len(long)) & (group[found] != group[q])
        keep &= (100 * sizes[found] >= percent * sizes[q]) & (100 * sizes[q] >= percent * sizes[found])
        found, hits = found[keep], hits[keep]
        for left, k in zip(range(len(long) - 1, -1, -1), long):
            if not len(found):
                break
            sets = owner[start[k]:end[k]]
            at = np.minimum(np.searchsorted(sets, found), len(sets) - 1)
            hits = hits + (sets[at] == found)
            able = hits >= need - left
            found, hits = found[able], hits[able]
        linked = found[100 * hits >= percent * (sizes[found] + sizes[q] - hits)]
        for other in np.unique(group[linked]):
            group[group == other] = group[q]
    return group


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when the intersection of their shingle sets is at least ``percent`` of
    the union; links carry on from document to document.  Texts without words are linked with
    nothing.  ``doc_id`` is a long.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    dealt = _spread(documents, words, parts).repartitionById(parts, "part")
    found = saved(dealt.groupBy("part").applyInArrow(_find_shared, FOUND))
    listed = found.where("tokens is null").select("doc_id", "name", "n")
    sets = listed.where("n > 0").groupBy("name", "n").agg(F.min("doc_id").alias("u"))

    # Sets that share enough with others at all; their shingles from the rarest on.
    shared = found.where("tokens is not null").groupBy("name").agg(
        F.flatten(F.collect_list("tokens")).alias("tokens"), F.flatten(F.collect_list("sets")).alias("sets"))
    able = saved(
        shared.join(sets, "name").where(100 * F.size("tokens") >= percent * F.col("n"))
        .withColumn("tokens", F.array_sort(F.arrays_zip("sets", "tokens"))["tokens"])
        .select("u", "n", "tokens"))

    # Two similar sets have one of these in common.
    need = F.ceil(percent * F.col("n") / 100)
    rarest = able.select("u", F.explode(F.slice("tokens", 1, (F.size("tokens") - need + 1).cast("int"))).alias("token"))
    first = rarest.groupBy("token").agg(F.min("u").alias("v"), F.count("*").alias("k")).where("k > 1")
    families = components(rarest.join(first, "token").select("u", "v"))
    families = families.unionByName(families.select(F.col("v").alias("u"), "v").distinct())

    members = able.join(families, "u")
    head = members.where("u = v").select("v", F.col("n").alias("head_n"), F.col("tokens").alias("head_tokens"))
    common = F.size(F.array_intersect("tokens", "head_tokens"))
    members = saved(members.join(head, "v").select("u", "v", "n", "tokens", common.alias("common"), "head_n")
                    .withColumn("near", F.expr(f"100 * common >= {percent} * (n + head_n - common)"))
                    .drop("common", "head_n"))

    links = members.where("near").select("u", "v").unionByName(_searched(members, percent))
    groups = components(links)
    ids = sets.join(groups, "u", "left").select("name", F.coalesce("v", "u").alias("component_id"))
    return listed.join(ids, "name", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _searched(members: DataFrame, percent: int) -> DataFrame:
    """Links of the members that are not near the head of their family ``v``.

    All of the family's members are searched, in chunks: each chunk of searching members meets
    each chunk of all members in one task.
    """
    far = members.groupBy("v").agg(
        F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"),
        F.ceil(F.count_if(~F.col("near")) / CHUNK).cast("int").alias("far_chunks")).where("far_chunks > 0")
    rows = members.join(far, "v").withColumns({
        "i": F.expr("pmod(xxhash64(u), chunks)"), "j": F.expr("pmod(xxhash64(u), far_chunks)")})
    columns = ["v", "u", "n", "tokens", "near"]
    index = rows.select(*columns, "i", F.explode(F.expr("sequence(0L, far_chunks - 1L)")).alias("j"),
                        F.lit(False).alias("asks"))
    asking = rows.where("not near").select(
        *columns, F.explode(F.expr("sequence(0L, chunks - 1L)")).alias("i"), "j", F.lit(True).alias("asks"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["u", "asks"]).drop_duplicates("u", keep="last").reset_index(drop=True)
        near = rows["near"].to_numpy()
        group = np.arange(len(rows))
        group[near] = near.argmax()
        found = search(list(rows["tokens"]), rows["n"].to_numpy(np.int64), np.flatnonzero(rows["asks"]), group, percent)
        tell = ~near  # the near ones are linked already, so one of them stands for all
        tell[near.argmax()] = True
        u = rows["u"].to_numpy()
        return pd.DataFrame({"u": u[tell], "v": u[found[tell]]})

    return index.unionByName(asking).groupBy("v", "i", "j").applyInPandas(link, "u long, v long")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with similar texts."""
    return similar_groups(read_table(spark, folder, "documents"))
