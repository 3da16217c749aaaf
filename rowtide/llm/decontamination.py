"""Finding benchmark passages in documents by exact containment of word windows.

Benchmark items are cut into windows of consecutive words.  A document holds a window only if
it holds all of the window's words, so one word is enough to look the window up by: the one
that is rarest in the documents.  Where a document has that word, its position there and in the
window give the only place where the window can lie; if it fits into the text, the words are
compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.saved import with_workers
from rowtide.sources.tables import read_table

#: Lower-cases A-Z and turns each ASCII character that is neither letter nor digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case; null has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


def item_windows(text: str | None, size: int) -> list[tuple[bytes, ...]]:
    """All windows of ``size`` words; a shorter text with words is one window."""
    words = text_words(text)
    return [tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)] if words else []


def _slices(benchmark: DataFrame, most_bytes: int) -> list[DataFrame]:
    """Disjoint parts of the benchmark, each of about ``most_bytes`` of text at most."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // most_bytes) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [benchmark.where(part == k) for k in range(parts)]


def _word_counts(documents: DataFrame, vocabulary: set[bytes]) -> Counter:
    """In how many documents each word of ``vocabulary`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(text_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
            names=["word", "documents"])

    return Counter({bytes(r.word): r.n for r in documents.select("text")
                    .mapInArrow(count, "word binary, documents long")
                    .groupBy("word").agg(F.sum("documents").alias("n")).collect()})


def with_hits(documents: DataFrame, benchmark: DataFrame, size: int = 10,
              slice_bytes: int = 16_000_000) -> DataFrame:
    """Per document: ``n_words``, ``hits`` (positions of words in found windows) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  It is sent to the tasks in slices of about
    ``slice_bytes``, one pass over the documents for each, so its size is free.  Null texts have
    no words; items without words are never found; items with a null id make hits but are not
    listed.
    """
    rows = with_workers(documents).select("doc_id", "text", *(
        F.lit(None).cast(kind).alias(name)
        for name, kind in (("n_words", "long"), ("hits", "array<int>"), ("items", "array<string>"))))
    parts = _slices(benchmark, slice_bytes)
    for k, part in enumerate(parts):
        wanted = defaultdict(set)
        for item in part.select(F.col("item_id").cast("string"), "text").toLocalIterator():
            for window in item_windows(item.text, size):
                wanted[window].add(item.item_id)
        common = _word_counts(documents, {w for window in wanted for w in window})
        lookup = defaultdict(list)
        for window, items in wanted.items():
            at = min(range(len(window)), key=lambda k: (common[window[k]], window[k], k))
            lookup[window[at]].append((at, list(window), sorted(items - {None})))
        found = rows.drop("text").schema if k == len(parts) - 1 else rows.schema
        rows = rows.mapInArrow(
            _finder(documents.sparkSession.sparkContext.broadcast(dict(lookup)), found.names), found)
    return rows


def _finder(lookup, names: list[str]):
    """Adds the hits of one slice's windows to what earlier slices have found."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = lookup.value
        for batch in batches:
            hits, items, lengths = [], [], []
            for text, had, had_items in zip(*(batch.column(k).to_pylist() for k in (1, 3, 4))):
                words = text_words(text)
                hit, found = set(had or ()), set(had_items or ())
                for at, word in enumerate(words):
                    if word in windows:
                        for ahead, window, ids in windows[word]:
                            start = at - ahead
                            if start >= 0 and words[start:start + len(window)] == window:
                                hit.update(range(start, start + len(window)))
                                found.update(ids)
                hits.append(sorted(hit))
                items.append(sorted(found))
                lengths.append(len(words))
            columns = {"doc_id": batch.column(0), "text": batch.column(1),
                       "n_words": pa.array(lengths, pa.int64()),
                       "hits": pa.array(hits, pa.list_(pa.int32())),
                       "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)
    return find


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report for every document how much of it lies in benchmark passages of ten words."""
    found = with_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
