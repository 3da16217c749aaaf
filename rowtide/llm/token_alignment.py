"""Which tokens of two tokenizers cover the same bytes, and how often corpus-wide.

A space between two other characters always parts the tokens of both tokenizers.  So each different
word between such spaces is tokenized once, and the token ends of many texts are compared at once.

A very long document is cut into pieces at any place, which tasks align independently.  A piece's
fragment has an open start (the text before its first such space), closed groups, and an open end.
Two neighbouring fragments make one: the end of the first and the start of the second become closed
groups.  That can be done in any grouping, so fragments meet in a tree of small joins.

Only tokenizers that split at these spaces can be used: byte-level BPE that parts words before
their space and numbers tokens in the order of its merges, and SentencePiece models without a space inside a piece.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.saved import saved, with_workers
from rowtide.session import scratch_folder
from rowtide.sources.tables import read_table

SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
WORDS_REMEMBERED = 1_000_000
#: How byte-level BPE cuts a text before it merges letters.
WORD_OF_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
FRAGMENT = ("row long, at long, start string, closing string, sound boolean, n_a long, n_b long, n_groups long, "
            "n_links long, groups binary, links binary")


def byte_level_codes() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary.

    Printable characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@dataclass
class Aligned:
    """What is known of a text: numbers of tokens, groups and links, the groups as text, the links.

    A link is B's id times the size of A's vocabulary, plus A's id.
    """

    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    groups: bytes = b""
    links: bytes = b""
    sound: bool = True

    def __add__(self, other: Aligned) -> Aligned:
        return Aligned(self.counts + other.counts, b";".join(filter(None, [self.groups, other.groups])),
                       self.links + other.links, self.sound and other.sound)


def id_texts(size: int, mark: str) -> np.ndarray:
    """Per id its digits and a mark, as eight bytes with zeros after them."""
    return np.array([f"{i}{mark}" for i in range(size)], "S8").view(np.uint64)


class Aligner:
    """Two tokenizers with the ids of the words seen so far."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer, codes = Tokenizer.from_file(path_a), byte_level_codes()
        vocabulary, special = tokenizer.get_vocab(), tokenizer.get_added_tokens_decoder()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(codes.get(c, 63) for c in token)
        # The same tokenizer in a form that encodes short texts faster.
        self.a = tiktoken.Encoding("a", pat_str=WORD_OF_BYTE_LEVEL, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.bytes_a) if token and i not in special})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.text_a = [id_texts(len(self.bytes_a), mark) for mark in ",|"]
        self.text_b = [id_texts(len(self.bytes_b), mark) for mark in ",;"]
        self.link = np.dtype("<u4" if len(self.bytes_a) * len(self.bytes_b) < 2**32 else "<u8")
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.sound = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32)] * 2  # of all words, one after the other
        self.ends = [np.zeros(1, np.int64)] * 2

    def _learn(self, words: list[str]) -> None:
        encoded = [self.a.encode_ordinary(" " + w) for w in words], self.b.encode(words, num_threads=1)
        sound = np.ones(len(words), bool)
        for k, (lists, table) in enumerate(zip(encoded, (self.bytes_a, self.bytes_b))):
            flat = list(chain.from_iterable(lists))
            if b"".join(map(table.__getitem__, flat)) != (" " + " ".join(words)).encode():
                sound &= [b"".join(map(table.__getitem__, ids)) == (" " + w).encode() for w, ids in zip(words, lists)]
            self.ids[k] = np.append(self.ids[k], np.array(flat, np.int32))
            self.ends[k] = np.append(self.ends[k], self.ends[k][-1] + np.cumsum([len(x) for x in lists]))
        self.sound = np.append(self.sound, sound)

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """Align each text on its own; one that its tokens do not give back is not sound."""
        if len(self.number) > WORDS_REMEMBERED:
            self.forget()
        split = [SPACE.split(t) if t else [] for t in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        if len(self.number) > len(self.sound):
            self._learn(list(islice(self.number, len(self.sound), None)))
        text = np.repeat(np.arange(len(texts)), sizes)
        wrong = np.bincount(text[~self.sound[words]], minlength=len(texts)) > 0
        out = [Aligned(sound=not w) for w in wrong]
        full = np.flatnonzero((sizes > 0) & ~wrong)
        if len(full):
            words, sizes = words[~wrong[text]], sizes[full]
            sides = []
            for ids, ends in zip(self.ids, self.ends):
                start, n = ends[words], ends[words + 1] - ends[words]
                to = np.cumsum(n)
                sides += [ids[np.arange(to[-1]) + np.repeat(start - to + n, n)],
                          np.diff(to[np.cumsum(sizes) - 1], prepend=0)]
            for k, found in zip(full.tolist(), self._aligned(*sides)):
                out[k] = found
        return out

    def _aligned(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> Iterator[Aligned]:
        """Compare the tokens ``a`` and ``b`` of sound texts; text k has ``n_a[k]`` and ``n_b[k]`` of them."""
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        is_a, is_b = np.zeros((2, end_a[-1] + 1), bool)
        is_a[end_a] = is_b[end_b] = True
        last_a, last_b = is_b[end_a], is_a[end_b]  # whether the token ends a group
        # Between two neighbouring ends, of whichever tokenizer, lies what one pair of tokens shares.
        ends = np.flatnonzero(is_a | is_b)
        at_a, at_b = (np.cumsum(side[ends]) - side[ends] for side in (is_a, is_b))
        links = (b[at_b].astype(np.int64) * len(self.bytes_a) + a[at_a]).astype(self.link)
        # In the text, a group's tokens of A come before those of B.
        upto_a, upto_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        texts = np.empty(len(a) + len(b), np.uint64)
        texts[np.arange(len(a)) + upto_b[np.cumsum(last_a) - last_a]] = np.where(last_a, self.text_a[1][a], self.text_a[0][a])
        texts[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b + 1]] = np.where(last_b, self.text_b[1][b], self.text_b[0][b])
        letters = texts.view(np.uint8)
        used = letters != 0
        to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
        to_text = np.cumsum(np.add.reduceat(used, np.append(0, 8 * (to_a + to_b)[:-1]), dtype=np.int64)).tolist()
        to_link = (np.searchsorted(ends, end_a[to_a - 1]) + 1).tolist()
        n_groups = np.diff(np.cumsum(last_a)[to_a - 1], prepend=0)
        counts = np.stack([n_a, n_b, n_groups, np.diff(to_link, prepend=0)], axis=1)
        letters = letters[used].tobytes()
        for row, first, last, one, two in zip(counts, [0, *to_text], to_text, [0, *to_link], to_link):
            yield Aligned(row, letters[first:last - 1], links[one:two].tobytes())


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


@dataclass
class Fragment:
    """A piece of a document: open text, closed groups, open text.

    ``closing`` is None as long as no space has parted the start from the end.
    """

    tokens: Aligner
    start: str
    closing: str | None = None
    closed: Aligned = field(default_factory=Aligned)

    @classmethod
    def of(cls, tokens: Aligner, text: str) -> Fragment:
        spaces = [m.start() for m in SPACE.finditer(text)]
        if not spaces:
            return cls(tokens, text)
        middle = text[spaces[0] + 1:spaces[-1]]
        return cls(tokens, text[:spaces[0]], text[spaces[-1] + 1:], tokens.align([middle])[0])

    def __add__(self, other: Fragment) -> Fragment:
        if self.closing is None:
            return Fragment(self.tokens, self.start + other.start, other.closing, other.closed)
        if other.closing is None:
            return Fragment(self.tokens, self.start, self.closing + other.start, self.closed)
        (between,) = self.tokens.align([self.closing + other.start])
        return Fragment(self.tokens, self.start, other.closing, self.closed + between + other.closed)

    def whole(self) -> Aligned:
        """The alignment of a whole document.  A text that is not sound has no tokens."""
        first, last = self.tokens.align([self.start, self.closing])
        found = first + self.closed + last
        return found if found.sound else Aligned(sound=False)


def fragment_rows(rows: list[tuple[int, int, Fragment]]) -> pa.RecordBatch:
    columns = [[r[0] for r in rows], [r[1] for r in rows], [r[2].start for r in rows], [r[2].closing for r in rows],
               [r[2].closed.sound for r in rows], *([int(r[2].closed.counts[k]) for r in rows] for k in range(4)),
               [r[2].closed.groups for r in rows], [r[2].closed.links for r in rows]]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), *[pa.int64()] * 4, pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[part.split()[0] for part in FRAGMENT.split(", ")])


def aligned_rows(ids: pa.Array, found: list[Aligned]) -> pa.RecordBatch:
    counts = np.array([f.counts for f in found], np.int64).reshape(-1, 4)
    digests = [hashlib.sha256(f.groups).hexdigest() if f.groups else "" for f in found]
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array(c) for c in counts.T.copy()), pa.array(digests, pa.string()),
         pa.array([f.links for f in found], pa.binary())], names=["id", *COUNTS, "groups_sha256", "links"])


def aligned_schema(kind: str) -> str:
    return f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string, links binary"


def long_documents(texts: DataFrame, paths: tuple[str, str], piece: int, fan: int = 8) -> DataFrame:
    """Align each ``row`` of ``texts``, joined from fragments of ``piece`` characters."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(*(c.to_pylist() for c in batch.columns)):
                starts = range(0, len(text), piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int64()),
                     pa.array([text[k:k + piece] for k in starts], pa.string())], names=["row", "at", "text"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield fragment_rows([(row, at, Fragment.of(aligner(*paths), text))])

    def joined(last: bool):
        def done(key: tuple[int, int], sum_: Fragment) -> pa.RecordBatch:
            return aligned_rows(pa.array([key[0]], pa.int64()), [sum_.whole()]) if last else fragment_rows([(*key, sum_)])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, sum_ = None, None
            for batch in batches:
                for row, at, start, closing, sound, *counts, groups, links in zip(*(c.to_pylist() for c in batch.columns)):
                    one = Fragment(aligner(*paths), start, closing, Aligned(np.array(counts), groups, links, sound))
                    if key == (row, at // fan):
                        sum_ += one
                        continue
                    if key:
                        yield done(key, sum_)
                    key, sum_ = (row, at // fan), one
            if key:
                yield done(key, sum_)
        return run

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = saved(texts.mapInArrow(cut, "row long, at long, text string"))
    most = pieces.agg(F.max("at")).first()[0] or 0
    fragments = pieces.repartition(parts, "row", "at").mapInArrow(align, FRAGMENT)
    while True:
        last = most < fan
        fragments = (fragments.repartition(parts, "row", F.floor(F.col("at") / fan)).sortWithinPartitions("row", "at")
                     .mapInArrow(joined(last), aligned_schema("long") if last else FRAGMENT))
        if last:
            return fragments
        most //= fan


def link_counts(links: DataFrame, link: np.dtype) -> DataFrame:
    """How often each link occurs: ``link`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merge() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.frombuffer(b"".join(waiting), link), return_counts=True)
            both, place = np.unique(np.concatenate([known, new.astype(np.int64)]), return_inverse=True)
            return both, np.bincount(place, np.concatenate([times, n]), len(both)).astype(np.int64)

        for batch in batches:
            for one in batch.column(0).to_pylist():
                waiting.append(one)
                size += len(one)
                if size > 32_000_000:
                    (known, times), waiting, size = merge(), [], 0
        known, times = merge()
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(times)], names=["link", "n"])

    return links.mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def token_links(documents: DataFrame, path_a: str, path_b: str, piece: int = 65_536,
                most_links: int = 4_000_000) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) in each text.

    Both encode a space and the text, without special tokens.  Where both end a token, a group ends.
    A link is a pair of tokens that share bytes; its count is how often the two ids are linked in all
    texts.  Returns per row ``doc_id``, the numbers of tokens, groups and links, ``n_best`` (links
    whose count is the highest that their B id has), ``count_sum`` over all links, and the SHA-256 of
    the groups, written as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts have no tokens, nor have
    texts that a tokenizer's tokens do not give back byte by byte; their digest is empty.  Repeated
    rows each get a result.

    Texts of more than ``piece`` characters are aligned in pieces.  The table of counts is sent to the
    tasks in slices of ``most_links`` different links, 17 bytes each.
    """
    spark, paths, texts = documents.sparkSession, (path_a, path_b), with_workers(documents).select("doc_id", "text")
    tokens, kind = aligner(*paths), texts.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text"), F.lit(0)) > piece
    long = saved(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                yield aligned_rows(part.column(0), aligner(*paths).align(part.column(1).to_pylist()))

    tokens_link, folder = tokens.link, scratch_folder(spark, "links")
    (texts.where(~is_long).mapInArrow(align, aligned_schema(kind)).withColumnRenamed("id", "doc_id")
     .unionByName(long_documents(long.select("row", "text"), paths, piece).withColumnRenamed("id", "row")
                  .join(long.select("row", "doc_id"), "row").drop("row"))
     .write.option("compression", "zstd").parquet(folder))
    rows = spark.read.parquet(folder)
    second = F.floor(F.col("link") / len(tokens.bytes_a))
    counts = saved(link_counts(rows.select("links"), tokens.link))
    slices = -(-counts.count() // most_links)
    slice_of = F.pmod(F.xxhash64(second), F.lit(slices or 1))

    def weigh(table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, times, is_best = table.value
            for batch in batches:
                sums = np.zeros((batch.num_rows, 2), np.int64)
                for k, links in enumerate(batch.column("links").to_pylist()):
                    links = np.frombuffer(links, tokens_link)
                    at = np.minimum(np.searchsorted(known, links), len(known) - 1)
                    here = known[at] == links
                    sums[k] = (is_best[at] & here).sum(), times[at[here]].sum()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], *(pa.array(np.asarray(batch.column(k)) + s) for k, s in ((-2, sums[:, 0]), (-1, sums[:, 1])))],
                    names=batch.schema.names)
        return run

    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(slices):
        part = counts.where(slice_of == k).toArrow()
        order = np.argsort(part["link"].to_numpy())
        known, times = part["link"].to_numpy()[order], part["n"].to_numpy()[order]
        start = np.flatnonzero(np.diff(known // len(tokens.bytes_a), prepend=-1))
        most = np.repeat(np.maximum.reduceat(times, start), np.diff(start, append=len(known))) if len(known) else times
        if len(known):
            shared = spark.sparkContext.broadcast((known.astype(tokens_link), times, times == most))
            rows = rows.mapInArrow(weigh(shared), rows.schema)
    return rows.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of all documents."""
    models = os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, folder, "documents"), os.path.join(models, "byte_bpe_50k.json"),
                       os.path.join(models, "piece_bpe_32k.model"))
