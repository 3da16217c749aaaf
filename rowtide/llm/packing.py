"""Packing token sequences of one length from documents (shortest pack first).

A document's tokens are cut into full sequences and a rest, and the rest into pieces of a
quarter of a sequence, since short pieces leave little padding.  The number of pieces of each length
is all that the packing needs to know: lengths go from the longest to the shortest, each into
the packs with the most free space, and packs with the same contents are counted, not listed.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.numbering import numbered
from rowtide.llm.saved import saved, with_workers
from rowtide.llm.token_alignment import byte_level_codes
from rowtide.sources.tables import read_table

# Texts are encoded together up to about so many bytes.
BYTES_AT_ONCE = 4_000_000


class WordEncoder:
    """Ids of texts, encoding each different word of the texts at hand once.

    For byte-level tokenizers that lower-case, drop white space, cut texts as ``PART`` does, mark the
    end of each part (``</w>``) and number tokens in the order of their merges.  ``words`` and
    ``parts``, the tokens of each word, are those of the last texts only, so memory doesn't grow.
    """

    PART = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special, codes = self.tokenizer.get_added_tokens_decoder(), byte_level_codes()
        # The same merges in a form that encodes new words faster.  A space marks the end of a part.
        ranks = {bytes(codes[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i
                 for token, i in self.tokenizer.get_vocab().items() if i not in special}
        self.merges = tiktoken.Encoding("words", pat_str=r"\n|[^ \n]+ ", special_tokens={}, mergeable_ranks=ranks)
        self.line_end = ranks[b"\n"]
        self.part = regex.compile(self.PART)
        self.words: list[str] = []
        self.parts = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        found = split.flatten().dictionary_encode()
        self._learn(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = self.parts.take(found.indices)
        edges = ids.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]
        ids = ids.values.to_numpy()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def _learn(self, words: list[str]) -> None:
        """Take these words in place of the last ones.

        Special tokens, and characters that Unicode versions may see differently, are left to the tokenizer.
        """
        odd = [k for k, w in enumerate(words) if "<|" in w or not w.isprintable()]
        plain = words.copy()
        for k in odd:
            plain[k] = ""
        # The tokenizer lower-cases each letter by itself, so a sigma at the end is like any other.
        lower = unicodedata.normalize("NFC", "\n".join(plain)).replace("Σ", "σ").lower().split("\n")
        mixed = [k for k, w in enumerate(lower) if not w.isalpha()]
        apart = self.part.sub(r"\g<0> ", "\n".join([lower[k] for k in mixed])).split("\n")
        lower = [w + " " for w in lower]
        for k, w in zip(mixed, apart):
            lower[k] = w
        ids = np.array(self.merges.encode_ordinary("\n".join([*lower, ""])), np.uint32)
        ends = np.flatnonzero(ids == self.line_end)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if odd:
            encoded = self.tokenizer.encode_batch_fast([words[k] for k in odd], add_special_tokens=False)
            at = np.cumsum(sizes)[odd]
            sizes[odd] = [len(e.ids) for e in encoded]
            ids = np.insert(ids, np.repeat(at, sizes[odd]), np.concatenate([e.ids for e in encoded]))
        self.words = words
        self.parts = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(ids, pa.uint32()))


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into packs of ``size``.

    Returns (length, first rank, pieces, first pack, offset): the pieces of that length with
    these ranks lie at ``offset`` of consecutive packs.  It starts with as many empty packs as
    the tokens fill without padding and opens more only when no pack has room.  The list depends
    on ``size`` and the lengths that occur, hardly on the number of pieces.
    """
    places, packs = [], -(-sum(k * n for k, n in counts.items()) // size)
    open_ = [(-size, 0, packs)] if packs else []  # (-free space, first pack, packs)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_ and -open_[0][0] >= length:
                free, first, have = heapq.heappop(open_)
            else:
                free, first, have = -size, packs, -(-left // (size // length))
                packs += have
            take = min(have, left)
            if take < have:
                heapq.heappush(open_, (free, first + take, have - take))
            places.append((length, rank, take, first, size + free))
            if -free > length:
                heapq.heappush(open_, (free + length, first, take))
            rank, left = rank + take, left - take
    return places


def cuts(length: int, size: int) -> list[int]:
    """Where the pieces of a document begin: full sequences, then quarters, then what is left."""
    full = length - length % size
    return [*range(0, full, size), *range(full, length, max(size // 4, 1))]


def cut_documents(documents: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Tokens of each document, closed by ``end_id``, in pieces of at most ``size``.

    Null and empty texts have the end token only.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            before = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64))
            starts = np.unique(before // BYTES_AT_ONCE, return_index=True)[1].tolist()
            for at, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(at, end - at)
                ids = encoder(tokenizer_path).encode(part.column(1).to_pylist())
                for doc, tokens in zip(part.column(0).to_pylist(), ids):
                    data = np.append(tokens, np.array(end_id, "<u4"))
                    edges = [*cuts(len(data), size), len(data)]
                    rows += [(doc, a, b - a, zlib.crc32(data[a:b].tobytes()), len(data))
                             for a, b in zip(edges, edges[1:])]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema[0].type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = with_workers(documents).select("doc_id", "text")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def packed(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there.

    Sequences start at offset 0 and have no gap before their end; what is missing to ``size`` is
    padding.  Repeated documents are packed each for itself.
    """
    pieces = saved(cut_documents(documents, tokenizer_path, size, end_id))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # <= size rows
    places = sorted(pack_lengths(counts, size))
    length, rank, _, first, offset = (np.array(c, np.int64) for c in (zip(*places) if places else [[]] * 5))
    stride = max([*counts.values(), 0]) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = np.searchsorted(length * stride + rank,
                                 (rows["length"] * stride + rows["_rank"]).to_numpy(), "right") - 1
            rows["sequence_id"] = first[at] + rows["_rank"] - rank[at]
            rows["offset"] = offset[at]
            yield rows.drop(columns="_rank")

    ranked = numbered(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "_rank").select(
        *pieces.columns, F.col("_rank").cast("long"))
    return ranked.mapInPandas(place, pieces.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed(read_table(spark, folder, "documents"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
