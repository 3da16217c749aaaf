"""Toxic words in texts, tagged by a linear-chain conditional random field.

Every word is tagged toxic or not.  A word's own weight comes from the word and its first
letters, which also covers inflected and compound forms, and a weight for each pair of tags lets
words next to a toxic one count.  The forward-backward algorithm gives each word's probability;
the most likely word decides the document's score.

Labels exist for documents, not for words.  A word of a toxic document is taken as a toxic
example if it, or its beginning, occurs in toxic documents and practically never in others.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.labelled import chosen
from rowtide.llm.saved import saved, with_workers
from rowtide.sources.tables import read_table

BITS = 20
STEP = 32
WORDS_REMEMBERED = 500_000
#: Whole words of up to 10,000 characters together, or a part of a longer word.
PART = r"(?s)[^ \t-\r](?:.{0,9999}(?![^ \t-\r])|.{0,9999})"
WORD = re.compile(r"[^ \t-\r]+")
EDGES = ".,;:!?\"'()[]{}*#%&$|<>-_"


@lru_cache(50_000)
def traits(word: str) -> list[str]:
    """The word in lower case without marks around it, and its first three to six letters."""
    word = word.lower().strip(EDGES)
    return [word + "$", *(word[:k] for k in range(3, 7) if len(word) >= k)] if word else []


@lru_cache(50_000)
def slots(word: str) -> list[int]:
    return [zlib.crc32(t.encode()) >> (32 - BITS) for t in traits(word)]


def toxic_examples(texts: list[list[str]], toxic: np.ndarray, most_clean: float = 0.02,
                   surprise: float = 7.0) -> set[str]:
    """Traits that occur in toxic documents and hardly in clean ones, too often for chance.

    Occurrences count once for each word that they follow, so copies of a text add nothing.  If
    a trait had nothing to do with toxicity, n occurrences would all be in toxic documents with
    a chance of (share of toxic documents) ** n.  That must be below exp(-``surprise``).
    """
    clean = Counter()
    for words in (w for w, label in zip(texts, toxic) if not label):
        clean.update({t for w in set(words) for t in traits(w)})
    common = {t for t, n in clean.items() if n > most_clean * toxic.sum()}
    after = defaultdict(set)
    for words in (w for w, label in zip(texts, toxic) if label):
        for before, word in zip(["", *words], words):
            for t in traits(word):
                if t not in common:
                    after[t].add(before)
    least = surprise / -np.log(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 1
    return {t for t, found in after.items() if len(found) >= least and clean[t] <= most_clean * len(found)}


@dataclass
class Tagger:
    """Weights of a chain with the tags 0 (clean) and 1 (toxic)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS, np.float32))
    bias: float = -6.0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def word_weight(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            if len(self.known) > WORDS_REMEMBERED:
                self.known.clear()
            value = self.known[word] = self.bias + float(sum(self.weights[s] for s in slots(word)))
        return value

    def log_odds(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text, each word's log-odds of being toxic given the whole text."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order], np.int64)
        at = np.concatenate([[0], np.cumsum(sizes)])
        own = np.fromiter((self.word_weight(w) for i in order for w in texts[i]), float, at[-1])
        odds = np.add(*chain_log_odds(own, at[:-1], sizes, self.pairs))
        out = [odds[:0]] * len(texts)
        for k, i in enumerate(order):
            out[i] = odds[at[k]:at[k + 1]]
        return out

    def score(self, odds: np.ndarray) -> float:
        """A text's score from 0 to 1; 0 for one without words."""
        if not len(odds):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * odds.max() + self.shift, -40, 40))))


def chain_log_odds(own: np.ndarray, start: np.ndarray, sizes: np.ndarray,
                   pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once; ``sizes`` must fall.

    ``own`` has the words' own log-odds, sequence after sequence.  ``pairs[a, b]`` is the weight
    of tag b after tag a.  Returns what the words up to each one say, and what those after it
    say; their sum is the word's log-odds given the whole sequence.
    """
    ahead, behind = own.copy(), np.zeros_like(own)
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    for t in range(1, steps):
        here = start[:active[t]] + t
        last = ahead[here - 1]
        ahead[here] += np.logaddexp(last + pairs[1, 1], pairs[0, 1]) - np.logaddexp(last + pairs[1, 0], pairs[0, 0])
    for t in range(steps - 1, 0, -1):
        here = start[:active[t]] + t
        after = own[here] + behind[here]
        behind[here - 1] = np.logaddexp(after + pairs[1, 1], pairs[1, 0]) - np.logaddexp(after + pairs[0, 1], pairs[0, 0])
    return ahead, behind


def fit_tagger(texts: list[str], toxic: np.ndarray, steps: int = 40, most_runs: int = 6_000,
               seed: int = 0) -> Tagger:
    """Learn from labelled texts, by gradient steps on the likelihood of the tags.

    The chain is trained on runs of up to ``STEP`` words: all with toxic words and as many
    others, up to ``most_runs`` of each.  Without toxic examples every text scores near 0.
    """
    tagger, words = Tagger(), [[sys.intern(w) for w in WORD.findall(t or "")] for t in texts]
    examples = toxic_examples(words, toxic)
    rng = np.random.default_rng(seed)
    with_toxic, others = [], []
    for text, label in zip(words, toxic):
        for k in range(0, len(text), STEP):
            run = text[k:k + STEP]
            tags = [bool(label) and not examples.isdisjoint(traits(w)) for w in run]
            (with_toxic if any(tags) else others).append((run, tags))
    if not with_toxic:
        return tagger
    pick = lambda runs: [runs[i] for i in rng.permutation(len(runs))[:most_runs]]
    runs = sorted(pick(with_toxic) + pick(others), key=lambda r: -len(r[0]))
    sizes = np.array([len(r[0]) for r in runs])
    start = np.cumsum(sizes) - sizes
    tags = np.array([t for r in runs for t in r[1]], float)
    lists = [slots(w) for r in runs for w in r[0]]
    flat = np.array([s for found in lists for s in found], np.int64)
    owner = np.repeat(np.arange(len(lists)), [len(found) for found in lists])
    used, flat = np.unique(flat, return_inverse=True)
    inner = np.ones(len(tags), bool)
    inner[start] = False
    inner = np.flatnonzero(inner)
    true_pairs = np.bincount((2 * tags[inner - 1] + tags[inner]).astype(int), minlength=4)

    values = np.zeros(len(used) + 5)  # weights, bias, pairs
    values[len(used)] = tagger.bias
    moment, square = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, steps + 1):  # Adam
        own = np.bincount(owner, values[:len(used)][flat], len(tags)) + values[len(used)]
        ahead, behind = chain_log_odds(own, start, sizes, values[-4:].reshape(2, 2))
        wrong = 1 / (1 + np.exp(-np.clip(ahead + behind, -40, 40))) - tags
        before, after = ahead[inner - 1], (own + behind)[inner]
        chances = np.exp(np.stack([0 * before, after, before, before + after]) + values[-4:, None]
                         - np.logaddexp(np.logaddexp(values[-4], after + values[-3]),
                                        np.logaddexp(before + values[-2], before + after + values[-1])))
        gradient = np.concatenate([
            np.bincount(flat, wrong[owner], len(used)) + 0.02 * values[:len(used)], [wrong.sum()],
            chances.sum(axis=1) - true_pairs + 0.02 * values[-4:]]) / len(runs)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= 0.3 * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    tagger.weights[used] = values[:len(used)]
    tagger.bias, tagger.pairs = float(values[len(used)]), values[-4:].reshape(2, 2)
    return tagger


def set_cut(tagger: Tagger, parts: list[str], owner: np.ndarray, toxic: np.ndarray, threshold: float) -> None:
    """Make ``threshold`` the score at which the labelled texts part best.

    Text ``owner[k]`` holds part k; ``toxic`` has the label of each text.
    """
    most = np.full(len(toxic), -40.0)
    for k, odds in zip(owner, tagger.log_odds([WORD.findall(p) for p in parts])):
        most[k] = max(most[k], odds.max(initial=-40.0))
    cut = 0.0
    if toxic.any() and not toxic.all():
        values = np.unique(most)
        middle = (values[1:] + values[:-1]) / 2 if len(values) > 1 else values
        right = (np.searchsorted(np.sort(most[~toxic]), middle) / (~toxic).sum()
                 - np.searchsorted(np.sort(most[toxic]), middle) / toxic.sum())
        best = np.flatnonzero(right == right.max())
        cut = float(middle[best[-1]] + middle[best[0]]) / 2
    tagger.shift = float(np.log(threshold / (1 - threshold))) - tagger.slope * cut


def toxicity(documents: DataFrame, labelled: DataFrame, threshold: float = 0.7,
             most_labelled: int = 1_500, most_parts: int = 6_000) -> DataFrame:
    """Per document: ``score``, ``predicted`` and ``spans``, the toxic words' places in the text.

    ``labelled`` has ``doc_id`` and a 0/1 ``toxic``; null labels are left out.  It learns
    from about ``most_labelled`` toxic and twice as many other documents, chosen by a hash of the
    id.  Long texts are cut into parts of up to 10,000 characters; if there are more than
    ``most_parts``, about as many are chosen by a hash, from texts of any length.  Every document is scored over its whole text;
    null and empty texts score 0.  Spans count characters, and the end is exclusive.
    """
    known = labelled.where("toxic is not null").select("doc_id", "toxic")
    clean, rude = (chosen(known.where(F.col("toxic") == label), most_labelled * (2 - label)) for label in (0, 1))
    parts = saved(documents.select("doc_id", "text").join(F.broadcast(clean.unionByName(rude)), "doc_id").select(
        "doc_id", "toxic", F.posexplode(F.regexp_extract_all("text", F.lit(PART), F.lit(0))).alias("at", "part")))
    sample = chosen(parts, most_parts, "doc_id", "at").orderBy("doc_id", "at", "part").collect()
    texts, of_part = [r.part for r in sample], np.array([r.toxic == 1 for r in sample], bool)
    _, first, owner = np.unique([r.doc_id for r in sample], return_index=True, return_inverse=True)
    tagger = fit_tagger(texts, of_part)
    set_cut(tagger, texts, owner, of_part[first], threshold)
    tagger.known.clear()
    traits.cache_clear()
    slots.cache_clear()
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                texts = [t or "" for t in part.column(1).to_pylist()]
                odds = shared.value.log_odds([WORD.findall(t) for t in texts])
                scores = np.array([shared.value.score(o) for o in odds])
                spans = []
                for text, o, score in zip(texts, odds, scores):
                    bad = set(np.flatnonzero(o > 0).tolist()) if score >= threshold else ()
                    spans.append([{"start": m.start(), "end": m.end()}
                                  for k, m in enumerate(WORD.finditer(text)) if k in bad] if bad else [])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=["doc_id", "score", "predicted", "spans"])

    rows = with_workers(documents).select("doc_id", "text")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        tag, f"doc_id {kind}, score double, predicted int, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; labels of a third of the ids are held out for checking."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return toxicity(read_table(spark, folder, "documents"),
                    read_table(spark, folder, "labels").where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
