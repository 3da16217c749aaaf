"""Aligned tokens against whole texts tokenized at once and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from rowtide.llm.token_alignment import Fragment, aligner, byte_level_codes, token_links

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts(n: int) -> list:
    """Made up: nulls, blanks, special tokens as text, long words, and random mixtures."""
    rng = random.Random(3)
    letters = "ab1é中. ,\n\t▁　 's<|endoftext|>🙂  xyzthe"
    return [None, "", " ", "  ", "a" * 500, "<|endoftext|> <s> hi", "x" * 50 + " " + "中" * 80, "same text", "same text"] + [
        "".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def plain(texts: list) -> list[tuple]:
    words, tokenizer = aligner(*PATHS), Tokenizer.from_file(PATHS[0])
    tokenizer.encode_special_tokens = True
    tokens = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = words.b.encode(text) if text else []
        owners = [[k for k, i in enumerate(ids) for _ in table[i]] for ids, table in ((a, words.bytes_a), (b, words.bytes_b))]
        joined = [b"".join(table[i] for i in ids) for ids, table in ((a, words.bytes_a), (b, words.bytes_b))]
        tokens.append((a, b, *owners) if text and joined == [(" " + text).encode()] * 2 else None)
    links = [[(t[0][i], t[1][j]) for i, j in set(zip(t[2], t[3]))] if t else [] for t in tokens]
    counts, top = Counter(pair for found in links for pair in found), defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    out = []
    for t, found in zip(tokens, links):
        if not t:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, own_a, own_b = t
        ends = [k + 1 for k in range(len(own_a)) if k + 1 == len(own_a) or own_a[k] != own_a[k + 1] and own_b[k] != own_b[k + 1]]
        groups = ";".join("|".join(",".join(str(ids[k]) for k in sorted(set(own[first:end])))
                                   for ids, own in ((a, own_a), (b, own_b))) for first, end in zip([0, *ends], ends))
        out.append((len(a), len(b), len(ends), len(found), sum(counts[p] == top[p[1]] for p in found),
                    sum(counts[p] for p in found), hashlib.sha256(groups.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("limits", [{}, {"piece": 7}, {"piece": 20, "most_links": 100}])
def test_links_equal_whole_texts(spark, limits):
    made = texts(800)
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(made)], "doc_id long, text string, row int")
    found = {r[0]: tuple(r)[1:] for r in token_links(rows, *PATHS, **limits).collect()}
    assert [found[k] for k in range(len(made))] == plain(made)


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "one two three")] * 2 + [(None, "four")], "doc_id long, text string")
    for piece in (4, 100):
        found = sorted(token_links(rows, *PATHS, piece=piece).collect(), key=lambda r: r.n_a)
        assert [r.doc_id for r in found] == [None, 1, 1] and found[1] == found[2]
    assert token_links(rows.where("false"), *PATHS).count() == 0


def test_fragments_join_in_any_grouping():
    tokens, rng = aligner(*PATHS), random.Random(1)
    state = lambda f: (f.sound, f.counts.tolist(), f.groups, f.links)
    for text in filter(None, texts(300)):
        a, b = sorted(rng.choices(range(len(text) + 1), k=2))
        x, y, z = (Fragment.of(tokens, t) for t in (text[:a], text[a:b], text[b:]))
        assert state(((x + y) + z).whole()) == state((x + (y + z)).whole()) == state(Fragment.of(tokens, text).whole())
    assert len(byte_level_codes()) == 256
