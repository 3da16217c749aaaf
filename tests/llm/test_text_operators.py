"""Text operators against plain versions, on small made-up texts with odd cases."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowtide.llm import (decontamination, packing, page_templates, pseudo_likelihood, quality_ranking,
                         quality_rules, sanitising, shards, similar_texts, toxic_spans)
from rowtide.llm.linked import components
from rowtide.llm.text_statistics import text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score double, part string, size long"


def passage(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("w" + str(k) for k in rng.integers(0, 5000, n))


#: Made up: nulls, empty and blank texts, equal texts, near copies, a long text, and personal data.
TEXTS = [None, "", " \n\t ", "one", "One", "a b c d", passage(1, 60), passage(1, 60), passage(1, 60) + " tail",
         passage(1, 59) + " Other\nwords", passage(2, 30_000), "same line\n" * 30, passage(3, 40) + "\n" + passage(3, 40),
         "mail é😀 me@a.b-c_d@e.fg now +1 (269) 555-3296 or 4111 1111 1111 1111, 1.2.3.4.5.6.7.8 and 300.1.1.1",
         "é " * 25 + passage(4, 12)]


@pytest.fixture(scope="module")
def documents(spark):
    # The other columns have names that the operators use themselves.
    return spark.createDataFrame([(k, t, 0.5, "x", 7) for k, t in enumerate(TEXTS)], SCHEMA)


def test_counts(documents):
    for row in text_counts(documents).collect():
        text = TEXTS[row.doc_id] or ""
        words, windows, covered = WORD.findall(text), defaultdict(list), set()
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        for places in windows.values():
            if len(places) > 1:
                covered.update(p + i for p in places for i in range(8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("part_bytes", [similar_texts.PART_BYTES, 500])
def test_similar_groups(documents, monkeypatch, part_bytes):
    monkeypatch.setattr(similar_texts, "PART_BYTES", part_bytes)
    sets = {}
    for k, text in enumerate(TEXTS):
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(documents).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


def test_search_equals_comparing_all(spark):
    rng = np.random.default_rng(5)
    sets = [np.unique(np.concatenate([rng.choice(60, 40, replace=False), 100 + rng.choice(900, n)]))
            for n in rng.integers(0, 12, 80)]
    sizes = np.array([len(s) for s in sets])
    found = similar_texts.search(sets, sizes, np.arange(80), np.arange(80), 60)
    edges = [(a, b) for a in range(80) for b in range(80)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))]
    group = np.arange(80)
    for a, b in edges:
        group[group == group[b]] = group[a]
    same = lambda g: {frozenset(np.flatnonzero(g == x)) for x in g}
    assert same(found) == same(group) and len(same(group)) < 80


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(0, 40)] + [(90, 80), (80, 90), (7, 7)], "u long, v long")
    found = {r.u: r.v for r in components(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 90: 80}


def test_benchmark_windows(spark, documents):
    items = [("x", " ".join(passage(2, 30_000).split()[500:530])), ("y", "b, C!"), ("z", None), ("q", "..."),
             (None, passage(4, 12)), ("x", passage(9, 20))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for slice_bytes in (10_000_000, 100):  # one pass and several give the same
        found = {r.doc_id: r for r in decontamination.with_hits(documents, benchmark, 10, slice_bytes).collect()}
        assert {k for k, r in found.items() if r.hits} == {5, 10, 13, 14}
        assert (len(found[10].hits), found[10].items) == (30, ["x"])
        assert (found[5].hits, found[5].items, found[5].n_words) == ([1, 2], ["y"], 4)
        assert (len(found[14].hits), found[14].items) == (12, [])
    nothing = decontamination.with_hits(documents, benchmark.limit(0)).collect()
    assert len(nothing) == len(TEXTS) and not any(r.hits for r in nothing)


def test_personal_data(documents):
    spans = {r.doc_id: r.s for r in documents.select("doc_id", sanitising.personal_spans(
        sanitising.F.coalesce("text", sanitising.F.lit(""))).alias("s")).collect()}
    text = TEXTS[13]
    assert [(s.kind, text[s.start:s.end]) for s in spans[13]] == [
        ("email", "me@a.b-c"), ("email", "_d@e.fg"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (269) 555-3296")]
    assert not any(s for k, s in spans.items() if k != 13)
    clean = {r.doc_id: r.text for r in sanitising.sanitised(documents).collect()}
    assert clean[13].startswith("mail é😀 [EMAIL][EMAIL] now [PHONE] or [CARD], [IP].[IP] and")
    assert all(clean[k] == t for k, t in enumerate(TEXTS) if k != 13)


def test_words_that_tell_are_masked(spark):
    # Made up: "reachable" stands only before addresses, "at" also elsewhere.
    rows = [(k, f"say {passage(k, 50)} reachable m{k}@x.org at {passage(k + 99, 50)} at at at") for k in range(40)]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    words = sanitising.found_in(rows)[1].collect()
    assert len(words) == 40 and {w.found for r in words for w in r._words} == {"reachable"}
    text = sanitising.sanitised(rows).first().text
    assert "[WORD] [EMAIL] at" in text and "reachable" not in text


def test_rare_words_that_tell_are_masked_in_large_tables(spark, monkeypatch):
    # Made up: "reachable" stands before 20 of 20,100 different addresses and nowhere else.
    rows = spark.range(20_100).selectExpr("id AS doc_id", "concat('a b c d ', if(id < 20, 'reachable', concat('n', id)), "
                                          "' m', id, '@x.org e f g h') AS text")
    for few in (sanitising.FEW, 0):  # with and without small tables sent to all tasks
        monkeypatch.setattr(sanitising, "FEW", few)
        clean = sanitising.sanitised(rows)
        assert clean.where("text LIKE 'a b c d [WORD] [EMAIL]%'").count() == 20 and clean.count() == 20_100


def test_shards_keep_equal_texts_together(spark):
    rows = spark.createDataFrame([(k, f"g{k % 90}", 10 + k % 90) for k in range(900)], "doc_id long, g string, size long")
    out = shards.balanced_shards(rows, ["g"], "size", 4).toPandas()
    assert len(out) == 900 and out.groupby("g").shard.nunique().max() == 1
    sums = out.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() - sums.min() < 0.02 * sums.sum()
    assert shards.balanced_shards(rows.limit(0), ["g"], "size", 4).count() == 0


def test_best_fit_takes_the_tightest_bin():
    fit = shards.BestFit(10)
    assert [fit.place(s) for s in (12, 8, 7, 3, 2, 1)] == [0, 1, 2, 2, 1, 3]


def test_packing_loses_no_token(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = packing.packed(documents, path, 256).toPandas()
    encode = packing.encoder(path).tokenizer
    for k, text in enumerate(TEXTS):
        ids = encode.encode(text or "", add_special_tokens=False).ids + [1]
        own = out[out.doc_id == k].sort_values("start")
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes())
                                          for a, n in zip(own.start, own.length)]
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() <= 256


def test_pack_lengths_places_every_piece_once():
    counts = {7: 100, 5: 31, 3: 2, 1: 4, 10: 6}
    filled, placed = Counter(), Counter()
    for length, rank, pieces, first, offset in packing.pack_lengths(counts, 10):
        placed.update((length, r) for r in range(rank, rank + pieces))
        for pack in range(first, first + pieces):
            assert filled[pack] == offset
            filled[pack] += length
    assert placed == Counter((k, r) for k, n in counts.items() for r in range(n)) and max(filled.values()) == 10


def labelled(spark):
    rng = np.random.default_rng(0)
    rows = []
    for k in range(400):
        words = passage(k, 60).split()
        bad, rude = k % 10 == 0, k % 3 == 0
        if rude:
            for at in rng.integers(0, 60, 3):
                words[at] = "grumpf" + words[at][1:]
        rows.append((k, " ".join(w + "%%#" if bad else w for w in words), int(not bad), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_learnt_scores_on_held_out_rows(spark, documents):
    # Made up: one text in ten is bad, which means full of symbols; toxic ones hold words that begin with "grumpf".
    rows = labelled(spark)
    known, asked = rows.where("doc_id < 300"), rows.where("doc_id >= 300").select("doc_id", "quality", "toxic")
    score = quality_ranking.quality_scores(text_counts(rows), known).join(asked, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in score]) > 0.95
    kept = quality_rules.rule_verdicts(rows.select("doc_id", "text"), known, most_lost=0.05).join(asked, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in kept]) > 0.9
    found = toxic_spans.toxicity(rows.select("doc_id", "text"), known).join(asked, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
    text = {r.doc_id: r.text for r in rows.collect()}
    assert all(text[r.doc_id][s.start:s.end].startswith("grumpf") for r in found for s in r.spans)
    odd = {r.doc_id: r.score for r in toxic_spans.toxicity(documents, known.limit(0)).collect()}
    assert len(odd) == len(TEXTS) and odd[0] == odd[1] == 0


def test_chain_equals_all_taggings():
    rng = np.random.default_rng(2)
    own, pairs = rng.normal(size=5), rng.normal(size=(2, 2))
    weight = np.zeros((5, 2))
    for tags in np.ndindex(*[2] * 5):
        w = np.exp(own @ tags + sum(pairs[a, b] for a, b in zip(tags, tags[1:])))
        weight[np.arange(5), tags] += w
    got = np.add(*toxic_spans.chain_log_odds(own, np.array([0]), np.array([5]), pairs))
    assert np.allclose(got, np.log(weight[:, 1] / weight[:, 0]))


def test_likelihood_rises_with_training(spark, documents):
    rows = spark.createDataFrame([(k, "the cat sat on the mat and " * 40) for k in range(60)], "doc_id long, text string")
    before, after = (pseudo_likelihood.likelihoods(rows, passes=p).first().per_word for p in (0, 3))
    assert after > before + 0.5
    found = {r.doc_id: r for r in pseudo_likelihood.likelihoods(documents).collect()}
    assert len(found) == len(TEXTS) and found[0].n_words == 0 and found[0].per_word is None


def test_page_text(spark):
    # Made up pages of one host: unclosed tags, a comment section, references, a cut-off end.
    body = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Top</header><nav><ul><li>Menu"
            "</ul></nav><article><h1>Head &amp;\n one</h1><p><b>First<br>line {0}<p>Second</div> &lt;b&gt; a < b</p>"
            "<div class='comments'><p>Nice!</p></div></article><footer>&copy; x</footer></body></ht")
    pages = [(k, "http://h.org/" + str(k), body.format(k)) for k in range(3)] + [(3, None, None), (4, "bad url", "<p>Only</p> text")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_templates.main_texts(pages).collect()}
    assert found == {**{k: f"Head & one\n\nFirst line {k}\n\nSecond\n\n<b> a < b" for k in range(3)}, 3: "", 4: "Only\n\ntext"}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article class='post with-comments'><p>Text</p></article><div>Other</div></body>",
    "<body class='search'><main class='related'>Text</main></body>",
    "<main><article class='post comments-open'>Text</article></main>",
    "<div class='with-sidebar'><article>Text</article></div>",
    "<script>var t = '<article>'</script><!-- <main> --><div>Text</div>",
    "<div>Text</div><section class='comments'><article>Nice!</article></section>",
    "<div>Text</div><article class='comment'>Nice!</article>",
    "<article><div class='share'>Share</div></article><div>Text</div>"])
def test_class_words_and_comments_hide_no_article(page):
    # Made up pages, each with one main text.
    assert page_templates.page_text(page, set()) == "Text"


def test_tags_of_few_pages_are_not_gathered(spark):
    # Made up: every page has headings with ids of its own; the first page is there many times.
    page = "<body><h1>A</h1><h2 id='{0}'>B</h2></body>"
    rows = [(k, "h", page.format("abcdefgh"[max(k - 20, 0)])) for k in range(28)]
    rows = spark.createDataFrame(rows, "page_id long, host string, html string")
    tags = [t for r in page_templates.host_classes(rows).collect() for t in r.tags]
    assert sorted(tags) == ["/body", "/h1", "/h2", "body", "h1"]


def test_sentences_of_the_template_are_no_text(spark):
    # Made up pages of a host: a menu, a notice and, on most pages, a promotion, all in plain elements.
    page = ("<body><div><a>Home</a> <a>About us</a></div><div>We use <b>cookies</b> here. All rights reserved.</div>"
            "{0}<div><p>We use {1}. It is good.</p></div></body>")
    rows = [(k, f"http://h.org/{k}", page.format("<div>Buy one, get one free!</div>" * (k % 4 > 0), passage(k, 9)))
            for k in range(24)]
    copies = [(100 + k, f"http://h.org/copy/{k}", rows[0][2]) for k in range(60)]
    rows = spark.createDataFrame(rows + copies, "page_id long, url string, html string")
    for row in page_templates.main_texts(rows).collect():
        assert row.text == f"We use {passage(row.page_id if row.page_id < 100 else 0, 9)}."


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for out in (similar_texts.similar_groups(none), packing.packed(none, path), sanitising.sanitised(none),
                quality_rules.rule_verdicts(none, labels), quality_ranking.quality_scores(text_counts(none), labels),
                toxic_spans.toxicity(none, labels), pseudo_likelihood.likelihoods(none)):
        assert out.count() == 0


def test_the_quality_cut_weighs_every_counted_row():
    paths, good, bad = np.array([1.0, 2.0, 3.0]), np.array([0, 6, 994]), np.array([50, 40, 0])
    assert quality_rules.least_path(paths, good, bad, 0.005) == 1.5
    assert quality_rules.least_path(paths, good, bad, 0.01) == 2.5
    assert quality_rules.least_path(paths, good, 0 * bad, 0.01) == -1
