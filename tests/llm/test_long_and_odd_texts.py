"""Cases in which a text's length or spelling must not change what an operator finds."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowtide.llm.packing import WordEncoder
from rowtide.llm.page_templates import main_texts, page_text
from rowtide.llm.toxic_spans import toxicity


@pytest.mark.parametrize("words", [60, 2500])
def test_toxicity_is_learnt_from_texts_of_any_length(spark, words):
    # Made up: a text is toxic if it holds some of eight invented words.
    rng = np.random.default_rng(2)
    bad, rows = [f"grumf{c}x" for c in "abcdefgh"], []
    for k in range(200):
        text = [f"word{n}" for n in rng.integers(0, 3000, words)]
        if k % 3 == 0:
            for place in rng.integers(0, words, 4):
                text[place] = bad[rng.integers(8)]
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert [found[k].predicted for k, _, _ in rows] == [label for _, _, label in rows]
    for k, text, label in rows:
        assert bool(found[k].spans) == bool(label)
        assert all(text[s.start:s.end] in bad for s in found[k].spans)


def test_ids_equal_those_of_the_tokenizer():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(4)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "İ", "İ.", "ǰ", "é", "é", "ß", "ΑΣ", "Σ.", "don't", "I'M",
             " ", "  ", "\n", " ", "　", "中文", "١٢", "²", "a", "Word", "WORDS", "12", ".", ",", "!?", "%", "#", "_", "-", "<", "|", ">", "🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    found = [ids.tolist() for ids in WordEncoder(path).encode(texts)]
    wrong = [(t, a, b) for t, a, b in zip(texts, found, want) if a != b]
    assert not wrong, (len(wrong), wrong[:5])


def test_new_words_are_encoded_without_the_slower_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"Thon{k}, the élan{k} don't w{k}x!" for k in range(2000)]  # made up
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(path)
    encoder.tokenizer = None
    assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_encoder_forgets_words_before_they_fill_the_memory():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for start in range(0, 180_000, 60_000):
        encoder.encode([" ".join(f"w{k}" for k in range(start, start + 60_000))])
    assert len(encoder.words) <= 120_000 and len(encoder.parts) <= 120_000


@pytest.mark.parametrize("page, text", [
    ("<body><svg-icon></svg-icon><article><p>One</p></article>", "One"),
    ("<body><template-part><article>One</article></template-part>", "One"),
    ("<body><svg width=1 /><article>One</article>", "One"),
    ("<body><svg><text>no</text></svg><article>One</article>", "One"),
    ("<article><p title=it's>One</p><p>don't</p><p>Three</p></article>", "One\n\ndon't\n\nThree"),
    ("<article><p title='a > b'>One</p></article>", "One"),
    ("<html><head><title>no</title><meta charset=utf-8><p>One<p>Two", "One\n\nTwo"),
    ("<title>no</title><article>One</article>", "One"),
    ("<title>no</title>One", "One"),
    ("<head><title>no</title></head>One", "One"),
    ("<article><h2 id='related-work'>One</h2><section id=search-algorithms>Two</section></article>", "One\n\nTwo"),
    ("<article><div data-role='menu'>One</div><div class='comments'>no</div></article>", "One"),
    ("<div class='site-menu'>no</div><p>One</p>", "One"),
    ("<script>if (a < b) '</p>'</script><p>One</p><script src=x", "One"),
])
def test_pages_are_read_as_browsers_do(page, text):
    assert page_text(page, set()) == text


@pytest.mark.parametrize("pages", [9, 12])
def test_articles_keep_what_most_of_them_say(spark, pages):
    # Made up: recipes with the same heading and last sentence, beside a notice on every page.
    rows = [(k, f"http://food.example/{k}", f"<body><div>All our pages use a very strict notice.</div><article><h1>Dish {k}</h1>"
             f"<h2>How to make it</h2><p>Cook item{k} well. Serve hot with rice.</p></article></body>") for k in range(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        k: f"Dish {k}\n\nHow to make it\n\nCook item{k} well. Serve hot with rice." for k in range(pages)}
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
