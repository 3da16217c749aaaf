"""Personal data against plain patterns, names that give an address away, and texts full of addresses.

All names, addresses and numbers are made up for the tests.
"""

import random
import re
import time

from rowtide.llm import sanitising

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (269) 555-3296", "1.2.3.4", "300.1.1.1", "@", ".", "-", " ",
          "a", "é", "😀", "x.y", "me@a.b", "7", "00", "+", "(", "\n", "_", "%", "0.0.0.0.0.0.0.0", "word", "! "]


def plain_spans(text):
    def real(kind, found):
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if real(kind, m.group())]


def test_random_texts_give_the_spans_of_the_plain_patterns(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    found = {r.id: [(s.kind, s.start, s.end) for s in r.s]
             for r in rows.select("id", sanitising.personal_spans(rows["text"]).alias("s")).collect()}
    assert all(found[k] == plain_spans(text) for k, text in enumerate(texts))
    assert {kind for spans in found.values() for kind, _, _ in spans} == set(PLAIN)


def test_names_that_give_an_address_away_are_masked(spark):
    texts = ["It rained. Yesterday Zelda wrote from her home, z@x.org, to all of us. Bye",
             "Ask for Zelda or send it to z@x.org before noon.",
             "Copies prove nothing: Quentin has q@x.org now.", "Copies prove nothing: Quentin has q@x.org now.",
             "We had rain before noon and all of us wrote from home to her."] + ["to all of us or it"] * 50
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in sanitising.sanitised(rows).orderBy("doc_id").collect()]
    assert clean[0] == "It rained. Yesterday [WORD] wrote from her home, [EMAIL], to all of us. Bye"
    assert clean[1] == "Ask for [WORD] or send it to [EMAIL] before noon."
    assert clean[2] == clean[3] == "Copies prove nothing: Quentin has [EMAIL] now."
    assert clean[4:] == texts[4:]


def test_time_follows_the_number_of_addresses(spark):
    def seconds(n):
        text = " ".join(f"w{k % 7} a{k}@x.org" for k in range(n))
        rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.time()
        assert sanitising.sanitised(rows).first().text.count("[EMAIL]") == n
        return time.time() - start

    seconds(10)
    assert seconds(50_000) < 10 * seconds(5_000)
