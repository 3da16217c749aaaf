"""Removing personal data, and words that would still give it away.

Patterns find addresses and numbers of persons.  Masking them may not be enough: words near them
can tell what stood there.  How much a word tells is estimated from the whole corpus.  If
something stands near a share p(it | word) of a word's occurrences, and near a share p(it) of all
words, then the word tells log2(p(it | word) / p(it)) of the -log2 p(it) bits that it holds.
This is asked twice: whether a word beside personal data tells its kind, as a label does, and
whether a word in its sentence tells the very value, as the name of an address's owner does.
Words that tell more than a set part are masked there too.

Everything here is SQL expressions.  Their time grows in line with the length of a text, however
many addresses it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.saved import saved
from rowtide.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

#: A match starts where a run of its first characters starts, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPACE = r"[ \t\n\x0B\f\r]"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits, each second one from the right doubled, sum to a multiple of ten."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_real(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is one of its kind."""
    count = F.length(digits(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(count.between(13, 19), passes_luhn(digits(found))).otherwise(False),
        "phone": count.between(9, 15),
    }[kind]


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once."""
    return F.transform(F.array(value), result)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """Zero, then what ``combine`` makes of all numbers up to each one.

    Appending copies an array, so numbers are added to short blocks, and whole blocks to the result.
    """
    def extended(start: Column, part: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, n: F.concat(
            done, F.array(combine(F.element_at(done, -1), n))))

    def blocks(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(every) / block).cast("int")),
                           lambda k: F.slice(every, k * block + 1, F.lit(block)))

    return F.aggregate(given(numbers, blocks), F.array(F.lit(0)), lambda done, part: F.concat(
        done, F.slice(extended(F.element_at(done, -1), part), F.lit(2), F.lit(block))))


def located(text: Column, pattern: str) -> Column:
    """All matches in order: ``found``, where it starts and ends in characters, and the text
    ``before`` and ``after`` it up to the next match."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.split(text, pattern, -1).alias("gaps"))

    def matches(p: Column) -> Column:
        lengths = F.transform(p["found"], lambda f, i: F.length(f) + F.length(p["gaps"][i]))
        return given(running(lengths, lambda a, b: a + b), lambda ends: F.transform(p["found"], lambda f, i: F.struct(
            (ends[i + 1] - F.length(f)).alias("start"), ends[i + 1].alias("end"), f.alias("found"),
            p["gaps"][i].alias("before"), p["gaps"][i + 1].alias("after"))))

    return given(parts, matches)


#: Tables of at most so many short rows are sent to all tasks of a join.
FEW = 200_000
NO_TERMS = "array<struct<word:string,start:int,end:int,beside:boolean>>"
NO_SPANS = "array<struct<kind:string,start:int,end:int,found:string>>"
NO_DESCRIBED_SPANS = f"array<struct<kind:string,start:int,end:int,found:string,sentence:bigint,terms:{NO_TERMS}>>"
SENTENCE_END = rf"[.!?]+{SPACE}|\n"


def terms_of(part: Column, start: Column, nearest: int) -> Column:
    """Words of a part of a text that starts at ``start``; the one at ``nearest`` (1 or -1, from
    the end) is beside personal data.  Words with digits or an @ may be such data and are left out."""
    def words(found: Column) -> Column:
        at = F.lit(0) if nearest == 1 else F.size(found) - 1
        every = F.transform(found, lambda w, i: F.struct(
            F.lower(w["found"]).alias("word"), (start + w["start"]).alias("start"),
            (start + w["end"]).alias("end"), (i == at).alias("beside")))
        return F.filter(every, lambda w: w["word"].rlike(r"^[^0-9@]*\p{L}[^0-9@]*$"))

    return given(located(part, r"[^ \t\n\x0B\f\r]++"), words)


def matches_of(kind: str, text: Column) -> Column:
    return F.filter(located(text, PATTERNS[kind]), lambda s: is_real(kind, s["found"]))


def spans_of(kind: str, text: Column) -> Column:
    return F.transform(matches_of(kind, text), lambda s: F.struct(
        F.lit(kind).alias("kind"), *(s[c].alias(c) for c in ("start", "end", "found"))))


def described_spans_of(kind: str, text: Column) -> Column:
    def described(s: Column) -> Column:
        around = F.struct(F.element_at(F.split(s["before"], SENTENCE_END, -1), -1).alias("head"),
                          F.split(s["after"], SENTENCE_END, 2)[0].alias("tail"))
        return given(around, lambda a: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
            F.xxhash64(a["head"], a["tail"]).alias("sentence"),
            F.concat(terms_of(a["head"], s["start"] - F.length(a["head"]), -1),
                     terms_of(a["tail"], s["end"], 1)).alias("terms")))

    return F.transform(matches_of(kind, text), described)


def of_all_kinds(text: Column, of: Callable[[str, Column], Column], nothing: str) -> Column:
    """What ``of`` gives for each kind that a text may hold, in one array of the type ``nothing``."""
    digits_here = text.rlike(r"[0-9][0-9 .-]")
    worth_a_look = {"email": text.contains("@"), "ip": digits_here, "card": digits_here,
                    "phone": text.contains("+")}
    return F.concat(*(F.when(worth_a_look[kind], of(kind, text)).otherwise(F.array().cast(nothing))
                      for kind in KINDS))


def described_spans(text: Column) -> Column:
    """Personal data in a text, by kind, then by start: kind, start, end and the text found, a hash
    of its sentence, and the sentence's words (``terms``) as far as the next data of the kind."""
    return of_all_kinds(text, described_spans_of, NO_DESCRIBED_SPANS)


def without_terms(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "found"))))


def personal_spans(text: Column) -> Column:
    """Personal data in a text: kind, start, end and the text found, by kind, then by start."""
    return of_all_kinds(text, spans_of, NO_SPANS)


def count_of(kind: str, spans: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def how_telling(near: DataFrame, what: list[str], counts: DataFrame, total: int) -> DataFrame:
    """``near`` (``what``, ``word`` and ``n``, how often they meet) with the part ``told``."""
    sizes = near.groupBy(*what).agg((F.sum("n") / F.lit(total)).alias("share"))
    # One occurrence may stand between two values; a share is never above one.
    given_word = F.least(F.col("n") / F.col("word_n"), F.lit(1.0))
    return (near.join(counts, "word").join(sizes, what)
            .withColumn("told", F.when(F.col("share") < 1, F.log2(given_word / F.col("share")) / -F.log2("share"))))


def telling_words(documents: DataFrame, terms: DataFrame, least_told: float = 0.9,
                  least_values: int = 20) -> DataFrame:
    """``kind``, ``found`` and ``word`` of all words that tell at least ``least_told``.

    Where ``found`` is null, the word tells the kind: it stands beside ``least_values`` different
    values or more.  Otherwise it tells the value ``found``: it shares two different sentences or
    more with it, so copies of a text prove nothing.  All words of all documents are counted.
    """
    near = saved(terms.groupBy("kind", "found", "word").agg(
        F.count("*").alias("n"), F.count_if("beside").alias("beside_n"),
        (F.min("sentence") != F.max("sentence")).alias("again")))
    of_kind = near.where("beside_n > 0").groupBy("kind", "word").agg(
        F.sum("beside_n").alias("n"), F.count("*").alias("seen"))
    words = saved(of_kind.where(F.col("seen") >= least_values).select("word")
                  .union(near.where("again").select("word")).distinct())
    every = documents.select(F.explode(F.split(F.lower("text"), f"{SPACE}+")).alias("word"))
    total = documents.agg(F.sum(F.size(F.split("text", f"{SPACE}+")).cast("long"))).first()[0] or 1
    if words.count() <= FEW:  # otherwise all words are counted before they meet
        every = every.join(F.broadcast(words), "word")
    counts = saved(every.groupBy("word").agg(F.count("*").alias("word_n")))
    kinds = how_telling(of_kind, ["kind"], counts, total).where(F.col("seen") >= least_values)
    values = how_telling(near, ["kind", "found"], counts, total).where("again")
    return saved(kinds.withColumn("found", F.lit(None).cast("string")).unionByName(values, allowMissingColumns=True)
                 .where(F.col("told") >= least_told).select("kind", "found", "word"))


def word_spans(terms: DataFrame, telling: DataFrame) -> DataFrame:
    """``_id``, ``_text`` and ``_words``: the spans (kind ``word``) of telling words in each text."""
    if telling.count() <= FEW:
        telling = F.broadcast(telling)
    labels = terms.where("beside").join(telling.where("found is null").drop("found"), ["kind", "word"])
    names = terms.join(telling.where("found is not null"), ["kind", "found", "word"])
    span = F.struct(F.lit("word").alias("kind"), "start", "end", F.col("word").alias("found"))
    return (labels.unionByName(names).groupBy("_id", "_text")
            .agg(F.array_sort(F.collect_set(span)).alias("_words")))


def with_word_spans(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` (with ``doc_id`` and ``_text``) and their ``_words``, empty where nothing tells."""
    words = saved(words)
    if (words.agg(F.sum(F.size("_words"))).first()[0] or 0) <= FEW:
        words = F.broadcast(words)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_same"))
    return (rows.join(words.withColumnRenamed("_text", "_same"), same, "left").drop("_id", "_same")
            .withColumn("_words", F.coalesce("_words", F.array().cast(NO_SPANS))))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, block: int = 1024) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping ones become one."""
    def between(pieces: Column, start: Column, end: Column) -> Column:
        """Characters from ``start`` to ``end``, looked up in pieces of ``block`` characters."""
        first = F.floor(start / block).cast("int")
        cut = F.transform(F.sequence(first, F.floor((end - 1) / block).cast("int")), lambda k: F.substring(
            pieces[k], F.greatest(start - k * block, F.lit(0)) + 1, end - F.greatest(start, k * block)))
        return F.when(end > start, F.array_join(cut, "")).otherwise("")

    def rebuilt(t: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            return F.when(s["start"] >= t["reach"][i], F.concat(
                between(t["pieces"], t["reach"][i], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        return F.concat(F.array_join(F.transform(t["spans"], part), ""),
                        between(t["pieces"], F.element_at(t["reach"], -1), F.length(text)))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    parts = given(in_order, lambda every: F.struct(
        every.alias("spans"), running(F.transform(every, lambda s: s["end"]), F.greatest).alias("reach"),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0)).alias("pieces")))
    return F.when(F.size(spans) == 0, text).otherwise(given(parts, rebuilt))


def found_in(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of every document, and the spans of telling words; null texts count as empty."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(texts.select("doc_id", F.xxhash64("text").alias("_text"),
                               described_spans(F.col("text")).alias("spans")))
    terms = (found.select(F.col("doc_id").alias("_id"), "_text", F.explode("spans").alias("s"))
             .select("_id", "_text", "s.kind", "s.found", "s.sentence", F.explode("s.terms").alias("t"))
             .select("_id", "_text", "kind", "found", "sentence", "t.*"))
    return found, word_spans(terms, telling_words(texts, terms))


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with personal data and telling words masked; other columns stay.

    Null texts stay null.  Columns must not be called ``_id``, ``_text``, ``_same``, ``_words`` or ``_spans``.
    """
    words = found_in(documents)[1]
    rows = with_word_spans(documents.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit("")))), words)
    spans = rows.withColumn("_spans", F.when(F.col("text").isNotNull(), personal_spans(F.col("text"))))
    return spans.withColumn("text", F.when(
        F.size("_spans") > 0, masked(F.col("text"), F.concat("_spans", "_words"))).otherwise(F.col("text"))
    ).select(*documents.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data of every document."""
    found, words = found_in(read_table(spark, folder, "documents"))
    counts = (count_of(kind, "spans").alias(f"n_{kind}") for kind in KINDS)
    return with_word_spans(found, words).select(
        "doc_id", *counts, F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat(without_terms(F.col("spans")), F.col("_words"))).alias("spans"))
