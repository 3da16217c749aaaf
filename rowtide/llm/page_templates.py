"""Main text of web pages, found with the template that pages of a host share.

What a page template writes occurs equally often on every page: the tags and sentences of one
template part have the same occurrence vector, the list of their counts on each page of the host.
Those with equal vectors form a class.  Classes that occur on most pages are the template.  What
lies between are slots, which pages fill.

Sentences of the template are dropped where they stand outside an article.  Its tags fix where a slot ends,
whatever unclosed or stray tags the page puts into it.  Menus, adverts, readers' comments and the
like can differ from page to page; they are known by their element or class.  The rest is the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.saved import saved, with_workers
from rowtide.sources.tables import read_table

BROADCAST_BYTES = 8_000_000

#: A tag's attributes.  Quotes count only after "=".
ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*"
#: Comments; elements whose content is not markup; tags, also one cut off at the end; text.
PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|textarea|svg|iframe)(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|\Z)"
    rf"|<(/?[a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)"
    r"|((?:[^<]|<(?![a-zA-Z/!?]))+)|<", re.S | re.I)
ROLE = re.compile(r"(?:(?<=[\s\"'/])|^)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Where a sentence or an entry of a list in one line ends.
SENTENCE_END = re.compile(r"(?<=[.!?:|·•])(?=\s)")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small "
             "span strong sub sup time tt u var wbr".split())
ARTICLE = {"article", "main"}
#: Elements that are never a part of the article.
ASIDE = set("head title nav footer aside form button select dialog menu".split())
#: Tags that may stand in a head; any other one, and text, ends it.
HEAD = set("head title meta link base".split())
#: Words in class, id or role that mark such parts.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar "
    "menu nav navigation navbar breadcrumb breadcrumbs footer cookie cookies consent notice notices "
    "alert popup modal newsletter subscribe signup comment comments respond replies disqus share "
    "sharing social related recommended widget complementary contentinfo search".split())
#: What a class says about a part inside or beside the element, as in "has-sidebar".
BESIDE = re.compile(r"(?:^|(?<=[-_]))(?:has|with|no|without)[-_][^-_]+")
COMMENT = {"comment", "comments", "reply"}


def tag_name(tag: str, attributes: str) -> str:
    """The tag with its class, id and role, without digits: what a template repeats."""
    return tag.lower() + "".join(re.sub(r"[\d\"']", "", " " + v) for _, v in ROLE.findall(attributes))


def sentences(tag: str, text: str) -> Iterator[tuple[str, str, int]]:
    """Each sentence, its name in a template, and its number of words.

    The name stands for the words and the tag before the text, so a sentence with a number or name
    that differs from page to page is the page's own.  Without words the name is empty.
    """
    for part in SENTENCE_END.split(text):
        words = part.split()
        yield part, f"#{hash_page(' '.join([tag, *words])):x}" if words else "", len(words)


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is beside the article.

    Class words do not make the whole page or its article an aside.  An article that is itself a
    reader's comment is one.  Within an article, only a class that is such a word as a whole counts:
    ids there are made from headings, like "related-work".
    """
    if tag in ("html", "body", "main"):
        return False
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    roles = [(kind.lower(), r) for kind, value in ROLE.findall(attributes) for r in value.strip("\"'").lower().split()]
    if tag == "article" and not in_article:
        return any(r in COMMENT for _, r in roles)
    if in_article:
        return any(kind == "class" and r in ASIDE_WORDS for kind, r in roles)
    return any(not ASIDE_WORDS.isdisjoint(re.split(r"[-_]", BESIDE.sub("", r))) for _, r in roles)


def page_text(page: str | None, template: set[str]) -> str:
    """Text blocks of the article, separated by an empty line.

    ``template`` holds the tags and the names of sentences that the page's template writes; it may
    be empty.  Its sentences are dropped outside <article> only: what an article says is its own, even
    if most pages say it.  Character references are decoded and white space within a block becomes one
    space.  If the page has no
    element for its article, or no text in it, everything that is not aside counts.
    """
    page = page or ""
    blocks: list[tuple[bool, str]] = []  # whether in the article, text
    block: list[str] = []
    open_: list[tuple[str, bool, bool, bool]] = []  # name, by the template, aside, article
    asides = articles = 0
    name = ""
    has_sentences = any(t.startswith("#") for t in template)

    def close(down_to: int) -> None:
        nonlocal asides, articles
        for _, _, aside, article in open_[down_to:]:
            asides -= aside
            articles -= article
        del open_[down_to:]

    for piece in PIECE.finditer(page):
        tag, text = piece[2], piece[4]
        if text is not None:
            if open_ and open_[-1][0] == "head" and text.strip():
                close(len(open_) - 1)
            if not asides:
                if has_sentences and not any(o[0] == "article" for o in open_):
                    text = "".join(part for part, known, _ in sentences(name, text) if known not in template)
                block.append(text)
            continue
        if not tag:
            continue
        name = tag_name(tag, piece[3])
        first = name.split()[0]
        if first.lstrip("/") not in INLINE:
            blocks.append((articles > 0, "".join(block)))
            block = []
        elif first == "br" and block:
            block.append(" ")
        if first[0] == "/":
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == first[1:]:
                    close(k)
                    break
                if open_[k][1] and name not in template:
                    break  # a stray tag cannot close a part of the template
        elif first not in VOID and not piece[3].endswith("/"):
            if first == "p" and open_ and open_[-1][0] == "p":
                close(len(open_) - 1)
            if first == "body" or open_ and open_[-1][0] == "head" and first not in HEAD:
                close(0)
            # A <main> around the article does not make it an article within one.
            within = articles > 0 if first != "article" else any(o[0] == "article" for o in open_)
            aside = is_aside(first, piece[3], within)
            article = first in ARTICLE and not aside and not asides
            asides += aside
            articles += article
            open_.append((first, name in template, aside, article))
    blocks.append((articles > 0, "".join(block)))
    texts = [(inside, " ".join(html.unescape(b).split())) for inside, b in blocks]
    return "\n\n".join(b for inside, b in texts if b and inside) or "\n\n".join(b for _, b in texts if b)


def host_classes(pages: DataFrame, least_pages: float = 0.5) -> DataFrame:
    """What is on most pages of a host, by class: ``host``, ``all``, ``vector``, ``size``, ``tags``
    and ``sentences``.

    ``pages`` has ``page_id``, ``host`` and ``html``; equal pages of a host count as one, and
    ``all`` is their number.  ``size`` counts the tags and words of a class.  Vectors are compared
    by a hash that tasks build up independently, and what is on few pages is dropped before classes
    are gathered, so no task needs all pages of a host or all their tags.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for host, page_id, page, share in zip(*(c.to_pylist() for c in batch.columns)):
                here, tag, size = hash_page(f"{page_id} {page}"), "", {}
                names: Counter[str] = Counter()
                for piece in PIECE.finditer(page or ""):
                    if piece[2]:
                        tag = tag_name(piece[2], piece[3])
                        names[tag] += 1
                    elif piece[4]:
                        for _, name, words in sentences(tag, piece[4]):
                            if name:
                                names[name] += 1
                                size[name] = words
                for name, n in names.items():
                    entry = seen.setdefault((host, name), [0.0, 0, size.get(name, 1)])
                    entry[0] += share
                    entry[1] ^= hash_count(here, n)
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()),
                pa.array([v[2] for v in seen.values()], pa.int64()), pa.array([v[0] for v in seen.values()], pa.float64()),
                pa.array(np.array([v[1] for v in seen.values()], np.uint64).view(np.int64))],
                names=["host", "name", "size", "pages", "vector"])

    pages = with_workers(pages).select("host", F.col("page_id").cast("string"), "html", F.xxhash64("host", "html").alias("copy"))
    different = saved(pages.groupBy("host", "copy").agg(F.count("*").alias("copies")))
    hosts = different.groupBy("host").agg(F.count("*").alias("all"))
    repeated = different.where("copies > 1").select("copy", "copies")
    names = (pages.join(if_small(repeated), "copy", "left")
             .select("host", "page_id", "html", (1 / F.coalesce("copies", F.lit(1))).alias("share"))
             .mapInArrow(count, "host string, name string, size long, pages double, vector long")
             .groupBy("host", "name").agg(F.max("size").alias("size"), F.sum("pages").alias("pages"),
                                          F.bit_xor("vector").alias("vector")))
    sentence = F.col("name").startswith("#")
    return (names.join(if_small(hosts), "host").where(F.col("pages") + 1e-6 >= least_pages * F.col("all"))
            .groupBy("host", "all", "vector").agg(
                F.sum("size").alias("size"), F.collect_list(F.when(~sentence, F.col("name"))).alias("tags"),
                F.collect_list(F.when(sentence, F.col("name"))).alias("sentences")))


def if_small(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """``rows``, sent to all tasks of a join if there are few."""
    return F.broadcast(rows) if rows.count() <= most else rows


def host_templates(pages: DataFrame, least_size: int = 3, least_different: int = 10) -> DataFrame:
    """Per host, ``template``: tags of the classes that nest, and names of the template's sentences.

    One or two words that are on most pages may be chance, so a class with sentences has
    ``least_size`` tags and words.  On hosts with less than ``least_different`` pages nothing tells
    the template's sentences from those of the pages, so there are none.
    """
    names = F.transform("tags", lambda t: F.substring_index(t, " ", 1))
    nests = F.forall(names, lambda t: ~t.startswith("/") | F.array_contains(names, F.substring(t, 2, 99)))
    written = (F.col("size") >= least_size) & (F.col("all") >= least_different)
    none = F.array().cast("array<string>")
    parts = F.concat(F.when(nests, F.col("tags")).otherwise(none), F.when(written, F.col("sentences")).otherwise(none))
    return host_classes(pages).groupBy("host").agg(F.flatten(F.collect_list(parts)).alias("template"))


def hash_page(page: str) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(page.encode("utf-8", "replace"), digest_size=8).digest(), "little")


def hash_count(page: int, n: int) -> int:
    """One page's share in the hash of an occurrence vector."""
    h = (page + n * 0x9E3779B97F4A7C15) & (2**64 - 1)
    h = (h ^ h >> 31) * 0xBF58476D1CE4E5B9 & (2**64 - 1)
    return h ^ h >> 29


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    A null page gives an empty text.  Pages without a url share a template, and a host with one
    page has that page as its template.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(
        F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"))
    templates = saved(host_templates(pages))
    size = templates.agg(F.sum(F.length(F.concat_ws(" ", "template")))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[str]] = {}
        for batch in batches:
            texts = []
            for host, page, template in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                if host not in known:
                    known = {host: set(template or ())} if len(known) > 1000 else known | {host: set(template or ())}
                texts.append(page_text(page, known[host]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.join(templates, "host", "left").select("page_id", "url", "host", "html", "template")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_texts(read_table(spark, folder, "pages"))
