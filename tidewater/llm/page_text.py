"""Main text of web pages without what their site repeats.

Pages are read as trees of elements. If there is an article or main element, only its text
counts. Every subtree gets a hash; Spark counts on how many different pages of a host each
hash occurs, and subtrees that a good share of them holds are the site's template and go,
inside articles too. A subtree is hashed with its words, so only repeated text is taken for
template. Outside articles, lists of links are hashed by their form alone: menus stay the same
there even if every page words them anew. Elements whose name or class says that they are no
article text (footers, adverts, comments, scripts) go on every page, also where a host has too
few pages to show its template.

The pages are read twice, for counting and for their text, so that between the two only hashes
are kept.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import added, corpus_table, small_batches, stored, unused_name, with_columns

#: A subtree is part of the template if at least this share of a host's different pages, and so many of them, hold it.
TEMPLATE_SHARE = 0.5
LEAST_PAGES = 5

MAIN = {"article", "main"}
NEVER_TEXT = {
    "head", "title", "script", "style", "noscript", "template", "iframe", "svg", "object", "form", "button",
    "select", "textarea", "nav", "footer", "aside", "menu", "dialog",
}
NEVER_TEXT_CLASSES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "del", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open one of these when they start.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
CLASS_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """An open element: where it stands, and what its content has been so far."""

    name: str
    number: int
    hidden: bool
    main: bool
    label: str = ""
    content: xxhash.xxh64 = field(default_factory=xxhash.xxh64)
    # Different kinds of children, and whether there is text outside links.
    form: dict[int, None] = field(default_factory=dict)
    words: bool = False


class PageReader(HTMLParser):
    """Collects blocks of text, each with the number of its element, and the hashes of all elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, False, False)]
        self.hashes = [0]
        self.parents = [0]
        self.blocks: list[tuple[str, bool, int]] = []
        self.text: list[str] = []
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.open[-1].main, self.open[-1].number))
        self.text.clear()

    def close_last(self) -> None:
        if self.open[-1].name not in INLINE:
            self.end_block()
        element = self.open.pop()
        self.links -= element.name == "a"
        digest, above = element.content.intdigest(), self.open[-1]
        form = xxhash.xxh64_intdigest(f"{element.label}:{[*element.form]}")
        above.content.update(f"<{element.name}:{digest}>")
        above.form[form] = None
        above.words |= element.words
        # Inline elements are parts of a text and no subtrees of their own.
        if element.name not in INLINE:
            self.hashes[element.number] = (digest if element.words or element.main else form) - (1 << 63)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            ended = ENDS.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].name in ended:
                    while len(self.open) > depth:
                        self.close_last()
                    break
                if self.open[depth].name not in INLINE | {"p"}:
                    break
        if tag in EMPTY:
            return
        above, values = self.open[-1], dict(attrs)
        named = f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower()
        main = above.main or tag in MAIN or "main" in CLASS_WORD.findall((values.get("role") or "").lower())
        # In an article only whole names count: a "share-price" there is no row of share buttons.
        names = set(named.split() if above.main else CLASS_WORD.findall(named))
        hidden = (
            above.hidden or tag in NEVER_TEXT or tag == "header" and not main
            or bool(names & NEVER_TEXT_CLASSES) and tag not in MAIN | {"html", "body"}
        )
        self.open.append(Element(tag, len(self.hashes), hidden, main, f"{tag} {(values.get('class') or '').lower()}"))
        self.hashes.append(0)
        self.parents.append(above.number)
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if any(element.name == tag for element in self.open[1:]):
            while self.open[-1].name != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        self.open[-1].content.update(data)
        if not self.links and not data.isspace():
            self.open[-1].words = True
        if not self.open[-1].hidden:
            self.text.append(data)


def read_page(html: str | None) -> PageReader:
    """The whole page, with all elements closed."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    while len(reader.open) > 1:
        reader.close_last()
    reader.end_block()
    return reader


def page_subtrees(page: PageReader) -> list[int]:
    """The hashes of all subtrees with text."""
    held: set[int] = set()
    for _, _, number in page.blocks:
        while number and number not in held:
            held.add(number)
            number = page.parents[number]
    return list({page.hashes[number] for number in held} - {0})


def own_text(page: PageReader, template: Collection[int]) -> str:
    """The text of the article, or of the page if it has none, without the subtrees of the template."""
    gone = [False] * len(page.hashes)
    for number in range(1, len(gone)):
        gone[number] = gone[page.parents[number]] or page.hashes[number] in template
    article = [block for block in page.blocks if block[1]] or page.blocks
    return " ".join(text for text, _, number in article if not gone[number])


def held_subtrees(pages: DataFrame) -> DataFrame:
    """``host``, a digest of each page and the hashes of its subtrees."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [read_page(html) for html in batch["html"].to_pylist()]
            yield with_columns(batch.select(["host"]), {
                "digest": pa.array([page.open[0].content.intdigest() - (1 << 63) for page in found], pa.int64()),
                "subtrees": pa.array([page_subtrees(page) for page in found], pa.list_(pa.int64())),
            })

    return pages.select("host", "html").mapInArrow(read, "host string, digest long, subtrees array<long>")


def templates(held: DataFrame, share: float, least_pages: int) -> DataFrame:
    """``host`` and ``template``, the hashes of the subtrees that a good share of its different pages hold.

    A template is never much longer than the subtrees of 1 / ``share`` pages.
    """
    different = held.dropDuplicates(["host", "digest"])
    pages = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("held"))
    shared = counts.where(F.col("held") >= least_pages).join(pages, "host").where(F.col("held") >= share * F.col("pages"))
    return shared.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def main_text(pages: DataFrame, share: float = TEMPLATE_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Replaces ``html`` by ``text``, the page's main text; needs the columns html and url.

    White space inside a block becomes one space, and blocks are joined by one space.
    Null and empty pages have an empty text. Pages without a host in their url are judged
    together. Copies of a page count once, so a copied article is not taken for a template.
    Other columns stay, except a former ``text``; an empty table gives no rows.
    """
    pages = pages.drop("text")
    host, template = unused_name(pages, "host"), unused_name(pages, "template")
    name = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]*:?//(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    held = stored(held_subtrees(pages.select(name.alias("host"), "html")), "page-subtrees")
    # Stored, so that Spark knows its size: a short list is sent to the pages, which then stay where
    # they are; for a long one the pages are dealt by host, and a host with very many is split.
    known = stored(templates(held, share, least_pages), "templates").withColumnsRenamed({"host": host, "template": template})
    judged = pages.withColumn(host, name).join(known, host, "left").drop(host)
    kept = [column for column in pages.columns if column != "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [own_text(read_page(html), set(gone or ())) for html, gone in zip(batch["html"].to_pylist(), batch[template].to_pylist())]
            yield with_columns(batch.select(kept), {"text": pa.array(texts, pa.string())})

    return judged.mapInArrow(read, added(pages.select(*kept).schema, "text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
