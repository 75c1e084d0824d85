"""Main text of web pages, without what their site repeats around it.

A site builds its pages from templates, so menus, notices and footers read the same on many pages of a host.
The element subtrees that may hold main text are hashed with their text, Spark counts in how many different texts
of the host each hash occurs, and subtrees that recur are deleted, inside the article too. Elements that HTML or
their class names declare to be something else than content go first, which also serves hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from rxflow.llm.corpus import materialise, read_table, small_side
from rxflow.llm.url_filters import url_host

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# A start tag of the left kind ends an open element of the right kinds in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body article main section div table ul ol dl td th blockquote aside nav header footer form".split())
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

MAIN = frozenset(["article", "main"])
NOT_CONTENT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split()
)
NOT_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent notice notices popup modal overlay "
    "newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus respond share "
    "sharing social related recommended".split()
)

# Cells stay with their row: alone, short values such as "yes" recur without being a template.
CELLS = frozenset(["td", "th"])

# A subtree belongs to the template of its host if at least so many different texts and this share of them hold it.
MIN_TEXTS = 5
MIN_SHARE = 0.1
MAX_BROADCAST_HOSTS = 100_000


# In a declared article, these are its own words however often they recur.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre".split())


class Element:
    __slots__ = ("children", "has_main", "names", "role", "tag")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tag = tag
        self.children: list[Element | str] = []
        self.has_main = tag in MAIN
        own = dict(attributes)
        self.names = re.split(r"[\s_-]+", f"{own.get('class') or ''} {own.get('id') or ''}".lower()) if own else []
        self.role = (own.get("role") or "").lower()

    def is_content(self, within: bool) -> bool:
        """Whether the element may hold main text; `within`: it lies inside the article."""
        if self.tag in NOT_CONTENT or self.role in NOT_CONTENT_ROLES or (self.tag == "header" and not within):
            return False
        return NOT_CONTENT_NAMES.isdisjoint(self.names) or (not within and self.has_main)


class TreeBuilder(HTMLParser):
    """A tolerant tree of a page: missing end tags are added, stray ones ignored, comments dropped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", [])
        self.open = [self.root]

    def close_open(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self.close_open({"p"}, CONTAINERS)
        elif tag in ENDS:
            self.close_open(ENDS[tag], CONTAINERS - ENDS[tag])
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if element.has_main:
            for outer in reversed(self.open):
                if outer.has_main:
                    break
                outer.has_main = True
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.close_open({tag}, frozenset())

    def parse_html_declaration(self, i: int) -> int:
        """Skip a declaration, also one that the parser can't read."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@dataclass
class Pieces:
    """Pieces of text that may be content, in page order, with the tags between them."""

    parts: list[str]
    tags: list[str]
    subtrees: list[tuple[int, int]]  # ranges of pieces that may turn out to be a template


def content_pieces(html: str | None) -> Pieces:
    """The content of a page. If it declares its article, only text and subtrees inside it count, and prose stays."""
    tree = parse(html or "")
    declared = tree.has_main
    found = Pieces([], [], [])

    def add(part: str, tag: str = "") -> None:
        found.parts.append(part)
        found.tags.append(tag)

    todo: list[tuple[Element, bool, Iterator[Element | str], int]] = [(tree, False, iter(tree.children), -1)]
    while todo:
        element, within, children, start = todo[-1]
        child = next(children, None)
        if child is None:
            todo.pop()
            if start >= 0:
                add(" ", "/")
                may_go = element.tag not in PROSE if declared else True
                if (within or not declared) and may_go and element.tag not in CELLS:
                    found.subtrees.append((start, len(found.parts)))
        elif isinstance(child, str):
            if within or not declared:
                add(child)
        elif child.is_content(within):
            block = -1 if child.tag in INLINE else len(found.parts)
            if block >= 0:
                add(" ", child.tag)
            todo.append((child, within or child.tag in MAIN, iter(child.children), block))
    return found


def join_pieces(parts: list[str]) -> str:
    """The text of `parts`, with each run of white space as one space."""
    return " ".join("".join(parts).split())


def hash_text(text: str) -> int:
    return xxh64_intdigest(text) - 2**63


def hash_subtrees(found: Pieces) -> list[int | None]:
    """Hash of each subtree's tags and text; None for those without text."""
    marked = [f"<{tag}>{part}" if tag else part for part, tag in zip(found.parts, found.tags, strict=True)]
    held = np.cumsum([0, *(bool(part.strip()) for part in found.parts)])
    return [hash_text(join_pieces(marked[a:b])) if held[b] > held[a] else None for a, b in found.subtrees]


def page_hashes(html: str | None) -> tuple[int, list[int]]:
    """Hash of the page's text, and the distinct hashes of its subtrees."""
    found = content_pieces(html)
    return hash_text(join_pieces(found.parts)), sorted({h for h in hash_subtrees(found) if h is not None})


def main_text(html: str | None, template: set[int]) -> str:
    """Text of the page's content without `template` subtrees: blocks in page order, white space as one space."""
    found = content_pieces(html)
    if template:
        for (start, stop), own in zip(found.subtrees, hash_subtrees(found), strict=True):
            if own in template:
                found.parts[start:stop] = [" "] * (stop - start)
    return join_pieces(found.parts)


def host_templates(pages: DataFrame) -> DataFrame:
    """`host` and `template`, the hashes of the subtrees that recur on its pages (host, html).

    Pages of the same text count once, so an article that is stored many times is no template. A host has at
    most (subtrees per page / MIN_SHARE) of them, however many pages it has.
    """

    @arrow_udf("struct<text: bigint, subtrees: array<bigint>>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.int64()), ("subtrees", pa.list_(pa.int64()))])
        for html in batches:
            found = (page_hashes(h.as_py()) for h in html)
            yield pa.array([{"text": text, "subtrees": subtrees} for text, subtrees in found], kind)

    hashed = materialise(pages.select("host", hashes("html").alias("h")).select("host", "h.text", "h.subtrees"))
    totals = hashed.groupBy("host").agg(F.countDistinct("text").alias("all_texts"))
    held = hashed.select("host", "text", F.explode("subtrees").alias("hash"))
    recurring = held.groupBy("host", "hash").agg(F.countDistinct("text").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    return (
        recurring.join(totals, "host")
        .where(F.col("texts") >= F.col("all_texts") * MIN_SHARE)
        .groupBy("host")
        .agg(F.collect_set("hash").alias("template"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and `text` of every row of `pages` (page_id, url, html).

    Text is empty for null and empty pages. Pages without a host share one. A page that declares no article
    gives all of its text but what is declared to be something else or recurs on its host. Repeated rows are all
    kept, and further columns left out.
    """
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = small_side(materialise(host_templates(pages.select("host", "html"))), MAX_BROADCAST_HOSTS)

    @arrow_udf("string")
    def text(html: pa.Array, template: pa.Array) -> pa.Array:
        pairs = zip(html, template, strict=True)
        return pa.array([main_text(h.as_py(), set(t.as_py() or ())) for h, t in pairs], pa.string())

    return pages.join(templates, "host", "left").select("page_id", "url", text("html", "template").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page, and its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
