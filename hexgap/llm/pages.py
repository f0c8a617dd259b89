"""Main text of web pages, by removing what a site repeats from page to page.

Every container element of a page (a menu, a box, a list) is hashed with the text in
it. A hash that many pages of one host share belongs to the site's template, and all
such subtrees are deleted. Elements that occur on too few pages to be counted
are judged by their kind instead: their tag, role and names tell menus,
adverts, forms and reader comments. The rest is the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexgap.llm.labelled import saved
from hexgap.llm.tokens import slices

MIN_PAGES = 5  # different pages of a host that share a subtree of its template
SALTS = 16
HOST = r"^\s*[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:\s]+)"

# A comment, a tag (slash, name, attributes) or a declaration, closed or cut off by the end of the page.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|hidden|aria-hidden)(?![^\s=>/])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""", re.IGNORECASE)

UNREAD = {t: re.compile(rf"</{t}(?=[\s/>])", re.IGNORECASE) for t in "script style title textarea noscript template iframe noframes noembed xmp".split()}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("address aside center details dialog div dl fieldset footer form header menu nav ol search section table ul".split())
BLOCKS = CONTAINERS | set(
    "article blockquote body br caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 head hr html legend li main option p pre summary tbody td tfoot th thead tr".split()
)
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
MAIN = {"article", "main"}

ASIDE_TAGS = set("aside button dialog footer form head menu nav object search select svg".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
CLOSING = BLOCKS | ASIDE_TAGS  # their end tags close blocks left open in them
# Parts of class names and ids, and names that tell only when they stand alone.
ASIDE_PARTS = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus navbar newsletter popup promo share sidebar social sponsored".split()
)
ASIDE_NAMES = set("alert banner footer header menu modal nav navigation notice notices related".split())


@dataclass(slots=True)
class Element:
    tag: str
    start: int  # number of the first piece of text in it
    aside: bool  # by its kind no part of the main text
    end: int = 0
    main: bool = False  # holds the page's article


@dataclass(slots=True)
class Page:
    pieces: list[str] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag, role or names say that it is no part of the main text."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in MAIN or tag in ("html", "body"):
        return False
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ASIDE_ROLES:
            return True
        if name in ("class", "id"):
            names = value.split()
            if not ASIDE_NAMES.isdisjoint(names) or any(not ASIDE_PARTS.isdisjoint(re.split("[-_]+", n)) for n in names):
                return True
    return False


def parse(html: str) -> Page:
    """Pieces of text of ``html``, with a space wherever a block begins or ends, and its elements.

    Missing end tags are made up for as browsers do: an element ends with the one
    around it, a paragraph with the next block, a list item with the next item.
    """
    page = Page()
    pieces, stack = page.pieces, []
    articles, seen, at = 0, False, 0

    def close(count: int) -> None:
        nonlocal articles
        for _ in range(count):
            element = stack.pop()
            element.end = len(pieces)
            articles -= element.tag in MAIN
            page.elements.append(element)

    def blocks_up() -> tuple[int, str]:
        """How many elements must close to close the innermost block, and its tag."""
        for i, element in enumerate(reversed(stack)):
            if element.tag in BLOCKS:
                return i + 1, element.tag
        return 0, ""

    while (m := MARKUP.search(html, at)) is not None:
        if m.start() > at:
            pieces.append(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            pieces.append(" ")
        if m[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    close(len(stack) - i)
                    break
                if stack[i].tag in BLOCKS and tag not in CLOSING:
                    break
        elif tag in UNREAD:
            end = UNREAD[tag].search(html, at)
            at = end.start() if end else len(html)
        elif tag not in VOID:
            if tag in BLOCKS:
                count, inner = blocks_up()
                while count and (inner == "p" or inner in CLOSED_BY.get(tag, ())):
                    close(count)
                    count, inner = blocks_up()
            stack.append(Element(tag, len(pieces), is_aside(tag, m[3], articles > 0)))
            if tag in MAIN:
                articles += 1
                if not seen:
                    seen = True
                    for element in stack:
                        element.main = True
    pieces.append(html[at:])
    close(len(stack))
    page.pieces = [unescape(p) if "&" in p else p for p in pieces]
    return page


def subtrees(page: Page) -> Iterator[tuple[int, Element]]:
    """Containers of ``page`` that a template may hold, with the hashes of their tags and texts.

    The article is none, nor is anything that holds most of the page's text: copies
    of an article don't make it a template.
    """
    sizes = [0]
    for piece in page.pieces:
        sizes.append(sizes[-1] + len(piece))
    for element in page.elements:
        if element.tag in CONTAINERS and not element.main and 0 < 2 * (sizes[element.end] - sizes[element.start]) <= sizes[-1]:
            text = " ".join("".join(page.pieces[element.start : element.end]).split())
            if text:
                yield int.from_bytes(blake2b(f"{element.tag} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True), element


def main_text(html: str, template: set[int]) -> str:
    """The text of ``html`` without subtrees of its site's ``template`` and those that are no part of the main text by their kind."""
    page = parse(html)
    dropped = [(e.start, e.end) for h, e in subtrees(page) if h in template] if template else []
    dropped += [(e.start, e.end) for e in page.elements if e.aside and not e.main]
    kept, at = [], 0
    for start, end in sorted(dropped):
        kept += page.pieces[at:start]
        at = max(at, end)
    return " ".join("".join(kept + page.pieces[at:]).split())


def _mapped(rows: DataFrame, schema, of: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(of, slices(batches, 200))

    return rows.mapInArrow(run, schema)


def host_of(url: Column) -> Column:
    """Host of an address in lower case; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``_host``, ``_page`` and ``template``: the hashes of the subtrees of each page that many pages of its host share.

    ``pages`` has the columns ``_host``, ``_page`` (a hash of the whole page, so that
    copies of a page count once) and ``html``.
    """

    def hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [list({h for h, _ in subtrees(parse(t))}) for t in batch.column("html").to_pylist()]
        return pa.record_batch([batch.column("_host"), batch.column("_page"), pa.array(found, pa.list_(pa.int64()))], ["_host", "_page", "subtrees"])

    known = pages.where("_host IS NOT NULL AND html IS NOT NULL").select("_host", "_page", "html")
    lists = saved(_mapped(known, "_host string, _page long, subtrees array<long>", hashes))
    every = lists.select("_host", "_page", F.explode("subtrees").alias("subtree")).distinct()
    shared = saved(every.groupBy("_host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).drop("n"))
    # A template may be on a third of all pages: its rows are spread over several keys.
    salted = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = every.withColumn("salt", F.pmod("_page", F.lit(SALTS)).cast("int")).join(salted, ["_host", "subtree", "salt"])
    return found.groupBy("_host", "_page").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """All columns of ``pages`` but ``html``, and ``text``, the main text of each page.

    ``pages`` has ``url`` and ``html``. Character references are decoded and white space
    becomes single spaces. A page without ``html`` has an empty text. One without a
    host belongs to no site and is judged by the kinds of its elements alone.
    Repeated rows are returned as often as they are there and count as one page. A
    column of ``pages`` that is called ``text`` is replaced; names that start with an underscore are kept for this function.
    """
    rows = pages.withColumns({"_host": host_of(F.col("url")), "_page": F.xxhash64("html")})
    names = [n for n in pages.columns if n not in ("html", "text")]
    schema = StructType([*pages.select(*names).schema.fields]).add("text", "string")

    def texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [main_text(h or "", set(t or ())) for h, t in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
        return pa.record_batch([*(batch.column(n) for n in names), pa.array(found, pa.string())], [*names, "text"])

    placed = rows.join(site_templates(rows, min_pages), ["_host", "_page"], "left").select(*names, "html", "template")
    return _mapped(placed, schema, texts)
