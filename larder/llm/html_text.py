"""Main text of web pages, without what a site repeats on its pages.

Elements are hashed with all they contain.  Spark counts the hashes per host;
elements that recur on many pages of a host are the site's template and are cut
out.  Inside articles that holds only for kinds of elements (tag and class) that
mostly recur, and never for headings and plain paragraphs, since authors repeat
those too.  Parts that name themselves (navigation, footers, adverts, comments,
...) go even if they are on one page only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored, utf8

LEAST_PAGES = 5  # an element on fewer pages of a host is no template

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main",
          "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# An opening tag ends open elements of these kinds, up to the nearest of its usual parents.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
PARENTS = {"ul", "ol", "menu", "dl", "select", "table", "tbody", "thead", "tfoot"}
# Never part of the text, and parts of a page beside its article.
UNSEEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "title", "textarea"}
BESIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "search", "button", "select", "input", "fieldset"}
BESIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "alertdialog", "dialog", "form", "menu", "menubar"}
# Whole class names and ids; pieces of them also name layouts and topics (has-sidebar, tag-cookies).
BESIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsbygoogle", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
                "subscribe", "toolbar", "widget",
                "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "comment-form", "comment-list", "comments-area", "cookie-banner",
                "cookie-bar", "cookie-consent", "cookie-notice", "disqus-thread", "main-menu", "main-nav", "nav-menu", "newsletter-signup",
                "page-footer", "post-comments", "related-articles", "related-posts", "share-bar", "share-buttons", "share-links", "side-bar",
                "site-footer", "site-nav", "site-navigation", "social-links", "social-share", "subscribe-form", "widget-area"}
NAMED = {"div", "section", "ul", "ol", "p", "header", "table", "article", "figure", "dl"}
VERBATIM = {"pre", "code"}  # whatever its markup is called, all of it belongs to the text
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An author's own repeated text, if without a class or id.
PLAIN = {"p", "li", "dt", "dd", "td", "th", "tr", "tbody", "thead", "tfoot", "blockquote", "pre", "figcaption", "caption", "summary", "legend"}


@dataclass
class Element:
    tag: str
    names: frozenset[str] = frozenset()
    beside: bool = False
    named: bool = False  # beside the article by its name alone
    children: list[Element | str] = field(default_factory=list)

    def has(self, tags: set[str]) -> bool:
        return any(element.tag in tags for element in elements(self))


class Tree(HTMLParser):
    """Reads a page into elements; forgives missing and stray tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.titled = False
        self.apart: list[list[Element]] = []  # articles in or with such a name, each after what it lies in
        self.feed(html)
        self.close()
        if self.apart and articles(self.root) == [self.root]:
            longest = max(self.apart, key=lambda path: text_size(path[-1]))
            if text_size(longest[-1]) > text_size(self.root):
                keep(longest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self.end_open({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self.end_open(ENDS[tag], PARENTS)
        given = dict(attrs)
        names = frozenset(f"{given.get('class') or ''} {given.get('id') or ''}".lower().replace("_", "-").split())
        beside = tag in BESIDE or (given.get("role") or "").lower() in BESIDE_ROLES or "hidden" in given
        named = not beside and tag in NAMED and not names.isdisjoint(BESIDE_NAMES)
        if beside or named:
            inside = not VERBATIM.isdisjoint(part.tag for part in self.open)
            beside, named = beside and not inside, named and not inside
        element = Element(tag, names, beside or named, named)
        if tag == "main" or tag == "h1" and not self.titled:
            self.titled |= tag == "h1"
            keep(self.open)
        elif tag == "article":
            path = [*self.open, element]
            if any(part.named for part in path) and all(part.named or not part.beside for part in path):
                self.apart.append(path)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self.end_open({tag}, {"article", "main", "table", "body"} - {tag} if tag not in {"html", "body"} else set())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def end_open(self, tags: set[str], limits: set[str]) -> None:
        """Close the nearest open element of these kinds, unless one of ``limits`` is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in limits:
                return


def keep(path: list[Element]) -> None:
    """These hold the page's main element, title or article, so their names don't set them apart."""
    for element in path:
        if element.named:
            element.beside = element.named = False


def text_size(top: Element) -> int:
    """Characters in an element without what is beside its text."""
    size, stack = 0, [top]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, str):
                size += len(child.strip())
            elif not child.beside and child.tag not in UNSEEN:
                stack.append(child)
    return size


def elements(element: Element) -> Iterator[Element]:
    """All elements below ``element``, in page order."""
    stack = [element]
    while stack:
        inner = [child for child in stack.pop().children if isinstance(child, Element)]
        yield from inner
        stack += inner[::-1]


def articles(root: Element) -> list[Element]:
    """The outermost elements that hold the page's main text; the whole page if none says so."""
    found, stack = [], [root]
    for tags in ({"article"}, {"main"}):
        stack = [root]
        while stack:
            element = stack.pop()
            if element.tag in tags and not element.beside:
                found.append(element)
            elif not element.beside and element.tag not in UNSEEN:
                stack += [child for child in element.children if isinstance(child, Element)][::-1]
        if found:
            return found
    return [root]


def signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def subtree_hashes(root: Element) -> dict[int, tuple[int, int]]:
    """Hash and kind, by identity, of every block of the page's text that may be the site's.

    The kind is 0 on pages without an article, where every block may be.
    """
    mains = articles(root)
    whole = mains == [root]
    order = [element for main in mains for element in elements(main)]
    asked = {id(e) for e in order if e.tag in BLOCKS and (e.tag != "body" if whole else e.tag not in HEADINGS and (e.names or e.tag not in PLAIN))
             and e.tag not in UNSEEN and not e.beside}
    found: dict[int, tuple[int, int]] = {}
    content: dict[int, bytes] = {}
    for element in reversed(order) if asked else ():  # children come after their parents
        if element.tag in UNSEEN:
            content[id(element)] = b""
            continue
        parts = [child.encode("utf-8", "replace") if isinstance(child, str) else content[id(child)] for child in element.children]
        words = b" ".join(b" ".join(parts).split())
        kind = b"\0".join([b"" if whole else b"article", element.tag.encode(), *(name.encode("utf-8", "replace") for name in sorted(element.names))])
        code = xxhash.xxh64_intdigest(kind + b"\0" + words)
        content[id(element)] = b"%016x" % code if words else b""
        if words and id(element) in asked:
            found[id(element)] = signed(code), 0 if whole else signed(xxhash.xxh64_intdigest(kind))
    return found


def main_text(html: str, template: frozenset[int]) -> str:
    """The text blocks of a page's articles, one a line."""
    return article_text(Tree(html).root, template)


def article_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    hashes = {at: code for at, (code, _) in subtree_hashes(root).items()} if template else {}
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    stack: list[Element | str | None] = articles(root)[::-1]
    top = {id(main) for main in stack}
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif id(part) not in top and (part.tag in UNSEEN or part.beside or hashes.get(id(part)) in template
                                      or part.tag == "header" and not part.has(HEADINGS)):
            line.append(" ")
        elif part.tag == "br":
            line.append(" ")
        elif part.tag in BLOCKS:
            end_block()
            stack += [None, *part.children[::-1]]
        else:
            stack += part.children[::-1]
    end_block()
    return "\n".join(blocks)


ELEMENTS = pa.list_(pa.struct([("hash", pa.int64()), ("kind", pa.int64())]))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, texts = [], []
        for html in utf8(batch.column(1)):
            root = Tree(html.decode("utf-8", "replace")).root
            pages.append([{"hash": code, "kind": kind} for code, kind in sorted(set(subtree_hashes(root).values()))])
            texts.append(xxhash.xxh64_digest(article_text(root).encode("utf-8", "replace")) if pages[-1] else b"")
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(texts, pa.binary()), pa.array(pages, ELEMENTS)],
                                         ["host", "code", "text", "elements"])


def site_templates(pages: DataFrame) -> DataFrame:
    """host, code and template, the hashes of a page's elements that recur on its host.

    Pages with the same text count once, so copies of a page don't make its text
    a template.  Each page gets its own elements only: a large host has too many
    for one list.
    """
    schema = "host string, code long, text binary, elements array<struct<hash: long, kind: long>>"
    found = stored(pages.select("host", "html", "code").mapInArrow(_hashes, schema).where("size(elements) > 0"), "elements")
    found = found.select("host", "code", "text", F.inline("elements"))
    counted = stored(found.groupBy("host", "hash", "kind").agg(F.count_distinct("text").alias("n")), "counts")
    recurs = F.col("n") >= LEAST_PAGES
    kinds = counted.where("kind != 0").groupBy("host", "kind").agg(F.sum(F.when(recurs, F.col("n"))).alias("recurring"), F.sum("n").alias("all"))
    often = counted.where(recurs)
    inside = often.join(kinds.where("2 * recurring >= all"), ["host", "kind"]).select("host", "hash")
    often = stored(often.where("kind = 0").select("host", "hash").union(inside), "recurring")
    return found.join(often, ["host", "hash"]).groupBy("host", "code").agg(F.collect_set("hash").alias("template"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, templates = [], batch.column(3)
        for at, html in enumerate(utf8(batch.column(2))):
            template = frozenset(templates[at].as_py() or ())
            texts.append(main_text(html.decode("utf-8", "replace"), template))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty html has an empty text.  Pages whose url is null or names no
    host count as one host.  Repeated rows are repeated pages; other columns are
    ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("code"))
    templates = stored(site_templates(pages), "templates")
    rows = pages.join(templates, ["host", "code"], "left").select("page_id", "url", "html", "template")
    texts = rows.mapInArrow(_texts, pages.select("page_id", "url").schema.add("text", "string"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
