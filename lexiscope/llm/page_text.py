"""Main text of web pages by composite text density.

A page is parsed into a tree.  Elements that are never part of an article (menus, scripts, adverts,
reader comments and the like) are left out.  So are forms and elements named as notices, sidebars
and the like, unless the structure of the page shows that they wrap the article, since such names also
stand on what holds a whole page.  For every other element the characters per tag are computed and lowered by the share of them
that are links (Sun, Song and Liao, 2011).  The element whose children have the largest sum of
densities is the core of the article; elements at least as dense as the sparsest one between it and
the page's body belong to it too.  All text of the smallest element that holds them is the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from lexiscope.llm.words import text_chunks

# Elements without content, whose end tag doesn't exist.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript iframe xmp noembed noframes".split())
# Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that are never article text.
LEFT_OUT = frozenset(
    "head nav footer aside menu dialog button select option svg math canvas object template audio video".split()) | RAW
# Words in a class, id or role that may mark menus, notices, adverts, sidebars and reader comments.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice newsletter subscribe subscription signup popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside footer masthead share sharing social related recommended recommendations pagination pager toolbar widget "
    "comment comments commentlist discussion disqus replies respond contentinfo complementary search login".split())
NEVER_MARKED = frozenset("html body main article".split())
# Whole names of adverts and reader comments, which can be longer than the article.
NEVER_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising sponsored "
    "comment comments commentlist comment-list disqus disqus_thread replies respond".split())
# Elements nested deeper than this hang from the last element that isn't, as in browsers.
MOST_NESTED = 512

# An open element of the first kind ends where one of the second kind starts.
ENDS_AT = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot", "thead"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"},
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
}
SCOPES = frozenset("ul ol dl table select html body".split())
CLOSING = BLOCKS | frozenset(t for tags in ENDS_AT.values() for t in tags)

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


class Element:
    """A node of the tree: ``content`` holds its texts and elements in page order."""

    __slots__ = ("tag", "parent", "content", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "marks", "articles", "titles", "dense")

    def __init__(self, tag: str, parent: Element | None, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.content, self.marks = tag, parent, [], marks


def _is_left_out(tag: str, attributes: str, parents: list[Element]) -> bool:
    if tag in LEFT_OUT or tag == "header" and not any(p.tag in ("article", "main") for p in parents):
        return True
    if not attributes or tag in NEVER_MARKED:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
    return False


def _marks(tag: str, attributes: str) -> frozenset[str]:
    """The names of an element that may mark it as no part of the article; a form is marked as such."""
    marks = {"form"} if tag == "form" else set()
    for name, *values in ATTRIBUTE.findall(attributes) if attributes and tag not in NEVER_MARKED else ():
        if name.lower() in ("class", "id", "role"):
            names = "".join(values).lower().split()
            if tag == "section" and name.lower() == "id":  # the id of a section repeats its heading
                names = NEVER_ARTICLE.intersection(names)
            marks.update(n for n in names if n in NEVER_ARTICLE or MARKS & set(re.split(r"[^a-z]+", n)))
    return frozenset(marks)


def _count(elements: list[Element]) -> None:
    """Sets the characters of every element, how many ``article`` and ``main`` it holds or is, and how many ``h1``."""
    for e in reversed(elements):
        children = [c for c in e.content if isinstance(c, Element) and c.tag != "hr"]
        e.chars = sum(len(c.strip()) for c in e.content if isinstance(c, str)) + sum(c.chars for c in children)
        e.articles = (e.tag in ("article", "main")) + sum(c.articles for c in children)
        e.titles = (e.tag == "h1") + sum(c.titles for c in children)


def _without(elements: list[Element], wanted: Callable[[Element], bool]) -> list[Element]:
    """``elements`` without those that are ``wanted`` and all below them, unless these hold all text of the page."""
    outer, gone = set(), set()
    for e in elements:
        if e.parent in gone:
            gone.add(e)
        elif e.marks and wanted(e):
            outer.add(e)
            gone.add(e)
    if not outer or sum(e.chars for e in outer) >= elements[0].chars:
        return elements
    for parent in {e.parent for e in outer}:
        parent.content = [c for c in parent.content if c not in outer]
    return [e for e in elements if e not in gone]


def without_marked(elements: list[Element]) -> list[Element]:
    """The elements without marked ones that don't wrap the article.

    What holds an ``article``, a ``main`` or the page's title (``h1``) wraps it, and so does a form around the
    densest element, for fields have little text.  Adverts and reader comments may be articles of their own
    or have titles, but never are all articles of a page.
    """
    if not any(e.marks for e in elements):
        return elements
    page = elements[0]
    _count(elements)
    elements = _without(elements, lambda e: bool(e.marks & NEVER_ARTICLE) and (not e.articles or e.articles < page.articles))
    _count(elements)
    around: set[Element] = set()
    if any(e.marks == {"form"} for e in elements):
        measure(elements)
        around.update(_path(max(elements, key=lambda e: e.total)))
    return _without(elements, lambda e: not e.articles and not e.titles and not (e.marks == {"form"} and e in around))


def parse(html: str) -> list[Element]:
    """The elements of a page in page order, the root first, without those that are never article text."""
    root = Element("html", None)
    elements, stack = [root], [root]
    skipped_tags: list[str] = []  # open elements from one that is left out on
    at, last = 0, html.rfind(">") + 1  # no markup is complete after the last one

    def add_text(text: str) -> None:
        if text and not skipped_tags:
            stack[-1].content.append(unescape(text))

    while markup := MARKUP.search(html, at, last):
        add_text(html[at:markup.start()])
        at = markup.end()
        end, name, attributes = markup.group(1, 2, 3) if markup.group(2) else markup.group(4, 5, 6)
        if not name:
            if at == last and markup[0].startswith("<!--") and not markup[0].endswith("-->"):
                at = len(html)  # a comment that is never closed
            elif markup[0].startswith("<![CDATA["):
                add_text(markup[0][9:].removesuffix("]]>").replace("&", "&amp;"))
            continue
        tag = name.lower()
        if not end and tag in RAW:  # its content ends at its own end tag, whatever it looks like
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if skipped_tags:
            if end and tag in skipped_tags:
                while skipped_tags.pop() != tag:
                    pass
            elif not end and tag not in VOID and not attributes.endswith("/") and len(skipped_tags) < MOST_NESTED:
                skipped_tags.append(tag)
            elif end and tag in ("body", "html", "article", "main") and any(e.tag == tag for e in stack):
                skipped_tags.clear()  # the element that was left out was never closed
            continue
        if end:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if stack[k].tag in BLOCKS and tag not in BLOCKS:
                    break  # an inline element doesn't close the block around it
            continue
        if tag in ("html", "body") and any(e.tag == "body" for e in stack):
            continue
        for k in range(len(stack) - 1, 0, -1) if tag in CLOSING else ():
            open_tag = stack[k].tag
            if open_tag == "p" and tag in BLOCKS or tag in ENDS_AT.get(open_tag, ()):
                del stack[k:]
                break
            if open_tag in SCOPES or open_tag in BLOCKS and open_tag not in ENDS_AT and tag not in ENDS_AT:
                break
        if tag == "br":
            stack[-1].content.append(" ")
        elif tag in VOID:
            if tag == "hr":
                stack[-1].content.append(Element("hr", stack[-1]))
        elif _is_left_out(tag, attributes, stack):
            if not attributes.endswith("/"):
                skipped_tags.append(tag)
        else:
            if len(stack) > MOST_NESTED:
                stack.pop()
            child = Element(tag, stack[-1], _marks(tag, attributes))
            stack[-1].content.append(child)
            elements.append(child)
            stack.append(child)
    add_text(html[at:].partition("<!--")[0])
    return elements


def measure(elements: list[Element]) -> None:
    """Sets the composite density of every element and the sum over its children."""
    for e in reversed(elements):
        children = [c for c in e.content if isinstance(c, Element) and c.tag != "hr"]
        e.chars = sum(len(c.strip()) for c in e.content if isinstance(c, str)) + sum(c.chars for c in children)
        e.tags = len(children) + sum(c.tags for c in children)
        e.link_chars = e.chars if e.tag == "a" else sum(c.link_chars for c in children)
        e.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    body = next((e for e in elements if e.tag == "body"), elements[0])
    share = body.link_chars / max(1, body.chars)
    for e in elements:
        plain, linked, tags, links = max(1, e.chars - e.link_chars), max(1, e.link_chars), max(1, e.tags), max(1, e.link_tags)
        base = math.log(e.chars / plain * e.link_chars + share * e.chars + math.e)
        e.density = e.chars / tags * max(0.0, math.log(max(1.0, e.chars / linked * tags / links)) / math.log(max(base, math.e)))
    for e in elements:
        e.total = sum(c.density for c in e.content if isinstance(c, Element) and c.tag != "hr")


def _path(e: Element) -> list[Element]:
    path = [e]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    return path[::-1]


def article(elements: list[Element]) -> Element:
    """The smallest element that holds the densest one and all others as dense as the path to it.

    Where the page itself marks an ``article`` or ``main`` around that, its short parts count too.
    """
    measure(elements)
    core = max(elements, key=lambda e: e.total)
    path = dict.fromkeys(_path(core))
    threshold = min(e.density for e in path)
    for e in reversed(elements):  # how many dense elements lie below each one
        below = sum(c.dense + (c.chars > 0 and c.density >= threshold and c.density > 0 and c not in path)
                    for c in e.content if isinstance(c, Element) and c.tag != "hr")
        e.dense = below
    around = [e for e in path if e.dense == elements[0].dense]
    return next((e for tag in ("article", "main") for e in reversed(around) if e.tag == tag), around[-1])


def block_text(element: Element) -> str:
    """The text below an element: white space within a block is one space, blocks are lines."""
    lines: list[str] = []
    line: list[str] = []

    def close() -> None:
        if text := " ".join("".join(line).split()):
            lines.append(text)
        line.clear()

    todo: list[Element | str | None] = [element]
    while todo:
        x = todo.pop()
        if x is None:
            close()
        elif isinstance(x, str):
            line.append(x)
        elif x.tag in BLOCKS:
            close()
            todo += [None, *reversed(x.content)]
        else:
            todo += reversed(x.content)
    close()
    return "\n".join(lines)


def main_text(html: str) -> str:
    return block_text(article(without_marked(parse(html))))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with ``text``, the main text of each page, in place of ``html``.

    A null or empty page gives an empty text, and so does one without an article.  Markup that is
    broken is read as far as it goes.  Equal pages give equal texts.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts = pa.array([main_text(h) for h in chunk.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in kept), texts], [*kept, "text"])

    schema = pages.select(*kept, "html").withColumnRenamed("html", "text").schema
    return pages.select(*kept, "html").mapInArrow(extract, schema)
