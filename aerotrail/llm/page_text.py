"""Main text of web pages by tag-path ratios.

A page is read once into text blocks, each under the path of tags from the root
to it. Text length and punctuation are summed per path and divided by the
path's number of text nodes: article paths carry long, punctuated text, menu
paths many short pieces, and blocks of nothing but links count as no text
outside an article element. The ratios are smoothed over the page's order of
blocks, so that a heading or a short paragraph between long ones shares their
score, fused with the ratio of the whole container, and compared with a
threshold relative to the page's best. Parts whose tag, role or class names a
non-article purpose (menu, advert, comments) take no part. A class or id name
counts as a whole: ``sidebar-left`` is a sidebar, ``has-sidebar`` is not. An
article element in a part so named is still the article if it holds more text
than the rest of the page.

Short pieces of an article, such as list items and table cells, score low by
themselves. An article element is therefore kept whole if any of its blocks is.
Elsewhere, what lies between well-scored blocks of one element belongs to them,
as do the lists and tables beside them.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrail.llm.common import send_library

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*>?"
    # a quote opens a value right after an equals sign only; elsewhere it is a character like any other
    r"|<(?P<close>/)?(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>[^>=]*+(?:=\s*+(?:\"[^\"]*\"|'[^']*')?+[^>=]*+)*+)>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

# Elements by how HTML treats them.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CLOSES_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
    "table", "ul",
}
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"},
}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "select"}

# Parts of a page that are not its article, by tag, by ARIA role, and by class and id names.
OTHER_TAGS = {
    "head", "nav", "aside", "footer", "button", "select", "menu", "dialog", "svg", "canvas", "audio", "video",
    "object", "applet", "map",
} | RAW
OTHER_ROLES = {
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu",
    "menubar", "toolbar", "form", "note", "status",
}
OTHER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "reply", "respond", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "topbar", "widget",
}
# Words that may stand beside those in a name without changing what it names.
LAYOUT_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container", "form", "global",
    "group", "header", "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "message", "mobile",
    "outer", "overlay", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "site", "slot",
    "sticky", "text", "thread", "title", "top", "unit", "wrap", "wrapper", "x",
}
# Names of parts that follow an article; they may hold article elements of their own.
FOLLOWING = {
    "comment", "comments", "disqus", "newsletter", "promo", "promotion", "recommended", "related", "replies", "reply",
    "respond", "sponsor", "sponsored", "subscribe", "subscription",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLES = {"article", "main"}
LISTS = {"ul", "ol", "dl", "table"}

MARKS = re.compile(r"[.,;:!?…。、，？！]")
THRESHOLD = 0.1  # of the page's best path
SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


ARTICLE_TEXT, NAMED_OTHER, OTHER = range(3)  # NAMED_OTHER: by class or id alone, so an article inside may still count


@dataclass
class Block:
    path: int
    container: int
    in_article: bool
    holder: Open
    parts: list[str] = field(default_factory=list)
    plain: bool = False  # has text outside links


@dataclass
class Open:
    tag: str
    path: int  # a number for the tags from the root to here
    other: int  # ARTICLE_TEXT, NAMED_OTHER or OTHER
    in_article: bool
    linked: bool
    parent: Open | None = None
    article: Open | None = None  # the outermost article element around it, or else the main element
    doubtful: bool = False  # an article in a part whose name speaks against it
    form: Open | None = None  # the outermost form around it
    whole: bool = True  # false for a main element with articles in it, which also holds what is not theirs


def _named_other(tag: str, attribute: str, value: str, in_article: bool) -> int:
    """What the names in a class or id say of an element."""
    if attribute == "id" and tag in HEADINGS:
        return ARTICLE_TEXT  # an anchor made of the heading's words
    found = ARTICLE_TEXT
    for name in value.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        others = words & OTHER_NAMES
        if not others or not words <= OTHER_NAMES | LAYOUT_WORDS:
            continue
        if not FOLLOWING.isdisjoint(others):
            return OTHER
        if not (attribute == "id" and tag == "section" and in_article):  # the section's subject
            found = NAMED_OTHER
    return found


def _is_other(tag: str, attributes: str, in_article: bool) -> int:
    if tag in OTHER_TAGS or (tag == "header" and not in_article):
        return OTHER
    if not attributes or tag in ("html", "body", "article", "main"):
        return ARTICLE_TEXT
    found = ARTICLE_TEXT
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return OTHER
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return OTHER
        if name == "role" and value in OTHER_ROLES:
            return OTHER
        if name in ("class", "id"):
            found = max(found, _named_other(tag, name, value, in_article))
    return found


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without those of parts that are not the article."""
    stack = [Open("", 0, ARTICLE_TEXT, False, False)]
    holders = [stack[0]]  # for each of the stack, the innermost element at or around it that isn't inline
    paths: dict[tuple[int, str], int] = {}
    above = [0]  # the path around each path
    opened_tags: Counter[str] = Counter()
    blocks: list[Block] = []
    current: Block | None = None
    at, end, last = 0, len(page), page.rfind(">") + 1

    def close(depth: int) -> None:
        opened_tags.subtract(o.tag for o in stack[depth:])
        del stack[depth:], holders[depth:]

    def add(text: str) -> None:
        nonlocal current
        top = stack[-1]
        if top.other or not text:
            return
        if current is None:
            if not text.strip():
                return
            holder = holders[-1]
            current = Block(holder.path, above[holder.path], top.in_article, holder)
            blocks.append(current)
        current.parts.append(text)
        current.plain |= not top.linked and not text.isspace()

    while at < end:
        found = TOKEN.search(page, at, last) if at < last else None
        if found is None:
            comment = page.find("<!--", at)
            add(html.unescape(page[at : comment if comment >= 0 else end]))
            break
        if found.start() > at:
            add(html.unescape(page[at : found.start()]))
        at = found.end()
        if found["cdata"]:
            add(found["cdata"])
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag == "br":
            if current is not None:
                current.parts.append(" ")
            continue
        if tag not in INLINE:
            current = None
        if found["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0) if opened_tags[tag] else 0
            if depth and not (tag in INLINE and holders[-1] is not holders[depth]):
                close(depth)
            continue
        if tag in VOID:
            continue
        if tag in CLOSES_PARAGRAPH or tag in SIBLINGS:
            ends = {"p"} if tag in CLOSES_PARAGRAPH else SIBLINGS[tag]
            for i in range(len(stack) - 1, 0, -1) if any(opened_tags[t] for t in ends) else ():
                if stack[i].tag in ends:
                    close(i)
                elif stack[i].tag in SCOPES:
                    break
        top = stack[-1]
        inside = top.in_article or tag in ARTICLES
        clears = tag in ARTICLES and top.other == NAMED_OTHER
        other = ARTICLE_TEXT if clears else max(top.other, _is_other(tag, found["attributes"], top.in_article))
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else end
            continue
        path = paths.setdefault((top.path, tag), len(above))
        if path == len(above):
            above.append(top.path)
        opened = Open(tag, path, other, inside, top.linked or tag == "a", top, top.article, top.doubtful or clears, top.form)
        if tag == "form" and not top.form:
            opened.form = opened
        if tag in ARTICLES and not (top.article and (top.article.tag == "article" or tag == "main")):
            if top.article:
                top.article.whole = False
            opened.article = opened
        stack.append(opened)
        holders.append(holders[-1] if tag in INLINE else opened)
        opened_tags[tag] += 1
    return blocks


def _belonging(blocks: list[Block], kept: np.ndarray, strong: np.ndarray) -> list[bool]:
    """Which blocks are part of a kept article, or lie between or in lists beside ``strong`` blocks of one element."""
    articles = {id(b.holder.article) for b, k in zip(blocks, kept, strict=True) if k and b.holder.article}
    reach: dict[int, tuple[int, int]] = {}
    for i in np.flatnonzero(strong).tolist():
        for element in (blocks[i].holder, blocks[i].holder.parent):
            reach[id(element)] = (reach.get(id(element), (i, i))[0], i)

    def belongs(i: int) -> bool:
        element = blocks[i].holder
        if element.article and element.article.whole:
            return id(element.article) in articles
        while element.parent:
            first, last = reach.get(id(element), (i, i))
            if first < i < last or (element.tag in LISTS and id(element.parent) in reach):
                return True
            element = element.parent
        return False

    return [bool(k) or belongs(i) for i, k in enumerate(kept)]


def _around_forms(blocks: list[tuple[Block, str]]) -> list[tuple[Block, str]]:
    """The blocks without those of forms, but for a form that is the page: it holds most text, in paragraphs."""
    sizes: Counter[int] = Counter()
    paragraphs: Counter[int] = Counter()
    for b, text in blocks:
        sizes[id(b.holder.form)] += len(text)
        paragraphs[id(b.holder.form)] += b.plain and (b.holder.tag == "p" or b.in_article)
    pages = {f for f, size in sizes.items() if 2 * size > sizes.total() and paragraphs[f] > 1}
    return [(b, text) for b, text in blocks if b.holder.form is None or id(b.holder.form) in pages]


def main_text(page: str) -> str:
    """The article's blocks, white space joined, one line each; empty if the page has no text."""
    blocks = [(b, " ".join("".join(b.parts).split())) for b in text_blocks(page)]
    blocks = _around_forms([(b, text) for b, text in blocks if text])
    doubtful = sum(len(text) for b, text in blocks if b.holder.doubtful)
    if doubtful and doubtful <= sum(len(text) for b, text in blocks if b.plain and not b.holder.doubtful):
        blocks = [(b, text) for b, text in blocks if not b.holder.doubtful]
    if any(b.in_article for b, _ in blocks):
        blocks = [(b, text) for b, text in blocks if b.in_article]
    if not blocks:
        return ""
    sums: dict[tuple[int, bool], list[float]] = defaultdict(lambda: [0.0, 0.0])
    for b, text in blocks:
        weight = len(text) * (1 + len(MARKS.findall(text))) ** 0.5 if b.plain or b.in_article else 0
        for path in ((b.path, False), (b.container, True)):
            sums[path][0] += weight
            sums[path][1] += 1
    ratio = {path: total / nodes for path, (total, nodes) in sums.items()}
    own = np.array([ratio[b.path, False] for b, _ in blocks])
    around = np.convolve(own, SMOOTHING)[2:-2] / np.convolve(np.ones(len(own)), SMOOTHING)[2:-2]
    fused = np.maximum(around, [ratio[b.container, True] for b, _ in blocks])
    least = THRESHOLD * fused.max()
    usable = np.array([b.plain or b.in_article for b, _ in blocks])
    keep = usable & _belonging([b for b, _ in blocks], usable & (fused >= least), usable & (own >= least))
    return "\n".join(text for (_, text), k in zip(blocks, keep, strict=True) if k)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.fillna("").map(main_text)


def page_text(page: Column) -> Column:
    """The main text of an HTML column; a null or empty page gives an empty text."""
    return _main_text(page.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Id, url, main text and its length in characters for every page, rows that repeat included."""
    send_library(pages.sparkSession)
    text = pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))
