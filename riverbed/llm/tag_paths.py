"""Main text of web pages by tag-path ratios.

Text blocks are grouped by their path of elements from the root. Content paths hold much text
and much punctuation per node; menus and notices hold little of either. Both ratios are smoothed
over neighbouring paths and multiplied with the path's total text; paths that reach a share of the
best product are selected. The ``article`` or ``main`` with the most text on the best path is taken as a whole.
On pages without one, the text runs from the first to the last selected block, with the title and lead
before it and whatever stands between them.

Elements that never hold an article (menus, footers, forms, scripts) are left out from the start, and
so are those whose class, id or role names a side part, unless the article itself is inside.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts
from riverbed.tables import load

SELECTED_SHARE = 0.2
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
LEAF_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "blockquote", "figcaption", "caption"}
BLOCKS = LEAF_BLOCKS | {
    "html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot",
    "figure", "header", "footer", "nav", "aside", "form", "fieldset", "address", "details", "summary", "hr", "center",
}
# Elements that end when one of their kind begins.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "html", "td", "th", "blockquote"}
NEVER_CONTENT = {
    "head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea",
    "iframe", "object", "svg", "canvas", "dialog", "menu",
}
COMMENT_PARTS = {"comment", "comments", "disqus", "replies"}
# Words that name a part beside the article wherever they stand in a class, id or role.
SIDE_PARTS = COMMENT_PARTS | {
    "advert", "adverts", "advertisement", "advertisements", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer",
    "navbar", "newsletter", "pagination", "popup", "promo", "sidebar", "sponsor", "sponsored", "subscribe", "complementary", "contentinfo",
}
# Words that do so only in a name without other words than these and PART_WORDS: related-posts, but not related-work.
MAYBE_PARTS = SIDE_PARTS | {
    "ad", "ads", "banner", "menu", "modal", "nav", "navigation", "notice", "pager", "related", "reply", "share", "sharing", "social", "widget", "search",
}
PART_WORDS = {
    "area", "articles", "bar", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons", "inner",
    "item", "items", "left", "links", "list", "main", "media", "outer", "page", "policy", "posts", "primary", "right", "secondary",
    "section", "signup", "site", "slot", "stories", "thread", "top", "unit", "wrap", "wrapper",
}
# An element with one of these in its name stands beside the part or does without it: has-sidebar.
LAYOUT_WORDS = {"has", "with", "no", "without"}
# Blocks that may stand between a title and the text it belongs to.
LEAD_BLOCKS = 3
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_WORD = re.compile(r"[a-z]+")


@lru_cache(maxsize=10_000)
def names_side_part(names: str, titled: bool = False) -> bool:
    """Whether one of some names is that of a side part.

    An id that is made from a title (``titled``) tells what the text is about, so only one that says
    nothing but that here are comments counts.
    """
    words = [set(_WORD.findall(name)) for name in names.lower().split()]
    if titled:
        return any(w & COMMENT_PARTS and w <= COMMENT_PARTS | PART_WORDS for w in words)
    return any((w & SIDE_PARTS or w & MAYBE_PARTS and w <= MAYBE_PARTS | PART_WORDS) and not w & LAYOUT_WORDS for w in words)


class Element:
    """An element of a page; ``first`` and ``end`` bound its blocks, ``last`` is its last descendant."""

    __slots__ = ("tag", "path", "parent", "hidden", "side", "first", "end", "last")

    def __init__(self, tag: str, path: int, parent: int, hidden: bool, side: bool, first: int):
        self.tag, self.path, self.parent, self.hidden, self.side = tag, path, parent, hidden, side
        self.first, self.end, self.last = first, None, None


class PathReader(HTMLParser):
    """Collects elements, and text blocks as (element, text); text that is never content is skipped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, False, False, 0)]
        self.open = [0]
        self.articles = 0
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            owner = next(e for e in reversed(self.open) if self.elements[e].tag in BLOCKS or not e)
            self.blocks.append((owner, text))

    def _end(self, at: int) -> None:
        for number in self.open[at:]:
            element = self.elements[number]
            element.end, element.last = len(self.blocks), len(self.elements) - 1
            self.articles -= element.tag in ("article", "main")
        del self.open[at:]

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[k]].tag
            if tag in tags:
                self._end(k)
                return
            if tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self._close({"p"}, SCOPES)
        if tag in CLOSED_BY_NEXT:
            self._close(CLOSED_BY_NEXT[tag], {"ul", "ol", "dl", "table", "select"} if tag != "tr" else {"table"})
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        names = [v or "" for k, v in attrs if k in ("class", "id", "role")]
        # Ids of headings and of an article's sections are made from their titles.
        titled = tag in HEADINGS or self.articles and (tag == "section" or any(k == "class" and "section" in (v or "").split() for k, v in attrs))
        side = any(names_side_part(v or "", k == "id" and bool(titled)) for k, v in attrs if k in ("class", "id", "role"))
        if tag in ("main", "body", "html") or tag == "article" and not any(set(_WORD.findall(n.lower())) & COMMENT_PARTS for n in names):
            side = False
        parent = self.elements[self.open[-1]]
        hidden = parent.hidden or tag in NEVER_CONTENT or tag == "header" and not self.articles
        step = (parent.path, ".".join([tag, *names]))
        path = self.paths.setdefault(step, len(self.paths) + 1) if tag in BLOCKS else parent.path
        self.articles += tag in ("article", "main")
        self.open.append(len(self.elements))
        self.elements.append(Element(tag, path, self.open[-2], hidden, side, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._close({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.elements[self.open[-1]].hidden:
            self.text.append(data)

    def finish(self) -> None:
        self.flush()
        self._end(0)


def _without_side_parts(page: PathReader) -> list[int]:
    """Numbers of the blocks outside side parts. A part that holds the article is none."""
    anchors = np.cumsum([e.tag in ("h1", "main") or e.tag == "article" and not e.side for e in page.elements])
    depth = np.zeros(len(page.blocks) + 1, np.int64)
    for number, element in enumerate(page.elements):
        if element.side and anchors[element.last] == anchors[number]:
            depth[element.first] += 1
            depth[element.end] -= 1
    return np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()


def path_scores(paths: list[int], texts: list[str]) -> dict[int, float]:
    """Score of each path: smoothed text length and punctuation per node, times all its text."""
    order = list(dict.fromkeys(paths))
    place = {path: k for k, path in enumerate(order)}
    nodes, length, marks = (np.zeros(len(order)) for _ in range(3))
    for path, text in zip(paths, texts):
        k = place[path]
        nodes[k] += 1
        length[k] += len(text)
        marks[k] += len(_PUNCTUATION.findall(text))
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    return dict(zip(order, smooth(length / nodes) * smooth((marks + 1) / nodes) * length))


def select_blocks(page: PathReader) -> list[int]:
    """Numbers of the blocks that make up the main text."""
    kept = _without_side_parts(page)
    if not kept:
        return []
    path_of = lambda block: page.elements[page.blocks[block][0]].path
    scores = path_scores([path_of(b) for b in kept], [page.blocks[b][1] for b in kept])
    top = max(scores.values())
    chosen = [k for k, b in enumerate(kept) if scores[path_of(b)] >= SELECTED_SHARE * top]
    article = _fullest_article(page, [kept[k] for k in chosen if scores[path_of(kept[k])] == top])
    if article:
        return [b for b in kept if article.first <= b < article.end]
    return kept[_title_place(page, kept, chosen[0]) : _tail_place(page, kept, chosen) + 1]


def _fullest_article(page: PathReader, best: list[int]) -> Element | None:
    """The outermost ``article`` or ``main`` with the most text on the best path."""
    sizes = np.zeros(len(page.blocks) + 1, np.int64)
    sizes[np.array(best) + 1] = [len(page.blocks[b][1]) for b in best]
    before, end, found = np.cumsum(sizes), 0, (0, None)
    for element in page.elements:
        if element.tag in ("article", "main") and not element.hidden and element.first >= end and element.end > element.first:
            end = element.end
            found = max(found, (int(before[end] - before[element.first]), element), key=lambda one: one[0])
    return found[1]


def _title_place(page: PathReader, kept: list[int], start: int) -> int:
    """Where the text begins if the titles before it belong to it: those beside an element that holds it."""
    at = start
    while at > 0 and start - at < LEAD_BLOCKS + 1:
        at -= 1
        owner = page.elements[page.blocks[kept[at]][0]]
        beside = page.elements[owner.parent]
        if owner.tag in HEADINGS and beside.first <= kept[start] < beside.end:
            start = at
    return start


def _tail_place(page: PathReader, kept: list[int], chosen: list[int]) -> int:
    """Where the text ends: with the smallest element that holds all chosen blocks, unless that is the page."""
    first, last = kept[chosen[0]], kept[chosen[-1]]
    element = page.elements[page.blocks[first][0]]
    while element.tag and (element.end <= last or element.tag in LEAF_BLOCKS):
        element = page.elements[element.parent]
    if element.tag in ("", "html", "body"):
        return chosen[-1]
    return max(k for k, b in enumerate(kept) if b < element.end)


def main_text(html: str | None) -> str:
    """The article of a page: one block per paragraph or heading, blank lines between them."""
    reader = PathReader()
    reader.feed(html or "")
    if _UNFINISHED.match(reader.rawdata):
        reader.rawdata = ""
    reader.close()
    reader.finish()
    return "\n\n".join(reader.blocks[b][1] for b in select_blocks(reader))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) of every page.

    Character references are decoded and white space inside a block becomes one space. Null and
    empty pages, and pages without an article, have an empty text. Repeated rows are read one by
    one; other columns are ignored.
    """
    chosen = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("address"), F.col(html_col).alias("html"))

    def run(batch):
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        return {"id": batch.column("id"), "address": batch.column("address"), "text": texts, "n_chars": [len(t) for t in texts]}

    out = map_texts(chosen, "html", "id long, address string, text string, n_chars long", run)
    return out.withColumnsRenamed({"id": id_col, "address": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(load(spark, data_dir, "pages"))
