"""Main text of web pages by scoring the element tree.

Every paragraph gives points for its length and its commas to the elements
above it, full points to its parent and ever fewer further up, and less the
more of its text is links.  The element with the most points holds the
article; neighbours that score well too, or read like prose, are kept with it.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments are left out by element and by class name before scoring.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that never hold the article's text.
DROPPED = frozenset("""script style noscript template head title nav header footer aside form button select
    textarea svg math iframe object canvas audio video dialog menu""".split())
# Elements that end the block of text before them.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
PARAGRAPHS = frozenset("p li dt dd td th pre blockquote caption figcaption h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Whole words in a class, id or role that mark what is not the article.
BOILERPLATE = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead footer foot contentinfo
    sidebar aside complementary widget related recommended share sharing social follow newsletter subscribe subscription
    signup login search cookie cookies consent gdpr notice alert popup modal overlay disclaimer
    comment comments commentlist disqus respond reply replies""".split())
# A class of this name marks the article, whatever other classes say, as in "header-image article".
ARTICLE = frozenset("article story".split())
# With one of these the class tells of a neighbour, as in "page has-sidebar".
NEIGHBOUR = frozenset("has with no".split())
# Class names never drop these elements.
TRUSTED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An open element ends when one of these starts inside it.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
LEVELS = 4
SIBLING_SHARE = 0.2


class PageTree(HTMLParser):
    """Builds the tree of block elements with the text blocks that each holds directly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.last = ["html"], [-1], [0]  # last: the last element inside each one
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.stack, self.open = [0], {}
        self.skipped = 0  # open elements at and below the outermost dropped one
        self.text, self.linked, self.in_link = [], 0, False

    def flush(self) -> None:
        if self.text:
            if block := " ".join("".join(self.text).split()):
                self.blocks.append((self.stack[-1], block, self.linked))
            self.text, self.linked = [], 0

    def push(self, tag: str) -> None:
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.last.append(0)
        self.stack.append(len(self.tags) - 1)
        self.open[tag] = self.open.get(tag, 0) + 1

    def pop(self) -> None:
        node = self.stack.pop()
        self.last[node] = len(self.tags) - 1
        self.open[self.tags[node]] -= 1
        self.skipped -= self.skipped > 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        # A form right below the body that begins before any text wraps the whole page.
        wrapper = tag == "form" and self.tags[self.stack[-1]] in ("html", "body") and not self.blocks
        dropped = not wrapper and (tag in DROPPED or tag not in TRUSTED and _is_boilerplate(attrs))
        if tag in VOID and tag != "hr" or not (tag in BLOCKS or wrapper or dropped or self.skipped):
            return
        self.flush()
        self.in_link = False
        while len(self.stack) > 1 and tag in CLOSED_BY.get(self.tags[self.stack[-1]], ()):
            self.pop()
        if tag != "hr":
            self.push(tag)
            self.skipped += bool(self.skipped or dropped)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in BLOCKS:
            self.flush()
        if self.open.get(tag):
            self.flush()
            while self.tags[self.stack[-1]] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)

    def finish(self) -> None:
        self.close()
        self.flush()
        while len(self.stack) > 1:
            self.pop()
        self.last[0] = len(self.tags) - 1


def _is_boilerplate(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "class" and value and ARTICLE & set(value.lower().split()):
            return False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            words = {word.lower() for word in _WORDS.findall(value)}
            if words & BOILERPLATE and not words & NEIGHBOUR:
                return True
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return True
    return False


def extract_text(html: str | None) -> str:
    """The article's blocks of text, in page order, one on each line."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.finish()
    scores: dict[int, float] = {}
    for node, text, linked in page.blocks:
        points = (1 + min(len(text) / 100, 10) + text.count(",")) * (1 - min(linked / len(text), 1))
        holder = page.parents[node] if page.tags[node] in PARAGRAPHS else node
        for level in range(LEVELS):
            if holder < 0:
                break
            scores[holder] = scores.get(holder, 0) + points / (1, 2, 6, 9)[level]
            holder = page.parents[holder]
    if not scores:
        return ""
    best = max(scores, key=lambda n: (scores[n], -n))
    for holder in ("article", "main"):
        top = best
        while top >= 0 and page.tags[top] != holder:
            top = page.parents[top]
        if top >= 0:
            best = top
            break
    kept = [(best, page.last[best])]
    beside = page.parents[best]
    if beside >= 0:
        prose: dict[int, list[int]] = {}
        for node, text, linked in page.blocks:
            if page.parents[node] == beside:
                size = prose.setdefault(node, [0, 0])
                size[0] += len(text)
                size[1] += linked
        good = {n for n, s in scores.items() if page.parents[n] == beside and s >= SIBLING_SHARE * scores.get(best, 0)}
        good |= {n for n, (size, linked) in prose.items() if page.tags[n] == "p" and size > 80 and linked < size / 4}
        if page.tags[best] == "section":  # an article may have short sections, too
            inside = {n: [text for node, text, linked in page.blocks if n <= node <= page.last[n] and linked < len(text) / 2]
                      for n in range(len(page.tags)) if page.tags[n] == "section" and page.parents[n] == beside}
            good |= {n for n, texts in inside.items() if texts}
        kept += [(n, page.last[n]) for n in good if n != best]
    return "\n".join(text for node, text, _ in page.blocks if any(first <= node <= last for first, last in kept))


def main_text(html: Column) -> Column:
    """The main text of a page; empty for a null or empty page and for one without an article."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_text(p) for p in pages], dtype=object)

    return extract(html)
