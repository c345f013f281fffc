"""Main text of web pages by composite text density.

For every element of a page's tree the number of characters per tag is taken and lowered
by the share of characters and tags that belong to links (Sun, Song and Liao, 2011).  An
element's density sum adds up its children's densities.  On the path from the element of
largest sum to the body, the least density is the threshold; the subtree of largest sum
whose own density reaches it is the main text, widened to the ``article`` or ``main``
element around it.  Elements that declare themselves as something else (menus, adverts,
forms, comments and so on, by tag, role, class or id) are left out before counting.  Headings
and sections named after their subject (``id="related-work"``) stay, and so does a form around
the article or most of the page's text.

Text comes in blocks: character references decoded, white space turned into one space,
blocks trimmed and joined by a line end in page order.

Defined results: null, empty and text-free pages give an empty text.  Unclosed and stray
tags are read as browsers do.  Repeated pages are each extracted; columns other than
``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul caption option""".split())
# a start tag also ends an open element of these names, up to the given container
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",), "tbody": ("thead", "tbody"), "tfoot": ("thead", "tbody")}
CONTAINERS = frozenset("html body ul ol dl table select div article section main td th blockquote".split())

# elements and attribute words that mark what is not the article
OTHER_TAGS = frozenset("""head title script style noscript template nav footer aside form button select textarea input
    iframe object svg canvas audio video dialog menu""".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
OTHER_WORDS = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice notices pagination popup promo promotion related replies reply respond share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
KEPT_WORDS = frozenset("has no with without".split())
# words that leave a label's meaning to the others, and listed words that are also subjects of sections
LAYOUT_WORDS = frozenset("""area articles bar block box button buttons container content form inner items links list main
    news outer panel post posts section site slot stories thread top bottom unit wrap wrapper""".split())
SUBJECT_WORDS = frozenset("""advertisement advertising banner consent cookie cookies copyright gdpr header footer login menu modal
    navigation notice notices pagination popup promotion reply share sharing skip social sponsor subscribe subscription toolbar
    widget widgets""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_TAGS = frozenset(("article", "main"))
NAMED = re.compile(r"[a-z]+")


def _is_subject(words: list[str]) -> bool:
    """Whether a label that holds a listed word can name what a part of the article is about."""
    return not OTHER_WORDS.union(LAYOUT_WORDS).issuperset(words) or len(words) == 1 and words[0] in SUBJECT_WORDS


def _is_other(tag: str, attributes: list[tuple[str, str | None]], inside_main: bool) -> bool:
    """Whether an element declares itself as page furniture."""
    if tag in OTHER_TAGS or tag == "header" and not inside_main:
        return True
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value and value.lower() in OTHER_ROLES:
            return True
        if name in ("class", "id") and value:
            for label in value.lower().split():
                words = NAMED.findall(label)
                if words and (words[0] in OTHER_WORDS or words[-1] in OTHER_WORDS) and not KEPT_WORDS.intersection(words):
                    if tag in HEADINGS and (inside_main or name == "id"):
                        continue
                    if name == "id" and (inside_main or tag == "section") and _is_subject(words):
                        continue
                    return not (inside_main and tag == "header")
    return False


class _Page(HTMLParser):
    """The element tree in page order, with the text pieces and block ends between them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.other = ["#page"], [0], [False]
        self.first, self.last = [0], [0]        # the elements' ranges of pieces
        self.pieces: list[tuple[int, str | None]] = []
        self.open = [0]
        self.in_main, self.seen_main = 0, False

    def _close(self, depth: int) -> None:
        """End every open element from ``depth`` on."""
        for node in self.open[depth:]:
            self.last[node] = len(self.pieces)
            self.in_main -= self.tags[node] in MAIN_TAGS
            if self.tags[node] in BLOCKS:
                self.pieces.append((node, None))
        del self.open[depth:]

    def _find(self, names, stops=frozenset()) -> int:
        """The depth of the innermost open element of these names, 0 if none before a stop."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] in names:
                return depth
            if self.tags[self.open[depth]] in stops:
                return 0
        return 0

    def handle_starttag(self, tag, attributes):
        if tag in BLOCKS and (depth := self._find(("p",), CONTAINERS)):
            self._close(depth)
        if tag in ENDS and (depth := self._find(ENDS[tag], CONTAINERS)):
            self._close(depth)
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in BLOCKS:
            self.pieces.append((self.open[-1], None))
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.other.append(tag not in MAIN_TAGS and tag not in ("html", "body") and _is_other(tag, attributes, self.in_main > 0))
        self.first.append(len(self.pieces))
        self.last.append(len(self.pieces))
        if tag in MAIN_TAGS and not self.seen_main:
            self.seen_main = True
            for above in self.open:             # what holds the page's first article isn't furniture
                self.other[above] = self.other[above] and self.tags[above] in OTHER_TAGS and self.tags[above] != "form"
        if tag not in VOID:
            self.open.append(node)
            self.in_main += tag in MAIN_TAGS

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)   # "/>" closes nothing in HTML

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if depth := self._find((tag,), frozenset() if tag in BLOCKS else BLOCKS):
            self._close(depth)

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))


def _keep_page_forms(page: _Page) -> None:
    """Don't leave out a form that holds most of the page's text."""
    forms = [node for node, tag in enumerate(page.tags) if tag == "form" and page.other[node]]
    if not forms:
        return
    apart = [False] * len(page.tags)
    for node in range(1, len(apart)):
        apart[node] = page.other[node] and page.tags[node] != "form" or apart[page.parents[node]]
    before = [0, *accumulate(len(text.strip()) if text and not apart[node] else 0 for node, text in page.pieces)]
    for node in forms:
        if 2 * (before[page.last[node]] - before[page.first[node]]) > before[-1]:
            page.other[node] = False


def main_text(html: str | None) -> str:
    """Extract the article of one page."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page._close(0)
    _keep_page_forms(page)
    n, parents = len(page.tags), page.parents
    dropped, in_link = [False] * n, [False] * n
    for node in range(1, n):                    # parents come before their children
        dropped[node] = page.other[node] or dropped[parents[node]]
        in_link[node] = page.tags[node] == "a" or in_link[parents[node]]
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.pieces:
        if text and not dropped[node]:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * in_link[node]
    for node in range(n - 1, 0, -1):
        above = parents[node]
        if not dropped[node]:
            chars[above] += chars[node]
            link_chars[above] += link_chars[node]
            tags[above] += tags[node] + 1
            link_tags[above] += link_tags[node] + (page.tags[node] == "a")
    if not chars[0]:
        return ""

    link_share = link_chars[0] / chars[0]
    density, sums = [0.0] * n, [0.0] * n
    for node in range(n):
        if chars[node] and not dropped[node]:
            c, lc, t, lt = chars[node], max(1, link_chars[node]), max(1, tags[node]), max(1, link_tags[node])
            base = math.log(c / max(1, c - link_chars[node]) * link_chars[node] + link_share * c + math.e)
            density[node] = c / t * max(0.0, math.log(c / lc * t / lt)) / max(base, 1.0)
            if node:
                sums[parents[node]] += density[node]

    def path(node: int) -> list[int]:
        out = [node]
        while node:
            out.append(node := parents[node])
        return out

    best = max(range(n), key=lambda node: sums[node])
    threshold = min(density[node] for node in path(best))
    best = max((node for node in range(n) if density[node] >= threshold), key=lambda node: sums[node])
    best = next((node for node in reversed(path(best)) if page.tags[node] in MAIN_TAGS), best)

    blocks, block = [], []
    for node, text in [*page.pieces[page.first[best]:page.last[best]], (best, None)]:
        if text is None:
            if words := "".join(block).split():
                blocks.append(" ".join(words))
            block = []
        elif not dropped[node]:
            block.append(text)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every page."""
    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
