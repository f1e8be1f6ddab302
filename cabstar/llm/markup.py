"""Reading web pages: their text in blocks, and the layout the blocks stand in."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

from cabstar.llm.common import signed

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the main text.
ASIDE_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea "
    "title".split()
)
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements whose id follows their own text and says nothing about the layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in an element's class or id that mark menus, notices, adverts, forms and comments.
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription toolbar topbar widget".split()
)
#: These say what a layout has or lacks, as in `has-sidebar`.
LAYOUT_WORDS = frozenset("has no with without".split())
HEADERS = frozenset("header site-header page-header site-head top-header".split())
#: A start tag that ends an open element of the same group.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol dl table".split())
#: Elements inside which a new block doesn't end a paragraph around them.
HOLD_P = LISTS | frozenset("article blockquote div li section td".split())

PLAIN_TAGS = HEADINGS | LISTS | frozenset("a article b blockquote br dd div dt em i li main p section span strong td th tr".split())

_PLAIN_START, _PLAIN_END = re.compile("<([a-z][a-z0-9]*)>"), re.compile("</([a-z][a-z0-9]*)>")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")


def _is_aside(names: list[str]) -> bool:
    for name in names:
        words = [w.lower() for w in _CAMEL.split(name) if w]
        if words and words[0] not in LAYOUT_WORDS and not ASIDE_WORDS.isdisjoint(words):
            return True
    return False


@lru_cache(10_000)
def _traits(tag: str, classes: str, name: str, role: str, hidden: bool) -> tuple[str, bool, bool, bool]:
    """An element's name in the layout, and whether it or its class stands aside, or is a page header."""
    names = classes.split() + ([] if tag in HEADINGS else name.split())
    aside = hidden or tag in ASIDE_TAGS or role in ASIDE_ROLES
    named = tag not in ("html", "body", "main") and _is_aside(names)
    header = tag == "header" or not HEADERS.isdisjoint(n.lower() for n in names)
    return ".".join([tag, *sorted(re.sub(r"\d+", "", n) for n in names)]), aside, named, header


class _Open:
    """An element that has not ended yet."""

    __slots__ = ("tag", "place", "block", "last", "skip", "article")

    def __init__(self, tag: str, place: int, block: int, skip: bool, article: bool):
        self.tag, self.place, self.block, self.skip, self.article = tag, place, block, skip, article
        self.last: tuple[int, int] | None = None  # the previous child's span in the layout


class Page(HTMLParser):
    """A page's text blocks, and its layout as a list of (depth, element name).

    Neighbours with the same layout count as one repeated element, so pages
    with more or fewer paragraphs share a layout. ``blocks`` holds [place in
    the layout, text, whether it stands in an article, whether all of it is linked].
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.layout: list[tuple[int, str]] = []
        self.blocks: list[list] = []
        self._stack = [_Open("", -1, 0, False, False)]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._link, self._plain = False, False
        self.feed(html)
        self.close()
        while len(self._stack) > 1:
            self._end()
        self._flush()

    def _flush(self) -> None:
        inside = self._stack[-1]
        if self._text and not inside.skip and (text := " ".join("".join(self._text).split())):
            self.blocks.append([inside.place, text, inside.article, not self._plain])
        self._text, self._plain = [], False

    def _end(self) -> None:
        """Ends the innermost element and merges it into an equal neighbour before it."""
        self._flush()
        done, parent = self._stack.pop(), self._stack[-1]
        self._open[done.tag] -= 1
        if not self._open[done.tag]:
            del self._open[done.tag]
        start, stop = done.place, len(self.layout)
        if parent.last and parent.last[1] == start and stop - start == start - parent.last[0]:
            before = parent.last[0]
            if self.layout[before:start] == self.layout[start:stop]:
                del self.layout[start:]
                for block in self.blocks[done.block :]:
                    block[0] -= start - before
                return
        parent.last = (start, stop)

    def _end_within(self, tags: set[str], limits: frozenset[str]) -> None:
        """Ends the innermost open element of these tags, unless one of the limits lies between."""
        if self._open.keys().isdisjoint(tags):
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag in tags:
                while len(self._stack) > depth:
                    self._end()
                return
            if self._stack[depth].tag in limits:
                return

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, and counting them takes time."""
        return j

    # most tags have no attributes and need no closer reading; raw text such as scripts is left to the parser
    def parse_starttag(self, i: int) -> int:
        plain = _PLAIN_START.match(self.rawdata, i)
        if not plain or plain[1] not in PLAIN_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], [])
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        plain = _PLAIN_END.match(self.rawdata, i)
        if self.cdata_elem is not None or not plain:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        given = {k: v or "" for k, v in attrs} if attrs else {}
        role = given.get("role", "")
        label, aside, named, header = _traits(tag, given.get("class", ""), given.get("id", ""), role, "hidden" in given)
        if tag in INLINE and (tag in VOID or not named):
            if tag == "a":
                self._link = True
            elif tag == "br":
                self._text.append(" ")
            return
        if tag in VOID:
            self._flush()
            return
        if tag not in IN_HEAD:
            self._end_within({"head"}, frozenset())
        self._end_within({"p"}, HOLD_P)
        if tag in CLOSED_BY:
            self._end_within(CLOSED_BY[tag], LISTS)
        self._flush()
        parent = self._stack[-1]
        # a form can hold the whole page
        above = parent.skip and tag != "main" and not (tag == "article" and parent.tag == "form")
        skip = aside or named or above or (header and not parent.article)
        self.layout.append((len(self._stack), label))
        article = parent.article or tag in ("article", "main") or role == "main"
        self._open[tag] += 1
        self._stack.append(_Open(tag, len(self.layout) - 1, len(self.blocks), skip, article))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        self._end_within({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if not self._link and data.strip():
            self._plain = True

    def main_blocks(self) -> list[tuple[int, str]]:
        """Place and text of the blocks in articles; without any, all blocks that are not just links."""
        articles = [(place, text) for place, text, article, _ in self.blocks if article]
        return articles or [(place, text) for place, text, _, linked in self.blocks if not linked]


def matched_places(page: list[tuple[int, str]], reference: list[tuple[int, str]]) -> dict[int, int]:
    """Simple tree matching: the largest set of elements that two layouts share in order.

    Elements match if they have the same name and their parents match. The
    number of matches below each pair is found from the leaves upwards, then
    the pairs themselves from the roots downwards.
    """
    if page == reference:
        return {i: i for i in range(len(page))}
    below_a, below_b = _children(page), _children(reference)
    by_name: dict[tuple[int, str], list[int]] = {}
    for j, name in enumerate(reference):
        by_name.setdefault(name, []).append(j)
    size: dict[tuple[int, int], int] = {}
    for i in range(len(page) - 1, -1, -1):
        for j in by_name.get(page[i], ()):
            size[i, j] = 1 + _aligned(below_a[i], below_b[j], size)[-1][-1]
    found, open_pairs = {}, [(-1, -1)]
    while open_pairs:
        i, j = open_pairs.pop()
        left, right = below_a[i], below_b[j]
        best = _aligned(left, right, size)
        x, y = len(left), len(right)
        while x and y:
            if best[x][y] == best[x - 1][y]:
                x -= 1
            elif best[x][y] == best[x][y - 1]:
                y -= 1
            else:
                x, y = x - 1, y - 1
                found[left[x]] = right[y]
                open_pairs.append((left[x], right[y]))
    return found


def _children(layout: list[tuple[int, str]]) -> dict[int, list[int]]:
    """Each element's children; -1 stands for the page."""
    below: dict[int, list[int]] = {i: [] for i in range(-1, len(layout))}
    path = [-1]
    for i, (depth, _) in enumerate(layout):
        del path[depth:]
        below[path[-1]].append(i)
        path.append(i)
    return below


def _aligned(left: list[int], right: list[int], size: dict[tuple[int, int], int]) -> list[list[int]]:
    """Matches within the first x and first y children, for every x and y."""
    best = [[0] * (len(right) + 1)]
    for i in left:
        above, row = best[-1], [0]
        for y, j in enumerate(right):
            row.append(max(row[-1], above[y + 1], above[y] + size.get((i, j), 0)))
        best.append(row)
    return best


def slots(page: list[tuple[int, str]], reference: list[tuple[int, str]]) -> list[int]:
    """A number for each element: its match's place, or a hash of its path (negative) without one."""
    matched, paths, numbers = matched_places(page, reference), [0], []
    for i, (depth, name) in enumerate(page):
        del paths[depth:]
        paths.append(xxhash.xxh3_64_intdigest(name.encode(), paths[-1]))
        numbers.append(matched[i] if i in matched else signed(paths[-1] | 1 << 63))
    return numbers


def as_text(layout: list[tuple[int, str]]) -> str:
    return "\n".join(f"{depth} {name}" for depth, name in layout)


def from_text(text: str) -> list[tuple[int, str]]:
    return [(int(depth), name) for depth, _, name in (line.partition(" ") for line in text.split("\n") if line)]
