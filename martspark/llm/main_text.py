"""The main text of web pages, found by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them on
to the elements around it, less for each level.  An element loses the share of
its points that matches the share of its text inside links.  The element with
the most points is the article, or the article or main element around it, which
stays whole but for parts that are mostly links.  Its siblings stay too if they
score well or read like running text.  Menus, headers, footers, sidebars, notices, adverts,
forms, reader comments, scripts and styles are left out by what they are.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
_RAW = frozenset("script style textarea title noscript iframe template svg math".split())
#: Of these, the ones that a slash in the start tag ends; other elements ignore it.
_FOREIGN = frozenset(["svg", "math"])
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark math q s samp "
    "small span strike strong sub sup svg time tt u var wbr".split()
)
_LEFT_OUT = frozenset("nav header footer aside form button select dialog menu head".split()) | _RAW
#: Words in a class, id or role that name something other than the article.
_ASIDE = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
    "complementary cookie cookies disqus footer header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted related reply replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_ARTICLE = frozenset("article content main body post entry story text".split())
#: A start tag of the key ends an open element of the values, as its end tag may be omitted.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}


#: Elements nested deeper than this count as part of the element at this depth, as in browsers.
_DEEPEST = 512


class _Element:
    __slots__ = ("tag", "parent", "depth", "skipped", "linked", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: _Element | None, skipped: bool, linked: bool):
        self.tag, self.parent, self.skipped, self.linked = tag, parent, skipped, linked
        self.depth = parent.depth + 1 if parent else 0
        self.points, self.chars, self.link_chars = 25.0 if tag in ("article", "main") else 0.0, 0, 0


def _names_aside(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    words = {w for value in _NAMES.findall(attributes) for w in re.split("[^a-z]+", value.lower())}
    return bool(words & _ASIDE) and not words & _ARTICLE


def _blocks(page: str) -> list[tuple[_Element, str]]:
    """The page's blocks of text in order, each with the element that holds it."""
    root = current = _Element("html", None, False, False)
    blocks: list[tuple[_Element, str]] = []
    pieces: list[str] = []

    def holder(element: _Element) -> _Element:
        while element.tag in _INLINE and element.parent:
            element = element.parent
        return element

    def end_block() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                blocks.append((holder(current), text))

    def add(text: str) -> None:
        if text and not current.skipped:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            if current.linked:
                holder(current).link_chars += len(text.strip())

    at = 0
    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_block()
        elif tag == "br" and not current.skipped:
            pieces.append(" ")
        if found[1] or found[4]:
            element = current
            while element and element.tag != tag:
                element = element.parent
            if element and element.parent:
                current = element.parent
            continue
        if tag in _VOID or (tag in _FOREIGN and (found[3] or found[6] or "").endswith("/")):
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in _INLINE:
            # A block ends an open paragraph, with whatever is still open inside it.
            closed, element = _CLOSES.get(tag, set()) | {"p"}, current
            while element.parent and (element.tag in _INLINE or element.tag in closed):
                if element.tag in closed:
                    current = element.parent
                element = element.parent
        if current.depth >= _DEEPEST:
            continue
        skipped = current.skipped or tag in _LEFT_OUT or _names_aside(tag, found[3] or found[6] or "")
        current = _Element(tag, current, skipped, current.linked or tag == "a")
    add(page[at:])
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line; empty if the page has no text of its own."""
    blocks = _blocks(page or "")
    scored: dict[int, _Element] = {}
    for element, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        links = element.link_chars
        element.link_chars = 0
        above, level = element, 0
        while above:
            above.chars += len(text)
            above.link_chars += links
            if level:
                above.points += points / (1, 2, 3 * level)[min(level, 3) - 1]
                scored[id(above)] = above
            above, level = above.parent, level + 1
    if not scored:
        return "\n".join(text for _, text in blocks)

    def score(element: _Element) -> float:
        return element.points * (1 - element.link_chars / max(element.chars, 1))

    best = max(scored.values(), key=score)
    enough = max(10.0, score(best) * 0.2)

    inside, whole = set(), best
    while whole.parent and whole.tag not in ("article", "main"):
        inside.add(id(whole))
        whole = whole.parent
    if whole.tag not in ("article", "main"):
        inside, whole = set(), best

    def belongs(element: _Element) -> bool:
        child = element
        while element is not whole and element.parent is not whole.parent and element.parent:
            if element is best:
                return True
            if id(element) not in inside:
                child = element
            element = element.parent
        if element is whole:
            if child is whole or not inside or child.tag in _HEADINGS:
                return True
            return child.link_chars <= child.chars / 2
        if whole.parent is None or element.parent is not whole.parent:
            return False
        links = element.link_chars / max(element.chars, 1)
        return score(element) >= enough or (element.tag == "p" and element.chars > 80 and links < 0.25)

    return "\n".join(text for element, text in blocks if belongs(element))


def extract_main_text(page: Column) -> Column:
    """A column with the main text of each whole page; null pages give an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return extract(page)
