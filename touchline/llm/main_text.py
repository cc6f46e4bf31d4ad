"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped, which leaves one line per block (paragraph, heading, cell).
Text lengths, without links, are summed over a sliding window of lines.  Where
the sums surge the main text begins, and where they dive it ends (Chen, 2009).
The stretch with the most text wins, and is then widened to the element that
holds it, so that short paragraphs at either end are kept.  Lines inside menus,
adverts, comments and the like, known by their tags and names, have no length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame

from touchline.llm.texts import map_texts

WINDOW = 3   # lines whose lengths are summed
SURGE = 86   # characters in a window that begin a stretch of text

# Elements without an end tag, and elements whose content is not markup.
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
REPEATED = frozenset("dd dt li td th tr".split())  # a new one ends the one before it
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
# Elements that are never part of an article.
ASIDE = frozenset("aside button datalist dialog footer form menu nav noscript object select svg template".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in classes and ids that name the parts around an article ...
AROUND = frozenset(
    "ad ads advert advertisement advertising advertorial adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright footer form gdpr masthead menu modal nav navbar navigation newsletter notice outbrain pagination pager "
    "popup promo promotion recommended related share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription taboola toolbar".split())
# ... and reader comments, which may be articles of their own.
COMMENTS = frozenset("comment comments commenting disqus replies reply respond".split())
# Words that turn the next one into a remark on the layout, as in "has-sidebar".
LAYOUT = frozenset("has no show hide is with without".split())
# Elements that hold a single stretch of text, or parts of a list: the text goes on outside them.
LEAVES = INLINE | frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
# Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 500

_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_REST_OF_TAG = re.compile(r"""((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""")
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s\"'/>]|$)",
                        re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An open element.  ``around`` tells what takes its lines out of the main text:
    0 nothing, 1 a name or tag that an article inside overrules, 2 anything else."""

    tag: str
    around: int = 0
    link: bool = False
    parent: Element | None = None
    depth: int = 0


@dataclass(slots=True)
class Line:
    """The text of a block, the characters of it that count, and the element around it."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    place: Element | None = None


def named_around(names: str, in_article: bool) -> int:
    """Whether classes or an id name a part around the article (1) or comments (2)."""
    found = 0
    for name in names.split():
        words = [w.lower() for w in _NAME_WORD.findall(name)]
        for before, word in zip(["", *words], words):
            if before not in LAYOUT:
                around = word in AROUND or (word == "header" and not in_article and before in ("", "page", "site"))
                found = max(found, 2 if word in COMMENTS else int(around))
    return found


def opened(tag: str, attributes: str, parent: Element) -> Element:
    """The element that a start tag opens inside ``parent``."""
    around = parent.around
    own = 2 if tag in ASIDE - {"form"} else int(tag == "form")
    in_article = inside(parent, "article")
    if tag == "header" and not in_article:
        own = 1
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            own = max(own, named_around(value, in_article))
        elif name == "role":
            own = max(own, int(value.lower() in ROLES))
        elif name == "hidden" or (name == "style" and _HIDDEN.search(value)) or (
                name == "aria-hidden" and value.lower() == "true"):
            own = 2
    if tag in ("body", "html"):
        own = around = 0
    elif tag in ("article", "main") and own < 2 and around < 2:
        own = around = 0
    return Element(tag, max(own, around), parent.link or tag == "a", parent, parent.depth + 1)


def inside(place: Element | None, tag: str) -> bool:
    while place is not None and place.tag != tag:
        place = place.parent
    return place is not None


def lines_of(html: str) -> list[Line]:
    """The blocks of a page in order, without markup, scripts and styles."""
    top = Element("")
    place, opens, lines = top, {}, [Line(place=top)]

    def text(raw: str) -> None:
        if raw:
            value = unescape(raw)
            lines[-1].parts.append(value)
            if not place.around:
                lines[-1].place = place
                lines[-1].length += 0 if place.link else len(value.strip())

    def new_line() -> None:
        if lines[-1].parts:
            lines.append(Line(place=place))
        lines[-1].place = place

    def leave(until: Element) -> Element:
        """Close the open elements down to and with ``until``."""
        at = place
        while at is not until.parent:
            opens[at.tag] -= 1
            at = at.parent
        return at

    at, size, quoted = 0, len(html), True
    while at < size:
        tag = _MARKUP.search(html, at)
        if tag is None:
            text(html[at:])
            break
        text(html[at:tag.start()])
        at = tag.end()
        if tag[1]:
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else size
            continue
        rest = _REST_OF_TAG.match(html, at) if quoted else None
        if rest is None:  # quotes that are never closed: from here on, any ">" ends a tag
            quoted = False
            end = html.find(">", at)
            attributes, at = (html[at:end], end + 1) if end >= 0 else ("", size)
        else:
            attributes, at = rest[1], rest.end()
        if tag[2]:
            continue
        name = tag[4].lower()
        if tag[3]:
            if opens.get(name):
                found = place
                while found.tag != name and (name not in INLINE or found.tag in INLINE):
                    found = found.parent
                if found.tag == name:
                    if name not in INLINE:
                        new_line()
                    around = place.around
                    place = leave(found)
                    if name not in INLINE or around != place.around:
                        new_line()
            continue
        if name in RAW:
            close = re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else size
            continue
        if name in VOID:
            if name in ("br", "hr"):
                lines[-1].parts.append(" ")
            continue
        if name not in INLINE:
            # A new block ends an open paragraph.
            for closed in ("p", name if name in REPEATED else "p"):
                block = place
                while block.tag in INLINE:
                    block = block.parent
                if block.tag == closed:
                    place = leave(block)
        around = place.around
        if place.depth < DEEPEST:
            place = opened(name, attributes, place)
            opens[name] = opens.get(name, 0) + 1
        if name not in INLINE or around != place.around:
            new_line()
    return lines


def densest(lengths: list[int]) -> range:
    """The lines between the surge and the dive that hold the most text between them.

    Without a surge anywhere, all lines are alike: the text runs from first to last.
    """
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    if max(sums, default=0) < SURGE:
        return range(len(lengths)) if any(lengths) else range(0)
    best, most, start = range(0), 0, None
    for i, total in enumerate([*sums, 0]):
        if total >= SURGE and start is None:
            start = i
        elif total < SURGE and start is not None:
            if (held := sum(lengths[start:i])) > most:
                best, most = range(start, i), held
            start = None
    return best


def common(places: list[Element]) -> Element:
    """The innermost element that holds all of ``places``."""
    found = places[0]
    for place in places[1:]:
        while found is not place:
            if found.depth >= place.depth:
                found = found.parent
            else:
                place = place.parent
    return found


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by one space; empty if it has none."""
    lines = [line for line in lines_of(html) if line.parts]
    core = densest([line.length for line in lines])
    if not core:
        return ""
    long = [lines[i] for i in core if lines[i].length >= SURGE] or [
        max((lines[i] for i in core), key=lambda line: line.length)]
    place = holder = common([line.place for line in long])
    while holder.tag in LEAVES:
        holder = holder.parent
    while place is not None:  # the outermost article around the text, if there is one
        if place.tag == "article" or (place.tag == "main" and holder.tag != "article"):
            holder = place
        place = place.parent
    if holder.tag in ("", "html", "body"):
        kept = [lines[i] for i in core if lines[i].length]
    else:
        kept = [line for line in lines if not line.place.around and within(line.place, holder)]
    return " ".join(" ".join("".join(line.parts).split()) for line in kept).strip()


def within(place: Element, holder: Element) -> bool:
    while place.depth > holder.depth:
        place = place.parent
    return place is holder


def main_texts(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Columns ``keep`` of ``pages`` with ``text``, the main text of column ``html``, and ``n_chars``.

    One narrow stage; every page is read whole, in time proportional to its
    length.  NULL, empty and text-free pages give an empty text, an empty
    table gives an empty one, and repeated rows stay.  Kept columns named
    ``text`` or ``n_chars`` are replaced.
    """
    def start():
        def texts(batch: list[bytes | None]) -> list:
            found = [main_text(page.decode("utf-8", "replace")) if page else "" for page in batch]
            return [found, list(map(len, found))]
        return texts

    return map_texts(pages, keep, "text string, n_chars bigint", start, text=html)
