"""Cuts an HTML page into text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var "
                   "math merror mfenced mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup msup mtext "
                   "munder munderover semantics".split())
RAW = frozenset("script style title noscript template iframe textarea svg annotation annotation-xml".split())
# A start tag of these ends an open element of the same group.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table menu select div section article".split())

# Elements, and names in class, id and role, that mark parts outside the main text.
OUTSIDE = frozenset("nav footer aside form head menu dialog button select".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related replies reply responses search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split())
# Names may end in these words of no meaning for that; with the others they tell what the rest of a page holds.
TRAILING = frozenset("area articles author bar block body bottom box buttons container content form header icons inner item "
                     "items left links list meta news panel posts right section slot stories text title top unit wrap "
                     "wrapper x".split())
STATES = frozenset("has no not with without".split())
# Parts that hold articles of their own; other marks say little about an article in them.
OTHERS = frozenset("comment comments disqus related replies reply responses".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)/?>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    tag: str
    place: str      # the elements around it, each with its number among equal siblings
    text: str
    main: bool      # inside an article or main element
    article: bool   # inside an article element
    outside: bool   # inside a menu, footer, comment or the like
    wraps: int      # elements around it that look like other parts, but may hold the article
    linked: float   # share of its characters that are link text


class Element(NamedTuple):
    tag: str
    place: str
    main: bool
    article: bool
    outside: bool
    wraps: int


def _mark(name: str) -> str:
    """The word by which a whole name marks a part outside the main text, or an empty one."""
    words = [w.lower() for w in WORD.findall(name)]
    if not STATES.isdisjoint(words):
        return ""
    while len(words) > 1 and words[-1] in TRAILING and words[-1] not in OUTSIDE_WORDS:
        words.pop()
    return words[-1] if words and words[-1] in OUTSIDE_WORDS else ""


def _opened(parent: Element, siblings: Counter, tag: str, attributes: str) -> Element:
    named = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(attributes)]
    named = [(kind, value) for kind, value in named if kind != "id" or tag not in HEADINGS]
    names = {kind: {w.lower() for k, value in named if k == kind for w in WORD.findall(value)}
             for kind in ("class", "id", "role")}
    marks = {_mark(n) for _, value in named for n in value.split()} - {""} if tag not in ("html", "body") else set()
    name = ".".join([tag, *sorted(names["class"] | names["role"])])  # ids tell pages apart, not slots
    siblings[name] += 1
    place = f"{parent.place}/{name}.{siblings[name]}"
    main = parent.main or tag in MAIN or any("main" in found for found in names.values())
    article = parent.article or tag == "article"
    if (tag == "main" or ("role", "main") in named) and not marks:
        return Element(tag, place, True, article, False, 0)
    looks_other = bool(marks) or tag == "form" or (tag == "header" and not parent.main)
    outside = (parent.outside or (tag in OUTSIDE and tag != "form") or not OTHERS.isdisjoint(marks)
               or (looks_other and article))
    return Element(tag, place, main, article, outside, parent.wraps + looks_other)


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the main text.

    Where a page has no article or main element, all blocks outside menus and
    the like count, but those that are nothing but links.  An article in an
    element that looks like another part counts if no other article stands
    free and it is longer than the free text.
    """
    free = [b for b in blocks if not b.outside and not b.wraps]
    own = [b for b in free if b.main] or [b for b in free if b.linked < 0.9]
    wrapped = [b for b in blocks if b.article and not b.outside and b.wraps]
    if not wrapped or any(b.article for b in free):
        return own
    least = min(b.wraps for b in wrapped)
    if sum(len(b.text) for b in wrapped if b.wraps == least) <= sum(len(b.text) for b in own):
        return own
    return [b for b in blocks if b.main and not b.outside and (not b.wraps or (b.article and b.wraps == least))]


def text_blocks(html: str) -> Iterator[Block]:
    """The page's text blocks in order, character references decoded and white space made single spaces.

    Block elements end a block, inline ones and line breaks don't.  Missing end
    tags are put up with; scripts, styles and titles are no text.
    """
    stack, siblings = [Element("", "", False, False, False, 0)], [Counter()]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> Iterator[Block]:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                top = stack[-1]
                yield Block(top.tag, top.place, text, top.main, top.article, top.outside, top.wraps,
                            min(linked / len(text), 1.0))
            parts.clear()
        linked = 0

    while found := MARKUP.search(html, at):
        piece = html[at:found.start()]
        if piece:
            parts.append(piece)
            linked += len(piece) * in_link
        at = found.end()
        if found[2] is None:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            continue
        if tag in VOID:
            parts.append(" ")
            if tag == "hr":
                yield from flush()
            continue
        yield from flush()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:], siblings[depth:]
                    break
            continue
        if stack[-1].tag == "p":
            del stack[-1], siblings[-1]
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in SIBLINGS.get(tag, ()):
                del stack[depth:], siblings[depth:]
                break
            if stack[depth].tag in HOLDERS:
                break
        stack.append(_opened(stack[-1], siblings[-1], tag, found[3]))
        siblings.append(Counter())
    parts.append(html[at:])
    yield from flush()
