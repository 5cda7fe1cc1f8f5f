"""Cutting an HTML page into its block elements and the blocks of text between them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Comments, elements whose content is no text, and other tags with their attributes. A tag with
# an open quote ends at the next ">", or with the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends, as their end tags may be left out.
SELF_ENDING = frozenset("p li dt dd option tr td th".split())
# What the head of a page may hold; anything else ends it.
IN_HEAD = frozenset("title meta link base".split())


def blocks(page: str) -> Iterator[tuple[int, str | None, str | None]]:
    """(depth, element, text) in page order: a block element as it opens, or a block of text.

    ``depth`` is the number of block elements around it. An element is its tag with its class,
    id and role names, such as ``div.ad``. Inline elements do not break a block. Character
    references are decoded, white space inside a block becomes one space, and empty blocks are
    left out.
    """
    tags: list[str] = []
    parts: list[str] = []
    at = 0
    for m in _MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        if any(parts) and (text := _joined(parts)):
            yield _body_depth(tags), None, text
        parts = []
        if m[2]:
            if tag in tags:
                del tags[len(tags) - 1 - tags[::-1].index(tag):]
            continue
        if "head" in tags[:2] and tag not in IN_HEAD:
            del tags[tags.index("head"):]
        if tag in SELF_ENDING and tags and tags[-1] == tag:
            del tags[-1]
        element = tag
        if m[4] and (named := _NAMED.findall(m[4])):
            element += "." + ".".join("".join(n) for n in named).lower().replace(" ", ".")
        yield len(tags), element, None
        if tag not in VOID:
            tags.append(tag)
    parts.append(page[at:])
    if text := _joined(parts):
        yield _body_depth(tags), None, text


def _body_depth(tags: list[str]) -> int:
    """The number of elements around a text; one that stands in the head itself ends the head."""
    if tags[-1:] == ["head"]:
        del tags[-1]
    return len(tags)


def _joined(parts: list[str]) -> str:
    text = "".join(parts)
    return " ".join((unescape(text) if "&" in text else text).split())
