"""Split web pages into blocks of text, each with what surrounds it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements whose tags don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
# Elements that never show their content as running text.
HIDDEN = frozenset("script style title noscript template iframe object svg math select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same kind.
REPEATED = frozenset("li dd dt tr td th option".split())
NEAREST = 8
_NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One block's text and surroundings: the names (tags, classes, ids) of its nearest elements, and how many of its
    characters are links."""

    text: str
    path: frozenset[str]
    linked: int


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...] = field(default=())


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.count = Counter()
        self.parts: list[str] = []
        self.linked = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            near = self.open[-NEAREST:]
            self.blocks.append(Block(text, frozenset(name for element in near for name in element.names), self.linked))
        self.parts, self.linked = [], 0

    def close_down_to(self, place: int) -> None:
        while len(self.open) > place:
            tag = self.open.pop().tag
            self.count[tag] -= 1
            self.hidden -= tag in HIDDEN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_block()
            # a new block ends an open paragraph and the inline elements left open in it
            place = len(self.open)
            while place and (self.open[place - 1].tag in INLINE or self.open[place - 1].tag == "p"):
                place -= 1
            if tag in REPEATED and place and self.open[place - 1].tag == tag:
                place -= 1
            self.close_down_to(place)
        if tag not in VOID:
            named = [word for key, value in attrs if key in ("class", "id", "role") and value
                     for word in _NAMES.findall(value.lower())]
            self.open.append(_Open(tag, (f"<{tag}>", *named)))
            self.count[tag] += 1
            self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag] > 0:
            place = len(self.open) - 1
            while self.open[place].tag != tag:
                place -= 1
            self.close_down_to(place)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.count["a"] > 0:
                self.linked += len(data)


def blocks(html: str) -> list[Block]:
    """The blocks of text of a whole page, in order.

    A block is the text between two tags that aren't inline.  Character references are decoded, and each
    stretch of white space is one space.  Scripts, styles, titles and controls have no text.  Malformed
    pages are read as far as tags can be told.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
