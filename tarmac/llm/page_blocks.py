"""Cut HTML pages into text blocks, each with the path of elements that holds it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# A comment, an element whose content is no text, or a tag. Everything between is text.
_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S | re.I)
# A comment or such an element that runs to the end of the page.
_OPEN = re.compile(r"<!--(?!.*-->\Z)|<([a-z]+)\b(?!.*</\1\s*>\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

# Elements that stand within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of their kind or a paragraph's neighbour begins.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    linked = in_link = 0

    def end() -> None:
        nonlocal linked, pieces
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, tuple(x for _, x in stack), linked))
            pieces, linked = [], 0

    # No tag can end behind the last ">", so none is looked for there: many open ones would each search to the end.
    at, last = 0, html.rfind(">") + 1
    rest = html[last:].partition("<!--")[0]
    html = html[:last]
    for part in _PARTS.finditer(html):
        if part.start() > at:
            pieces.append(html[at : part.start()])
            linked += in_link * (part.start() - at)
        at = part.end()
        tag = part[3]
        if not tag:
            if at == last and _OPEN.match(part[0]):
                rest = ""
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = int(not part[2])
            elif tag == "br":
                pieces.append(" ")
            continue
        end()
        in_link = 0
        if part[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(tag, ())):
            stack.pop()
        if tag not in EMPTY:
            names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(part[4])) if part[4] else ""
            stack.append((tag, f"{tag} {names.lower()}" if names else tag))
    pieces.append(html[at:] + rest)
    end()
    return blocks
