"""A small tolerant reader of web pages: nested blocks with their text, for feature extraction."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select"}
#: Elements within a line of text; they make no block of their own.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: Elements that end an open element of the same group.
SIBLINGS = {"li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}


@dataclass
class Node:
    """A block element: its tag, words of its class, id and role, its place, and its own text in pieces."""

    tag: str
    names: list[str]
    parent: int
    depth: int
    text: list[tuple[int, str]] = field(default_factory=list)  #: (order in the page, text)
    link_chars: int = 0


def parse(page: str) -> list[Node]:
    """The page's blocks in page order, the page itself first. Unclosed, stray and cut-off tags are tolerated."""
    nodes = [Node("page", [], -1, 0)]
    path, pieces, order, at, links = [0], [], 0, 0, 0

    def flush() -> None:
        nonlocal order
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            nodes[path[-1]].text.append((order, text))
            order += 1

    while at < len(page):
        m = _TAG.search(page, at)
        piece = page[at:m.start()] if m else page[at:]
        pieces.append(piece)
        if links:
            nodes[path[-1]].link_chars += len(piece)
        if not m:
            break
        at = m.end()
        tag = (m[1] or "").lower()
        closing = page[m.start() + 1] == "/"
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            continue
        else:
            flush()
            if closing:
                for k in range(len(path) - 1, 0, -1):
                    if nodes[path[k]].tag == tag:
                        del path[k:]
                        break
            elif tag not in VOID:
                if nodes[path[-1]].tag == "p":  # a paragraph ends where another block begins
                    path.pop()
                group = SIBLINGS.get(tag)
                if group and SIBLINGS.get(nodes[path[-1]].tag) == group:
                    path.pop()
                names = [w for a in _ATTRIBUTE.finditer(m[2]) for w in _WORD.findall((a[2] or a[3] or a[4] or "").lower())]
                nodes.append(Node(tag, names, path[-1], len(path)))
                path.append(len(nodes) - 1)
    flush()
    return nodes
