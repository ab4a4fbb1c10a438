"""HTML pages as sequences of text blocks, each with the path of elements it stands in."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from typing import Any, NamedTuple

# What a browser never shows as text.
HIDDEN = "script|style|noscript|template|iframe|svg|textarea|object"

# A self-closed svg is empty; the other hidden elements can't be closed that way.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<(?P<hidden>{HIDDEN})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>",
    re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br input".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another of their kind, or a block after a paragraph, begins.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}


class Path:
    """An element and, by link, those around it, so that a page takes memory for each element once.

    ``element`` holds its name, classes, id and role.
    """

    __slots__ = ("around", "element", "_known")

    def __init__(self, around: Path | None, element: tuple[str, ...]):
        self.around, self.element, self._known = around, element, {}

    def fold(self, step: Callable[[Any, tuple[str, ...]], Any]) -> Any:
        """Apply ``step`` to None and each element from the outermost on; every element is passed once a page."""
        fresh, at = [], self
        while at is not None and step not in at._known:
            fresh.append(at)
            at = at.around
        value = at._known[step] if at is not None else None
        for path in reversed(fresh):
            value = path._known[step] = step(value, path.element)
        return value


class Block(NamedTuple):
    path: Path | None  # of the elements around it; None for text outside any
    text: str
    linked: int  # characters inside links


def blocks(html: str) -> list[Block]:
    """Text blocks in page order, white space made single and character references decoded.

    Unclosed and stray tags are allowed. Inline elements and line breaks do not end a block.
    """
    found: list[Block] = []
    stack: list[tuple[str, Path | None]] = []  # open elements; inline ones have the path of what is around them
    open_: Counter[str] = Counter()
    parts: list[str] = []
    linked, at = 0, 0

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            found.append(Block(stack[-1][1] if stack else None, text, linked))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            if open_["a"]:
                linked += len(text)

    def close() -> str:
        tag = stack.pop()[0]
        open_[tag] -= 1
        return tag

    for token in _TOKEN.finditer(html):
        read(html[at:token.start()])
        at = token.end()
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if token["close"]:
            if open_[tag]:
                while close() != tag:
                    pass
        elif tag not in EMPTY and not token["attributes"].endswith("/"):
            path = stack[-1][1] if stack else None
            if tag not in INLINE:
                while stack and (stack[-1][0] in INLINE and open_["p"] or stack[-1][0] == "p"
                                 or stack[-1][0] in SELF_CLOSING.get(tag, ())):
                    close()
                # Classes of the whole page tell nothing about one block.
                names = () if tag in ("html", "body") else tuple(
                    name for m in _NAMES.findall(token["attributes"]) for name in "".join(m).lower().split())
                path = Path(stack[-1][1] if stack else None, (tag, *names))
            stack.append((tag, path))
            open_[tag] += 1
    read(html[at:])
    flush()
    return found
