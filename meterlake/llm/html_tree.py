"""Parse HTML into a tree of its visible content, with browser-style error recovery."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Deeper elements are flattened into the ancestor at this depth to avoid a stack overflow when rendering.
MAX_DEPTH = 128

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
UNRENDERED_TAGS = RAW_TEXT_TAGS - {"textarea", "xmp"} | set(
    "audio canvas datalist defs desc metadata rp template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset("caption colgroup tbody tfoot thead".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | set("blockquote dl figure hr p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup
    legend li main nav search section summary""".split()
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr"}

# Scope boundaries: tags inside these elements do not close elements outside them.
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS - HEADING_TAGS)
    ),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    "tr": (CELL_TAGS | {"tr", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, {"table"})),
}
# Safe to skip: these elements are implied on every page, and head content is not rendered anyway.
_IMPLIED_ROOT_TAGS = frozenset(["html", "head", "body"])

# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the input to avoid rescanning.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    """An HTML element. `removed` hides its whole subtree; `invisible` hides text unless a descendant overrides it."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    removed: bool = False
    invisible: bool = False


class Page:
    """Parses any string as HTML into a `body` and `title`. Stylesheets and scripts are not evaluated."""

    def __init__(self, html: str):
        self.body = Element("body")
        self.title: str | None = None
        self._open = [self.body]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\0", "")
        )
        position = 0
        while match := _MARKUP.search(html, position):
            self._text(html[position : match.start()])
            closing_slash = match[1]
            tag = (match[2] or "").lower()
            position = match.end()
            if not tag or tag in _IMPLIED_ROOT_TAGS:
                continue
            if closing_slash:
                self._end(tag)
                continue
            self._start(tag, match[3])
            if tag in RAW_TEXT_TAGS and self._open[-1].tag == tag:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, position)
                    .start()
                )
                if tag == "title" and self.title is None and not self._depths["svg"]:
                    self.title = " ".join(_decode_entities(html[position:end]).split())
                self._text(html[position:end])
                position = end
        self._text(html[position:])

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if text and not parent.removed and not parent.invisible:
            parent.children.append(_decode_entities(text))

    def _start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in TABLE_PART_TAGS and not self._depths["table"]:
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        if tag in CELL_TAGS and self._innermost(["tr"]) < self._innermost(["table"]):
            self._start("tr")

        parent = self._open[-1]
        element = _build_element(tag, raw_attributes, parent)
        if len(self._open) >= MAX_DEPTH and tag not in VOID_TAGS:
            element.children = parent.children
            element.children.append(
                " " if tag in BLOCK_TAGS or tag in CELL_TAGS else ""
            )
        elif not element.removed:
            parent.children.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in ("svg", "math") or self._innermost(["svg", "math"])
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag or tag in UNRENDERED_TAGS:
            self._close([tag], [])
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close([tag], {"table"} - {tag})
        elif tag == "br":
            self._start("br")
        elif tag not in BLOCK_TAGS and tag not in _SCOPE_TAGS:
            self._close([tag], _SCOPE_TAGS | BLOCK_TAGS)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS - {tag}
            )
            and tag == "p"
        ):
            self._start("p")
            self._close(["p"], [])

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost open element matching `tags` and its descendants. Return False if none is in scope."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope_tags):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    declarations = (
        declaration.partition(":")
        for declaration in attributes.get("style", "").lower().split(";")
        if declaration
    )
    style = {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }
    hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    removed = (
        parent.removed
        or tag in UNRENDERED_TAGS
        or style.get("display", "none" if hidden else "") == "none"
    )
    visibility = style.get("visibility")
    invisible = (
        visibility in ("hidden", "collapse")
        or parent.invisible
        and visibility != "visible"
    )
    return Element(tag, attributes, style, [], removed, invisible)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
