"""A lenient HTML parser that builds a tree of block elements and their text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import xxhash

# Tag names, grouped by their HTML layout and closing rules.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_CONTAINER_TAGS = frozenset(
    "address article aside button center details dialog div dl fieldset figure footer form header hgroup main menu "
    "nav ol section select svg table tbody td tfoot th thead ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption legend li p pre summary tr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_INLINE_CONTAINER_TAGS = frozenset({"button", "select", "svg"})

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_RAW_TEXT_TAG_PATTERN})(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    """A block element. ``names`` holds the tokens of its id, classes and role, plus "hidden" if it is not visible.

    ``node`` is its id in the site style tree: a hash of the host and the path of tags and names from the root.
    Sibling containers with the same signature are numbered, while text blocks such as paragraphs share one node.
    """

    tag: str
    names: tuple[str, ...]
    parent: int
    node: int
    children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class TextBlock:
    """A run of text between block boundaries, with the index of its enclosing element and its link density."""

    element: int
    text: str
    linked: float


class Page:
    """A parsed page: its ``elements`` in preorder, starting with the body, and its ``blocks`` in document order."""

    def __init__(self, host: bytes, markup: str):
        self.elements = [Element("body", (), -1, xxhash.xxh64_intdigest(host))]
        self.blocks: list[TextBlock] = []
        self._open = [0]
        self._open_tags = dict.fromkeys(_CONTAINER_TAGS | _TEXT_BLOCK_TAGS, 0)
        self._texts, self._linked_chars = [], 0
        in_link = False
        parts = _MARKUP_RE.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0], in_link)
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag in self._open_tags:
                if closing:
                    self._close(tag)
                elif tag != "svg" or not attributes.endswith("/"):
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._texts.append(" ")
            elif tag == "hr":
                self._end_block()
            if text:
                self._add_text(text, in_link)
        self._end_block()

    def _add_text(self, text: str, in_link: bool) -> None:
        self._texts.append(html.unescape(text))
        self._linked_chars += in_link * len(text)

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    TextBlock(
                        self._open[-1], text, min(self._linked_chars / len(text), 1.0)
                    )
                )
            self._texts, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            current_tag := self.elements[self._open[-1]].tag
        ) in _IMPLIED_END_TAGS.get(tag, ()) or (
            current_tag == "p" and tag not in _INLINE_CONTAINER_TAGS
        ):
            self._pop()
        names = _extract_element_names(attributes) if attributes else ()
        parent = self.elements[self._open[-1]]
        signature = " ".join((tag, *names))
        parent.children[signature] = count = parent.children.get(signature, 0) + (
            tag in _CONTAINER_TAGS
        )
        node = xxhash.xxh64_intdigest(f"{signature}{count}".encode(), parent.node)
        self.elements.append(Element(tag, names, self._open[-1], node))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close an element and any unclosed descendants. An unmatched end tag only ends the current text block."""
        self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _extract_element_names(attributes: str) -> tuple[str, ...]:
    names = []
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("id", "class", "role"):
            names += map(str.lower, _NAME_PART_RE.findall(value))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE_RE.search(value)):
            names.append("hidden")
    return tuple(names)
