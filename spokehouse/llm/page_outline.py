"""A lenient single-pass HTML parser that extracts text blocks and hashes each subtree containing text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tag categories: block-level elements, void elements, and elements that render no prose.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("audio button canvas object select svg template video".split())

# Open block elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Class/id/role keywords that exclude an element's text, even for inline elements.
IGNORED_NAMES = frozenset("ad ads advert advertisement sponsored hidden".split())

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar, tag-social or overflow-hidden do not describe an element's role.
_QUALIFIER = re.compile(
    r"(?<![\w-])(?:has|no|with|tag|category|overflow|hidden)[-_]\S*"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python's int() rejects strings with thousands of digits, and no valid code point has more than seven.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element spanning text blocks ``[start, end)``. ``names`` holds keywords from its class, id and role."""

    tag: str
    names: frozenset[str]
    start: int
    end: int = 0
    depth: int = 0
    digest: int = 0
    children: list["Element"] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return self.depth < other.depth and self.start <= other.start < self.end


class Outline:
    """A parsed page: its text ``blocks`` in order, a ``mostly_links`` flag per block, and the enclosing ``elements``.

    A subtree's digest covers its tags and text, plus its parent's tag and names. Other attributes are excluded because
    they often vary between pages. Text between child blocks is treated as its own subtree.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.mostly_links: list[bool] = []
        self.elements: list[Element] = []
        root = Element("", frozenset(), 0)
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._silenced_by = None

        parts = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._close_through("")

    def _add_text(self, text: str) -> None:
        if self._silenced_by is None:
            self._pieces.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
            )

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        while is_block and self._open_blocks[-1].tag in IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._close_through(self._open_blocks[-1].tag)
        names = (
            _extract_names(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        element = Element(tag, names, len(self.blocks), depth=len(self._open))
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
        elif self._silenced_by is None and (
            tag in IGNORED_TAGS or names & IGNORED_NAMES
        ):
            self._silenced_by = element

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(tag)
        elif tag in ("p", "br"):
            self._end_block()

    def _close_through(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._silenced_by:
                self._silenced_by = None
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
                self._record(element)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            index = len(self.blocks)
            self._attach(Element("#text", frozenset(), index, index + 1), text)
            self.blocks.append(text)
            self.mostly_links.append(2 * self._link_chars > len(text))
        self._pieces, self._link_chars = [], 0

    def _record(self, element: Element) -> None:
        children, element.children, element.end = element.children, [], len(self.blocks)
        if len(children) > 1:
            self.elements += [child for child in children if child.tag == "#text"]
        if children and self._open_blocks:
            self._attach(element, str([child.digest for child in children]))
            self.elements.append(element)

    def _attach(self, element: Element, content: str) -> None:
        parent = self._open_blocks[-1]
        element.digest = (
            xxh3_64_intdigest(
                f"{parent.tag}{sorted(parent.names)}{element.tag} {content}".encode()
            )
            >> 1
        )
        parent.children.append(element)


def _extract_names(attributes: str) -> frozenset[str]:
    names = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names += map(str.lower, _NAME.findall(_QUALIFIER.sub("", value)))
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            names.append("hidden")
    return frozenset(names)
