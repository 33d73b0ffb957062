"""Parse an HTML page into an element tree, with browser-style recovery from common errors.

Handles unclosed and unmatched tags, misnested formatting, implied and misplaced table content,
templates, comments, scripts and entities. Nesting depth is unlimited.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ESCAPABLE_RAW_TEXT_TAGS = {"textarea", "title"}
_RAW_TEXT_TAGS = _ESCAPABLE_RAW_TEXT_TAGS | set(
    "iframe noembed noframes plaintext script style xmp".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TABLE_TAGS = set("caption table tbody td tfoot th thead tr".split())
_SCOPE_TAGS = set("applet caption html marquee object table td template th".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre section summary table
    ul""".split()
)
_SPECIAL_TAGS = (
    _BLOCK_TAGS | _TABLE_TAGS | _SCOPE_TAGS | {"body", "button", "head", "select"}
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, _SPECIAL_TAGS - {"address", "div", "p"}),
    **dict.fromkeys(
        ("dd", "dt"), ({"dd", "dt"}, _SPECIAL_TAGS - {"address", "div", "p"})
    ),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(
        ("tbody", "tfoot", "thead"), ({"tbody", "tfoot", "thead"}, {"table"})
    ),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, _SPECIAL_TAGS),
    "body": ({"head"}, ()),
}

# Structural table elements allow only certain direct children, some of which imply a parent.
_TABLE_STRUCTURE_TAGS = set("table tbody tfoot thead tr".split())
_ALLOWED_TABLE_CHILD_TAGS = _TABLE_TAGS | set(
    "col colgroup form script style template".split()
)
_IMPLIED_PARENT_TAGS = {("table", tag): "tbody" for tag in ("tr", "td", "th")} | {
    (section, cell): "tr"
    for section in ("tbody", "tfoot", "thead")
    for cell in ("td", "th")
}

# Maximum open blocks a formatting end tag can cross, per the standard's adoption agency algorithm.
_MAX_ADOPTED_BLOCKS = 8

_TOKEN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+)        # a tag, whose quoted values may hold a '>'
             ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+) )*+) >
           | !--(?: -?> | .*?(?:--!?>|\Z) )  # a comment
           | /?[a-zA-Z].*                    # a tag that the end of the text cuts off
           | [!?/][^>]*>?                    # a doctype or other declaration
        )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")


def _decode_attribute(value: str) -> str:
    """Decode HTML entities while preserving query strings like '?a=1&copy=2'."""
    return _ENTITY.sub(
        lambda m: unescape(m[0]) if m[1] in html5 or m[1][0] == "#" else m[0], value
    )


class Element:
    """An HTML element whose children are elements and text nodes."""

    __slots__ = (
        "tag",
        "parent",
        "children",
        "attribute_text",
        "_attributes",
        "_by_tag",
    )

    def __init__(
        self, tag: str, attribute_text: str = "", parent: Element | None = None
    ) -> None:
        self.tag = tag
        self.attribute_text = attribute_text
        self.parent = parent
        self.children: list[Element | str] = []
        self._attributes: dict[str, str] | None = None
        self._by_tag: dict[str, list[Element]] | None = None
        if parent is not None:
            parent.children.append(self)

    def attribute(self, name: str) -> str | None:
        """Return an attribute's value by its lowercase name, or None if it is absent."""
        if self._attributes is None:
            matches = reversed(_ATTRIBUTE.findall(self.attribute_text))
            self._attributes = {key.lower(): "".join(value) for key, *value in matches}
        value = self._attributes.get(name)
        return _decode_attribute(value) if value and "&" in value else value

    def nodes(self) -> Iterator[Element | str]:
        """Yield all descendant elements and text nodes in document order."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if not isinstance(node, str):
                stack.extend(reversed(node.children))

    def descendants(self, tag: str = "*") -> list[Element]:
        """Return descendant elements with the given tag ('*' for any) in document order."""
        if self._by_tag is None:
            self._by_tag = {
                "*": [node for node in self.nodes() if not isinstance(node, str)]
            }
            for element in self._by_tag["*"]:
                self._by_tag.setdefault(element.tag, []).append(element)
        return self._by_tag.get(tag, [])

    def text(self) -> str:
        """Return the element's full text content, preserving whitespace."""
        return "".join(node for node in self.nodes() if isinstance(node, str))


class _TreeBuilder:
    """Build the tree, tracking open elements and formatting to reopen at the next text node."""

    def __init__(self) -> None:
        self.document = Element("")
        self.open = [Element("html", parent=self.document)]
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self.resuming: list[tuple[str, str]] = []

    def add_text(self, text: str) -> None:
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace():
            self.open[-1].children.append(text)
            return
        if self.resuming:
            self._resume_formatting()
        self._insert(unescape(text))

    def start(self, tag: str, attribute_text: str) -> Element:
        if tag == "html":
            self.open[0].attribute_text += f" {attribute_text}"
            return self.open[0]
        if tag in _AUTO_CLOSE_RULES:
            self._close(self._find(*_AUTO_CLOSE_RULES[tag]))
            if tag in _TABLE_TAGS and (
                container_depth := self._find(_TABLE_STRUCTURE_TAGS, ("template",))
            ):
                self._pop_to(container_depth + 1)
                while implied_tag := _IMPLIED_PARENT_TAGS.get((self.open[-1].tag, tag)):
                    self._push(Element(implied_tag, parent=self.open[-1]))
        if tag in _BLOCK_TAGS:
            self._close(self._find(("p",), _SCOPE_TAGS))
            if tag in _HEADING_TAGS and self.open[-1].tag in _HEADING_TAGS:
                self._pop_to(-1)
        elif tag == "a":
            self._end_formatting("a")
        if self.resuming and tag not in _SPECIAL_TAGS and tag not in _RAW_TEXT_TAGS:
            self._resume_formatting()
        element = Element(tag, attribute_text)
        element.parent = self._insert(element, tag in _ALLOWED_TABLE_CHILD_TAGS)
        if tag == "template":
            # Template content goes into a detached element so it stays out of the document.
            self._push(Element(tag))
        elif tag not in _VOID_TAGS:
            self._push(element)
            if attribute_text.endswith("/") and self._find(
                ("svg", "math"), _SCOPE_TAGS
            ):
                self._pop_to(-1)
        return element

    def end(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag == "template":
            self._close(self._find((tag,), ()))
        elif tag in _TABLE_TAGS:
            self._close(self._find((tag,), ("table", "template")))
        elif tag not in ("body", "html"):
            tags = _HEADING_TAGS if tag in _HEADING_TAGS else (tag,)
            self._close(
                self._find(tags, _SCOPE_TAGS if tag in _SPECIAL_TAGS else _SPECIAL_TAGS)
            )

    def _insert(self, node: Element | str, allowed_in_table: bool = False) -> Element:
        """Insert a node and return its parent. Invalid table content goes before the table."""
        parent = self.open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and not allowed_in_table:
            if depth := self._find(("table",), ("template",)):
                parent = self.open[depth].parent
                parent.children.insert(-1, node)
                return parent
        parent.children.append(node)
        return parent

    def _push(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _pop_to(self, depth: int) -> list[Element]:
        popped = self.open[depth:]
        del self.open[depth:]
        for element in popped:
            self.depths[element.tag].pop()
        return popped

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        depth = max([self.depths[tag][-1] for tag in tags])
        return (
            0
            if depth and any(self.depths[tag][-1] > depth for tag in boundary_tags)
            else depth
        )

    def _close(self, depth: int) -> None:
        closed = self._pop_to(depth) if depth else []
        for element in reversed(closed):
            if element.tag in _SCOPE_TAGS:
                self.resuming.clear()
            elif element is not closed[0] and element.tag in _FORMATTING_TAGS:
                # Reopen at most three per tag, so unclosed tags cannot multiply the element count.
                if sum(tag == element.tag for tag, _ in self.resuming) < 3:
                    self.resuming.insert(0, (element.tag, element.attribute_text))

    def _resume_formatting(self) -> None:
        for tag, attribute_text in self.resuming:
            element = Element(tag, attribute_text)
            element.parent = self._insert(element)
            self._push(element)
        self.resuming.clear()

    def _end_formatting(self, tag: str) -> None:
        for entry in reversed(self.resuming):
            if entry[0] == tag:
                self.resuming.remove(entry)
                return
        # Move each open block out of the formatting element and wrap its children in a clone of it.
        for _ in range(_MAX_ADOPTED_BLOCKS):
            if not (depth := self._find((tag,), _SCOPE_TAGS)):
                return
            inner_depths = range(depth + 1, len(self.open))
            if not (
                block_depth := next(
                    (i for i in inner_depths if self.open[i].tag in _SPECIAL_TAGS), 0
                )
            ):
                self._close(depth)
                return
            block, *open_descendants = self._pop_to(block_depth)
            clone = Element(tag, self._pop_to(depth)[0].attribute_text)
            block.parent.children.remove(block)
            block.parent = self._insert(block)
            clone.parent, clone.children, block.children = (
                block,
                block.children,
                [clone],
            )
            for child in clone.children:
                if not isinstance(child, str):
                    child.parent = clone
            for element in (block, clone, *open_descendants):
                self._push(element)


def parse_html(text: str) -> Element:
    """Parse HTML into a document whose only child is `html`. Never raises on malformed input."""
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    builder, position = _TreeBuilder(), 0
    while token := _TOKEN.search(text, position):
        if token.start() > position:
            builder.add_text(text[position : token.start()])
        position = token.end()
        closing_slash, name, attribute_text = token.groups()
        if name and closing_slash:
            builder.end(name.lower())
        elif name:
            element = builder.start(name.lower(), attribute_text)
            if element.tag in _RAW_TEXT_TAGS:
                end = (
                    re.compile(rf"(?ai)</{element.tag}[\s/>]|\Z")
                    .search(text, position)
                    .start()
                )
                end = len(text) if element.tag == "plaintext" else end
                raw, position = text[position:end], end
                element.children.append(
                    unescape(raw) if element.tag in _ESCAPABLE_RAW_TEXT_TAGS else raw
                )
    if position < len(text):
        builder.add_text(text[position:])
    return builder.document
