"""Parse HTML into a flattened element tree and its text blocks, repairing malformed markup as a browser would."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b big em font i s small span strike strong tt u".split())
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the tags it implicitly closes and the scope tags that bound the search for them.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


class Element:
    """An HTML element numbered in document order. Its descendants fall strictly between `number` and `stop`."""

    def __init__(
        self,
        number: int,
        parent: "Element | None",
        tag: str,
        attributes: dict[str, str | None],
    ):
        self.number = number
        self.stop = number + 1
        self.parent = parent
        self.tag, self.attributes = tag, attributes
        self.holds_blocks = False
        self.block: Element = (
            self if parent is None or tag in _BLOCK_TAGS else parent.block
        )


class TextRun(NamedTuple):
    """Text directly inside an element. Runs with the same `line` form one text block."""

    line: int
    element: Element
    text: str
    is_link: bool


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return a page's elements, starting with a synthetic body, and its text runs with character references decoded."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.close_from(0)
    return builder.elements, builder.runs


class _TreeBuilder(HTMLParser):
    """Parser that indexes open element depths by tag, so unmatched or unclosed tags never require a stack scan."""

    def __init__(self):
        super().__init__()
        self.elements = [Element(0, None, "body", {})]
        self.runs: list[TextRun] = []
        self._open = list(self.elements)
        self._depths = defaultdict(list, body=[0])
        self._line, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close_innermost(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._close_innermost(("p",), ("button", "template", "noscript", "object"))
            self._open[-1].block.holds_blocks = True
            self._line += 1
        if tag == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            self._line += self._after_break
            self.handle_data(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._depths[tag].append(len(self._open))
            self.elements.append(
                Element(len(self.elements), self._open[-1], tag, dict(attrs))
            )
            self._open.append(self.elements[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._depths["p"]:
            # Treat an unmatched end tag as an empty paragraph.
            self._line += 1
        elif tag not in _DOCUMENT_TAGS and not self._crosses_block(tag):
            self._close_innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())

    def handle_data(self, data: str) -> None:
        self._after_break = self._after_break and data.isspace()
        self.runs.append(TextRun(self._line, self._open[-1], data, self._in_link()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do; some versions of the base class raise on unknown keywords."""
        return re.compile(r"[^>]*>?").match(self.rawdata, i).end()

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.stop = len(self.elements)
            self._depths[element.tag].pop()
            self._line += element.block is element

    def _in_link(self) -> bool:
        """Return whether an `a` element is open, excluding named anchors without an `href`."""
        if not self._depths["a"]:
            return False
        attributes = self._open[self._depths["a"][-1]].attributes
        return "href" in attributes or not ("name" in attributes or "id" in attributes)

    def _crosses_block(self, tag: str) -> bool:
        """Return whether `tag` is formatting opened before the current block. Its end tag must not close the block."""
        if tag not in _FORMATTING_TAGS or not self._depths[tag]:
            return False
        return self._open[self._depths[tag][-1]].block is not self._open[-1].block

    def _close_innermost(self, tags: Iterable[str], scopes: Iterable[str]) -> None:
        depths = [self._depths[tag][-1] for tag in tags if self._depths[tag]]
        if depths and not any(
            self._depths[scope] and self._depths[scope][-1] > max(depths)
            for scope in scopes
        ):
            self.close_from(max(depths))
