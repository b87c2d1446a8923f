"""Parse HTML into a tree of block elements whose leaves are runs of visible text."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
ROOT_TAG = "#page"

# HTML elements grouped by layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_NON_CONTENT_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_WRAPPER_TAGS = frozenset("html head body".split())

# Start tag -> (open elements it implicitly closes, containers that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A block element or text node. ``names`` holds its class, id, role and itemprop. Parents precede children."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse ``html`` into nodes in document order, root first. Accepts any string, including malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html).removeprefix("\ufeff"))
    builder.close()
    builder.end_run()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool
    in_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(ROOT_TAG, -1, 0)]
        self._stack = [_OpenElement(ROOT_TAG, 0, False, False)]
        self._places = defaultdict(lambda: [0])
        self._run: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._stack[-1]
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[parent.block].controls += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not parent.unseen:
                self._break_line(ends_run=tag == "hr" or self._after_break)
            return
        if tag in _WRAPPER_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        elif tag == "a":
            self.handle_endtag("a")

        parent, attributes = self._stack[-1], dict(attrs)
        hidden = (
            "hidden" in attributes
            or _INVISIBLE_STYLE_PATTERN.search(attributes.get("style") or "")
            is not None
        )
        block = parent.block
        skip_text = parent.unseen or hidden or tag in _NON_CONTENT_TAGS
        if tag in _BLOCK_TAGS:
            self.end_run()
            names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            block = len(self.nodes)
            self.nodes.append(
                Node(tag, parent.block, self.nodes[parent.block].depth + 1, names)
            )
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                block,
                skip_text,
                parent.in_link or tag == "a" and "href" in attributes,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        index = (
            self._innermost(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._places[tag][-1]
        )
        # An inline end tag does not close a block that was opened inside the element.
        if index and (
            tag in _BLOCK_TAGS
            or self._stack[index].unseen
            or self._stack[index].block == self._stack[-1].block
        ):
            self._close_from(index)
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._run.append(data)
            self._after_break = self._after_break and data.isspace()
            if current.in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Older versions of the base class fail on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        """Flush the buffered text into a text node."""
        if text := " ".join("".join(self._run).split()):
            block = self._stack[-1].block
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    block,
                    self.nodes[block].depth + 1,
                    text=text,
                    link_chars=link_chars,
                )
            )
        self._run, self._link_chars, self._after_break = [], 0, False

    def _break_line(self, ends_run: bool) -> None:
        self._run.append(" ")
        self._after_break = True
        if ends_run:
            self.end_run()

    def _innermost(self, tags) -> int:
        return max(self._places[tag][-1] for tag in tags)

    def _close_implied(self, tag: str) -> None:
        block_tag = self.nodes[self._stack[-1].block].tag
        if (
            block_tag == "p"
            or block_tag in HEADING_TAGS
            and (tag == "p" or tag in HEADING_TAGS)
        ):
            index = self._places[block_tag][-1]
            if self._stack[index].unseen == self._stack[-1].unseen:
                self._close_from(index)
        if tag in _IMPLIED_END_TAGS:
            sibling, container = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if sibling > container:
                self._close_from(sibling)

    def _close_from(self, index: int) -> None:
        if self._stack[index - 1].block != self._stack[-1].block:
            self.end_run()
        while len(self._stack) > index:
            self._places[self._stack.pop().tag].pop()
