"""Parse HTML into a tree of block elements with runs of visible text as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that start a new block, and void elements that end the current text run.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
VOID = BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup, and those whose content is not visible text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The page body is treated as visible even if it is hidden until a script reveals it.
UNSTACKED_TAGS = VOID | RAW_TEXT_TAGS | {"body", "html"}
FORM_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
ROOT, TEXT = "#root", "#text"

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Eight digits already exceed the Unicode range, and thousands of digits would fail int conversion.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class Node(NamedTuple):
    """A block element, with its class, id and role values in `names`, or a run of `text`."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, 0, ROOT)]
        # Open elements as (tag, node index). The index is None inside hidden content.
        self.stack: list[tuple[str, int | None]] = [(ROOT, 0)]
        self.open = Counter()
        self.run: list[str] = []
        self.link_chars = 0
        self.link_level = 0

    def text(self, text: str) -> None:
        if self.stack[-1][1] is not None:
            self.run.append(html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text)))
            if self.link_level:
                self.link_chars += len(self.run[-1])

    def start(self, tag: str, attribute_text: str) -> None:
        attributes = (
            dict(_ATTRIBUTE.findall(attribute_text.lower())) if attribute_text else {}
        )
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self.end_run()
        if tag in BLOCK_TAGS:
            while self.stack[-1][0] == "p" or self.stack[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        parent = self.stack[-1][1]
        if tag in FORM_CONTROL_TAGS and parent is not None:
            self.nodes[parent] = self.nodes[parent]._replace(controls=1)
        if tag in UNSTACKED_TAGS or (
            tag in NON_CONTENT_TAGS and attribute_text.endswith("/")
        ):
            return
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if parent is None or is_hidden or tag in NON_CONTENT_TAGS:
            self._push(tag, None)
        elif tag in BLOCK_TAGS:
            names = " ".join(
                attributes[key] for key in ("class", "id", "role") if key in attributes
            )
            self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tag, names))
            self._push(tag, len(self.nodes) - 1)
        elif tag == "a":
            self.link_level = len(self.stack) if "href" in attributes else 0

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self.end_run()
        if self.open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self.link_level = 0

    def end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                parent = next(
                    node_idx
                    for _, node_idx in reversed(self.stack)
                    if node_idx is not None
                )
                depth = self.nodes[parent].depth + 1
                link_chars = min(self.link_chars, len(text))
                self.nodes.append(Node(parent, depth, TEXT, "", text, link_chars))
            self.run, self.link_chars = [], 0

    def _push(self, tag: str, node_idx: int | None) -> None:
        self.stack.append((tag, node_idx))
        self.open[tag] += 1

    def _pop(self) -> str:
        tag, _ = self.stack.pop()
        self.open[tag] -= 1
        if len(self.stack) < self.link_level:
            self.link_level = 0
        return tag


def parse(page: str) -> list[Node]:
    """Return a page's nodes in document order, root first. Malformed markup never raises.

    Character references in text are decoded, and whitespace is trimmed and collapsed.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
            if tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_END[tag].search(page, position).end()
    builder.text(page[position:])
    builder.end_run()
    return builder.nodes
