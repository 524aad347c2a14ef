"""Parse the block structure of a batch of HTML pages into a forest stored in flat arrays.

Block elements are internal nodes, and each text run between block boundaries is a leaf. Elements
without visible text are pruned. Unclosed and unmatched tags are repaired much as in a browser.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np

from tierhouse.llm import arrays
from tierhouse.llm.html_cues import CueSource, Cue, detect_cue

# Node kinds: page root, text run, standalone inline element, then the block elements.
NODE_KINDS = (
    "#page #text #inline p h1 h2 h3 h4 h5 h6 div section article main header footer nav aside form "
    "ul ol li dl dt dd table caption tr td th blockquote pre figure figcaption address details "
    "summary dialog menu fieldset legend center hgroup"
).split()
NODE_KIND_IDS = {name: kind_id for kind_id, name in enumerate(NODE_KINDS)}
PAGE, TEXT, INLINE = range(3)

# Void elements (no end tag), non-prose elements, and tags that implicitly close an open sibling.
_VOID_TAGS = {*"area base br col embed hr img input link meta source track wbr".split()}
_SKIPPED_TAGS = {
    *"audio button canvas label noscript object select svg template video".split()
}
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
_IMPLIED_END_TAGS |= {"dd": _IMPLIED_END_TAGS["dt"], "th": _IMPLIED_END_TAGS["td"]}
_FORM_CONTROL_TAGS = {"button", "input", "select"}

# Every alternative can terminate at end of input, so malformed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
           | (script|style|title|textarea|iframe)(?=[\s>])[^>]*(?<!/)>(.*?)(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACES = re.compile(r"[ \t-\r]+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# An element's (cue, cue source, style hash).
_NodeStyle = tuple[int, int, int]
_DEFAULT_STYLE: _NodeStyle = (0, 0, 0)


class DomForest:
    """DOM nodes in document order, so each follows its ``parent``. Page roots have parent -1.

    ``style`` is a hash of an element's tag and classes. ``texts`` holds each leaf's text, and
    ``link_chars`` counts its characters inside links. ``offsets`` delimits each page's nodes.
    ``controls`` lists the nodes that contain a button or form field.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        nodes = []
        self.texts = []
        self.controls = []
        self.titles = []
        for page in pages:
            self.titles.append(_PageParser(nodes, self.texts, self.controls).read(page))
        columns = np.array(nodes, np.int64).reshape(-1, 7).T.copy()
        self.parent, self.depth, self.kind, self.link_chars = columns[:4]
        self.cue, self.basis, self.style = columns[4:]
        self.offsets = np.append(np.flatnonzero(self.kind == PAGE), len(nodes))
        self.page = arrays.offsets_to_segment_ids(self.offsets)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return group_nodes_by_depth(self.depth)

    def summed_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, defaulting to its page root."""
        ancestors = np.where(
            mask | (self.kind == PAGE), np.arange(len(mask)), self.parent
        )
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting from depth 1."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, arrays.run_offsets(depth[order])[1:-1])[1:]


def collapse_whitespace(text: str) -> str:
    """Trim ASCII whitespace and collapse each remaining run to a single space."""
    if "  " in text or not text.isprintable():
        text = _SPACES.sub(" ", text)
    return text.strip(" ")


class _PageParser:
    """Parser that appends the nodes of one page to a forest's shared lists."""

    def __init__(
        self, nodes: list[tuple[int, ...]], texts: list[str], controls: list[int]
    ) -> None:
        self._nodes = nodes
        self._texts = texts
        self._controls = controls
        # Open element stack of (tag, node index). Hidden and plain inline elements have no node.
        self._open: list[tuple[str, int | None]] = []
        self._open_names: Counter[str] = Counter()
        self._path = [len(nodes)]
        self._hidden_from = self._link_from = 0
        self._run: list[str] = []
        self._run_link_chars = 0
        nodes.append((-1, 0, PAGE, 0, *_DEFAULT_STYLE))
        texts.append("")

    def read(self, page: str) -> str:
        """Parse the page and return its title."""
        title, position = "", 0
        for match in _MARKUP.finditer(page):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            position = match.end()
            raw_name, raw_text, closing_slash, name, attributes = match.groups()
            if closing_slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            elif raw_name and not title and raw_name.lower() == "title":
                title = collapse_whitespace(_unescape(raw_text))
        self._add_text(page[position:])
        while self._open:
            self._close_last()
        self._end_run()
        return title

    def _add_text(self, text: str) -> None:
        if not self._hidden_from and (self._run or text.strip(" \t\n\v\f\r")):
            self._run.append(text := _unescape(text))
            if self._link_from:
                self._run_link_chars += len(text)

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _FORM_CONTROL_TAGS and not (
            self._hidden_from or _classify_element(name, attributes)[2]
        ):
            self._note_control()
        if name in _VOID_TAGS or name in ("html", "head", "body"):
            if name in ("br", "hr") and not self._hidden_from:
                self._end_run()
            return
        kind = NODE_KIND_IDS.get(name)
        if kind and not self._hidden_from or name == "p":
            self._close("p")
        for sibling in _IMPLIED_END_TAGS.get(name, ()):
            if self._open and self._open[-1][0] == sibling:
                self._close_last()
        if name == "a" and "href" in attributes.lower():
            self._link_from = len(self._path)
        elif not kind and attributes.endswith("/"):
            return

        node_style, is_standalone, is_hidden = _classify_element(name, attributes)
        is_hidden = is_hidden or name in _SKIPPED_TAGS
        if not kind and is_standalone and not self._run:
            kind = INLINE
        if is_hidden and not self._hidden_from:
            self._hidden_from = len(self._open) + 1
        if kind and not self._hidden_from:
            self._end_run()
            self._path.append(self._add_node(kind, node_style))
            self._open.append((name, self._path[-1]))
        elif kind or is_hidden or self._open_names[name]:
            self._open.append((name, None))
        else:
            return
        self._open_names[name] += 1

    def _end_tag(self, name: str) -> None:
        if name == "a":
            self._link_from = 0
        elif name in ("p", "br") and not self._hidden_from:
            self._end_run()
        self._close(name)

    def _close(self, name: str) -> None:
        if self._open_names.get(name):
            while self._close_last() != name:
                pass

    def _close_last(self) -> str:
        name, node = self._open.pop()
        self._open_names[name] -= 1
        if len(self._open) < self._hidden_from:
            self._hidden_from = 0
        if node is not None:
            self._end_run()
            self._path.pop()
            if len(self._path) < self._link_from:
                self._link_from = 0
            if node == len(self._nodes) - 1:
                del self._nodes[-1], self._texts[-1]
                if self._controls[-1:] == [node]:
                    self._controls.pop()
                    self._note_control()
        return name

    def _note_control(self) -> None:
        if self._controls[-1:] != self._path[-1:]:
            self._controls.append(self._path[-1])

    def _end_run(self) -> None:
        if self._run:
            text = collapse_whitespace("".join(self._run))
            if text and not text.isspace():
                self._add_node(
                    TEXT, _DEFAULT_STYLE, text, min(self._run_link_chars, len(text))
                )
            self._run, self._run_link_chars = [], 0

    def _add_node(
        self, kind: int, node_style: _NodeStyle, text: str = "", link_chars: int = 0
    ) -> int:
        self._nodes.append(
            (self._path[-1], len(self._path), kind, link_chars, *node_style)
        )
        self._texts.append(text)
        return len(self._nodes) - 1


@lru_cache(maxsize=1 << 12)
def _classify_element(name: str, attributes: str) -> tuple[_NodeStyle, bool, bool]:
    """Return an element's style, whether its cue marks it standalone, and whether it is hidden."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    cue, cue_source = detect_cue(name, attrs)
    node_style = int(cue), int(cue_source), hash((name, attrs.get("class")))
    has_hidden_attr = "hidden" in attrs or attrs.get("type") == "hidden"
    is_hidden = has_hidden_attr or _HIDDEN_STYLE.search(attrs.get("style", ""))
    return (
        node_style,
        cue >= Cue.FORM and cue_source != CueSource.PART_OF_ID,
        bool(is_hidden),
    )


def _unescape(text: str) -> str:
    # Truncate long numeric references: Python rejects integer strings with thousands of digits,
    # and such code points are out of range anyway.
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )
