"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

Main content has many characters per tag and few links, unlike boilerplate such as menus and teasers. Each page
is processed independently in the task that reads it, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.llm.batches import limit_batch_bytes
from tillframe.llm.columns import decodable_text

# HTML tags grouped by layout role. Tags outside the first three sets are treated as inline.
_CONTAINER_TAGS = frozenset("body main article section div td center".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = _BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sidebar|social"
    r"|sponsor\w*|subscribe|widget)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?<![\w-])((site|page|main|top)[-_])?header(?![\w-])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate overlong character references: eight digits already exceed the Unicode range, and Python refuses
# to parse integers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_LINK_DENSITY_THRESHOLD = 0.7


def extract_main_text(pages: DataFrame, min_share: float = 0.4) -> DataFrame:
    """Add ``text``, the main content of each page's ``html``, and ``n_chars``, its length in code points.

    The subtree whose children have the highest density sum is selected as content. The minimum density on its
    path to the body becomes the threshold for other branches. A branch that meets it contributes its own best
    subtree, provided that subtree has at least ``min_share`` of the highest sum. Content inside an ``article``
    element expands to the whole article, and if any articles have a main headline, only those are candidates.
    Scripts, hidden elements and boilerplate (navigation, adverts, comments, etc.) are excluded. Character
    references are decoded, whitespace is collapsed within each block, and blocks are joined with newlines in
    document order.

    Null or empty HTML and pages without content produce an empty string. Common cases of unclosed tags are
    handled as in a browser. There is no limit on page length or nesting depth, and duplicate rows are preserved.
    """
    limit_batch_bytes(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), min_share) for html in html_batch], pa.string()
        )

    extracted = pages.withColumn("text", extract(decodable_text("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, min_share: float = 0.4) -> str:
    """Extract the main text from a single HTML page."""
    nodes = _PageParser(html).nodes
    _compute_node_stats(nodes)
    blocks, next_unvisited = [], 0
    for root in sorted(
        _find_content_roots(nodes, min_share), key=lambda node: node.start
    ):
        index = max(root.start, next_unvisited)
        while index < root.end:
            node = nodes[index]
            should_skip = node.excluded or (node is not root and node.is_link_list)
            if node.text and not should_skip:
                blocks.append(node.text)
            index = node.end if should_skip else index + 1
        next_unvisited = index
    return "\n".join(blocks)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_share: float
) -> float:
    """Compute composite text density: characters per tag, weighted to favour text with few links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_share * chars
        + math.e
    )
    # Clamp link_chars to at least 0.5 so that even a single unlinked character has a positive density.
    return (
        chars
        / tags
        * math.log(
            chars / max(link_chars, 0.5) * tags / max(links, 1), max(base, math.e)
        )
    )


class _Node:
    """An HTML element or text block. Its subtree is ``nodes[start:end]``."""

    def __init__(self, tag: str, parent: "_Node | None", start: int):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start + 1
        self.text = ""
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = self.density_sum = 0.0
        self.excluded = self.is_furniture = self.holds_headline = False
        self.best: _Node | None = None

    @property
    def is_link_list(self) -> bool:
        return (
            self.tag != "p"
            and self.links > 1
            and self.link_chars > _LINK_DENSITY_THRESHOLD * self.chars
        )


class _PageParser(HTMLParser):
    """Parse a page into a flat list of nodes in document order, starting with the body."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("body", None, 0)]
        self._open, self._open_blocks, self._depths = (
            self.nodes[:],
            self.nodes[:],
            Counter(),
        )
        self._run: list[str] = []
        self._run_link_chars = 0
        html = _OVERLONG_CHAR_REF_PATTERN.sub(
            r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
        )
        # Treat marked sections as comments, as browsers do. HTMLParser raises on unrecognised ones.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._close_through("body")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self._ends_open_block(tag):
            self._close_through(self._open_blocks[-1].tag)
        node = self._add(tag, self._open[-1])
        attributes = {name: (value or "").lower() for name, value in attrs}
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        node.excluded = bool(node.parent.excluded or tag in _NON_TEXT_TAGS or is_hidden)
        if tag == "header" or _HEADER_NAME_PATTERN.search(identifiers):
            node.is_furniture = not (self._depths["article"] or self._depths["main"])
        else:
            node.is_furniture = tag in _BOILERPLATE_TAGS
        node.is_furniture |= bool(_BOILERPLATE_NAME_PATTERN.search(identifiers))
        self._open.append(node)
        self._depths[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].excluded:
            self._run.append(data)
            self._run_link_chars += len(data.strip()) if self._depths["a"] else 0

    def _ends_open_block(self, tag: str) -> bool:
        block = self._open_blocks[-1]
        in_excluded_inline = self._open[-1].excluded and not block.excluded
        return not in_excluded_inline and (
            block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _add(self, tag: str, parent: _Node) -> _Node:
        self.nodes.append(_Node(tag, parent, len(self.nodes)))
        return self.nodes[-1]

    def _end_text(self) -> None:
        if text := " ".join("".join(self._run).split()):
            node = self._add("", self._open[-1])
            node.text, node.chars, node.link_chars = (
                text,
                len(text),
                min(self._run_link_chars, len(text)),
            )
        self._run, self._run_link_chars = [], 0

    def _close_through(self, tag: str) -> None:
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_text()
                self._open_blocks.pop()
            node = self._open.pop()
            node.end = len(self.nodes)
            self._depths[node.tag] -= 1
            if node.tag == tag:
                return


def _exclude_boilerplate(nodes: list[_Node]) -> None:
    """Mark boilerplate nodes and their descendants as excluded.

    Regardless of class, id or role, ``main`` is exempt, as is any node that contains a headline and is either
    an article or a non-header wrapper around most of the page's text.
    """
    subtree_chars = [node.chars for node in nodes]
    for node in reversed(nodes[1:]):
        subtree_chars[node.parent.start] += subtree_chars[node.start]
        node.parent.holds_headline |= node.holds_headline or node.tag in ("h1", "main")
    for node in nodes[1:]:
        is_wrapper = node.tag == "article" or (
            node.tag != "header" and 2 * subtree_chars[node.start] > subtree_chars[0]
        )
        is_exempt = node.tag == "main" or (node.holds_headline and is_wrapper)
        node.excluded |= node.parent.excluded or (node.is_furniture and not is_exempt)


def _compute_node_stats(nodes: list[_Node]) -> None:
    """Compute each node's counts, density, sum of child densities and the best container in its subtree."""
    page_link_share = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    _exclude_boilerplate(nodes)
    for node in reversed(nodes):
        if node.excluded:
            continue
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, page_link_share
        )
        if node.tag in _CONTAINER_TAGS and (
            node.best is None or node.density_sum >= node.best.density_sum
        ):
            node.best = node
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.links += node.links + (node.tag == "a")
            parent.density_sum += node.density
            if node.best and (
                parent.best is None or node.best.density_sum >= parent.best.density_sum
            ):
                parent.best = node.best


def _find_content_roots(nodes: list[_Node], min_share: float) -> set[_Node]:
    candidates = [
        node.best
        for node in nodes
        if node.tag == "article" and node.holds_headline and node.density
    ]
    best_node = max(
        candidates, key=lambda node: node.density_sum, default=nodes[0].best
    )
    if not best_node.density_sum:
        return set()
    path = [best_node]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    scope = next((node for node in path if node.tag in ("article", "main")), nodes[0])

    roots = {scope if scope.tag == "article" else best_node}
    index = scope.start
    while index < scope.end:
        node = nodes[index]
        has_content = (
            node.best
            and node.density >= threshold
            and node.best.density_sum >= min_share * best_node.density_sum
        )
        if has_content:
            roots.add(node.best)
        index = index + 1 if has_content else node.end
    headlines = [
        node
        for node in nodes[scope.start : best_node.start]
        if node.tag == "h1" and node.density
    ]
    return roots.union(headlines[-1:])
