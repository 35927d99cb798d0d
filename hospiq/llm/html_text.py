"""Main text of web pages by composite text density.

For every node of a page's element tree the density is its characters per tag,
lowered the more of both are links.  Text-rich nodes side by side add up: the
node whose child blocks have the largest density sum is the core of the article,
which also takes in the rest of the ``article`` or ``main`` around it, or else of its
parent.  The smallest density on the path from there to the body is the threshold
above which other parts of the page count as text too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attributes as browsers read them: only a quote right after the equals sign opens a quoted value.
_NAME, _VALUE = r"(?:=?[^\s/>=]++|=)", r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}))?+")
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_NAME}(?:\s*+=\s*+{_VALUE})?+)*+)>", re.S)
_TELLING = frozenset("class id role hidden aria-hidden style".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Never part of an article.
DROPPED = frozenset("script style textarea title iframe noembed noframes xmp head nav footer aside button select "
                    "template noscript object svg canvas audio video map dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search "
                   "section summary table tbody td tfoot th thead tr ul caption".split())
# A start tag ends an open element of the second set, unless one of the third lies between.
_SCOPES = frozenset("table td th ul ol dl article section div main body blockquote".split())
_ENDS = {"li": ({"li"}, frozenset(("ul", "ol"))), "dt": ({"dt", "dd"}, frozenset(("dl",))),
         "dd": ({"dt", "dd"}, frozenset(("dl",))), "tr": ({"tr", "td", "th"}, frozenset(("table",))),
         "td": ({"td", "th"}, frozenset(("tr", "table"))), "th": ({"td", "th"}, frozenset(("tr", "table"))),
         "option": ({"option"}, frozenset(("select",)))}
# Names that tell about the layout or wrap any content of a page builder: has-sidebar, no-comments, elementor-widget.
_NEUTRAL = re.compile(r"(?<!\S)(?:(?:has|with|without|no)-\S+|elementor-widget(?:-(?:container|wrap))?(?!\S)|elementor-widget-)", re.I)
# Words in class, id or role of page parts around the article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|"
    r"subscri\w+|sidebar|side-?bar|widget|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|footer|masthead|"
    r"site-?header|page-?header|topbar|toolbar|comments?|comment-?list|disqus|replies|respond|share|sharing|social|"
    r"related|recommend\w*|outbrain|taboola|skip-?link|complementary|contentinfo|alert|search)(?:$|[\s_-])", re.I)

# Those of them whose text is never the article, however long it is.
_OTHER_TEXT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|cookies?|consent|gdpr|newsletter|subscri\w+|comments?|comment-?list|"
    r"disqus|replies|respond|related|recommend\w*|outbrain|taboola|footer|contentinfo)(?:$|[\s_-])", re.I)


class Node:
    """An element with its children in order; texts are plain strings among them.

    ``around`` is 1 if its name suggests a page part around the article, 2 if one with a text of its own.
    """

    __slots__ = ("tag", "children", "parent", "skip", "around", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Node | None, skip: bool = False, around: int = 0):
        self.tag, self.parent, self.skip, self.around, self.children = tag, parent, skip, around, []


def _judge(tag: str, attributes: str, parent: Node) -> tuple[bool, int]:
    """Whether an element is skipped in any case, and its ``around``."""
    if tag in DROPPED:
        return True, 0
    if tag == "header":
        while parent is not None:
            if parent.tag in ("article", "main"):
                return False, 0
            parent = parent.parent
        return True, 0
    around = int(tag == "form")
    if not attributes or tag in ("html", "body", "article", "main"):
        return False, around
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name not in _TELLING:
            continue
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, 0
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True, 0
        if name in ("class", "id", "role") and _AROUND.search(value):
            value = _NEUTRAL.sub(" ", value)
            if _AROUND.search(value):
                around = max(around, 2 if _OTHER_TEXT.search(value) else 1)
    return False, around


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and misplaced tags are repaired as browsers do for common cases."""
    root = here = Node("html", None)
    at, find, last_end = 0, _TOKEN.search, html.rfind(">") + 1
    while True:
        m = find(html, at, last_end)
        text = html[at:m.start() if m else len(html)]
        if text:
            here.children.append(unescape(text) if "&" in text else text)
        if not m:
            return root
        at = m.end()
        tag = m[2]
        if not tag:
            continue
        tag = tag.lower()
        if m[1]:
            node = here
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None and tag not in ("body", "html"):
                here = node.parent
            continue
        if tag in ("html", "body"):
            if tag == "body" and here.tag != "body":
                while here.parent is not None and here.tag != "html":
                    here = here.parent
                here.children.append(node := Node("body", here))
                here = node
            continue
        ends, scope = _ENDS.get(tag, (frozenset(("p",)), _SCOPES) if tag in BLOCKS else (None, None))
        if ends:
            node = here
            last = None
            while node is not None and node.tag not in scope:
                if node.tag in ends:
                    last = node
                node = node.parent
            if last is not None and last.parent is not None:
                here = last.parent
        node = Node(tag, here, *_judge(tag, m[3], here))
        here.children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not m[3].endswith("/") or tag in BLOCKS and tag != "hr":
            here = node


def _kept(root: Node) -> list[Node]:
    """All nodes outside skipped parts, parents before their children."""
    nodes = [root]
    for node in nodes:
        nodes += [c for c in node.children if not isinstance(c, str) and not c.skip]
    return nodes


def measure(nodes: list[Node], body: Node) -> None:
    """Set counts, density and density sum of every node."""
    for node in reversed(nodes):
        node.chars = sum(len(c) - c.count(" ") if not c.isspace() else 0 for c in node.children if isinstance(c, str))
        node.tags = node.link_chars = node.link_tags = 0
        for c in node.children:
            if not isinstance(c, str) and not c.skip:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    share = body.link_chars / body.chars if body.chars else 0.0
    for node in reversed(nodes):
        c, lc, t, lt = node.chars, node.link_chars, node.tags or 1, node.link_tags or 1
        base = log(c / max(c - lc, 1) * lc + share * c + e) if c else 1.0
        node.density = c / t * log(c / (lc or 1) * t / lt + 1) / log(base + 1.001) if c else 0.0
        node.sum = sum(x.density for x in node.children if not isinstance(x, str) and not x.skip and x.tag in BLOCKS)
        node.sum = node.sum or node.density


def _densest(body: Node) -> Node:
    return max((n for n in _kept(body) if n.tag in BLOCKS or n is body), key=lambda n: n.sum)


def _holders(nodes: list[Node]) -> set[Node]:
    """``nodes`` and all elements around them."""
    found: set[Node] = set()
    for node in nodes:
        while node is not None and node not in found:
            found.add(node)
            node = node.parent
    return found


def _skip_page_parts(root: Node, body: Node) -> None:
    """Skip the elements named like page parts, except those that hold the article.

    Wrappers of the article often carry such names.  An element holds it if the
    densest node or most of the text outside links lies in it, unless an
    ``article`` or ``main`` lies beside it.  Elements named like a text of their
    own, such as comments, are judged first and must hold a ``main`` or ``h1``
    too.  If nothing would be left, the elements around the densest node stay.
    """
    for kind in (2, 1):
        nodes = _kept(root)
        if not any(n.around == kind for n in nodes):
            continue
        measure(nodes, body)
        densest = _holders([_densest(body)])
        holders = _holders([n for n in nodes if n.tag in (("main", "h1") if kind == 2 else ("main", "article")) and n.chars])
        inside: set[Node] = set()
        text = body.chars - body.link_chars
        for n in nodes:
            if n.tag in ("article", "main") or n.parent in inside:
                inside.add(n)
            if n.around == kind:
                beside = n not in holders and (kind == 2 or bool(holders) and n not in inside)
                n.skip = beside or n not in densest and 2 * (n.chars - n.link_chars) <= text
        if not any(isinstance(c, str) and not c.isspace() for n in _kept(body) for c in n.children):
            for n in densest:
                n.skip = False


def _article(core: Node, body: Node) -> Node:
    """The element that holds the whole article around its densest part.

    That is the nearest ``article``, else the nearest ``main``, else the parent;
    menus beside the densest part of a parent are skipped.
    """
    for tag in ("article", "main"):
        node = core
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None:
            return node
    parent = core.parent
    if core is body or parent is None or parent is body:
        return core
    for node in parent.children:
        if not isinstance(node, str) and not node.skip and node is not core and 2 * node.link_chars > node.chars:
            node.skip = True
    return parent


def _blocks(node: Node) -> Iterator[str]:
    """The text of each block below ``node`` in page order."""
    inline: list[str] = []
    stack = [iter((node,))]
    ends = [False]
    while stack:
        for item in stack[-1]:
            if isinstance(item, str):
                inline.append(item)
            elif item.tag in ("br", "wbr") or item.skip:
                inline.append("" if item.tag == "wbr" else " ")
            else:
                block = item.tag in BLOCKS
                if block and inline:
                    yield "".join(inline)
                    inline.clear()
                stack.append(iter(item.children))
                ends.append(block)
                break
        else:
            stack.pop()
            if ends.pop() and inline:
                yield "".join(inline)
                inline.clear()
    if inline:
        yield "".join(inline)


def main_text(html: str | None) -> str:
    """The article of a page: white space in a block is one space, blocks are joined by a newline."""
    if not html:
        return ""
    root = parse(html)
    body = next((n for n in _kept(root) if n.tag == "body"), root)
    _skip_page_parts(root, body)
    measure(_kept(root), body)
    best = _article(_densest(body), body)
    threshold, node = best.density, best
    while node is not body and node.parent is not None:
        node = node.parent
        threshold = min(threshold, node.density)
    found, todo = [], [body]
    while todo:
        node = todo.pop()
        if node is best:
            found.append(node)
            continue
        inside, up = False, best
        while up is not None and not inside:
            inside, up = up is node, up.parent
        if not inside and node.density >= threshold and node.chars:
            found.append(node)
        elif inside:
            todo += [c for c in reversed(node.children) if not isinstance(c, str) and not c.skip]
    lines = (" ".join(b.split()) for n in found for b in _blocks(n))
    return "\n".join(x for x in lines if x)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page added as column ``into``.

    The whole page is read; nothing is capped.  A null or empty page and a page
    without text give an empty string.  A column of that name is replaced, all
    others are kept, and repeated rows stay.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) if isinstance(h, str) else "" for h in batch.array], dtype=object)

    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.col(html)))
