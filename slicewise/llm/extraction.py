"""The main text of web pages, by composite text density.

Menus and adverts have much markup and many links around little text. Every
element gets a density: its characters per tag, lowered by the share of text and
tags that belong to links. The element whose children's densities sum highest
is the heart of the article. The lowest density on the path from there to the body,
that of a page with all its menus, is the threshold: every block at or above it
belongs to the article, so its text may be spread over several sections. What lies
between two such blocks belongs to it too, except noise and thin blocks of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

# Elements without content, those that stay within a line, and those that never hold an article.
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
_NOISE = set("nav footer aside form button select dialog menu head title svg canvas object audio video".split())
_ARTICLE = set("article main".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_CLOSES_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SIBLINGS |= {"option": {"option"}}
_HOLDERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
_NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banner|sidebar|side-bar|"
    r"comments?|disqus|replies|respond|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|"
    r"signup|login|share|sharing|social|related|recommend(?:ed|ations)?|breadcrumbs?|pagination|pager|menu|nav|navbar|"
    r"navigation|footer|masthead|site-header|page-header|toolbar|widget|skip-link)(?:$|[\s_-])",
    re.I,
)
# Words that say nothing about what a block holds: next to them, a name still means its other word.
_PLAIN_NAMES = set(
    "area article bar block blog body bottom box button buttons content container entry form group header inner item items "
    "left link links list main message outer page panel post posts right section site slot text top user wrap wrapper".split()
)
_NOISE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu".split())


class _Node:
    """An element: its parts in order (texts and elements), and sums over its subtree."""

    __slots__ = ("tag", "parent", "parts", "noise", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, noise: bool = False):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.parts: list[str | _Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _names_noise(value: str) -> bool:
    """Whether a class or id names noise and nothing else: `sidebar-left` does, `with-sidebar` doesn't."""
    for name in value.split():
        rest = _NOISE_NAMES.sub(" ", _NOISE_NAMES.sub(" ", name))
        if rest != name and all(w.lower() in _PLAIN_NAMES or w.isdigit() for w in re.split(r"[\s_-]+", rest) if w):
            return True
    return False


def _is_noise(tag: str, attributes: str, inside: set[str]) -> bool:
    if tag in _NOISE or tag == "header" and not inside & _ARTICLE:
        return True
    if tag in _ARTICLE or tag == "body" or tag == "html":
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value.lower() in _NOISE_ROLES or name in ("class", "id") and _names_noise(value):
            return True
    return False


def _tree(html: str) -> _Node:
    """The elements of a page; missing and crossed end tags are tolerated."""
    root = node = _Node("html", None)
    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            node.parts.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            match = node
            while match.parent and match.tag != tag:
                # An end tag of a piece of text doesn't reach beyond its block.
                if tag in _INLINE and match.tag not in _INLINE:
                    break
                match = match.parent
            if match.tag == tag and match.parent:
                node = match.parent
            continue
        closed = {"p"} if tag in _CLOSES_PARAGRAPH else _SIBLINGS.get(tag, set())
        if closed:
            stop = _HOLDERS.get(tag, _CLOSES_PARAGRAPH - {"p"})
            match = node
            while match.parent and match.tag not in closed and match.tag not in stop:
                match = match.parent
            if match.tag in closed:
                node = match.parent
        inside, above = set(), node
        while above:
            inside.add(above.tag)
            above = above.parent
        child = _Node(tag, node, _is_noise(tag, token[4], inside))
        node.parts.append(child)
        if tag not in _EMPTY and not token[4].endswith("/"):
            node = child
    node.parts.append(html[at:])
    return root


def _in_order(root: _Node, noise: bool = False) -> list[_Node]:
    """All elements in page order, parents first; those that are noise only if asked for."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [x for x in reversed(node.parts) if isinstance(x, _Node) and (noise or not x.noise)]
    return found


def _measure(nodes: list[_Node]) -> None:
    """Set density and the sum of the children's densities; `nodes` has parents first."""
    for node in reversed(nodes):
        link = node.tag == "a"
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if link:
            node.link_chars = node.chars
    whole = nodes[0]
    linked = whole.link_chars / max(1, whole.chars)
    for node in nodes:
        if not node.chars:
            continue
        plain = max(1, node.chars - node.link_chars)
        base = log(node.chars / plain * node.link_chars + linked * node.chars + e)
        ratio = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
        node.density = node.chars / max(1, node.tags) * log(max(1.0, ratio)) / log(base + e - 1)
    for node in nodes:
        node.total = sum(x.density for x in node.parts if isinstance(x, _Node) and not x.noise)
        node.total += sum(len(x.strip()) for x in node.parts if isinstance(x, str))


def _is_links(node: _Node, threshold: float) -> bool:
    """Whether a block is mostly links, and thinner than the page as a whole."""
    return 2 * node.link_chars > node.chars and node.density < threshold


def _whole(heart: _Node, threshold: float) -> _Node:
    """The outermost container around the heart, below the body, that holds no noise and no links beside it."""
    while heart.parent and heart.parent.tag not in ("body", "html"):
        others = [x for x in heart.parent.parts if isinstance(x, _Node)]
        if any(x.noise or x.chars and x.tag not in _INLINE and _is_links(x, threshold) for x in others):
            break
        heart = heart.parent
    return heart


def _article(nodes: list[_Node]) -> tuple[_Node, _Node, _Node, float]:
    """The first and last block of the article, its heart, and the threshold; `nodes` are those that are not noise."""
    best = max(nodes, key=lambda n: n.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # An element that is marked as the article has short lines, such as its author, that belong to it.
    heart = next((n for n in reversed(path) if n.tag in _ARTICLE), None)
    if not heart:
        heart = best
        while heart.parent and heart.tag in _INLINE | _HEADINGS | {"p", "li"}:
            heart = heart.parent
        heart = _whole(heart, threshold)
    above, done, blocks = set(path[path.index(heart) + 1 :]), set(), []
    for i, node in enumerate(nodes):
        if node.parent in done:
            done.add(node)
        elif node is heart or node not in above and node.tag not in _INLINE and node.chars and node.density >= threshold:
            blocks.append(i)
            done.add(node)
        elif node not in above and _is_links(node, threshold):
            done.add(node)
    # Headings before the first block are its own, also with a line such as the date between.
    first, around = blocks[0], set()
    node = nodes[first]
    while node:
        around.add(node)
        node = node.parent
    for i in range(first - 1, -1, -1):
        if nodes[i].tag in _HEADINGS:
            first = i
        elif nodes[i] not in around and nodes[i].tag not in _INLINE | {"p"}:
            break
    return nodes[first], nodes[blocks[-1]], heart, threshold


def _text(root: _Node, first: _Node, last: _Node, heart: _Node, threshold: float) -> str:
    """The text from one block to the end of another; blocks are apart, white space is one space."""
    out: list[str] = []
    # Links within the heart of the article, such as its references, belong to it.
    own = set(_in_order(heart))
    waiting: list[_Node | str | None] = [root]
    while waiting:
        part = waiting.pop()
        if part is None:
            break
        if part is first:
            out.clear()
        if part is last:
            waiting.append(None)
        if isinstance(part, str):
            out.append(part)
        elif not part.noise and (part is root or part in own or part.tag in _INLINE or not _is_links(part, threshold)):
            apart = "" if part.tag in _INLINE else "\n"
            waiting += [apart, *reversed(part.parts), apart]
        else:
            out.append("\n")
    return " ".join(unescape("".join(out)).split())


def main_text(html: str | None) -> str:
    """The article of a page without menus, adverts, notices, forms and comments; empty if there is none."""
    if not html:
        return ""
    root = _tree(html)
    _measure(_in_order(root, noise=True))
    return _text(root, *_article(_in_order(root)))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per input row: `row` (the input row without its html) and
    `main_text`, which is empty for null, empty and textless pages.
    """
    others = [c for c in pages.columns if c != html_col]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html_col).alias("html"))
    schema = T.StructType([rows.schema["row"]]).add("main_text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["html"]]
            yield pa.record_batch({"row": batch["row"], "main_text": pa.array(texts, pa.string())})

    return rows.mapInArrow(extract, schema)
