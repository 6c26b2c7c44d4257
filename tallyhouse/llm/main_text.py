"""Main text of web pages by composite text density.

Every element gets its characters per tag, lowered where they lie in links. The element whose
children's densities sum highest holds most of the article. Its ancestors on the path to the
body join while they stay dense, so that an article in several sections stays whole.
"""
from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments, declarations and tags. What isn't closed runs to the end of the page, so that nothing is read twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SKIPPED = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "object", "canvas"}
#: Words in class, id or role that mark menus, notices, adverts, side columns and reader comments.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "complementary", "contentinfo", "search",
}
#: Names of page headers as a whole: `post-header` holds the title of an article.
HEADERS = {"header", "site-header", "siteheader", "page-top", "topbar", "masthead", "cookiebar"}
#: The marks of elements that are often longer than the article itself.
LONG = {"comment", "comments", "disqus", "replies", "consent", "cookie", "cookies", "gdpr"}
#: A name such as has-sidebar tells what an element holds or lacks, not what it is.
TELLS = re.compile(r"(?:has|with|no|without)[-_]")
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements before which a paragraph without an end tag ends.
ENDS_P = BLOCKS | {"nav", "footer", "aside", "form", "menu", "dialog"}
#: An element that a new one of these closes, up to the nearest of its containers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: The share of the best element's density that an ancestor needs.
ANCESTOR_SHARE = 0.5


class Node:
    __slots__ = ("tag", "parts", "parent", "chars", "tags", "link_chars", "link_tags", "density", "total", "marks")

    def __init__(self, tag: str, parent: Node | None, marks: set[str] = frozenset()) -> None:
        self.tag, self.parent, self.marks = tag, parent, marks
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _marks(attributes: str) -> set[str]:
    if "=" not in attributes:
        return set()
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split()
    return HEADERS & set(names) | MARKS & {word for name in names if not TELLS.match(name) for word in re.split(r"[^a-z]+", name)}


def _without_marked(root: Node, nodes: list[Node]) -> list[Node]:
    """Takes marked elements out of the tree, but for those around the article; returns the nodes left.

    These hold a main element, the only article, or more text of their own than there is outside
    marked elements. Where a page has an only article, or else a main element, just the text in it
    is weighed so. Text inside further marked elements doesn't count as an element's own.
    """
    around = {root: root}  # the innermost marked element around each node, or the root
    for node in nodes[1:]:
        around[node] = node if node.marks and node.tag not in {"article", "main"} else around[node.parent]
    if not any(node is near for node, near in around.items() if node is not root):
        return nodes
    stay = {root}

    def keep(node: Node) -> None:
        while (marked := around[node]) not in stay:
            stay.add(marked)
            node = marked.parent

    mains = [n for n in nodes if n.tag == "main"]
    articles = [n for n in nodes if n.tag == "article" and not n.marks]
    only = articles if len(articles) == 1 else []
    for node in mains + only:
        keep(node)

    weighed = set(only or mains or [root])
    own: dict[Node, int] = {}
    for node in nodes:
        if node in weighed or node.parent in weighed:
            weighed.add(node)
            own[around[node]] = own.get(around[node], 0) + sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
    outside = sum(n for marked, n in own.items() if marked in stay)
    titled = {around[n] for n in nodes if n.tag == "h1"}
    others = [n for n in own if n not in stay and (not n.marks & LONG or n in titled or not outside)]
    longest = max(others, key=own.get, default=root)
    if own.get(longest, 0) > outside:
        keep(longest)

    gone: set[Node] = set()
    for node in nodes[1:]:
        if node.parent in gone or around[node] not in stay:
            gone.add(node)
    left = [n for n in nodes if n not in gone]
    for node in left:
        node.parts = [p for p in node.parts if isinstance(p, str) or p not in gone]
    return left


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree without what can't be main text, and its nodes in page order.

    Missing end tags and end tags without a start are taken as browsers take them in common cases.
    """
    root = Node("body", None)
    nodes, stack, at = [root], [root], 0
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack elements of each name are open
    hidden: list[str] = []  # open elements from the outermost skipped one on
    hides: Counter[str] = Counter()  # how many of them have each name

    def text(piece: str) -> None:
        if piece and not hidden:
            stack[-1].parts.append(html.unescape(piece))

    def close(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().tag].pop()

    def hide(tag: str) -> None:
        hidden.append(tag)
        hides[tag] += 1

    def show(tag: str | None = None) -> None:
        """Ends the innermost hidden element of this name, or all."""
        while hidden:
            last = hidden.pop()
            hides[last] -= 1
            if last == tag:
                return

    def innermost(tags: set[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    while found := TOKEN.search(page, at):
        text(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if hidden:
                if hides[tag]:
                    show(tag)
                elif tag in {"body", "html", "article", "main"}:
                    show()
            if not hidden and places[tag]:
                close(places[tag][-1])
            continue
        if tag in RAW and not found[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if not hidden:
                stack[-1].parts.append(Node(tag, stack[-1]))
            continue
        if hidden:
            if tag in {"body", "article", "main"} and hidden[0] == "head":
                show()
            else:
                hide(tag)
                continue
        if tag in ENDS_P and places["p"]:
            close(places["p"][0])
        # The header of an article holds its title.
        inside = places["article"] or places["main"]
        if tag in SKIPPED or tag == "header" and not inside:
            if not found[3].endswith("/"):
                hide(tag)
            continue
        if tag in CLOSES:
            closed, within = CLOSES[tag]
            if (place := innermost(closed)) > innermost(within):
                close(place)
        if tag in {"html", "body"}:
            continue
        marks = _marks(found[3])
        node = Node(tag, stack[-1], marks - HEADERS if inside else marks)
        stack[-1].parts.append(node)
        places[tag].append(len(stack))
        stack.append(node)
        nodes.append(node)
    text(page[at:])
    return root, _without_marked(root, nodes)


def _weigh(root: Node, nodes: list[Node]) -> None:
    """Sets each node's density and the sum of its children's densities."""
    for node in reversed(nodes):  # children come after their parents
        node.chars += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + share * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(node.chars / links * tags / link_tags, 1.0) + 1e-9, max(base, 1.0001))
        if node.parent:
            node.parent.total += node.density


def _blocks(node: Node) -> list[str]:
    done, held = [], []
    waiting: list[Node | str | None] = [node]  # None ends a block
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            held.append(part)
        elif part is None or part.tag in BLOCKS:
            if text := " ".join("".join(held).split()):
                done.append(text)
            held = []
            if part:
                waiting += [None, *reversed(part.parts)]
        elif part.tag == "br":
            held.append(" ")
        else:
            waiting += reversed(part.parts)
    last = " ".join("".join(held).split())
    return [*done, last] if last else done


def main_text(page: str | None) -> str:
    """The article's blocks of text in page order, with an empty line between two."""
    root, nodes = parse(page or "")
    _weigh(root, nodes)
    best = max((n for n in nodes if n.total), key=lambda n: n.total, default=root)
    least = max(root.density, ANCESTOR_SHARE * best.density)
    node = chosen = best
    while node.tag not in {"article", "main"} and node.parent:
        node = node.parent
        if node.density >= least or node.tag in {"article", "main"}:
            chosen = node
    return "\n\n".join(_blocks(chosen))


def extract_main_text(page: Column) -> Column:
    """The main text of each page's HTML; empty for null and for pages without text.

    Menus, page headers, footers, side columns, notices, adverts, forms, scripts, styles and
    reader comments are left out; an element named like one of these stays if it holds the article.
    White space inside a block becomes one space.
    """

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return F.pandas_udf(texts, "string")(page)
