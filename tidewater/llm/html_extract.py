"""Main text of web pages by gradient-boosted trees over DOM nodes.

Every block element of a page is a node with features: text and link density of
its subtree, words in its tag, class, id and role, depth, and how it compares
with its siblings. Boosted trees turn these into the log odds that the node
belongs to the article. A page is decoded from the leaves up: a node is either
dropped with all below it or kept, whichever its subtree's odds favour, so no
kept text lies in a dropped element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages whose texts fill the training layouts.
TRAINING_PAGES = 400
#: At most so many texts of a page take part, and 600 characters of each.
TRAINING_TEXTS = 64
TREES = 40
LEVELS = 4

BLOCKS = frozenset("html body main article section div header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
                   "thead tbody tfoot tr td th blockquote pre figure figcaption form fieldset address hr details summary "
                   "dialog menu center".split())
# Their text is never shown or never prose. Those of the first kind hold text only, up to their end tag or the page's end.
# A head needs no rule: all text that may stand in it is in one of these.
UNSEEN_TEXT = ("script", "style", "title", "noscript", "noframes", "iframe", "textarea")
UNSEEN = frozenset(("template", "svg", "select", "button", "object", "canvas"))
CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                  "th": {"td", "th", "tr"}}
#: Words in tags and attributes that name what surrounds an article.
AROUND = frozenset("nav navbar navigation menu header masthead footer sidebar aside ad ads advert advertisement banner sponsor "
                   "sponsored promo cookie cookies consent notice alert popup modal dialog social share sharing related "
                   "recommended comment comments reply replies respond discussion form login signup subscribe newsletter "
                   "search breadcrumb breadcrumbs widget toolbar copyright legal pagination".split())
#: Words that name the article itself.
WITHIN = frozenset("article main content post entry story body text".split())

# Open comments, tags and quotes end with the page, and nothing is tried twice, so any page is read in one pass.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(" + "|".join(UNSEEN_TEXT) + r")\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)"
                     r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^'\">]++)*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Node:
    """A block element: its own texts with their place on the page, and the elements in it."""

    tag: str
    names: frozenset[str]
    depth: int
    truth: bool = True
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0
    children: list[Node] = field(default_factory=list)
    size: int = 0
    links: int = 0
    count: int = 1


class OpenTags:
    """Names of open elements, the innermost last, that tell at once whether one is among them."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.counts: Counter[str] = Counter()

    def __bool__(self) -> bool:
        return bool(self.names)

    def __contains__(self, name: str) -> bool:
        return self.counts[name] > 0

    def push(self, name: str) -> None:
        self.names.append(name)
        self.counts[name] += 1

    def pop(self) -> str:
        name = self.names.pop()
        self.counts[name] -= 1
        return name

    def close(self, name: str) -> int:
        """Close the innermost element of that name and all in it; return how many were closed."""
        before = len(self.names)
        while self.pop() != name:
            pass
        return before - len(self.names)


def parse(html: str | None) -> Node:
    """The tree of block elements. Inline markup, comments and unseen elements leave no trace; open elements end with the page.

    An unseen element without an end tag ends with the element around it, svg and
    select also before a block.
    """
    root = Node("page", frozenset(), 0)
    unseen, opened = OpenTags(), OpenTags()
    stack, at, in_link, place, run = [root], 0, False, 0, []
    html = html or ""

    def flush() -> None:
        nonlocal place
        if run:
            text = _SPACE.sub(" ", unescape("".join(run))).strip()
            if text:
                stack[-1].texts.append((place, text))
                place += 1
            run.clear()

    for mark in _MARKUP.finditer(html):
        if mark.start() > at and not unseen:
            run.append(html[at:mark.start()])
            if in_link:
                stack[-1].linked += mark.start() - at
        at = mark.end()
        if mark[3] is None:
            continue
        tag = mark[3].lower()
        if tag in UNSEEN and not mark[2]:
            if tag in ("select", "button") and tag in unseen:
                unseen.close(tag)
            if tag != "svg" or not mark[4].endswith("/"):
                unseen.push(tag)
            continue
        if unseen:
            if mark[2]:
                if tag in unseen:
                    unseen.close(tag)
                    continue
                if tag not in opened:
                    continue
                unseen = OpenTags()
            elif tag == "hr" or tag not in BLOCKS and tag != "foreignobject":
                continue
            else:
                while unseen and tag in BLOCKS and unseen.names[-1] in ("svg", "select"):
                    unseen.pop()
                if unseen:
                    unseen.push(tag)
                    continue
        if tag == "a":
            in_link = not mark[2]
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS:
            flush()
            in_link = False
            if mark[2]:
                if tag in opened:
                    del stack[-opened.close(tag):]
                continue
            if tag == "hr":
                continue
            while len(stack) > 1 and tag in CLOSED_BY_NEXT.get(stack[-1].tag, ()):
                stack.pop()
                opened.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(mark[4])).lower() if mark[4] else ""
            node = Node(tag, frozenset(_WORD.findall(names)) | {tag}, len(stack), 'data-around' not in mark[4] and stack[-1].truth)
            stack[-1].children.append(node)
            stack.append(node)
            opened.push(tag)
    if at < len(html) and not unseen:
        run.append(html[at:])
    flush()
    return root


def features(root: Node) -> tuple[list[Node], np.ndarray]:
    """All nodes, parents first, and their features."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        node.size = sum(len(t) for _, t in node.texts) + sum(c.size for c in node.children)
        node.links = node.linked + sum(c.links for c in node.children)
        node.count = 1 + sum(c.count for c in node.children)
    rows = {id(root): (0.0, 0.0)}
    out = [_features(root, root, 0, (0.0, 0.0), root.size)]
    for node in nodes:
        for i, child in enumerate(node.children):
            around, within = rows[id(node)]
            rows[id(child)] = marks = (max(around, float(not AROUND.isdisjoint(child.names))),
                                       max(within, float(not WITHIN.isdisjoint(child.names))))
            out.append(_features(child, node, i, marks, root.size))
    return nodes, np.array(out)


def _features(node: Node, parent: Node, place: int, marks: tuple[float, float], page: int) -> tuple[float, ...]:
    own, siblings = sum(len(t) for _, t in node.texts), max(len(parent.children), 1)
    return (node.depth, np.log1p(node.size), np.log1p(own), min(node.links / (node.size + 1), 1), node.size / node.count,
            siblings, place / siblings, parent.size / siblings, node.size / (page + 1),
            float(not AROUND.isdisjoint(node.names)), float(not WITHIN.isdisjoint(node.names)), *marks,
            float(node.tag in ("p", "blockquote", "pre")), float(node.tag[0] == "h" and node.tag[1:].isdigit()))


class BoostedTrees:
    """Gradient boosting for two classes with complete trees, each level of a node split on the best of a few thresholds."""

    def __init__(self) -> None:
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray, rate: float = 0.3) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 24))) for column in x.T]
        odds = np.zeros(len(y))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = y - chance, chance * (1 - chance) + 1e-6
            column, cut = np.zeros(2**LEVELS, int), np.full(2**LEVELS, np.inf)
            leaf = np.ones(len(y), int)
            for node in range(1, 2**LEVELS):
                inside = np.flatnonzero(leaf == node)
                g, h, best = slope[inside], curve[inside], 1e-3
                for j, options in enumerate(cuts if len(inside) else ()):
                    right = x[inside, j][:, None] > options
                    gr, hr = g @ right, h @ right
                    gain = gr**2 / (hr + 1) + (g.sum() - gr)**2 / (h.sum() - hr + 1) - g.sum()**2 / (h.sum() + 1)
                    if gain.max() > best:
                        best, column[node], cut[node] = gain.max(), j, options[gain.argmax()]
                leaf[inside] = 2 * node + (x[inside, column[node]] > cut[node])
            value = rate * np.bincount(leaf, slope, 2**(LEVELS + 1)) / (np.bincount(leaf, curve, 2**(LEVELS + 1)) + 1)
            self.trees.append((column, cut, value))
            odds += value[leaf]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for column, cut, value in self.trees:
            leaf = np.ones(len(x), int)
            for _ in range(LEVELS):
                leaf = 2 * leaf + (x[rows, column[leaf]] > cut[leaf])
            total += value[leaf]
        return total


def layouts(texts: list[str], pages: int, seed: int = 5) -> Iterator[str]:
    """Training pages: articles in varied markup amid what usually surrounds them, filled with the given texts.

    Elements outside the article carry the attribute ``data-around``.
    """
    draw = np.random.default_rng(seed)
    pick = lambda options: options[int(draw.integers(len(options)))]
    text = lambda: escape(pick(texts))
    around, within = sorted(AROUND), sorted(WITHIN)

    def surrounding() -> str:
        kind = int(draw.integers(4))
        links = "".join(f"<li><a href='#'>{text()[:30]}</a></li>" for _ in range(int(draw.integers(2, 9))))
        inside = [f"<ul>{links}</ul>", text(), f"<p>{text()}</p><p>{text()}</p>", f"<p>{text()[:80]}</p>"][kind]
        tag = pick(["nav", "aside", "footer", "header", "form"]) if draw.random() < 0.4 else f"div class='{pick(around)}'"
        return f"<{tag} data-around>{inside}</{tag.split()[0]}>"

    for _ in range(pages):
        blocks = [f"<h1>{text()[:60]}</h1>", *(f"<p>{text()}</p>" for _ in range(int(draw.integers(1, 12))))]
        for _ in range(int(draw.integers(0, 3))):
            blocks.insert(int(draw.integers(1, len(blocks) + 1)), surrounding())
        tag = pick(["article", "main", "div", f"div class='{pick(within)}'", "article"])
        article = f"<{tag}>{''.join(blocks)}</{tag.split()[0]}>"
        sides = [[surrounding() for _ in range(int(draw.integers(0, 4)))] for _ in range(2)]
        yield f"<html><body>{''.join(sides[0])}{article}{''.join(sides[1])}</body></html>"


def train(texts: list[str]) -> BoostedTrees:
    """Fit the trees on layouts made of ``texts``."""
    rows, truth = [], []
    for page in layouts(texts or ["text"], TRAINING_PAGES):
        nodes, x = features(parse(page))
        rows.append(x)
        truth += [n.truth for n in nodes]
    return BoostedTrees().fit(np.concatenate(rows), np.array(truth, float))


def decode(nodes: list[Node], odds: np.ndarray) -> str:
    """Text of the nodes that stay, in page order, a line for each block."""
    keep, below, total, place = {}, {}, {}, {id(n): i for i, n in enumerate(nodes)}
    for node in reversed(nodes):
        own = float(odds[place[id(node)]])
        total[id(node)] = own + sum(total[id(c)] for c in node.children)
        below[id(node)] = own + sum(max(below[id(c)], -total[id(c)]) for c in node.children)
        keep[id(node)] = below[id(node)] >= -total[id(node)]
    texts, todo = [], [nodes[0]]
    while todo:
        node = todo.pop()
        if keep[id(node)]:
            texts += node.texts
            todo += node.children
    return "\n".join(text for _, text in sorted(texts))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row.

    NULL, empty and unreadable pages have an empty text. Repeated rows give a row each.
    An empty table gives no rows; other columns are ignored. The trees are fitted on
    layouts filled with texts of ``TRAINING_PAGES`` pages, the same in every run:
    those that come first by a hash of their id.
    """
    html = F.col(f"`{html_col}`")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                texts = [text[:600] for node in features(parse(page.as_py()))[0] for _, text in node.texts]
                yield pa.RecordBatch.from_arrays([pa.array(texts[:TRAINING_TEXTS], pa.string())], ["text"])

    first = pages.where(html.isNotNull()).select(html, F.xxhash64(F.col(f"`{id_col}`").cast("long")).alias("draw"))
    first = first.orderBy("draw").limit(TRAINING_PAGES).select(html)
    trees = train([row["text"] for row in first.mapInArrow(fill, "text string").collect()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                found = [features(parse(page.as_py())) for page in part.column(2)]
                odds = np.split(trees.log_odds(np.concatenate([x for _, x in found])), np.cumsum([len(x) for _, x in found])[:-1])
                out = [decode(nodes, own) for (nodes, _), own in zip(found, odds)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(out, pa.string()),
                                                  pa.array([len(t) for t in out], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                        html.alias("html")).mapInArrow(add, "page_id long, url string, text string, n_chars long")
