"""Main text of web pages: gradient-boosted trees judge DOM nodes, a tree-wide decoding picks the text.

Every structural node of a page is described by its subtree (text length and
density, links, punctuation), its attribute tokens and those of its ancestors,
its depth and its siblings. Boosted trees estimate how likely it lies in the
article. Decoding then finds the best consistent reading of the whole tree:
going down a path, nodes are first outside the article, then inside, then cut
out of it, and never change back.

The model learns from generated page layouts that combine the usual regions of
articles, blogs, shops and forums under many names.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.batches import use_small_batches

# Quotes count after an equals sign only. What is left open runs to the end of the page, so no position is scanned twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
                 r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object"}
VERBATIM = {"script", "style", "title", "textarea", "noscript", "iframe"}
# Elements that do not interrupt a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that can stand in a head; any other ends it, as pages may leave out its end tag.
IN_HEAD = {"title", "style", "script", "noscript", "noframes", "template", "meta", "link", "base", "basefont", "bgsound"}
# Parts of a list or table belong to the node around them.
PARTS = {"li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "option", "figcaption", "legend"}
# A new element of the first kind ends an open one of the second kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
                  "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}

REGIONS = ("article", "aside", "footer", "form", "header", "main", "nav", "section")
LEAVES = ("p", "h1", "h2", "h3", "pre", "blockquote", "ul", "ol", "table", "figure", "div")
MAIN_NAMES = ("article", "content", "post", "entry", "story", "body", "text", "main")
# Names of regions that are not part of the article.
OTHER_NAMES = {
    "nav": ("nav", "menu", "navbar", "breadcrumb", "toc", "pagination", "tabs"), "header": ("header", "masthead", "banner", "topbar", "logo"),
    "footer": ("footer", "copyright", "legal", "imprint", "bottom"), "aside": ("sidebar", "aside", "widget", "related", "recommended", "popular", "trending"),
    "notice": ("cookie", "notice", "consent", "alert", "gdpr", "popup", "modal", "paywall", "disclaimer"),
    "ad": ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promoted", "adsense"),
    "form": ("form", "newsletter", "subscribe", "signup", "login", "search", "contact"),
    "comments": ("comments", "comment", "discussion", "replies", "reply", "respond", "disqus", "feedback", "thread"),
    "share": ("share", "social", "sharing", "follow", "tags", "byline"),
}
TOKENS = tuple(dict.fromkeys([*MAIN_NAMES, *(n for names in OTHER_NAMES.values() for n in names)]))
NUMBERS = ("depth", "text", "share", "links", "marks", "children", "position", "siblings", "sibling_text", "main_marks", "other_marks")
COLUMNS = {name: i for i, name in enumerate([*NUMBERS, *(f"<{t}>" for t in LEAVES), *(f"in {r}" for r in REGIONS), *(f".{t}" for t in TOKENS)])}


MAIN_MARKS = frozenset(COLUMNS[c] for c in ("in article", "in main", *(f".{n}" for n in MAIN_NAMES)))

# Log-odds that it takes to enter the article, or to leave it, on the way down.
CHANGE = 1.0


@dataclass
class Node:
    """A structural element: its pieces of text and child nodes in page order, the latter again in ``below``, and subtree figures."""

    tag: str
    tokens: frozenset[str]
    depth: int
    parts: list = field(default_factory=list)
    below: list = field(default_factory=list)
    text: int = 0
    links: int = 0
    marks: int = 0


def parse(page: str) -> Node:
    """The tree of structural nodes of a page; scripts, styles, controls and comments are left out."""
    root = Node("body", frozenset(), 0)
    stack: list[tuple[str, Node]] = [("", root)]
    hidden = links = at = 0
    opened: Counter[str] = Counter()

    def add(text: str) -> None:
        if text and not hidden:
            text = html.unescape(text)
            node = stack[-1][1]
            node.parts.append(text)
            size = len(text) - text.count(" ")
            node.text += size
            node.links += size if links else 0
            node.marks += text.count(".") + text.count(",")

    def close(count: int) -> None:
        nonlocal hidden, links
        for _ in range(count):
            tag, _node = stack.pop()
            opened[tag] -= 1
            hidden -= tag in HIDDEN
            links -= tag == "a"
            if tag not in INLINE:
                stack[-1][1].parts.append("\n")

    def end_head(body_begins: bool | str) -> None:
        if body_begins and stack[-1][0] == "head":
            close(1)

    while match := TAG.search(page, at):
        end_head(page[at:match.start()].strip())
        add(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            for back in range(1, len(stack)) if opened[tag] else ():
                if stack[-back][0] == tag:
                    close(back)
                    break
            continue
        end_head(tag not in IN_HEAD)
        if tag in VOID:
            add("\n" if tag in ("br", "hr") else "")
            continue
        ends = ENDS.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else set())
        for back in range(1, len(stack)) if any(opened[t] for t in ends) else ():
            if stack[-back][0] in ends:
                close(back)
                break
            if stack[-back][0] not in INLINE and stack[-back][0] not in PARTS:
                break
        node = stack[-1][1]
        if tag in VERBATIM:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif tag not in INLINE:
            node.parts.append("\n")
            if tag not in PARTS and tag not in HIDDEN and tag not in ("html", "body") and not hidden:
                names = " ".join("".join(found) for found in ATTRIBUTE.findall(match[3])) if match[3] else ""
                tokens = frozenset(t.lower() for t in TOKEN.findall(names)) if names else frozenset()
                node.parts.append(child := Node(tag, tokens, node.depth + 1))
                node.below.append(child)
                node = child
        stack.append((tag, node))
        opened[tag] += 1
        hidden += tag in HIDDEN
        links += tag == "a"
    end_head(page[at:].strip())
    add(page[at:])
    _total(root)
    return root


def _preorder(root: Node) -> list[tuple[Node, Node | None]]:
    """All nodes with their parents, parents first (without recursion: pages can be nested deeply)."""
    order, todo = [], [(root, None)]
    while todo:
        node, parent = todo.pop()
        order.append((node, parent))
        todo.extend((c, node) for c in reversed(node.below))
    return order


def _total(root: Node) -> None:
    for node, parent in reversed(_preorder(root)):
        if parent is not None:
            parent.text += node.text
            parent.links += node.links
            parent.marks += node.marks


def features(root: Node) -> np.ndarray:
    """One row for each node in page order: numbers, own tag, regions and name tokens on the path from the root."""
    order = _preorder(root)
    numbers, at, marked = [], [], []
    inherited: dict[int, frozenset[int]] = {id(None): frozenset()}
    place: dict[int, tuple[int, int, float]] = {id(root): (0, 1, 0.0)}
    for i, (node, parent) in enumerate(order):
        count = len(node.below)
        for k, child in enumerate(node.below):
            place[id(child)] = (k, count, (node.text - child.text) / max(1, count - 1))
        marks = inherited[id(parent)]
        if node.tokens or node.tag in REGIONS:
            marks = marks.union([COLUMNS[f".{t}"] for t in node.tokens if f".{t}" in COLUMNS],
                                [COLUMNS[f"in {node.tag}"]] if node.tag in REGIONS else [])
        inherited[id(node)] = marks
        rank, siblings, beside = place[id(node)]
        text = node.text or 1
        numbers.append((node.depth, node.text, node.text / (root.text or 1), node.links / text, node.marks / text, count,
                        rank / siblings, siblings, beside, len(marks & MAIN_MARKS), len(marks - MAIN_MARKS - {COLUMNS["in section"]})))
        own = [*marks, COLUMNS[f"<{node.tag}>"]] if node.tag in LEAVES else marks
        at += [i] * len(own)
        marked += own
    rows = np.zeros((len(order), len(COLUMNS)), dtype=np.float32)
    rows[:, :len(NUMBERS)] = numbers
    rows[at, marked] = 1
    return rows


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: split features, thresholds and leaf values."""

    split: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for split, threshold, leaf in zip(self.split, self.threshold, self.leaf):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                at = 2 * at + 1 + (x[rows, split[at]] > threshold[at])
            total += leaf[at - len(split)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 2.0) -> BoostedTrees:
    """Fit boosted trees for the logistic loss, splitting at up to 15 quantiles of each feature."""
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0.03, 0.97, 15), method="lower")) for j in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, inner = np.full(len(y), start), 2 ** depth - 1
    splits, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), dtype=np.int64)
        split, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for j, own in enumerate(cuts):
                cell = (at - first) * (len(own) + 1) + binned[:, j]
                g, h = (np.bincount(cell, w, width * (len(own) + 1)).reshape(width, -1).cumsum(axis=1) for w in (slope, curve))
                gain = (g ** 2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty))[:, :-1]
                for k in np.flatnonzero(gain.max(axis=1) > best):
                    best[k], split[first + k], threshold[first + k] = gain[k].max(), j, own[gain[k].argmax()]
            at = 2 * at + 1 + (x[np.arange(len(x)), split[at]] > threshold[at])
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, curve))
        leaf = rate * g / (h + penalty)
        score += leaf[at - inner]
        splits.append(split), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(np.array(splits), np.array(thresholds), np.array(leaves), start)


def example_page(rng: random.Random) -> str:
    """A generated page whose article paragraphs start with the word ``inside`` and all other texts with ``outside``."""
    def words(low: int, high: int, mark: str) -> str:
        return " ".join([mark] + ["x" * rng.randint(2, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(low, high))]) + "."

    def named(kind: str) -> str:
        names = OTHER_NAMES[kind] if kind != "main" else MAIN_NAMES
        name = rng.choice(["", "site-", "page_", "js "]) + rng.choice(names) + rng.choice(["", "", "-wrap", " box", "-1"])
        return f' {rng.choice(["class", "class", "id"])}="{name}"'

    def other(kind: str) -> str:
        tags = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div"],
                "form": ["form", "div"], "comments": ["section", "div", "ol"]}.get(kind, ["div", "section"])
        tag = rng.choice(tags)
        bare = tag in REGIONS and tag != "section" and rng.random() < 0.6
        if kind in ("nav", "share", "aside") and rng.random() < 0.8:
            inner = "<ul>" + "".join(f"<li><a href='/'>{words(0, 4, 'outside')}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
        elif kind == "comments":
            inner = "".join(f"<div{rng.choice(['', named(kind)])}><p>{words(3, 60, 'outside')}</p></div>" for _ in range(rng.randint(1, 6)))
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<p>{}</p><a href='/'>ok</a>"]).format(words(1, 40, "outside"))
        level = 1 if kind == "header" else rng.randint(2, 4)
        title = f"<h{level}>{words(0, 4, 'outside')}</h{level}>" if rng.random() < 0.3 else ""
        return f"<{tag}{'' if bare else named(kind)}>{title}{inner}</{tag}>"

    body = []
    for _ in range(rng.choice([1, 2, 3, 5, 8, 14])):
        tag = rng.choices(["p", "h2", "ul", "blockquote", "pre", "div", "table"], [24, 3, 2, 1, 1, 1, 1])[0]
        text = words(*((1, 8) if tag == "h2" else (1, 120)), "inside")
        body.append(f"<{tag}>" + {"ul": f"<li>{text}</li>", "table": f"<tr><td>{text}</td></tr>"}.get(tag, text) + f"</{tag}>")
        if rng.random() < 0.2:
            body.append(other(rng.choice(["ad", "share", "aside", "form", "notice", "comments"])))
    heading = f"<h1>{words(1, 12, 'inside')}</h1>"
    tag = rng.choice(["article", "article", "article", "main", "div", "div", "section"])
    article = f"<{tag}{named('main') if tag in ('div', 'section') or rng.random() < 0.3 else ''}>{heading}{''.join(body)}"
    article += (other("comments") if rng.random() < 0.15 else "") + f"</{tag}>"
    before = [other(k) for k in ("header", "nav", "notice", "ad", "form", "aside") if rng.random() < 0.45]
    after = [other(k) for k in ("comments", "share", "aside", "ad", "form", "notice", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    inner = "".join([*before, article, *after])
    return f"<html><body>{rng.choice(['{}', '<div>{}</div>', '<div class=wrapper><div>{}</div></div>']).format(inner)}</body></html>"


@lru_cache(maxsize=2)
def train(pages: int = 1000, seed: int = 7) -> BoostedTrees:
    """Fit the trees on generated pages: inside are the article element and the nodes whose own text says so."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        root = parse(example_page(rng))
        rows.append(features(root))
        for node, _ in _preorder(root):
            own = "".join(p for p in node.parts if isinstance(p, str)).split()
            heading = next((c for c in node.below if c.tag == "h1"), None)
            labels.append("inside" in (own or "".join(map(str, heading.parts)).split() if heading else own)[:1])
    return boost(np.concatenate(rows), np.array(labels, dtype=float))


def decode(root: Node, log_odds: np.ndarray) -> str:
    """Text of the nodes inside the article under the best consistent reading of the tree."""
    order = _preorder(root)
    best: dict[int, tuple[float, float, float]] = {}
    for (node, _), odds in zip(reversed(order), log_odds[::-1]):
        below = [best[id(c)] for c in node.below]
        best[id(node)] = (sum(max(o, i - CHANGE) for o, i, _ in below) - odds,
                          sum(max(i, c - CHANGE) for _, i, c in below) + odds, sum(c for *_, c in below) - odds)
    outside, inside, _ = best[id(root)]
    pieces: list[str] = []
    todo: list[tuple[Node | str, bool]] = [(root, inside > outside)]
    while todo:
        part, chosen = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        pieces.append("\n")
        todo.append(("\n", True))
        for p in reversed(part.parts):
            if isinstance(p, str):
                if chosen:
                    todo.append((p, True))
            else:
                out, into, cut = best[id(p)]
                if into > cut - CHANGE if chosen else into - CHANGE > out:
                    todo.append((p, True))
                elif not chosen:
                    todo.append((p, False))
    return " ".join("".join(pieces).split())


def extract(pages: list[str | None], model: BoostedTrees, together: int = 500) -> list[str]:
    """Main text of each page; empty for NULL, empty and text-free pages. The trees judge many pages at once."""
    texts = []
    for at in range(0, len(pages), together):
        roots = [parse(p or "") for p in pages[at:at + together]]
        rows = [features(r) for r in roots]
        odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
        texts += [decode(r, o) for r, o in zip(roots, odds)]
    return texts


def with_main_text(pages: DataFrame, column: str = "html", into: str = "text") -> DataFrame:
    """The rows of ``pages`` with the main text of ``column`` in a column ``into``."""
    use_small_batches(pages.sparkSession)
    model = train()

    def texts(values: pa.Array) -> pa.Array:
        return pa.array(extract(values.to_pylist(), model), pa.string())

    return pages.withColumn(into, F.arrow_udf(texts, "string")(F.col(column)))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text and its length for every page."""
    return (with_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
