"""The main text of web pages by a graphical model over their element trees.

Every element is either part of the article or not. What an element is (its
tag, the words of its class, id and role, how much of it is links) speaks for
one or the other, and so does what its parent is. Messages passed from the
leaves to the root and back give each element the exact probability of being
part of the article, all others considered. The potentials are learned from
labelled pages by gradient ascent on their likelihood.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from math import exp, log1p

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.batches import map_rows
from ledgerlens.llm.labelled_pages import PAGES

# An attribute's value may hold anything in quotes; without them it ends at the next space, whatever quotes it has.
ATTRIBUTE = r"""[^\s/<>][^\s/<>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'<>][^\s<>]*)?)?"""
TAG = re.compile(rf"<!--(?s:.*?)(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]|{ATTRIBUTE})*+)>|<[!?/][^>]*>")
NAMES = re.compile(r"""\b(class|id|role|style|hidden|data-off)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never read. What the first kind holds is no markup, and it lasts until it is closed.
RAW = set("script style textarea title".split())
SILENT = set("head noscript template svg iframe object select button canvas audio video annotation annotation-xml".split())
# Elements that only style a part of a line, or are parts of a formula in it.
STYLE = set("b i u s em strong small big font mark sub sup tt code kbd samp var cite abbr q del ins bdi bdo time data center".split())
STYLE |= set("math semantics mrow mi mo mn ms mtext mspace mstyle mfrac msqrt mroot msup msub msubsup mover munder munderover "
             "mfenced menclose mpadded mphantom merror mtable mtr mtd mmultiscripts mprescripts none".split())
INLINE = {"a", "span", "label"}
# Elements that say nothing by themselves, so that any number of them may be nested.
NEUTRAL = {"div", "section", "span"}
# Elements that end an open one of the same list, up to the nearest enclosing one after the bar.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass
class Node:
    tag: str
    parent: int
    names: set[str]
    off: bool = False
    text: int = 0
    linked: int = 0
    main: bool = False


@dataclass
class Page:
    """Elements in page order, and texts as (element, text, starts a block)."""

    nodes: list[Node] = field(default_factory=lambda: [Node("page", -1, set())])
    texts: list[tuple[int, str, bool]] = field(default_factory=list)


def ends_of(source: str, tag: str) -> dict[int, int]:
    """Where the content of each ``tag`` element begins and the element ends, for those that are closed."""
    opened, ends = [], {}
    for m in re.finditer(rf"<!--(?s:.*?)(?:-->|\Z)|<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", source, re.I):
        if m[1] == "":
            opened.append(m.end())
        elif m[1] and opened:
            ends[opened.pop()] = m.end()
    return ends


def parse(source: str) -> Page:
    """Elements and texts of a page, whether or not its tags are closed."""
    page, at, fresh = Page(), 0, True
    nodes = page.nodes
    # Open elements, the depth of the paragraph that each one lies in, and how many are open of each tag.
    stack, paragraph, opened, closed = [0], [0], Counter(), {}

    def close(depth: int) -> None:
        opened.subtract(nodes[i].tag for i in stack[depth:])
        del stack[depth:], paragraph[depth:]

    while True:
        m = TAG.search(source, at)
        text = source[at:m.start() if m else len(source)]
        if text:
            page.texts.append((stack[-1], html.unescape(text), fresh))
            fresh = False
        if not m:
            return page
        at, (end, tag) = m.end(), (m[1], (m[2] or "").lower())
        if tag == "br":
            page.texts.append((stack[-1], " ", False))
        if not tag or tag in STYLE or tag == "br":
            continue
        if tag in RAW and not end:
            closing = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = closing.end() if closing else len(source)
            continue
        if tag in SILENT:
            # One that is never closed hides nothing but itself.
            if not end and not (tag == "svg" and m[3].endswith("/")):
                if tag not in closed:
                    closed[tag] = ends_of(source, tag)
                at = closed[tag].get(at, at)
            continue
        if tag == "body" and not end:
            close(1)
        fresh = fresh or tag not in INLINE
        if end:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if nodes[stack[depth]].tag == tag))
            continue
        if tag in VOID:
            continue
        if tag in CLOSES:
            ends, within = CLOSES[tag]
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] > 0 for t in ends) else ():
                name = nodes[stack[depth]].tag
                if name in within:
                    break
                if name in ends:
                    close(depth)
                    if len(ends) < 3:
                        break
        elif tag not in INLINE and paragraph[-1]:
            close(paragraph[-1])
        names, off = set(), False
        for name, *values in NAMES.findall(m[3]):
            value = "".join(values).lower()
            off |= name == "data-off"
            if name.lower() == "hidden" or name.lower() == "style" and re.search(r"display\s*:\s*none", value):
                names.add("hidden")
            elif name.lower() in ("class", "id", "role"):
                names |= {value, *re.split(r"[\s_-]+", value)} - {""}
        nodes.append(Node(tag, stack[-1], names, off))
        paragraph.append(len(stack) if tag == "p" else 0 if tag == "table" else paragraph[-1])
        stack.append(len(nodes) - 1)
        opened[tag] += 1


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element."""
    nodes = page.nodes
    for at, text, _ in page.texts:
        n = len(text.strip())
        nodes[at].text += n
        nodes[at].linked += n * (nodes[at].tag == "a")
    for n in nodes:
        n.main = n.tag in ("article", "main") and "comment" not in n.names or "main" in n.names and n.tag != "nav"
    holds = [n.main for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[nodes[i].parent]
        up.text += nodes[i].text
        up.linked += nodes[i].linked
        holds[nodes[i].parent] |= holds[i]
    inside = [False] * len(nodes)
    out = []
    for i, n in enumerate(nodes):
        inside[i] = n.main or n.parent >= 0 and inside[n.parent]
        row = [f"name {x}" for x in n.names] + [f"tag {n.tag}"] * (n.tag not in NEUTRAL)
        if holds[0] and not holds[i] and not inside[i]:
            row.append("beside the main part")
        if n.text and n.linked > 0.6 * n.text and n.tag not in INLINE:
            row.append("mostly links")
        if (n.tag == "header" or "header" in n.names) and not inside[i]:
            row.append("page header")
        out.append(row)
    return out


def tree(page: Page) -> tuple[list[list[str]], list[int], list[int]]:
    """Features and parents of the elements that have features, and which of these each element belongs to.

    An element that nothing speaks for or against goes with its parent.
    """
    rows, parents, place = [], [], []
    for node, row in zip(page.nodes, features(page)):
        up = place[node.parent] if node.parent >= 0 else -1
        place.append(len(rows) if row or up < 0 else up)
        if place[-1] == len(rows):
            rows.append(row)
            parents.append(up)
    return rows, parents, place


def marginals(parents: list[int], own: list[float], pair: tuple[float, float]) -> tuple[list[float], list[float]]:
    """Probability that each element is in the article, and that it is while its parent is not.

    ``own`` has each element's log-odds, ``pair`` the log-potentials of an
    element in the article under a parent outside, and of one outside under a
    parent inside. Elements come after their parents.
    """
    below, up = list(own), [0.0] * len(own)
    into, out_of = exp(pair[0]), exp(pair[1])
    for i in range(len(own) - 1, 0, -1):  # messages to the parents, as log-odds
        x = exp(max(-30.0, min(30.0, below[i])))
        up[i] = log1p(x + out_of - 1) - log1p(x * into)
        below[parents[i]] += up[i]
    odds, enters = list(below), [0.0] * len(own)
    for i in range(1, len(own)):  # and back to the children
        above = exp(max(-30.0, min(30.0, odds[parents[i]] - up[i])))
        x = exp(max(-30.0, min(30.0, below[i])))
        inside, outside = x * (above + into), above * out_of + 1
        odds[i] = below[i] + log1p(above + into - 1) - log1p(above * out_of)
        enters[i] = x * into / (inside + outside)
    return [1 / (1 + exp(-max(-30.0, min(30.0, o)))) for o in odds], enters


@dataclass
class PageModel:
    weights: dict[str, float]
    pair: tuple[float, float]

    def probabilities(self, page: Page) -> list[float]:
        """Of every element, to be part of the article."""
        rows, parents, place = tree(page)
        get = self.weights.get
        inside, _ = marginals(parents, [sum([get(f, 0.0) for f in row]) for row in rows], self.pair)
        return [inside[at] for at in place]

    def main_text(self, source: str | None) -> str:
        """Blocks of the article, one per line, with white space inside a block as one space."""
        page = parse(source or "")
        inside = self.probabilities(page)
        blocks: list[list[str]] = [[]]
        for at, text, fresh in page.texts:
            if fresh:
                blocks.append([])
            if inside[at] >= 0.5:
                blocks[-1].append(text)
        return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


@cache
def train(pages: tuple[str, ...] = tuple(PAGES), steps: int = 300, rate: float = 0.3, decay: float = 0.001) -> PageModel:
    """Potentials that make the labels of ``pages`` likely; ``data-off`` marks what is outside.

    Every feature's steps shrink with the slopes it has seen, so rare names
    learn as fast as common tags.
    """
    known = []
    for source in pages:
        page = parse(source)
        rows, parents, place = tree(page)
        labels = [True] * len(rows)
        for at, n in zip(place, page.nodes):
            labels[at] &= not n.off and (parents[at] < 0 or labels[parents[at]])
        known.append((rows, parents, labels))
    model, seen = PageModel({}, (-3.0, 0.0)), {}
    for _ in range(steps):
        slope: dict[str, float] = {}
        leaves = 0.0
        for rows, parents, labels in known:
            inside, enters = marginals(parents, [sum(model.weights.get(f, 0.0) for f in r) for r in rows], model.pair)
            for row, p, label in zip(rows, inside, labels):
                for f in row:
                    slope[f] = slope.get(f, 0.0) + label - p
            for i in range(1, len(parents)):
                up = parents[i]
                leaves += (labels[up] and not labels[i]) - (inside[up] - (inside[i] - enters[i]))
        slope[""] = leaves
        for f, g in slope.items():
            old = model.weights.get(f, 0.0)
            g -= decay * old
            seen[f] = seen.get(f, 1e-6) + g * g
            model.weights[f] = old + rate * g / seen[f] ** 0.5
        # No labelled page has an article inside something outside it, so that potential only falls.
        model.pair = max(-12.0, model.pair[0] - 0.05), model.weights[""]
    return model


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``.

    A null page has an empty text. Repeated rows stay, and other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def work(ids, urls, sources):
        texts = [shared.value.main_text(s) for s in sources]
        return ids, urls, texts, [len(t) for t in texts]
    return map_rows(pages.select("page_id", "url", "html"), lambda: work,
                    "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"), train())
