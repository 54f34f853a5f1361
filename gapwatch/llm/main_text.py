"""The main text of web pages, by a probabilistic model on the page's own tree.

Every block element and every run of text is a node that either belongs to the
main text's part of the page or does not.  Its tag, class names, length and
links speak for one or the other; its parent's state makes one or the other
likely.  Messages passed from the leaves up and from the root down (the
sum-product algorithm, exact on trees) give each run of text its probability
of being main text, given the whole page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from gapwatch.llm.labelled_pages import MAIN, labelled_pages
from gapwatch.llm.texts import measured

SILENT = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "canvas", "audio", "video", "select", "textarea"}
#: What can stand in a page's head; anything else ends it, as </head> may be left out.
HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when one of these begins beside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
LIMITS = {"ul", "ol", "dl", "table", "body", "div", "article", "section"}
#: What a feature never seen on one side counts for there; small, as the pages use each name on one side only.
RARE = 0.05
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    parent: int
    features: list[str]
    text: list[str] = field(default_factory=list)
    letters: int = 0
    linked: int = 0
    main: bool = False


class PageTree(HTMLParser):
    """The nodes of a page, parents before their children, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["root"])]
        self.open: list[tuple[str, int]] = [("", 0)]  # block elements and their nodes
        self.run: Node | None = None  # the text that a block has so far between two other blocks
        self.silent: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].letters += node.letters
            self.nodes[node.parent].linked += node.linked

    def end_head(self) -> None:
        if self.silent[-1:] == ["head"]:
            self.silent.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self.end_head()
        if tag in EMPTY:
            if tag == "hr":
                self.run = None
            elif tag == "br":
                self.handle_data(" ")
            return
        if self.silent or tag in SILENT:
            self.silent.append(tag)
            return
        named = dict(attrs)
        names = NAME_PARTS.findall(f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}")
        names = [f"name {name}" for name in dict.fromkeys(map(str.lower, names))]
        if tag in INLINE and not (names and tag == "ins"):  # a named one is an advert
            self.links += tag == "a"
            return
        self.run, self.links = None, 0
        self.end_implied(tag)
        parent = self.open[-1][1]
        main = MAIN in named or self.nodes[parent].main and MAIN in named.get("class", "")
        self.nodes.append(Node(parent, [f"tag {tag}", *names], main=main or self.nodes[parent].main))
        self.open.append((tag, len(self.nodes) - 1))

    def end_implied(self, tag: str) -> None:
        if self.open[-1][0] == "p":  # a paragraph holds no other block
            self.open.pop()
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if tag in ENDED_BY.get(name, ()):
                del self.open[at:]
                return
            if name in LIMITS:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
            return
        if tag in INLINE and tag != "ins":
            self.links = max(0, self.links - (tag == "a"))
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                self.run, self.links = None, 0
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if self.silent:
            return
        if self.run is None:
            if data.isspace():
                return
            parent = self.open[-1][1]
            self.run = Node(parent, [], main=self.nodes[parent].main)
            self.nodes.append(self.run)
        self.run.text.append(data)
        self.run.letters += len(data)
        if self.links:
            self.run.linked += len(data)


def text_of(run: Node) -> str:
    return " ".join("".join(run.text).split())


def features(node: Node) -> list[str]:
    """What a node shows of itself; of an element that is its tag, its names and how much of its text is links."""
    if not node.text:
        return [*node.features, f"{node.features[0]}, links {round(2 * node.linked / max(1, node.letters))}"]
    text = text_of(node)
    words = text.count(" ") + 1
    length = 0 if words < 4 else 1 if words < 12 else 2 if words < 30 else 3
    linked = round(2 * node.linked / max(1, len(text)))
    return [f"words {length}", f"linked {min(linked, 2)}", f"sentence {text[-1:] in '.!?…'}"]


@dataclass(frozen=True)
class MainTextModel:
    """Log likelihood ratios of features, and how a parent's state bears on a child's."""

    weights: dict[str, float]
    #: Chance that a child of a main part is one too, and the same for other parents: for elements, and for runs of text.
    steps: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of belonging to the main part, by messages up and down the tree."""
        bound = 30.0
        own = [math.exp(max(-bound, min(bound, sum(self.weights.get(f, 0.0) for f in features(n))))) for n in nodes]
        odds, sent = own, [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # up: children come after their parents
            yes, no = self.steps[bool(nodes[i].text)]
            sent[i] = (yes * odds[i] + 1 - yes) / (no * odds[i] + 1 - no)
            odds[nodes[i].parent] = min(max(odds[nodes[i].parent] * sent[i], 1e-60), 1e60)
        for i in range(1, len(nodes)):  # down: what the parent knows without this child
            yes, no = self.steps[bool(nodes[i].text)]
            rest = odds[nodes[i].parent] / sent[i]
            odds[i] = min(max(odds[i] * (yes * rest + no) / ((1 - yes) * rest + 1 - no), 1e-60), 1e60)
        return [o / (1 + o) for o in odds]

    def extract(self, html: str) -> str:
        nodes = PageTree(html).nodes
        chances = self.marginals(nodes)
        return "\n".join(text_of(n) for n, chance in zip(nodes, chances, strict=True) if n.text and chance > 0.5)


def train(pages: Iterable[str]) -> MainTextModel:
    """Learn from pages whose main elements carry the attribute ``data-main``.

    An element counts as part of the main text if it holds some, so below a
    part that does not, nothing does.
    """
    seen = {True: Counter(), False: Counter()}
    totals, steps = Counter(), Counter()
    for html in pages:
        nodes = PageTree(html).nodes
        main = [node.main for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        for i, node in enumerate(nodes):
            totals[main[i]] += 1
            seen[main[i]].update(set(features(node)))
            if i:
                steps[bool(node.text), main[node.parent], main[i]] += 1
    ratio = lambda f: math.log((seen[True][f] + RARE) / (totals[True] + 1)) - math.log((seen[False][f] + RARE) / (totals[False] + 1))
    chance = lambda *kind: (steps[*kind, True] + 0.5) / (steps[*kind, True] + steps[*kind, False] + 1)
    return MainTextModel({f: ratio(f) for f in {*seen[True], *seen[False]}}, tuple((chance(text, True), chance(text, False)) for text in (False, True)))


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The model of the library's own labelled pages, trained once in each process that asks for it."""
    return train(labelled_pages())


def main_texts(
    pages: DataFrame, model: MainTextModel | None = None, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html"
) -> DataFrame:
    """The main text of every page: the ``keep`` columns, text, n_chars.

    Character references are decoded; white space within a block becomes one
    blank; blocks are joined by line breaks in page order.  One row for each
    input row; null, empty and textless pages give an empty text.
    """
    model = model or default_model()

    def measure(html: str) -> tuple:
        text = model.extract(html)
        return text, len(text)

    made = measured(measure, {"text": "string", "n_chars": "long"}, html_column)
    return pages.select(*keep, made.alias("made")).select(*keep, "made.*")
