"""Main-text extraction from HTML with a tree-structured graphical model.

A page becomes a tree: block elements are inner nodes, runs of text are leaves.
Each node is main content or not. Node potentials come from its tag, its class
names and the form of its text; edge potentials say how often content has
content as parent. Messages passed up and down the tree give every leaf's exact
marginal probability. Potentials are learned by counting in labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Elements of formulas.
_MATH = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements that flow inside a line of text; all others begin a block of their own.
INLINE = _MATH | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style template noscript svg iframe object canvas select option textarea button title annotation annotation-xml mphantom".split())
#: Hidden elements whose content is plain text up to their own end tag.
_PLAIN = frozenset("iframe noscript textarea title".split())
#: Hidden elements in which the end tags of elements around them have no effect.
_SEALED = _PLAIN | {"object", "template"}
#: Elements that can stand in a head; any other one ends it.
_IN_HEAD = frozenset("base head link meta noscript script style template title".split())
#: Elements that end an open paragraph.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_SAME = frozenset("li dt dd tr td th".split())
_UNSEEN = -1
_NAMES = re.compile(r"[a-z]+")
LABEL = "data-main"


@dataclass
class Node:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    text: list[str] = field(default_factory=list)
    linked: int = 0
    label: bool | None = None


class PageTree(HTMLParser):
    """The nodes of a page in page order; a parent comes before its children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1)]
        #: Tags of all open elements, with the node that text in them belongs to; ``_UNSEEN`` in hidden ones.
        self.open: list[tuple[str, int]] = []
        #: Where in ``open`` the elements of each tag are, the blocks that are shown, and the sealed elements.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks, self.seals = self.places["a block"], self.places["a seal"]
        self._begin("page", 0)
        self.links = 0
        self.leaf: Node | None = None
        self.feed(html)
        self.close()

    def _listed(self, tag: str, inside: int) -> list[list[int]]:
        """The lists that hold the place of such an element."""
        block = [self.blocks] if inside != _UNSEEN and tag not in INLINE else []
        return [self.places[tag], *block, *([self.seals] if tag in _SEALED else [])]

    def _begin(self, tag: str, inside: int) -> None:
        for places in self._listed(tag, inside):
            places.append(len(self.open))
        self.open.append((tag, inside))

    def _close_from(self, depth: int) -> None:
        """Close all elements from this place on."""
        while len(self.open) > depth:
            for places in self._listed(*self.open.pop()):
                places.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self._close_from(len(self.open) - 1)
        elif tag == "body" and self.places["head"]:
            self._close_from(self.places["head"][0])
        around, inside = self.open[-1]
        if inside == _UNSEEN or tag in HIDDEN:
            if tag in ("button", "select") and self.places[tag] or tag == around == "option":  # these never nest
                self._end(tag)
            if tag not in VOID and around not in _PLAIN:
                self._begin(tag, _UNSEEN)
            return
        if tag in INLINE:
            if tag in ("br", "img", "mtd") and self.leaf:
                self.leaf.text.append(" ")
            self.links += tag == "a"
            if tag not in VOID:
                self._begin(tag, inside)
            return
        self.leaf, self.links = None, 0
        block = self.nodes[inside].tag
        if tag in _ENDS_PARAGRAPH and block == "p" or tag in _ENDS_SAME and block == tag:
            self._end(block)
        if tag in VOID:
            return
        parent = self.open[-1][1]
        given = dict(attrs)
        names = _NAMES.findall(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
        label = {"1": True, "0": False}.get(given.get(LABEL) or "", self.nodes[parent].label)
        self.nodes.append(Node(tag, parent, tuple(dict.fromkeys(names)), label=label))
        self._begin(tag, len(self.nodes) - 1)

    def _end(self, tag: str) -> bool:
        """Close the innermost open ``tag`` with all in it; whether that ends or touches text that is shown."""
        shown = self.open[-1][1] != _UNSEEN
        depth = self.places[tag][-1] if self.places[tag] else 0
        # Sealed elements hold all end tags from outside, shown blocks those of inline elements.
        held = [self.seals, self.blocks] if tag in INLINE else [self.seals]
        if depth == 0 or any(places and places[-1] > depth for places in held):
            return shown
        inside = self.open[depth][1]
        self._close_from(depth)
        return inside != _UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if not self._end(tag):
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.leaf = None

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():  # text ends a head, too
            self._close_from(len(self.open) - 1)
        inside = self.open[-1][1]
        if inside == _UNSEEN:
            return
        if self.leaf is None:
            if not data.strip():
                return
            self.leaf = Node("text", inside, label=self.nodes[inside].label)
            self.nodes.append(self.leaf)
        self.leaf.text.append(data)
        self.leaf.linked += len(data) if self.links else 0


def features(node: Node) -> list[str]:
    """What the model sees of a node."""
    if node.tag != "text":
        return [f"tag {node.tag}", *(f"name {n}" for n in node.names)]
    text = " ".join("".join(node.text).split())
    return [f"words {min(6, text.count(' ').bit_length())}", f"linked {2 * node.linked > len(text)}"]


@dataclass
class Potentials:
    """Log potentials: of labels given the parent's label, and how much each feature speaks for content."""

    edge: list[list[float]]
    feature: dict[str, float]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of being main content for every node, by the sum-product algorithm."""
        join = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        own = [[0.0, sum(self.feature.get(f, 0.0) for f in features(n))] for n in nodes]
        up = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):  # children before parents
            parent = nodes[i].parent
            up[i] = [join(self.edge[x][0] + own[i][0], self.edge[x][1] + own[i][1]) for x in (0, 1)]
            own[parent] = [a + b for a, b in zip(own[parent], up[i])]
        down = [0.0] * len(nodes)  # log odds of content, all messages included
        down[0] = own[0][1] - own[0][0] - 20.0  # the page itself is not content
        for i in range(1, len(nodes)):
            odds = down[nodes[i].parent] - up[i][1] + up[i][0]
            into = [join(self.edge[0][x], self.edge[1][x] + odds) for x in (0, 1)]
            down[i] = own[i][1] - own[i][0] + into[1] - into[0]
        return [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in down]


#: Building blocks of labelled pages: markup around text, made up to cover usual page designs.
_MAIN = (
    "<article>{}</article>",
    "<main>{}</main>",
    '<main role="main"><article class="post">{}</article></main>',
    '<div id="content"><div class="article body entry">{}</div></div>',
    '<div class="wrapper"><section class="story text">{}</section></div>',
)
_MAIN_TEXT = (
    "<h1>{5}</h1><p>{40}</p><p>{3}</p><p>{90}</p>",
    "<h1>{9}</h1><p>{30}</p><h2>{3}</h2><ul><li>{6}</li><li>{12}</li><li>{2}</li></ul><ol><li>{9}</li></ol><blockquote>{20}</blockquote><p>{1}</p>",
    "<header><h1>{7}</h1></header><div>{60}</div><div>{8}</div><table><tr><td>{2}</td><td>{3}</td></tr></table><pre>{15}</pre>",
    "<h1>{6}</h1>" + "<p>{2}</p><p>{3}</p><p>{6}</p><p>{12}</p><p>{25}</p><p>{50}</p><p>{100}</p>" * 3,
    # Titles, headings with anchors, sources and references are often links as a whole.
    "<h1>{a7}</h1><p>{40}</p>"
    + "<h2>{a3}</h2><p>{a5}</p><p>{a14}</p><h3>{a2}</h3><p>{a30}</p><h3>{a1}</h3><p>{a1}</p><h3>{4}</h3><blockquote>{a12}</blockquote>" * 2
    + "<ul><li>{a1}</li><li>{a2}</li><li>{a3}</li><li>{a6}</li><li>{a12}</li><li>{a25}</li></ul>" * 4
    + "<ol><li>{a6}</li><li>{a18}</li></ol><table><tr><td>{a2}</td><td>{a3}</td></tr></table><dl><dt>{a2}</dt><dd>{a8}</dd></dl>",
)
_ASIDE = (
    "<nav><ul><li>{link}</li><li>{link}</li><li>{a1}</li><li>{a1}</li></ul></nav>",
    '<div class="menu nav navbar navigation">{link}{link}<ul><li>{a1}</li><li>{link}</li><li>{a3}</li></ul></div>',
    '<header class="header top masthead"><div class="logo">{2}</div>{link}</header>',
    '<div class="ad ads advert advertisement sponsored promo banner">{9}</div>',
    '<aside class="sidebar side widget related"><h3>{2}</h3><p>{12}</p>{link}<ul><li>{a9}</li><li>{a6}</li><li>{a1}</li></ul></aside>',
    '<div id="cookie" class="notice consent banner gdpr popup modal"><p>{20}</p></div>',
    '<form class="search login signup subscribe newsletter"><label>{3}</label><p>{8}</p></form>',
    '<section id="comments" class="comments comment discussion replies"><h3>{2}</h3><div class="comment reply"><p>{25}</p></div><p>{6}</p></section>',
    '<div class="breadcrumb breadcrumbs share social tags meta pagination">{link}{link}</div>',
    '<footer class="footer copyright legal"><p>{10}</p>{link}<ul><li>{a1}</li><li>{a2}</li></ul></footer>',
)


def labelled_pages() -> Iterable[str]:
    """Made-up pages whose blocks say in an attribute whether they are main content."""

    def fill(markup: str) -> str:
        markup = re.sub(r"\{a(\d+)\}", r'<a href="#">{\1}</a>', markup.replace("{link}", "{a2} "))
        return re.sub(r"\{(\d+)\}", lambda m: " ".join(["word"] * int(m[1])), markup)

    def marked(markup: str, label: int) -> str:
        return re.sub(r"^<(\w+)", rf'<\1 {LABEL}="{label}"', markup)

    for number, (frame, text) in enumerate(product(_MAIN, _MAIN_TEXT)):
        around = [marked(fill(a), 0) for a in _ASIDE]
        # Adverts, links and comments also stand inside the article.
        body = marked(frame.replace("{}", fill(text) + around[3] + around[7 + number % 2]), 1)
        yield f'<body {LABEL}="0">{"".join(around[:7])}{body}{"".join(around[7:])}</body>'


def learn_potentials(pages: Iterable[str] | None = None, smooth: float = 0.2) -> Potentials:
    """Potentials from pages whose elements carry ``data-main`` = 1 or 0; elements without it take their parent's."""
    edges, seen, total = Counter(), Counter(), Counter()
    for page in labelled_pages() if pages is None else pages:
        nodes = PageTree(page).nodes
        for node in nodes[1:]:
            label = bool(node.label)
            edges[bool(nodes[node.parent].label), label] += 1
            total[label] += 1
            seen.update((f, label) for f in features(node))
    edge = [[math.log((edges[a, b] + smooth) / (edges[a, False] + edges[a, True] + 2 * smooth)) for b in (False, True)] for a in (False, True)]
    rate = lambda f, label: (seen[f, label] + smooth) / (total[label] + 2 * smooth)
    return Potentials(edge, {f: math.log(rate(f, True) / rate(f, False)) for f, _ in seen})


def main_text(html: str, potentials: Potentials) -> str:
    """The blocks that are more likely main content than not, in page order, one per line.

    White space inside a block becomes one space.
    """
    nodes = PageTree(html).nodes
    chance = potentials.marginals(nodes)
    blocks = (" ".join("".join(n.text).split()) for n, p in zip(nodes, chance) if n.tag == "text" and p > 0.5)
    return "\n".join(b for b in blocks if b)


def main_text_of(potentials: Potentials, spark: SparkSession) -> Callable[[Column], Column]:
    """A function from an HTML column to its main text; null and empty pages give an empty text."""
    shared = spark.sparkContext.broadcast(potentials)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, shared.value) if p else "" for p in pages.to_pylist()], pa.string())

    return extract
