"""Main-text extraction: exact marginals and pages of designs that were not learned from."""

from __future__ import annotations

import math
import time
from itertools import product

import pytest

from binscope.llm.html_extraction import Node, Potentials, PageTree, features, learn_potentials, main_text, main_text_of

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div class="topbar navigation"><a href="/">Home</a> <a href="/x">News</a></div>
<div class="cookie-banner">We use cookies, please accept them all now.</div>
<div class="page"><article class="entry"><h1>A &amp; B</h1><p>First   line<br>goes <b>on</b> here, with a <a href="#">link</a> in it.
<p>Second&nbsp;one &#233;.</p><script>var t="</p>";</script><div class="ad">Buy this thing today</div><ul><li>Point one<li>Point two</ul></article>
<section id="comments"><div class="comment"><p>I liked this very much, thanks to the author.</p></div></section></div>
<footer>&copy; somebody</footer></body></html>"""


def test_page_of_another_design():
    assert main_text(PAGE, learn_potentials()).split("\n") == [
        "A & B", "First line goes on here, with a link in it.", "Second one é.", "Point one", "Point two",
    ]


ARTICLE = "<article><h1>A title</h1><p>" + "words of the text " * 9 + "</p></article>"


@pytest.mark.parametrize("before", [
    "<datalist><option value=A><option value=B></datalist>",
    "<head><title>No</title><meta name=x>",
    "<form><button>Go</form>",
    "<div><select><option>No<option>No</div>",
    "<a href=x><svg><path></a>",
    "<button>No<button>No</button>",
    "<head><noscript><img src=x><div>No</div></noscript></head>",
    "<div><title>No </div> no</title></div>",
    "<div><noscript></div> no</noscript></div>",
    "<div><template><p></div> no</template></div>",
])
def test_hidden_elements_end_with_those_around_them(before):
    whole = main_text(ARTICLE, learn_potentials())
    assert whole.startswith("A title\nwords") and main_text(before + ARTICLE, learn_potentials()) == whole


@pytest.mark.parametrize("block", ["<h1>{}</h1>", "<h3>{}</h3>", "<p>{}</p>", "<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}</li></ol>"])
@pytest.mark.parametrize("words", [1, 2, 5, 12, 30])
def test_linked_blocks_of_an_article_are_kept(block, words):
    linked = " ".join(["linked"] * words)
    around = '<nav><ul><li><a href="/">Home</a></li></ul></nav>{}<footer><ul><li><a href="/us">About us</a></li></ul></footer>'
    article = ARTICLE.replace("</article>", block.replace("{}", f'<a href="/x">{linked}</a>') + "<p>The end of it.</p></article>")
    found = main_text(around.replace("{}", article), learn_potentials()).split("\n")
    assert found[0] == "A title" and found[2:] == [linked] * block.count("{}") + ["The end of it."]


def test_formulas_are_part_of_their_sentence():
    formula = "<math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow><annotation>x^2=4</annotation></semantics></math>"
    found = main_text(ARTICLE.replace("</p>", f"if {formula} holds</p>"), learn_potentials())
    assert found.endswith("text if x2=4 holds")


def test_marginals_equal_a_sum_over_all_labellings():
    nodes = [Node("page", -1), Node("div", 0), Node("p", 1), Node("nav", 0), Node("div", 1)]
    model = Potentials([[-0.2, -1.7], [-1.1, -0.4]], {"tag div": 0.3, "tag p": 1.2, "tag nav": -2.0})
    weight = [0.0] * len(nodes)
    total = 0.0
    for labels in product((0, 1), repeat=len(nodes)):
        w = -20.0 * labels[0]
        for node, label in zip(nodes, labels):
            w += label * sum(model.feature.get(f, 0.0) for f in features(node))
            w += model.edge[labels[node.parent]][label] if node.parent >= 0 else 0.0
        total += math.exp(w)
        for i, label in enumerate(labels):
            weight[i] += label * math.exp(w)
    assert model.marginals(nodes) == pytest.approx([w / total for w in weight])


def test_odd_pages(spark):
    pages = [None, "", "plain words", "<p>", "<article><p>cut off <b>in the mid", "<div>" * 3000 + "deep", "</p></div>x", "<head><title>t</title><body><article><p>no end of head</p>"]
    found = spark.createDataFrame([(p,) for p in pages], "html string").select(main_text_of(learn_potentials(), spark)("html")).collect()
    texts = [r[0] for r in found]
    assert texts[:2] == ["", ""] and texts[4] == "cut off in the mid" and texts[7] == "no end of head"
    assert len(PageTree("<ul><li>a<li>b</ul>").nodes) == 6


@pytest.mark.parametrize("part", ["<b></i>", "<select><b></i>", "<template><b></div>"])
def test_time_is_near_the_length_of_pages_with_unclosed_tags(part):
    html = part * (1_000_000 // len(part))
    began = time.perf_counter()
    PageTree(html)
    assert time.perf_counter() - began < 5
