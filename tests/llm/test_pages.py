"""Main text of pages: exact probabilities, labelled pages and unseen ones."""

import time
import random
from itertools import product
from math import exp

import numpy as np

from ledgerlens.llm.labelled_pages import PAGES
from ledgerlens.llm.pages import extract, marginals, parse, train


def test_marginals_equal_a_sum_over_all_labellings():
    rng = random.Random(2)
    for _ in range(20):
        n = rng.randrange(1, 8)
        parents = [-1, *(rng.randrange(i) for i in range(1, n))]
        own, pair = [rng.gauss(0, 2) for _ in range(n)], (rng.gauss(-1, 1), rng.gauss(0, 1))
        total, on, enters = 0.0, np.zeros(n), np.zeros(n)
        for y in product((0, 1), repeat=n):
            weight = sum(o for o, v in zip(own, y) if v)
            weight += sum(pair[0] if y[i] else pair[1] for i in range(1, n) if y[i] != y[parents[i]])
            total += exp(weight)
            on += exp(weight) * np.array(y)
            enters[1:] += [exp(weight) * (y[i] and not y[parents[i]]) for i in range(1, n)]
        got = marginals(parents, own, pair)
        assert np.allclose(got[0], on / total) and np.allclose(got[1][1:], enters[1:] / total)


def test_model_reproduces_its_labels():
    for source in PAGES:
        page, labels = parse(source), []
        for n in page.nodes:
            labels.append(not n.off and (n.parent < 0 or labels[n.parent]))
        assert [p >= 0.5 for p in train().probabilities(page)] == labels


# Made-up pages with markup that the model has not seen.
UNSEEN = {
    """<!doctype html><html><head><title>No</title><style>p{}</style></head><body class=home><nav>Home <a href=/>x</a></nav>
    <script>if (a<b) "</p>"</script><article class='story-body'><h1>A &amp;  B</h1><p>First<br>line with <b>bold</b>ness
    and <a href="#">a link</a>.<p>Second &lt;tag&gt; &eacute;<!-- no <p> --></p><div class="ad-slot ad">Buy</div><ul><li>one<li>two</ul>
    <div>Plain</div></article><div id=comments><p>Nice read, thank you all!</p></div><footer>(c)</footer></body></html>""":
        "A & B\nFirst line with boldness and a link.\nSecond <tag> é\none\ntwo\nPlain",
    """<div class="cookie-banner">We use cookies.</div><div class="header"><a href="/">Home</a></div><div class="content"><h2>Title</h2>
    <p>Some words.</p><form><p>Sign up</p></form><aside>More</aside><table><tr><td>a<td>b</table></div><div class="sidebar"><p>Popular things</p>
    </div>""": "Title\nSome words.\na\nb",
    "just text &copy; here": "just text © here",
    "<p>unclosed <p>tags <i>and < signs": "unclosed\ntags and < signs",
    "": "", "<nav>Menu</nav>": "",
}


def test_unseen_pages(spark):
    rows = [(i, "u", h, "x") for i, h in enumerate(UNSEEN)]
    rows += [(None, None, None, None), (7, "u", "<p>" + "word " * 100000 + "</p>", ""), (7, "u", "<div>" * 60 + "deep", "")]
    rows += [(8, "u", "<a " * 20000, ""), (9, "u", "<div>" * 20000 + "x", "")]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), train()).collect()
    assert [r.text for r in got[:len(UNSEEN)]] == list(UNSEEN.values())
    assert got[len(UNSEEN)].text == "" and got[len(UNSEEN) + 1].n_chars == 499999
    assert got[len(UNSEEN) + 2].text == "deep"


def test_text_survives_odd_markup():
    def text(inner):
        return train().main_text(f"<body><article><p>Before it.</p>{inner}<p>After it.</p></article></body>").split("\n")

    for odd in ("<svg/>", "<svg><svg><text>x</text></svg></svg>", "<button>", "<object>", "<canvas>", "<select>", "<button><button>x</button>",
                '<img alt=5">', "<img alt='5\">", "<script>if (a < '<p>') b()</script>", "<!-- <button> -->", "<p></p>", "</p></svg></nothing>"):
        assert text(odd) == ["Before it.", "After it."], odd
    assert text("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds<svg><text>y</text></svg>.</p>") == [
        "Before it.", "So x=1 holds.", "After it."]
    assert text("<button>Like this") == ["Before it.", "Like this", "After it."]


def test_nested_and_unclosed_elements_take_linear_time():
    n = 100_000
    start = time.monotonic()
    for source in ("<div>" * n, "<p><table>" + "<div>" * n, "<div>" * n + "</span>" * n, "<div>" * n + "<li></li>" * n,
                   "<button>" * n, "<a " * n, "<p>" * n):
        train().main_text(source + "end")
    assert time.monotonic() - start < 120
