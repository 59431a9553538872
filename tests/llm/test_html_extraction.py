"""Tests for HTML parsing, block labeller gradients and article extraction on held-out pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from chatledger.llm.block_labeller import BlockLabeller, PageBatch
from chatledger.llm.html_blocks import leaf_blocks
from chatledger.llm.html_extraction import (
    article_texts,
    extract_articles,
    train_labeller,
)
from chatledger.llm.html_supervision import generate_training_examples
from chatledger.llm.queries import read_table
from tests.llm.corpus import collect_by_id

# Synthetic test data: an article and two page layouts that contain it.
FIRST_PARAGRAPH = "The river rose by two metres overnight, and the council closed the bridge to traffic until the water falls."
SECOND_PARAGRAPH = "Engineers will inspect the piers on Monday, and a ferry will carry people across the river in the meantime."
SEMANTIC_MARKUP_PAGE = f"""<html><head><title>No</title><script>if (a<b) x="</p>"</script></head><body class="has-sidebar">
<div id="cookieNotice"><p>We use cookies to improve your experience of this site.</p><button>OK</button></div>
<header><h1>The Daily</h1><nav><a href="/">Home</a> <a href="/x?a>b">News</a></nav></header>
<main><article><h1>Flood &amp; ferry</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy boots now, at half the price.</div>
<h2>What\n comes <em>next</em></h2><p>{SECOND_PARAGRAPH}</p></article>
<section class="comments">
<article><p>I crossed that bridge every day for years, and I will miss it.</p></article></section>
<form><label>Your address</label><input name=mail></form></main>
<aside><p>Our newsroom has covered the valley since long ago, and is funded by its readers.</p></aside>
<footer>&copy; The Daily</footer></body></html>"""
PLAIN_PAGE = f"""<div><div><ul><li><a>Home</a><li><a>News</a><li><a>Sport</a></ul></div>
<div><h1>Flood and ferry</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>That is all.</p><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></div>
<div><h3>Also</h3><ul><li><a>Mayor opens the new pool</a><li><a>Rain to go on</a></ul></div>
<div>&copy; The Daily</div></div>"""


@pytest.fixture(scope="module")
def pages(spark, sample_dir):
    return read_table(spark, sample_dir, "pages")


@pytest.fixture(scope="module")
def labeller(pages):
    return train_labeller(pages.filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("a<b>b</b>c<br>d<p>e<p>f</p>g", ["abc d", "e", "f", "g"]),
        (
            "1 < 2 &lt;p&gt; &amp;amp; &#x41;&nbsp;&#" + "9" * 5000 + ";",
            ["1 < 2 <p> &amp; A �"],
        ),
        (
            "<!-- <p>no</p> -->yes<STYLE>p{}</Style ><svg/>too<script>never closed <p>no",
            ["yestoo"],
        ),
        ("<div title='a > b'>x</span></div></div><p class=\"cut", ["x"]),
        ("<pre><span class=comment>kept</span> whole</pre>", ["kept whole"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_gradients_match_finite_differences():
    blocks, labels = zip(*generate_training_examples([], layouts=3))
    batch, labels = PageBatch.of(blocks), np.concatenate(labels)
    network = BlockLabeller()
    rng = np.random.default_rng(0)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        logits = network.logits(batch)
        network.weights[name] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(batch, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_extracts_exact_article_text_from_held_out_pages(pages, labeller):
    def get_expected_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    rows = collect_by_id(
        extract_articles(pages.filter("page_id % 2 = 1"), labeller),
        "html",
        "text",
        id="page_id",
    )
    assert [text for _, text in rows] == [get_expected_text(page) for page, _ in rows]


def test_unseen_layouts_with_and_without_semantic_markup(labeller):
    assert article_texts(
        labeller,
        pa.array([SEMANTIC_MARKUP_PAGE, PLAIN_PAGE, "", "<nav><a>Home</a></nav>"]),
    ).to_pylist() == [
        f"Flood & ferry\n\n{FIRST_PARAGRAPH}\n\nWhat comes next\n\n{SECOND_PARAGRAPH}",
        f"Flood and ferry\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\nThat is all.\n\n{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        "",
        "",
    ]


def test_block_accuracy_on_unseen_layouts(labeller):
    blocks, labels = zip(
        *generate_training_examples([SEMANTIC_MARKUP_PAGE], layouts=200, seed=5)
    )
    assert (
        np.mean((labeller.logits(PageBatch.of(blocks)) > 0) == np.concatenate(labels))
        > 0.95
    )
