"""Test HTML parsing, model gradients and main-text extraction on unseen pages."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanbook.llm import queries
from loanbook.llm.block_labeller import (
    fit_labeller,
    loss_gradients,
    main_text_probabilities,
)
from loanbook.llm.extraction import extract_main_text, train_extractor
from loanbook.llm.html_blocks import parse_blocks
from loanbook.llm.page_examples import label_from_markup, generate_synthetic_examples
from tests.llm.corpus import assert_rows, documents, prose

PARAGRAPHS = [f"{prose(size, size)}." for size in (60, 8, 45)]
# A synthetic news page.
NEWS_HTML = f"""<html><head><title>Daily</title></head><body>
<div id="cookie-banner">We use cookies to improve this site. <button>Accept</button></div>
<header class="site-header"><h1><a href="/">The Daily</a></h1>
  <nav><a href="/a">World</a> <a href="/b">Sport</a></nav></header>
<div class="layout"><article><h1>Ferries &amp; fog</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}
  <div class="ad-slot">Buy two boats and get a third for free.</div>
  <h2>What next</h2><ul><li>Wait<li>Swim</ul><p>{PARAGRAPHS[2]}</p></article>
<section id="comments"><h3>2 comments</h3><div><b>kim</b><p>{prose(50, 1)}.</p></div></section>
<aside><h3>Most read</h3><p>{prose(30, 2)}.</p></aside></div>
<form><label>Your email</label><input><button>Subscribe</button></form>
<footer><p>&copy; The Daily. All rights reserved.</p></footer></body></html>"""
NEWS_TEXT = "Ferries & fog {} {} What next Wait Swim {}".format(*PARAGRAPHS)


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return train_extractor(queries.read(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b>  c\n&lt;d&#62;&nbsp;e<br>f<p>g", ["ab c <d> e", "f", "g"]),
        ('<SCRIPT>x="</p>"</script >a<!-- <p> -->b<style>p{}</style>', ["ab"]),
        ('<div title="1 > 0" class=it\'s>1 < 2</div></div></p>3', ["1 < 2", "3"]),
        ("<svg/>a<svg><text>b</text></svg><my-box>c</my-box>", ["a", "c"]),
        (f"a&#{'9' * 5000};<script>never closed", ["a�"]),
        ('<p>cut <a href="short', ["cut"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_markup_labels_the_article_only():
    blocks, labels = label_from_markup(NEWS_HTML)
    assert (
        " ".join(block.text for block, label in zip(blocks, labels) if label)
        == NEWS_TEXT
    )
    assert label_from_markup("<div>no landmark</div>") is None


def test_gradients_match_finite_differences():
    examples = generate_synthetic_examples(prose(500, 0).split(), 4)
    weights = {
        name: weight.astype(float)
        for name, weight in fit_labeller(examples, steps=3).items()
    }
    labels = np.concatenate([example.labels for example in examples])

    def compute_loss(name, step):
        perturbed_weights = {**weights, name: weights[name] + step}
        probs = main_text_probabilities(
            perturbed_weights, [example.blocks for example in examples]
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradients = loss_gradients(weights, examples)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        step = np.random.default_rng(0).normal(0, 1e-6, gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_diff, rel=1e-4, abs=1e-14
        )


def test_page_context_improves_accuracy_on_unseen_layouts(weights):
    examples = generate_synthetic_examples(prose(5000, 1).split(), 300, seed=99)
    labels = np.concatenate([example.labels for example in examples])
    full_pages = [example.blocks for example in examples]
    single_blocks = [[block] for page in full_pages for block in page]
    predictions = [
        main_text_probabilities(weights, pages) >= 0.5
        for pages in (full_pages, single_blocks)
    ]
    accuracies = [(predicted == labels).mean() for predicted in predictions]
    assert accuracies[0] > 0.97 and accuracies[0] > accuracies[1] + 0.02


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_text(spark, sample_dir), expected)


def test_extracts_main_text_from_edge_case_pages(spark, weights):
    lines = [f"{prose(n % 30 + 1, n)}." for n in range(5000)]
    cases = [
        (1, NEWS_HTML, NEWS_TEXT),
        (1, NEWS_HTML, NEWS_TEXT),
        (
            2,
            NEWS_HTML.replace("<article>", "<div class=post>").replace(
                "</article", "</div"
            ),
            NEWS_TEXT,
        ),
        (
            3,
            f"<body><article><p>{'<p>'.join(lines)}</article><footer>Bye",
            " ".join(lines),
        ),
        (4, f"<body><article>{'<div>' * 20_000}<p>{PARAGRAPHS[0]}", PARAGRAPHS[0]),
        (5, "<body><nav><a>Home</a></nav><footer>Nothing else here.</footer>", ""),
        (6, "", ""),
        (None, None, ""),
    ]
    pages = documents(spark, [case[:2] for case in cases], "page_id", "html")
    result = extract_main_text(pages.selectExpr("*", "1 AS text"), weights)
    assert_rows(result.select("page_id", "html", "text"), cases)


def test_empty_table(spark):
    pages = documents(spark, [], "page_id", "html")
    assert extract_main_text(pages, train_extractor(pages, practice_pages=20)).isEmpty()
