"""Tests for HTML parsing, the LSTM and main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from foldfit.llm import queries
from foldfit.llm.html_blocks import parse_blocks
from foldfit.llm.html_extraction import (
    extract_main_text,
    extract_page_texts,
    starter_labeller,
    train_labeller,
)
from foldfit.llm.lstm import TokenBags, ForwardPass, SequenceBatch, initialize_weights
from foldfit.llm.starter_pages import generate_synthetic_pages
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import generate_text, create_test_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

NEWS_PAGE = """<!doctype html><html><head><title>Otters | Daily Example</title></head>
<body class="has-sidebar">
<div id="cookie-bar">This site stores small files. <button>OK</button></div>
<header><h1>Daily Example</h1><nav><a href="/">Front</a> <a href="/w">World</a></nav></header>
<main><article><h1>Otters  return</h1>
<p>After forty years, otters were seen in the <a href="/river">river</a> again, said Tom &amp; Ann.
<div class="ad-slot">Lose weight with this one trick</div>
<h2>Why now?</h2><ul><li>Cleaner water<li>More fish</ul><p>The count goes on in May.</article>
<section id="comments"><h3>2 comments</h3>
<article><p>What lovely news, thanks for writing it up.</p>
</article></section><aside><p>Our weather service has moved to a new page.</p></aside></main>
<form><label>Get our letter</label><input name="mail"></form>
<footer>&copy; Daily Example</footer>"""
NEWS_TEXT = """Otters return
After forty years, otters were seen in the river again, said Tom & Ann.
Why now?
Cleaner water
More fish
The count goes on in May."""


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> <i>c</i><br>d\n\te&nbsp; f</p>g", ["ab c d e f", "g"]),
        (
            "<P title='x > y'>&lt;b&gt; &amp;amp; &#x1F642; 1 < 2",
            ["<b> &amp; 🙂 1 < 2"],
        ),
        ('a<script>x = "</p>"</script><style>p {}</style><!-- <p>no</p> -->b', ["ab"]),
        ("<p>a<svg/>b<button>no</button><noscript>no</noscript></span></p>", ["ab"]),
        ('<p hidden>no<p style="display: none">no<p class="a hidden b">kept', ["kept"]),
        ("kept<script>never closed <p>no", ["kept"]),
        ('kept<a href="never closed', ["kept"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="endless reference"),
        pytest.param(
            "<div><b>" * 30_000 + "deep" + "</i>" * 30_000, ["deep"], id="deep"
        ),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


def test_omitted_end_tags_do_not_leak_into_later_paths():
    page = '<ul id="topNav"><li class="ad"><b>a<li>b</ul><p class=x><i>c<div>d'
    paths = [block.leaves[0].path - {"html"} for block in parse_blocks(page)]
    assert paths[1:] == [{"ul", ".top", ".nav", "li"}, {"p", ".x", "i"}, {"div"}]
    assert [block[2:] for block in parse_blocks(page)] == [
        (0, 2),
        (1, 1),
        (2, 1),
        (1, 1),
    ]


def _make_random_network():
    rng = np.random.default_rng(0)
    initial_weights = initialize_weights(5, 5, 2, seed=0, width=2, hidden=3)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    bags = [TokenBags(rng.integers(5, size=16), np.full(8, 2)) for _ in range(2)]
    return weights, SequenceBatch(
        np.array([3, 0, 1, 4]), *bags, rng.normal(size=(8, 2))
    )


def test_gradients_match_finite_differences():
    (weights, sequences), labels = _make_random_network(), np.arange(8) % 3 == 0

    def compute_loss():
        return np.logaddexp(
            0, np.where(labels, -1, 1) * ForwardPass(weights, sequences).logits
        ).mean()

    for name, gradient in ForwardPass(weights, sequences).gradients(labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            ), name


def test_leaf_features_affect_all_logits_of_their_own_page_only():
    weights, sequences = _make_random_network()
    baseline_logits = ForwardPass(weights, sequences).logits
    sequences.measures[5] += 1
    assert (ForwardPass(weights, sequences).logits != baseline_logits).tolist() == [
        False
    ] * 4 + [True] * 4


def test_held_out_accuracy():
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    is_correct = [
        (block.text in actual.split("\n")) == (block.text in expected.split("\n"))
        for page, expected, actual in zip(
            pages, texts, extract_page_texts(pages, starter_labeller())
        )
        for block in parse_blocks(page)
    ]
    assert np.mean(is_correct) > 0.98


def test_extracts_article_text_from_sample_pages(typical):
    expected = []
    for page in typical.dicts("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    typical.check(queries.page_texts, expected)


def test_handles_edge_case_rows(spark):
    lines = [
        generate_text(100_000, 0),
        *(generate_text(20, seed) for seed in range(1, 3000)),
        "The end 🙂",
    ]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}</article><footer>Legal</footer>"
    cases = [(None, ""), ("", ""), ("<p> <br>", ""), (NEWS_PAGE, NEWS_TEXT)]
    cases += [(long_page, "\n".join(lines))]
    rows = [(i, f"u{i}", *case) for i, case in enumerate(cases)] + [
        (None, None, *cases[3])
    ] * 2
    texts_df = extract_main_text(
        create_test_df(spark, [row[:3] for row in rows], PAGES_SCHEMA),
        starter_labeller(),
    )
    assert_rows_equal(
        collect_rows(texts_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )
    assert not extract_main_text(
        create_test_df(spark, [], PAGES_SCHEMA), starter_labeller()
    ).collect()


def test_labeller_learns_from_sequence_context(spark):
    """Blocks look alike, so only the BEGIN and END markers identify the article."""
    rng, pages = np.random.default_rng(0), []
    for seed in range(0, 12_000, 20):
        lines = [generate_text(3, seed + i) for i in range(12)]
        start, end = sorted(rng.choice(12, 2, replace=False))
        marked_lines = [*lines[:start], "BEGIN", *lines[start:end], "END", *lines[end:]]
        pages.append(("<p>" + "<p>".join(marked_lines), "\n".join(lines[start:end])))
    train_df = create_test_df(
        spark, [*pages[50:], (None, "x"), ("", "")], "html string, text string"
    )
    actual = extract_page_texts(
        [page for page, _ in pages[:50]], train_labeller(train_df, epochs=4)
    )
    assert (
        np.mean([text == expected for text, (_, expected) in zip(actual, pages)]) > 0.8
    )
