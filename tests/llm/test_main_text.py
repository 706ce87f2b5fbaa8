"""Test main text extraction on hand-written pages and learned weights on held-out pages. All pages are synthetic."""

import itertools
import random
import re
import time
from html import unescape

import pytest

from glidepath.llm import markup, queries
from glidepath.llm.main_text import (
    TokenWeights,
    article_of,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    generate_weak_labels,
)
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import get_physical_plan, make_random_text

FIRST_PARAGRAPH = "The first paragraph says rather a lot about the matter at hand, and takes its time in doing so."
SECOND_PARAGRAPH = "The second paragraph goes on where the first one stopped, and adds a few details of its own."
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 5 + "</ul>"
BODY = f"<h1>Headline</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Headline\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"

PAGES = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{SECOND_PARAGRAPH}</aside></main>"
    f"<footer>{FIRST_PARAGRAPH}</footer>",
    "classes": f"<div id=siteHeader>Site</div><div class='cookie-notice'>{SECOND_PARAGRAPH}</div><div class='post'>{BODY}</div>"
    f"<div id=comments>{f'<div><p>{FIRST_PARAGRAPH}</p></div>' * 9}</div>",
    "no hints": f"<div><div>{MENU}</div><div>{BODY}</div>"
    f"<div><div>{MENU}</div><div>All rights reserved</div></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td><a href=/>Home</a> | <a href=/>About</a></table>",
    "insets": f"<article><header><h1>Headline</h1></header><div class=share>Share</div><p>{FIRST_PARAGRAPH}<p class=ad>Buy now"
    f"<form><label>Mail</label><input></form><p hidden>Not shown<p>{SECOND_PARAGRAPH}</article>",
    "wrapped": f"<body class='nav-open'><form id=page>"
    f"<div class='content-sidebar-wrap'>{BODY}<nav>Up</nav></div></form>",
    "scripts": f"<title>Title</title><script>var a = '</p><p>{FIRST_PARAGRAPH}';</script><!-- <p>{SECOND_PARAGRAPH} --><style>p>a {{}}</style>"
    f"<DIV title='a > b'>{BODY}</DIV><script>never closed {FIRST_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def crawl_weights(spark, data_dir):
    return fit_token_weights(
        generate_weak_labels(queries.read_table(spark, data_dir, "pages"))
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 12))]
        spans = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
        assert sum(scores[find_max_subarray(scores)]) == max(
            sum(scores[start:end]) for start, end in spans
        )
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(crawl_weights, layout):
    assert article_of(PAGES[layout], crawl_weights.scores()) == ARTICLE
    assert article_of(PAGES[layout], TokenWeights().scores()) == ARTICLE


def test_splits_blocks_decodes_entities_and_collapses_whitespace(crawl_weights):
    page = f"<article><h2 id=comments>A&amp;B</h2>\n<p><a href=x>It</a> is <b>bo</b>ld,&nbsp;\t1 < 2<br>"
    page += f"&#x20AC;&lt;p&gt; {FIRST_PARAGRAPH}<ul><li>one<li>two</ul><p>End <a href=y>here</a></article>"
    expected_blocks = [
        "A&B",
        f"It is bold, 1 < 2 €<p> {FIRST_PARAGRAPH}",
        "one",
        "two",
        "End here",
    ]
    assert article_of(page, crawl_weights.scores()) == "\n\n".join(expected_blocks)


def test_words_score_positive_and_tags_negative(crawl_weights):
    assert {
        token_type for token_type, score in crawl_weights.scores().items() if score >= 0
    } == {markup.WORDS, markup.LINK_WORDS}


def test_fitted_weights_outperform_defaults_on_held_out_pages(spark):
    rng = random.Random(2)

    def make_labelled_page():
        paragraphs = [make_random_text(rng, 30) for _ in range(3)]
        teasers = "".join(
            f"<dl><dt>{make_random_text(rng, 3)}</dt><dd>{make_random_text(rng, 12)}</dd></dl>"
            for _ in range(4)
        )
        return "".join(
            f"<p>{text}</p>" for text in paragraphs
        ) + f"<div>More</div>{teasers}", "\n\n".join(paragraphs)

    invalid_rows = [
        (None, "label"),
        ("<p>page</p>", None),
        ("<p>page</p>", "not in it"),
    ]
    training_rows = [make_labelled_page() for _ in range(50)] + invalid_rows
    weights = fit_token_weights(
        create_literal_df(spark, training_rows, "html string, main_text string")
    )
    held_out = [make_labelled_page() for _ in range(20)]
    assert not any(
        article_of(html, TokenWeights().scores()) == text for html, text in held_out
    )
    assert all(article_of(html, weights.scores()) == text for html, text in held_out)


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a b='",
        "<div>",
        "<b></i>",
        "<!--",
        "<nav><main>",
        "&#9",
        "9",
        "<p =\"<p ='",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    article_of("&#" + unit * 50_000, TokenWeights().scores())
    assert time.process_time() - start_time < 3


def test_handles_edge_case_inputs(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    pages = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "<nav>Only a menu</nav>"),
        (4, "u", long_page),
    ]
    pages_df = create_literal_df(
        spark,
        pages + [(None, "u", "bare text")] * 2,
        "page_id bigint, url string, html string",
    )
    extracted_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text"), TokenWeights(), keep=["page_id", "text"]
    )
    expected = [
        "bare text",
        "bare text",
        "",
        "",
        "",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert [row.text for row in extracted_df.orderBy("page_id").collect()] == expected
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert (
        extract_main_text(
            pages_df.limit(0),
            fit_token_weights(generate_weak_labels(pages_df.limit(0))),
        ).collect()
        == []
    )


def test_page_texts_query_matches_article_elements(spark, data_dir):
    def extract_expected_article(html):
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = queries.read_table(spark, data_dir, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_expected_article(page.html), len(text))
        for page in pages
    ]
    assert sorted(map(tuple, queries.page_texts(spark, data_dir).collect())) == sorted(
        expected
    )
