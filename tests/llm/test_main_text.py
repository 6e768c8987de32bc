"""Tests for main-text extraction. The pages defined here, including malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm.main_text import (
    extract_main_text,
    extract_page,
    gaussian_smooth,
    two_means_threshold,
)
from tallyfit.llm.queries import page_texts
from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

BLOCKS = [
    "A headline",
    generate_text(60, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(25, 3),
    "The end.",
]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
PARTS = {
    "headline": f"<h1>{BLOCKS[0]}</h1>",
    "paragraphs": "\n".join(PARAGRAPHS),
    "opening": "".join(PARAGRAPHS[:2]),
    "closing": "".join(PARAGRAPHS[2:]),
    "unclosed": "".join(f"<P>{block}" for block in BLOCKS[1:]),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "wrapped": "".join(f"<div>{paragraph}</div>" for paragraph in PARAGRAPHS),
    "cells": f"<table><tr><td>{BLOCKS[3]}<td>{BLOCKS[4]}<tr><td>{BLOCKS[5]}</table>",
    "breaks": "<br><br>".join(BLOCKS[1:]),
    "menu": "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in generate_text(8, 4).split()
    )
    + "</ul>",
    "aside": generate_text(25, 5),
    "comments": "".join(
        f'<div><a href="/u">user</a><p>{generate_text(70, seed)}</p></div>'
        for seed in range(6, 12)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{headline}</header>{opening}"
    "<aside>{aside}</aside>{closing}<footer>{aside}</footer></article><section>{comments}</section></main>",
    "named": '<div id="cookieNotice">{aside}</div><div class="page has-sidebar"><div class="post">{headline}{opening}'
    '<div class="ad-slot">{aside}</div>{closing}<div id="comments">{comments}</div></div></div>',
    "unnamed": "<div>{menu}</div><div>{aside}</div><div><div>{headline}{paragraphs}</div><div>{comments}</div></div>"
    "<div>{menu}<p>{aside}</p></div>",
    "flat": "<div>{menu}</div><div>{aside}</div>{headline}{paragraphs}<div>{menu}</div><div>{aside}</div>",
    "table": "<table><tr><td>{menu}<td>{headline}{breaks}<td>{menu}{aside}<tr><td>{aside}</table>",
    "divs": "<div>{menu}</div><div>{headline}{divs}</div><div>{menu}</div>",
    "wrapped": "<div>{menu}</div><div>{headline}{wrapped}</div><div><p>{aside}</p></div>",
    "halves": "<div>{menu}</div><div>{headline}<div>{opening}</div><div>{closing}</div></div><div>{comments}</div>",
    "closing table": '<div>{menu}</div><div class="story"><header>{headline}</header>{opening}{cells}</div>{aside}',
    "titled": "<title>A headline | Site</title><div><h1>Site</h1><p>{aside}</p><p>{aside}</p>{menu}</div>"
    "<div><h2>A headline</h2>{paragraphs}</div>",
    "sections": "<div>{menu}</div>{headline}<section>{opening}</section><div>{menu}</div><section>{closing}</section>",
    "wrapping form": "<form><div>{menu}</div><div>{headline}{paragraphs}</div><form>{aside}<input></form></form>",
    "unclosed": "<head><title>{aside}</title><body><nav>{menu}</nav></span><div>{headline}{unclosed}",
    "hidden": "<article>{headline}<p hidden>{aside}<div style='display: none'>{aside}</div>{paragraphs}"
    "<script>'<p>{aside}</p>'</script><!-- {aside} --><noscript><p>{aside}</p></noscript></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page(LAYOUTS[layout].format(**PARTS)).split("\n") == BLOCKS


@pytest.mark.parametrize("n_first", [2, 5])
@pytest.mark.parametrize(
    "layout",
    [
        '{headline}<div class="part-1">{first}</div><div class="part-2">{second}</div><div><p>{aside}</p></div>',
        '<div class="part-1">{headline}{first}</div><div class="part-2">{second}</div><div>{comments}</div>',
        '<div>{headline}<div class="lead">{first}</div><div class="ad">{aside}</div><section>{second}</section></div>',
        '{headline}<div><div class="lead">{first}</div></div><div><div class="rest">{second}</div></div>',
        '{headline}<div class="lead">{first}</div><div class="rest">{second}</div><div><h1>Other</h1>{opening}</div>',
        '<div class="col-8">{headline}{first}{second}</div><div class="col-4"><p>{aside}<p>{aside}</div>',
    ],
)
def test_extracts_full_body_split_across_differently_named_blocks(layout, n_first):
    body = [generate_text(60, seed) for seed in range(20, 27)]
    first, second = (
        "".join(f"<p>{text}</p>" for text in part)
        for part in (body[:n_first], body[n_first:])
    )
    page = ("<div>{menu}</div>" + layout).format(first=first, second=second, **PARTS)
    assert extract_page(page).split("\n") == [BLOCKS[0], *body]


def test_handles_inline_markup_entities_and_whitespace():
    page = "<p> caf&eacute;&nbsp;&amp;\n <b>bo</b>ld <a href=x>link</a> &lt;p&gt; &#x1F389;</p><ul><li>one<li>two</ul>"
    assert (
        extract_page(f"<article>{page}</article>")
        == "café & bold link <p> 🎉\none\ntwo"
    )


def test_prefers_short_article_over_longer_trailing_text():
    page = "<div><h1>A headline</h1><p>{aside}</p></div><div><p>{aside}<p>{aside}<p>{aside}</div>".format(
        **PARTS
    )
    assert extract_page(page) == f"A headline\n{PARTS['aside']}"


def test_page_without_article_returns_empty_text():
    assert (
        extract_page(
            "<div>{menu}</div><form>{aside}</form><footer>{aside}</footer>".format(
                **PARTS
            )
        )
        == ""
    )


def test_smoothing_and_threshold():
    np.testing.assert_allclose(gaussian_smooth(np.full(3, 2.0), 1.0), 2.0)
    np.testing.assert_allclose(
        gaussian_smooth(np.eye(15)[7], 1.0)[6:9], [0.242, 0.399, 0.242], atol=1e-3
    )
    assert two_means_threshold(np.array([9.0, 0, 1, 7, 2, 8])) == 7


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a|href=x> </a> <li> <td> <tr> <h1> </h1> <article> </article> <nav> <svg> <br/> "
            "<form> <main> <script> <![x[ <!-- <? </> < > &# &#1114112; word some|longer|text".split()
        )
    )
)
def test_malformed_markup_yields_clean_lines(fragments):
    text = extract_page("".join(fragments).replace("|", " "))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    expected = [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("plain", "plain"),
        ("<div>" * 20_000 + long_text, long_text),
    ]
    expected.append((f"<p>a &#{'9' * 5000}; b</p>", "a \ufffd b"))
    rows = [(page, "old") for page, _ in expected]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "html string, text string")
    )
    result = extract_main_text(pages)
    assert result.columns == pages.columns and "Exchange" not in get_physical_plan(
        result
    )
    assert [(row.html, row.text) for row in result.collect()] == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in read_sample_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, page_texts(spark, sample).collect())) == sorted(expected)
