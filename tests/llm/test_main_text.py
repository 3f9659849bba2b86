"""Tests for main text extraction. All HTML pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.llm.html_blocks import split_page
from lanewise.llm.main_text import (
    DEFAULT_WEIGHTS,
    fit_block_weights,
    extract_main_text,
    with_main_text,
)
from lanewise.llm.min_cut import find_min_cut_source_side
from tests.llm.corpus import table

FIRST_PARAGRAPH = "The river rose for three days, and the lower town was cleared on the fourth morning."
SECOND_PARAGRAPH = "Engineers say that the old dam held, although nobody had inspected it for a decade."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nNo.\n\n{SECOND_PARAGRAPH}"
COMMENT_TEXT = (
    "I have lived here all my life, and I have never seen anything like it, believe me. "
    * 4
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
TEASER_HTML = "<article><p>Read about the drought.</p></article>"
MALFORMED_HTML_FRAGMENTS = "<p> </p> <li> <td> <a> </a> <br> <svg> <ad-x> </ad-x> <h1> <div <![ <!-- > &# x &".split()

LAYOUTS = {
    "semantic": (
        f"<header><h1>Daily</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
        f"<aside><p>{COMMENT_TEXT}</p></aside></main><footer>© Daily</footer>"
    ),
    "classes": (
        f"<div id=cookieNotice>{COMMENT_TEXT}</div><div class='post-body'>{ARTICLE_HTML}</div>"
        f"<div class=comments><article class=content><p>{COMMENT_TEXT}</p></article></div>"
    ),
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>© 2020 Daily. Imprint.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Webmaster</table>",
    "in a form": f"<form><div class=has-sidebar><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "misleading wrapper": (
        f"<header><h1>Daily</h1></header><div class=with-sidebar><div>{ARTICLE_HTML}</div></div>"
        f"<div id=comments><p>{COMMENT_TEXT}</p></div>"
    ),
    "interrupted": (
        f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>Buy boots today.</div>"
        f"<p>No.<form><label>Your address</label></form><p>{SECOND_PARAGRAPH}</p>{NAV_LINKS_HTML}"
        f"<section id=comments><p>{COMMENT_TEXT}</p></section></article>"
    ),
    "teasers": f"{TEASER_HTML}<hr><article>{ARTICLE_HTML}</article>",
    "teaser beside a named story": f"<div class=post>{ARTICLE_HTML}</div>{TEASER_HTML}",
    "teaser beside main": f"<main>{ARTICLE_HTML}</main><div>{TEASER_HTML}</div>",
    "teaser beside an unmarked story": f"<div><div>{ARTICLE_HTML}</div></div><div>{TEASER_HTML}</div>",
    "in two parts": (
        f"<div class=content><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div class=ad>Buy boots.</div>"
        f"<div class=content><p>No.</p><p>{SECOND_PARAGRAPH}</p></div>"
    ),
    "inline adverts": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><span class=advert>Buy boots today.</span>"
        f"<p>No.</p> <ins class=ads>Buy hats.</ins><p>{SECOND_PARAGRAPH}</p></article>"
    ),
    "custom element": f"<article>{ARTICLE_HTML}<comment-list><p>{COMMENT_TEXT}</p></comment-list></article>",
    "unseen": f"<title>t</title><script>x='</p>'</script>{ARTICLE_HTML}<p hidden>a</p><!-- <p>b --><![x]>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post has-comments'>{}</article>",
        "<header><h1>Daily</h1></header><div class=with-sidebar><article>{}</article></div>",
    ],
)
def test_extracts_article_with_h2_title_despite_misleading_class_name(page):
    assert (
        extract_main_text(page.format(ARTICLE_HTML.replace("h1", "h2")))
        == EXPECTED_TEXT
    )


def test_prefers_short_or_empty_article_over_related_articles():
    related_html = f"<div class=related><article><h2>Drought</h2><p>{COMMENT_TEXT}</p></article></div>"
    assert (
        extract_main_text(f"<article><h1>Flood</h1><p>No.</p></article>{related_html}")
        == "Flood\n\nNo."
    )
    assert extract_main_text(f"<article></article>{related_html}") == ""


def test_keeps_inline_text_and_code_with_boilerplate_class_names():
    html = "<article><p><span class=search-hit>Rivers</span> rise.</p>"
    html += "<div>Dams <span class=notice>hold</span> them.</div>"
    html += "<pre><div><span class=comment># in metres</span></div></pre></article>"
    assert extract_main_text(html) == "Rivers rise.\n\nDams hold them.\n\n# in metres"


def test_handles_html_entities_whitespace_and_unclosed_tags():
    html = "<article><p><b>A &amp;amp; B&nbsp;&#233;\n c<br>d<br><br>e"
    html += "<p>f<i>g</i> <a href=x>h</a> &lt;i&gt;"
    assert extract_main_text(html) == "A &amp; B é c d\n\ne\n\nfg h <i>"


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminal_weights, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(t) for t, label in zip(terminal_weights, labels) if label != (t > 0)
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert compute_cost(find_min_cut_source_side(terminal_weights, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_returns_string_for_any_malformed_html(fragments):
    assert isinstance(extract_main_text("".join(fragments)), str)


@pytest.mark.parametrize("block", ["p", "li", "td"])
def test_nested_link_closes_enclosing_block(block):
    blocks, _ = split_page(f"<a><{block}>one<a>two<{block}>three")
    assert [parsed_block.text for parsed_block in blocks] == ["one", "two", "three"]


@pytest.mark.parametrize("markup", ["<a href=/ne", "<a ", "<!-- note", "</p"])
def test_drops_truncated_markup(markup):
    for repeats in (1, 20_000):
        assert (
            extract_main_text(f"<article><p>{FIRST_PARAGRAPH}{markup * repeats}")
            == FIRST_PARAGRAPH
        )


@pytest.mark.parametrize("ending", ["1 < 2", "AT&T", "1 <"])
def test_keeps_text_resembling_truncated_markup(ending):
    assert (
        extract_main_text(f"<article><p>{FIRST_PARAGRAPH} {ending}")
        == f"{FIRST_PARAGRAPH} {ending}"
    )


def test_handles_long_deeply_nested_and_malformed_pages():
    assert (
        extract_main_text("<article>" + "<p>Word and word." * 8000).count("\n\n")
        == 7999
    )
    assert extract_main_text("<div>" * 8000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        extract_main_text(f"<article>{FIRST_PARAGRAPH} &#{'1' * 5000};")
        == f"{FIRST_PARAGRAPH} \ufffd"
    )


def test_extracts_each_row_independently_with_fitted_weights(spark):
    rows = [
        *enumerate([*LAYOUTS.values(), "", NAV_LINKS_HTML]),
        (0, LAYOUTS["semantic"]),
        (None, None),
    ]
    pages_df = table(spark, "page_id long, html string", rows).withColumn(
        "text", F.lit(1)
    )
    weights = fit_block_weights(pages_df)
    assert weights != DEFAULT_WEIGHTS == fit_block_weights(pages_df.limit(0))
    texts = sorted(row.text for row in with_main_text(pages_df, weights).collect())
    assert texts == [""] * 3 + [EXPECTED_TEXT] * (len(LAYOUTS) + 1)
    assert with_main_text(pages_df.limit(0)).collect() == []
