import html
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartstrata.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    main_text,
    page_texts,
    train_block_classifier,
)
from cartstrata.llm.min_cut import find_source_partition
from cartstrata.sources.scratch import create_small_dataframe
from tests.llm.corpora import prose
from tests.support import to_sorted_tuples

# Synthetic HTML pages.
ONE = prose(1, 36)
TWO = prose(2, 45)
OTHER = prose(3, 54)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}<p>{TWO}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><article>{BODY}</article><aside><p>{OTHER}</aside>",
    f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div>",
    f"<div class='has-sidebar'><div id=content>{BODY}</div><div class=sidebar><p>{OTHER}</div></div>",
    f"<main><article>{BODY}<section id='comments'><article>{OTHER}</article></section></article>",
    f"<form><article>{BODY}<form><p>{OTHER}</p></form></article><p>{OTHER}</p></form>",
    f"<article><header><h1>Title</h1></header>{ONE}<div class='ad-slot'>{OTHER}</div>{TWO}</article>",
    f"<title>T</title><script>'</p>{OTHER}'</script><!-- <p>{OTHER} -->{BODY}<p hidden>{OTHER}",
    f"<div class='cookie_notice'><p>{OTHER}</div><ARTICLE data-x='a>b'>{BODY}<button>Go</button>{MENU}",
    f"<form><div>{MENU}</div><div>{BODY}</div><div class=footer>{OTHER}</div></form>",
    f"<div class='sidebar-left'><div class=content>{BODY}</div><div class=sidebar>{OTHER}</div>",
    f"<nav>{MENU}</nav><article class='post comments-open'>{BODY}<p class=comment>{OTHER}",
    f"{BODY}<div ID=commentList><p>{OTHER}</div>",
    f"<div class=c1>{BODY}</div><div class=c2><h3>1 answer</h3><div><b>Ann</b><p>{OTHER}</div>",
    f"<div>{OTHER}</div><div>{MENU}</div><div>{BODY}</div><div>&copy; {OTHER}</div>",
    f"<table><tr><td>{MENU}<td>{BODY}<td><p>{OTHER}</table>",
    f"<main><article>{BODY}</article><article><h3><a href=/x>More</a></h3><p>{OTHER}</article>",
    f"<main><div>{BODY}</div><div><div><p>{OTHER}</div></div></main>",
    f"<article>{BODY}<video src=x>Cannot be played.</video><ins class=ad>{OTHER}</ins></article>",
]
SPLIT_ARTICLES = [
    f"<div><h1>Title</h1><p>{ONE}</div><div><p>{TWO}<p>{OTHER}</div>",
    f"<div><h1>Title</h1><p>{OTHER}</div><div><div><p>{ONE}</div><div><p>{TWO}</div></div>",
    f"<div class=part>{BODY}</div><div class=part><p>{OTHER}<p>End.</div>",
    f"<div class=part>{BODY}</div><div class=part><p>{OTHER}</div>",
    f"<div>{BODY}</div><section><h2>More</h2><p>{OTHER}</section>",
    f"<div>{BODY}<ul><li>one<li>two<li>three</ul><p>End</div>",
    f"<article><div>{BODY}</div><div><p>{OTHER}</div></article>",
    f"<article>{BODY}</article><article><h1>Second</h1><p>{OTHER}</article>",
    f"<article>{BODY}</article><article><h1>Second</h1><div><p>{ONE}<p>End.</div></article>",
    f"<article>{BODY}<pre><span class=comment># a remark</span></pre></article>",
]
NON_ARTICLE_PAGES = [
    f"<form><h1>Sign in</h1><p>{ONE}</form>",
    f"<div class=main-header><h1>Site</h1>{MENU}</div><div class=footer><p>{ONE}</div>",
    f"<aside><div class=content>{BODY}</div></aside>",
    f"<div hidden><div class=content>{BODY}</div></div>",
]
nodes = st.integers(0, 6)


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(nodes, nodes, st.integers(0, 6)), max_size=14),
)
def test_min_cut_cost_matches_brute_force(terminals, edges):
    def cut_cost(labels):
        unary_cost = sum(
            abs(t) for node, t in enumerate(terminals) if labels[node] != (t > 0)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        )

    source_nodes = find_source_partition(terminals, edges)
    assert cut_cost([n in source_nodes for n in range(7)]) == min(
        map(cut_cost, product([False, True], repeat=7))
    )


@pytest.fixture(scope="module")
def trained(spark, sample):
    return train_block_classifier(spark.read.parquet(f"{sample}/pages.parquet"))


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_removes_boilerplate(page, trained):
    assert trained != PRIOR_WEIGHTS
    assert main_text(page) == main_text(page, trained) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize("story", SPLIT_ARTICLES, ids=range(len(SPLIT_ARTICLES)))
def test_extracts_full_article_split_across_elements(story, trained):
    page = f"<div>{MENU}</div>{story}"
    expected = "\n".join(filter(None, re.split("<[^>]*>", story)))
    assert main_text(page) == main_text(page, trained) == expected


@pytest.mark.parametrize("page", NON_ARTICLE_PAGES, ids=range(len(NON_ARTICLE_PAGES)))
def test_non_article_page_returns_empty_text(page):
    assert main_text(page) == ""


def test_ambiguous_block_is_classified_by_adjacent_blocks():
    ambiguous_block = "<div>Short remark</div>"
    assert main_text(f"<div>{ambiguous_block}</div>") == ""
    assert (
        main_text(f"<p>{ONE}</p>{ambiguous_block}<p>{TWO}</p>")
        == f"{ONE}\nShort remark\n{TWO}"
    )


def test_normalizes_entities_inline_markup_and_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;\n\tun<b>bro</b>ken<br>1 < 2 &#233;&#x1F600; </p></div>x"
    assert main_text(page) == "a&b <p> unbroken 1 < 2 é\U0001f600\nx"


@given(
    st.lists(
        st.sampled_from([*"<>/='\" a!-&", "<p>", "</div>", "<div", "<svg", "<!--"])
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = to_sorted_tuples(pq.read_table(f"{sample}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(page_texts(spark, sample)) == expected


def test_training_aggregates_blocks_before_collecting(spark, monkeypatch):
    page = f"<nav>{MENU}</nav><article>" + f"<p>{ONE}" * 2_000
    pages_df = create_small_dataframe(
        spark, [(n, page) for n in range(5)], "page_id long, html string"
    )
    collected_tables = []
    original_to_arrow = type(pages_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(pages_df), "toArrow", spy_to_arrow)
    assert train_block_classifier(pages_df) != PRIOR_WEIGHTS
    assert [sorted(table["count"].to_pylist()) for table in collected_tables] == [
        [20, 10_000]
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = f"<p>{ONE}</p>" * 20_000 + MENU
    nested_page = "<div>" * 50_000 + f"<p>{ONE}"
    rows = [
        (None, None, "x"),
        (1, "", None),
        (2, long_page, "x"),
        (3, nested_page, "x"),
        (3, nested_page, "x"),
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, html string, text string"
    )
    actual = to_sorted_tuples(
        extract_main_text(pages_df, train_block_classifier(pages_df))
    )
    expected_texts = ["", "", "\n".join([ONE] * 20_000), ONE, ONE]
    assert actual == [
        (row[0], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert train_block_classifier(pages_df.limit(0)) == PRIOR_WEIGHTS
    assert extract_main_text(pages_df.limit(0)).isEmpty()
