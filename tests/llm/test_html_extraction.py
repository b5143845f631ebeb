"""Tests for HTML block parsing, the decision tree and extraction from unseen layouts. All pages are synthetic."""

import time

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import generate_words, table
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm.decision_tree import DecisionTree
from tickloom.llm.html_examples import generate_example_page
from tickloom.llm.html_extraction import (
    load_default_labelled_blocks,
    extract_main_text,
    fit_block_tree,
    extract_text_blocks,
)
from tickloom.llm.html_features import page_blocks

PAGES_SCHEMA = "page_id bigint, url string, html string"


def text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


TITLE, *BODY = ARTICLE = [text(1, 6), text(2, 70), text(3, 3), text(4, 45), text(5, 12)]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in BODY)
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(6)) + "</ul>"
COMMENTS = "".join(
    f"<div><a href='/u'>reader{n}</a> wrote:<p>{text(10 + n, 60)}</p></div>"
    for n in range(4)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>{TITLE}</h1></header>{PARAGRAPHS}
        <footer>Filed under things</footer></article><section id=comments>{COMMENTS}</section></main>
        <aside><p>{text(6, 50)}</p></aside><footer>{text(7, 30)}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id=topNav>{MENU}</div><div class=cookieBar>{text(6, 40)}</div>
        <div class=post><h1>{TITLE}</h1><p>{BODY[0]}<div class="ad-slot">{text(7, 20)}</div><p>{BODY[1]}<p>{BODY[2]}
        <p>{BODY[3]}</div><div class=comment-list>{COMMENTS}</div><div class=sidebar>{text(8, 80)}</div></div>""",
    "plain": f"""<div>{MENU}</div><div><h1>{TITLE}</h1>{"".join(f"<div>{line}</div>" for line in BODY)}</div>
        <div><h3>More</h3>{MENU}</div><div>{text(6, 12)}</div>""",
    "table": f"""<form><table><tr><td>{MENU}<td><h1>{TITLE}</h1>{"<br><br>".join(BODY)}
        <tr><td>{text(6, 9)}</table></form>""",
    "unmarked comments": f"<div>{MENU}</div><div><div><h1>{TITLE}</h1>{PARAGRAPHS}</div><div>{COMMENTS}</div></div>",
    "unmarked notice": f"""<div><p>{text(6, 35)}</p></div><div><h1>{TITLE}</h1><div class=c4ad9>{PARAGRAPHS}</div></div>
        <div><p>{text(7, 60)}</p></div>""",
    "boxes in the article": f"""<title>Site: {TITLE}</title><header><h1>{TITLE}</h1></header><div class=q1><p>{BODY[0]}
        <div class=q2>{text(6, 25)}</div><p>{BODY[1]}<p>{BODY[2]}<p>{BODY[3]}
        <div class=q3><p>{text(7, 60)}<p>{text(8, 80)}</div></div>""",
    "sections": f"""<div class=w><h2>{TITLE}</h2><section><p>{BODY[0]}</section><section><h3>{BODY[1]}</h3><p>{BODY[2]}
        <blockquote>{BODY[3]}</blockquote></section><div class=s><h3>About</h3><p>{text(6, 30)}</div></div>""",
    "parts": f"""<div>{MENU}</div><div><div class=entry-header><h1>{TITLE}</h1></div>
        <div class=part><p>{BODY[0]}<p>{BODY[1]}</div><div class=x><p>{text(6, 20)}</div>
        <div class=part><p>{BODY[2]}<p>{BODY[3]}</div></div><div><h3>About</h3><p>{text(7, 90)}</div>""",
}


@pytest.fixture(scope="module")
def tree(spark) -> DecisionTree:
    return fit_block_tree(load_default_labelled_blocks(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <b>bo</B>ld\n\t one<BR>two</p> loose ", ["a bold one", "two", "loose"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&nosuch; 1 < 2 <3",
            ["<b> &amp; é😀 &nosuch; 1 < 2 <3"],
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["� A"]),
        (
            '<title>t</title><script>x="</p><p>no"</SCRIPT >a<style>p{}</style><!-- <p>no -->b<![bogus[ x ]]>c',
            ["abc"],
        ),
        ("<p title='a>b' x=\"'>\">a</p></div></p>b<script>never closed", ["a", "b"]),
        (
            'a<span hidden>no</span> <svg/>b<svg><path/><text>no</text></svg><p style="display: none">no',
            ["a b"],
        ),
        (
            "<select><option>no<option>no</select><button>no</button>a<p class='cut",
            ["a"],
        ),
    ],
)
def test_page_blocks_extracts_visible_text(page, blocks):
    assert page_blocks(page)[0] == blocks


@pytest.mark.parametrize(
    "unit", '<div>|</div>|<|<a |<a x="|<!--|<script|<p a=b |&#1|<li>x<ul>'.split("|")
)
def test_pathological_html_parses_in_linear_time(unit):
    start_time = time.process_time()
    page_blocks("<div>" * 1000 + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).random((2000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        np.mean(
            DecisionTree.fit(features[:1000], labels[:1000]).predict(features[1000:])
            == labels[1000:]
        )
        > 0.98
    )


def test_accuracy_on_held_out_example_pages(tree):
    pages = [page_blocks(generate_example_page(seed)) for seed in range(10_000, 10_300)]
    labels = [block.startswith("keep") for blocks, _ in pages for block in blocks]
    assert (
        np.mean(
            tree.predict(np.concatenate([features for _, features in pages])) == labels
        )
        > 0.97
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(tree, layout):
    blocks, features = page_blocks(LAYOUTS[layout])
    assert [
        block for block, is_content in zip(blocks, tree.predict(features)) if is_content
    ] == ARTICLE


def test_extraction_handles_empty_duplicate_and_long_pages(spark, tree):
    paragraphs = [text(seed, 40) + " 😀" for seed in range(4000)]
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (4, "u", "<article><p>" + "<p>".join(paragraphs)),
    ]
    rows += [(None, "u", LAYOUTS["semantic"])] * 2
    expected = [(None, "\n".join(ARTICLE))] * 2 + [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join(paragraphs)),
    ]
    extracted_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), tree)
    assert collect_sorted_values(extracted_df, "page_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    assert collect_rows(extract_main_text(table(spark, [], PAGES_SCHEMA), tree)) == []


def test_fits_tree_on_custom_labels(spark):
    pages_df = table(
        spark,
        [(n, "u", f"<p>{text(n, 3)}<p>{text(n, 30)}") for n in range(20)]
        + [(20, "u", None)],
        PAGES_SCHEMA,
    )
    labelled_df = extract_text_blocks(pages_df).withColumn(
        "content", when(col("page_id") > 1, col("position") == 0)
    )
    extracted_df = extract_main_text(pages_df, fit_block_tree(labelled_df))
    assert collect_sorted_values(extracted_df, "text") == sorted(
        ["", *(text(n, 3) for n in range(20))]
    )
    assert (
        fit_block_tree(labelled_df.limit(0))
        .predict(page_blocks("<nav>any</nav>")[1])
        .all()
    )
