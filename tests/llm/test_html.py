"""Tests for main text extraction. All pages, adverts and reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallybrook.llm import queries
from tallybrook.llm.core.documents import read_corpus
from tallybrook.llm.html.blocks import extract_text_blocks
from tallybrook.llm.html.examples import generate_example_blocks
from tallybrook.llm.html.extraction import extract_block_features, extract_text
from tallybrook.llm.html.features import FEATURES, MarkupHint
from tallybrook.llm.html.tree import classify, train_tree
from tests.llm.corpus import random_text
from tests.support import assert_rows_equal, create_df

FIRST = random_text(60, 1)
SECOND = random_text(45, 2)
LAST = random_text(90, 3)
ARTICLE = f"<h1>A headline</h1><p>{FIRST}<p>{SECOND} <a href=/x>a link</a><p>Yes.<p>{LAST}</p>"
MAIN_TEXT = f"A headline\n{FIRST}\n{SECOND} a link\nYes.\n{LAST}"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>Latest news</a><li><a href=/a>About</a></ul>"
ASIDE = random_text(40, "aside")

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><p>We bake cookies.</p>
        <main><article>{ARTICLE}<footer>Filed under things</footer></article>
        <section id=comments><article><p>{ASIDE}</p></article></section></main>
        <aside><article><p>{ASIDE}</p></article></aside>
        <form><p>{ASIDE}</p><textarea><p>typed</textarea><button>Go</button></form>""",
    "classes": f"""<body class=sidebar><div class="wrap has-sidebar"><div id=topMenu>{LINKS}</div>
        <div class=cookie-banner>{ASIDE}</div><div class="post-body">{ARTICLE}
        <div class=ad_slot>{ASIDE}</div><div class=comment-content>{ASIDE}</div></div>
        <div role=complementary>{ASIDE}</div><div class=footer>{ASIDE}</div></div>""",
    "wrapper named after the sidebar": f"""<nav>{LINKS}</nav><div class=content-sidebar-wrap>
        <article>{ARTICLE}<div class=ad>{ASIDE}</div></article>
        <div id=comments><article>{ASIDE}</article></div><aside>{ASIDE}</aside></div>Legal""",
    "article named after its comments": f"""<nav>{LINKS}</nav><main>
        <article class="post comments-open">{ARTICLE}<footer>{ASIDE}</footer></article></main>""",
    "site name marked as content": f"""<header><div class=content><h1>Site</h1><p>Our motto</div>
        </header><nav>{LINKS}</nav><div>{ARTICLE}</div><footer>{ASIDE}</footer>""",
    "teaser with a headline": f"""<article>{ARTICLE}</article>
        <aside><article><h1>Read this too</h1><p>{ASIDE}</p></article></aside>""",
    "one form": f"<form><div class=nav>{LINKS}</div><div id=content>{ARTICLE}</div>Legal</form>",
    "marked surroundings": f"<nav>{LINKS}</nav><div>{ARTICLE}</div><footer>{ASIDE}</footer>",
    "meaningless names": f"""<div class=a>{random_text(12, "notice")}</div><div class=b>{LINKS}</div>
        <div class=c>{ARTICLE}</div><div class=d><div><p>Ann</p><p>{random_text(15, "reply")}</p></div>
        <div><p>Bo</p><p>{random_text(9, "answer")}</p></div></div><div class=e>© A site</div>""",
    "bare table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}</table><div>© A site</div>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(generate_example_blocks(spark))


def create_pages_df(spark, rows):
    return create_df(spark, rows, "page_id bigint, url string, html string")


def test_extracts_articles_from_stored_pages(spark, stored_tables):
    expected = []
    for page_id, url, page in read_corpus(spark, stored_tables, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, stored_tables), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(spark, tree, layout):
    page_df = create_pages_df(spark, [(1, "u", LAYOUTS[layout])])
    assert extract_text(page_df, tree).first().text == MAIN_TEXT


def test_tree_accuracy_on_held_out_blocks(spark, tree):
    held_out_pdf = generate_example_blocks(spark, seed=1).toPandas()
    is_correct = (
        classify(tree, held_out_pdf[list(FEATURES)].to_numpy())
        == held_out_pdf.is_content
    )
    assert np.mean(is_correct) > 0.92


def test_markup_hint_determines_plain_text_label_regardless_of_neighbours(tree):
    word_counts = (0, 1, 5, 30, 500)
    densities = (0, 0.5, 0.8, 1)
    neighbour_grid = word_counts, densities
    blocks = list(
        product(
            word_counts[1:],
            (0, 0.3),
            *neighbour_grid,
            *neighbour_grid,
            densities,
            (0, 1),
        )
    )
    for hint in (
        MarkupHint.IN_FURNITURE,
        MarkupHint.OUTSIDE_ARTICLE,
        MarkupHint.IN_ARTICLE,
    ):
        predictions = classify(tree, np.array([(*block, hint) for block in blocks]))
        assert set(predictions) == {hint is MarkupHint.IN_ARTICLE}


def test_returns_one_result_per_edge_case_row(spark, tree):
    long_text = "\n".join(random_text(50, seed) for seed in range(3000))
    rows = [(1, "u", None), (1, "u", None), (None, None, ""), (2, "u", f"<nav>{LINKS}")]
    rows.append((3, None, "<article><p>" + long_text.replace("\n", "<p>")))
    pages_df = create_pages_df(spark, rows).withColumns(
        {"text": lit(1), "n_chars": lit("other")}
    )

    expected = [
        *((*row[:2], "", 0) for row in rows[:-1]),
        (3, None, long_text, len(long_text)),
    ]
    assert_rows_equal(extract_text(pages_df, tree), expected)
    assert_rows_equal(extract_text(pages_df.limit(0), tree), [])


def test_trains_tree_on_custom_labels(spark):
    pages_df = create_pages_df(
        spark, [(page_id, "u", LAYOUTS["bare table"]) for page_id in range(20)]
    )
    labelled_df = extract_block_features(pages_df).withColumn(
        "is_content", col("link_density") == 1
    )
    menus_df = (
        extract_text(pages_df, train_tree(labelled_df, max_rows=200))
        .select("text")
        .distinct()
    )
    assert_rows_equal(
        menus_df, [("Home\nLatest news\nAbout\nHome\nLatest news\nAbout",)]
    )
    with pytest.raises(ValueError, match="no labelled blocks"):
        train_tree(labelled_df.limit(0))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P>one\n <b>t</b>wo&nbsp;&amp;lt; &#233;&eacute<BR>next",
            ["one two &lt; éé", "next"],
        ),
        ("a < b <3 &nosuch; &#0000000000065;", ["a < b <3 &nosuch; A"]),
        (
            "<a title=\"x>y\" href='>'>link</a><!-- <p>no --><?pi?><![CDATA[no]]>s",
            ["links"],
        ),
        ('<title>t</title><script>"</p><!--"</SCRIPT >x<style>p{}</style>y', ["xy"]),
        (
            "<p hidden>no<p>yes<div style='DISPLAY: none'><p>no</div><svg/>so",
            ["yes", "so"],
        ),
        ("<select><option>no</select></div>kept<script>never closed", ["kept"]),
        ("kept<p class='cut off", ["kept"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(8),
)
def test_strips_markup_and_decodes_html_entities(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<a ", '<a b="', "<!--", "<", "<p><b>", "&"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert extract_text_blocks("<p>start</p>" + piece * 100_000)[0].text == "start"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#;! -ap\n", "<li>", "</a>", "script", "<a href>"])
    )
)
def test_arbitrary_input_yields_trimmed_non_empty_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )
