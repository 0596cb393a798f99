"""Test main-text extraction on synthetic pages whose layouts the model was not trained on."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from railtide.llm import queries
from railtide.llm.boosted_trees import BoostedTrees
from railtide.llm.dom import Blocks
from railtide.llm.dom_features import compute_node_features
from railtide.llm.extraction import (
    generate_synthetic_pages,
    decode,
    extract_main_text,
    fit_block_model,
)
from tests.llm.samples import prose

TITLE = prose(6, "title")
FIRST = prose(70, 1)
SECOND = prose(45, 2)
THIRD = prose(30, 3)
MENU = "".join(
    f'<li><a href="/{word}">{word}</a></li>'
    for word in ("Home", "World", "Sport", "About us")
)
ARTICLE = [TITLE, FIRST, SECOND, THIRD]

LAYOUTS = {
    "news": (
        f"""<!DOCTYPE html><html><head><title>{TITLE} - The Daily</title></head><body class="has-sidebar">
        <div id="cookieBanner"><p>{prose(30, "cookies")}</p><button>Accept</button></div>
        <header><h1><a href="/">The Daily</a></h1><nav><ul>{MENU}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1><p class="byline">By A. Writer</p></header><p>{FIRST}</p>
        <div class="ad-slot">{prose(14, "buy")}</div><h2>More</h2><p>{SECOND}</p><ul><li>one<li>two things</ul>
        <blockquote>{THIRD}</blockquote><div class="share"><a href="/m">Mail</a> <a href="/p">Print</a></div></article>
        <section id="comments"><h2>2 comments</h2><article><b>ann</b><p>{prose(150, "c1")}</p></article>
        <article><b>bob</b><p>{prose(90, "c2")}</p></article><form><label>Reply</label><textarea>x</textarea></form>
        </section></main><aside><h3>About</h3><p>{prose(50, "about")}</p></aside><footer>&copy; The Daily</footer>""",
        [TITLE, FIRST, "More", SECOND, "one", "two things", THIRD],
    ),
    "blog of boxes": (
        f"""<title>My blog</title><div id="wrapper"><div id="masthead"><h1>My blog</h1><p>{prose(8, "motto")}</p></div>
        <ul class="mainMenu">{MENU}</ul><div id="primary"><div class="post hentry"><h2>{TITLE}</h2>
        <div class="entry-content"><p>{FIRST}<p>{SECOND}<p>{THIRD}</div></div><ol class="commentlist">
        <li><cite>ann</cite><p>{prose(120, "c3")}</p></li></ol></div><div id="sidebar"><div class="widget">
        <p>{prose(60, "widget")}</p></div></div><div id="footer"><p>{prose(20, "small print")}</p></div></div>""",
        ARTICLE,
    ),
    "one large form": (
        f"""<title>{TITLE}</title><form id="page"><input type="hidden"><div class="nav"><ul>{MENU}</ul></div>
        <div class="content"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></div>
        <div class="footer">{prose(12, "rights")}</div></form>""",
        ARTICLE,
    ),
    "table without names": (
        f"""<TITLE>{TITLE}</TITLE><TABLE><TR><TD><UL>{MENU}</UL><TD><H1>{TITLE}</H1>{FIRST}<BR><BR>{SECOND}<BR><BR>
        {THIRD}</TABLE><CENTER><A HREF=/>Home</A> | <A HREF=/mail>Write to us</A></CENTER>""",
        ARTICLE,
    ),
    "boxes without names": (
        f"""<title>{TITLE}</title><div class="a1"><ul>{MENU}</ul></div><div class="a2"><div class="b7"><h1>{TITLE}</h1>
        <p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></div><div class="b9"><h3>Read next</h3><ul>{MENU}</ul></div></div>
        <div class="z">{prose(9, "rights")} <a href="/">Terms</a></div>""",
        ARTICLE,
    ),
    "prose all around, without names": (
        f"""<title>{TITLE}</title><div class="k"><p>{prose(30, "cookies")}</p><button>OK</button></div>
        <div class="q">The Daily</div><div><ul>{MENU}</ul></div><div><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}
        </div><div><h3>Replies</h3><div><b>ann</b><p>{prose(60, "c4")}</div><div><b>bob</b><p>{prose(40, "c5")}</div>
        </div><div class="z"><p>{prose(20, "rights")}</p></div>""",
        ARTICLE,
    ),
    "nothing but text": (
        f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>",
        ARTICLE,
    ),
    "no article": (
        f"<nav><ul>{MENU}</ul></nav><footer>{prose(9, 'rights')}</footer>",
        [],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_block_model(spark.createDataFrame([], "html string"))


def run_extraction(spark, model, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "'mine' AS text", "'mine' AS label"), model
    )
    assert result_df.columns == [
        "page_id",
        "html",
        "label",
        "text",
        "n_blocks",
        "n_kept_blocks",
    ]
    return [row.text for row in sorted(result_df.collect())]


def test_extracts_articles_from_handwritten_layouts(spark, model):
    texts = run_extraction(spark, model, [markup for markup, _ in LAYOUTS.values()])
    assert dict(zip(LAYOUTS, texts)) == {
        name: "\n".join(blocks) for name, (_, blocks) in LAYOUTS.items()
    }


def test_block_precision_and_recall_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_synthetic_pages(spark, 500, first_seed=10**6), model
    ).collect()
    pairs = [
        (set(row.text.split("\n")), set(row.main_text.split("\n"))) for row in rows
    ]
    true_positives = sum(len(predicted & expected) for predicted, expected in pairs)
    assert true_positives / sum(len(predicted) for predicted, _ in pairs) > 0.97
    assert true_positives / sum(len(expected) for _, expected in pairs) > 0.97
    assert np.mean([row.text == row.main_text for row in rows]) > 0.85


def test_handles_edge_case_pages(spark, model):
    lines = [prose(40, seed) for seed in range(3000)]
    long_page = f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{''.join(f'<p>{line}' for line in lines)}</article>"
    nested_page = f"<article><h1>{TITLE}</h1>{'<div>' * 5000}<p>{FIRST}"
    pages = [
        None,
        "",
        " \n",
        f"{FIRST} <",
        "<script>alert(1)",
        long_page,
        long_page,
        nested_page,
    ]
    expected = [
        "",
        "",
        "",
        f"{FIRST} <",
        "",
        *["\n".join([TITLE, *lines])] * 2,
        f"{TITLE}\n{FIRST}",
    ]
    assert run_extraction(spark, model, pages) == expected


def test_model_learns_from_main_text_labels(spark):
    """These pages label the footer as the main text, the opposite of a typical page."""
    rows = [
        (f"<article><h1>{TITLE}</h1>{prose(n, n)}</article><footer>No. {n}", f"No. {n}")
        for n in range(40)
    ]
    footer_model = fit_block_model(
        spark.createDataFrame(rows[:30], "html string, main_text string"),
        n_layouts=0,
        n_trees=2,
    )
    assert run_extraction(spark, footer_model, [markup for markup, _ in rows[30:]]) == [
        text for _, text in rows[30:]
    ]


def test_page_texts_query_extracts_sample_articles(spark, medium_data):
    def extract_article(markup):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page in pages
        for text in [extract_article(page["html"])]
    ]
    assert sorted(
        map(tuple, queries.page_texts(spark, medium_data).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy 1 < 2 &nope;",
            ["a &lt; b é😀 © 1 < 2 &nope;"],
        ),
        (
            "<p>un<b>bro</b>ken\n\t<i>and <p>open</b>ed</i></span>",
            ["unbroken and", "opened"],
        ),
        (
            "<div>loose<p>inner</p>tail<br>next</div></p>end",
            ["loose", "inner", "tail", "next", "end"],
        ),
        (
            '<script>a = "</p><p>"</SCRIPT ><style>p {}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            '<p hidden>a<p style="DISPLAY: none">b<p>c<svg><text>d</text></svg><select><option>e</select>f',
            ["cf"],
        ),
        ("\ufeff<?xml?><![if x]><svg/><title>t</title>a<!-- never closed <p>b", ["a"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_markup_into_blocks(markup, blocks):
    assert [text for text in Blocks.parse([markup]).texts if text] == blocks


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p>,</p>,<div>,</div>,<li>,<td>,<nav>,<a href>,</a>,<br>,<,x".split(
                    ","
                )
            )
        )
    )
)
def test_malformed_html_yields_valid_trees_and_batch_independent_features(
    page_fragments,
):
    pages = ["", *map("".join, page_fragments)]
    blocks = Blocks.parse(pages)
    node_ids = np.arange(len(blocks.texts))
    assert (
        (blocks.parent <= node_ids)
        & (node_ids < blocks.end)
        & (blocks.end <= blocks.end[blocks.parent])
    ).all()
    assert (
        compute_node_features(blocks)
        == np.hstack([compute_node_features(Blocks.parse([page])) for page in pages])
    ).all()


@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_maximizes_log_odds_under_parent_constraint(nodes):
    parents = np.array([min(parent, node) for node, (parent, _) in enumerate(nodes)])
    log_odds = np.array([odds for _, odds in nodes])
    candidates = (np.array(mask) for mask in product([False, True], repeat=len(nodes)))
    selected = np.array(decode(parents, log_odds))
    assert (selected <= selected[parents]).all()
    assert log_odds @ selected == max(
        log_odds @ mask for mask in candidates if (mask <= mask[parents]).all()
    )


def test_boosted_tree_scores_match_spark_ml(spark):
    features = np.random.default_rng(0).integers(0, 9, (300, 3)).astype(float)
    rows = [
        (float(row[0] * row[1] > row[2] + 8), Vectors.dense(row)) for row in features
    ]
    training_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(training_df)
    expected = [
        row.probability[1] for row in gbt_model.transform(training_df).collect()
    ]
    assert 1 / (
        1 + np.exp(-BoostedTrees.of(gbt_model, spark).log_odds(features.T))
    ) == pytest.approx(expected)
