"""Test message passing against brute-force label enumeration, and main text extraction on synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.dom import parse
from wikiframes.llm.main_text import (
    extract_main_text,
    generate_synthetic_pages,
    sample_weakly_labelled_pages,
    train_content_model,
)
from wikiframes.llm.node_features import node_features
from wikiframes.llm.page_layouts import labelled_layout
from wikiframes.llm.tree_model import Trees
from wikiframes.sources.tables import create_local_dataframe

PAGE_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after eleven weeks of repairs to the northern wall, the council said. "
    * 2
)
SECOND_PARAGRAPH = "Fishing boats returned at dawn, and the first ferry is expected by the end of the month, weather allowing."
READER_COMMENT = (
    "I walk past there every day and I must say that the work has taken far longer than anyone promised us. "
    * 2
)
EXPECTED_BLOCKS = ["Harbour reopens", FIRST_PARAGRAPH.strip(), "Yes.", SECOND_PARAGRAPH]
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
TITLE_HTML = "<h1>Harbour reopens</h1>"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
COPYRIGHT_NOTICE = "&copy; 2020 Example Gazette. All rights reserved."
HTML_FRAGMENTS = '< > </ <! <![ <!-- &# ; = " a p h1 li td div form script <p> <a> </a> <h2> </h3>'.split()

LAYOUTS = {
    "semantic": f"""<header><p>Example Gazette</p><nav>{MENU_HTML}</nav></header><main><article>{TITLE_HTML}{ARTICLE_HTML}
        <aside>Buy two umbrellas for the price of one.</aside></article><section id="comments"><h2>3 comments</h2>
        {f"<article class=comment><p>{READER_COMMENT}</p></article>" * 3}</section></main><footer>{COPYRIGHT_NOTICE}</footer>""",
    "named boxes": f"""<div class="cookieBar">We use cookies to improve this site. <button>OK</button></div>
        <div id="top-menu">{MENU_HTML}</div><div class="layout with-sidebar"><div class="post">{TITLE_HTML}<p>{FIRST_PARAGRAPH}
        <div class="ad-slot">Cheap flights to the sun, this week only.</div><p>Yes.<p>{SECOND_PARAGRAPH}</div>
        <div class="sidebar"><h3>About us</h3><p>{READER_COMMENT}</p></div></div><div class="footer">{COPYRIGHT_NOTICE}</div>""",
    "unnamed boxes": f"""<div class="k1">{MENU_HTML}</div><div class="k2"><div class="k3">{TITLE_HTML}{ARTICLE_HTML}</div>
        <div class="k4">{f"<div class=k5><div class=k6>reader</div><p>{READER_COMMENT}</p></div>" * 4}</div></div>
        <div class="k7">{COPYRIGHT_NOTICE}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{TITLE_HTML}{ARTICLE_HTML}<tr><td colspan=2>{COPYRIGHT_NOTICE}</table>",
    "page inside a form": f"""<form><nav>{MENU_HTML}</nav><div id="content">{TITLE_HTML}{ARTICLE_HTML}</div>
        <div class="newsletter"><p>Get the news by post.</p><input name=a></div></form>""",
    "nothing but the article": TITLE_HTML + ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def weights(spark):
    return train_content_model(generate_synthetic_pages(spark))


def extract_texts(spark, weights, pages):
    pages_df = create_local_dataframe(spark, enumerate(pages), PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS `a.b`"
    )
    rows = sorted(
        collect_rows(extract_main_text(pages_df, weights)),
        key=lambda row: row["page_id"],
    )
    assert {row["a.b"] for row in rows} <= {2}
    return [row["text"] for row in rows]


def test_marginals_are_exact():
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    scores = np.random.default_rng(1).normal(0, 2, (8, 2))
    expected, normalizer = np.zeros((8, 2)), 0
    for labels in map(np.array, product([0, 1], repeat=8)):
        edge_indicators = np.eye(2)[np.append(labels, 0)[parents]] * labels[:, None]
        expected += edge_indicators * np.exp((edge_indicators * scores).sum())
        normalizer += np.exp((edge_indicators * scores).sum())
    assert Trees(parents, depths).edge_marginals(scores) == pytest.approx(
        expected / normalizer
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;lt; &#233;&#x1F600;&eacute;\n\t <b>b</b>c<br>d",
            ["a &lt; é😀é bc d"],
        ),
        (
            "<title>t</title><script>var x='</p>';</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p><b>a<br><p>b</p>c<br> <br>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "<p>a<span hidden>x</span> b</p><div style='display: none'><p>y</div><button>z</button>",
            ["a b"],
        ),
        ("<b><div>a</b> b</div></i></div>1 < 2<![odd]>", ["a b", "1 < 2"]),
    ],
)
def test_parses_visible_text_blocks(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_html_yields_finite_features(fragments):
    assert np.isfinite(node_features(parse("".join(fragments)))).all()


def test_extracts_main_text_from_handwritten_layouts(spark, weights):
    texts = extract_texts(spark, weights, LAYOUTS.values())
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(
        LAYOUTS, "\n\n".join(EXPECTED_BLOCKS)
    )


def test_held_out_layouts(spark, weights):
    pages, expected_texts = zip(*map(labelled_layout, range(10_000, 10_200)))
    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extract_texts(spark, weights, pages), expected_texts)
    )
    assert sum(len(block) for _, block in actual & expected) > 0.95 * sum(
        len(block) for _, block in actual | expected
    )


def test_edge_case_pages(spark, weights):
    long_page = f"<article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}"
    nested_page = "<div>" * 5000 + TITLE_HTML + ARTICLE_HTML
    texts = extract_texts(
        spark,
        weights,
        [
            None,
            "",
            " <p> </p>",
            long_page,
            nested_page,
            nested_page,
            f"<article><p>{FIRST_PARAGRAPH}&#{'1' * 5000};",
        ],
    )
    assert texts == [
        "",
        "",
        "",
        "\n\n".join([SECOND_PARAGRAPH] * 20_000),
        *["\n\n".join(EXPECTED_BLOCKS)] * 2,
        f"{FIRST_PARAGRAPH}\ufffd",
    ]


def test_empty_tables(spark):
    weights = train_content_model(
        sample_weakly_labelled_pages(
            create_local_dataframe(spark, [(1, None)], PAGE_SCHEMA)
        )
    )
    assert not weights.any() and extract_texts(spark, weights, []) == []


def test_job_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*?)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in table(f"{data_dir}/sf0.01", "pages")
    }
    rows = collect_rows(queries.page_texts(spark, f"{data_dir}/sf0.01"))
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
