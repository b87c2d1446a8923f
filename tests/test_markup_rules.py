"""Hand-written test cases for markup parsing and page type classification. The malformed markup is synthetic."""

import time

import pytest

from tests.support import collect_rows
from wikiframes import Vocabulary, filter_types, to_articles
from wikiframes.operators import apparatus, classify, templates
from wikiframes.operators.extract import with_markup_warning
from wikiframes.sources.tables import create_local_dataframe
from wikiframes.vocabulary import MAX_ENTRIES

PAGE_SCHEMA = "case int, lang string, title string, ns int, text string"

# Each case pairs an input page with its expected article fields. Links are (anchor, id, start, end) tuples.
CASES = [
    (
        {"text": "Paris and [[Paris]] and [[France#Top|the state]]."},
        {
            "paragraphs": ["Paris and Paris and the state."],
            "links": [[("Paris", "Paris", 10, 15), ("the state", "France", 20, 29)]],
        },
    ),
    (
        {"text": "😀 [[A]][[B|b]]"},
        {"paragraphs": ["😀 Ab"], "links": [[("A", "A", 2, 3), ("b", "B", 3, 4)]]},
    ),
    (
        {"text": "A &amp; [[cat]]s &amp;lt;"},
        {"paragraphs": ["A & cats &lt;"], "links": [[("cat", "cat", 4, 7)]]},
    ),
    (
        {"text": "'''[[Green Lake|Lake]]''' is ''very '''deep''' here''."},
        {
            "links": [[("Lake", "Green_Lake", 0, 4)]],
            "highlights": ["Lake", "very deep here"],
        },
    ),
    (
        {"text": "a{{x|{{y|[[Z]]}}}}b<!-- [[C]] --><ref>[[D]]</ref>"},
        {"paragraphs": ["ab"], "links": [[]]},
    ),
    (
        {"text": "<nowiki>[[A]] ''b''</nowiki>"},
        {"paragraphs": ["[[A]] ''b''"], "links": [[]], "highlights": []},
    ),
    (
        {"text": "[[File:x.png|thumb|see [[A]]]]Text"},
        {"paragraphs": ["Text"], "links": [[]]},
    ),
    (
        {"text": "[[:Category:Rivers|rivers]]"},
        {"links": [[("rivers", "Category:Rivers", 0, 6)]], "categories": []},
    ),
    (
        {"text": "[[category: Old rivers|key]]"},
        {"categories": [("Old rivers", "category:Old_rivers", 0, 0)]},
    ),
    (
        {"text": "[[CATÉGORIE:Lac]]", "lang": "fr"},
        {"categories": [("Lac", "CATÉGORIE:Lac", 0, 0)], "paragraphs": []},
    ),
    (
        {"text": "[[Catégorie:Lac]]", "lang": "de"},
        {"categories": [], "paragraphs": ["Catégorie:Lac"]},
    ),
    (
        {"text": "See [https://example.org/a?b the ''site''][//example.org]."},
        {
            "paragraphs": ["See the site."],
            "externalLinks": [
                ("the site", "https://example.org/a?b", 0, 0),
                ("", "//example.org", 0, 0),
            ],
        },
    ),
    (
        {"text": "a\nb\n== H ==\n* c\n*# d\ne\n{|\n| f\n|}"},
        {"paragraphs": ["a b", "c", "d", "e"]},
    ),
    ({"text": "[[A]] {{open <!-- 3 < 4"}, {"paragraphs": ["A {{open <!-- 3 < 4"]}),
    (
        {"text": "a\ufdd0b\ufdd1 \ufdd6[[C]]"},
        {"paragraphs": ["a\ufdd0b\ufdd1 \ufdd6C"], "links": [[("C", "C", 6, 7)]]},
    ),
    (
        {"text": "[[\ufdef]] [[Category:\ufdd0]]"},
        {"links": [[("\ufdef", "\ufdef", 0, 1)]]},
    ),
    (
        {"text": "x[[A|'' b '']]y"},
        {"paragraphs": ["xby"], "links": [[("b", "A", 1, 2)]]},
    ),
    ({"text": "l'[http://a.b 'x] z"}, {"paragraphs": ["l''x z"]}),
    (
        {"text": "[[A<nowiki>y</nowiki>]]"},
        {"paragraphs": ["Ay"], "links": [[("Ay", "A", 0, 2)]]},
    ),
    (
        {"text": "[[A|]]\n\n[[B| \t]][//c  ]."},
        {"paragraphs": ["A", "B."], "links": [[("A", "A", 0, 1)], [("B", "B", 0, 1)]]},
    ),
    (
        {"text": None},
        {
            "paragraphs": [],
            "links": [],
            "redirect": None,
            "timestamp": None,
            "type": "Article",
        },
    ),
    ({"title": " A  b&c "}, {"title": " A  b&c ", "wikiTitle": "_A__b&c_"}),
    (
        {"text": "#REDIRECT [[Green Lake]]"},
        {
            "links": [[("Green Lake", "Green_Lake", 9, 19)]],
            "redirect": "Green_Lake",
            "type": "Redirect",
        },
    ),
    (
        {"text": "#redirección:[[A#b]]", "lang": "es", "ns": 10},
        {"redirect": "A", "type": "Template"},
    ),
    ({"text": "#WEITERLEITUNG [[A]]"}, {"redirect": None, "type": "Article"}),
    ({"text": "{{ DAB }}"}, {"type": "Disambiguation"}),
    ({"text": "{{dabble}} <!-- {{dab}} -->"}, {"type": "Article"}),
    ({"title": "X (disambiguation)", "text": "#REDIRECT [[A]]"}, {"type": "Redirect"}),
    (
        {"title": "X (disambiguation)", "text": "#REDIRECT [[A]] [[A]]"},
        {"type": "Disambiguation"},
    ),
    ({"title": "X (disambiguation)", "text": "[[A]]"}, {"type": "Disambiguation"}),
    ({"text": "X may refer to".ljust(109, "x")}, {"type": "Disambiguation"}),
    ({"text": "X may refer to".ljust(110, "x")}, {"type": "Article"}),
    ({"text": "X may refer to".ljust(108, "x") + "😀"}, {"type": "Article"}),
    ({"text": "X May refer to"}, {"type": "Article"}),
    ({"text": "Intro\n\nX may refer to"}, {"type": "Article"}),
    ({"text": "X may refer to", "ns": 14}, {"type": "Category"}),
    *[
        ({"ns": ns}, {"type": label})
        for ns, label in {
            1: "Unknown",
            12: "Help",
            13: "Unknown",
            2302: "Gadget",
        }.items()
    ],
]

# Inputs that would cause a stack overflow or quadratic runtime with naive regexes, and their expected paragraphs.
LARGE_INPUT_CASES = {
    "long page": ("word " * 400_000, [("word " * 400_000).strip()]),
    "long template": ("a{{" + "{y}x" * 50_000 + "}}b", ["ab"]),
    "deep templates": ("a" + "{{x|" * 50_000 + "}}" * 50_000 + "b", ["ab"]),
    "spaces": ("[[a" + " " * 100_000 + "b]]", ["a" + " " * 100_000 + "b"]),
    "refs": ("<ref>x" * 50_000, ["x" * 50_000]),
    "nowikis": ("<nowiki>x" * 50_000, ["x" * 50_000]),
    "tables": ("{|\n" * 50_000, [("{| " * 50_000).strip()]),
    **{
        token: (token * 50_000, [token * 50_000])
        for token in ["[[x", "{{x", "x}}", "<!--x", "<ref x", "[[File:", "[//x"]
    },
}


def pages(spark, overrides):
    rows = [
        {"lang": "en", "title": "T", "ns": 0, "text": "", **page} for page in overrides
    ]
    return create_local_dataframe(
        spark,
        [(case_id, *row.values()) for case_id, row in enumerate(rows)],
        PAGE_SCHEMA,
    ).repartition(4)


def as_tuples(value):
    if isinstance(value, list):
        return list(map(as_tuples, value))
    return tuple(value.values()) if isinstance(value, dict) else value


@pytest.fixture(scope="module")
def articles(spark):
    return {
        row["case"]: row
        for row in collect_rows(
            to_articles(pages(spark, [page for page, _ in CASES]), carry=["case"])
        )
    }


@pytest.mark.parametrize("case", range(len(CASES)))
def test_article_fields(articles, case):
    expected = CASES[case][1]
    assert {name: as_tuples(articles[case][name]) for name in expected} == expected


def test_large_and_malformed_pages_are_parsed_within_time_limit(spark):
    articles_df = to_articles(
        pages(
            spark,
            [
                {"title": name, "text": text}
                for name, (text, _) in LARGE_INPUT_CASES.items()
            ],
        )
    )
    start_time = time.monotonic()
    rows = collect_rows(articles_df)
    assert time.monotonic() - start_time < 60
    assert sorted(
        row["title"]
        for row in rows
        if row["paragraphs"] == LARGE_INPUT_CASES[row["title"]][1]
    ) == sorted(LARGE_INPUT_CASES)


def test_deeply_nested_markup_is_parsed_in_linear_time(spark):
    nested_templates = "{{x|" * 50_000 + "}}" * 50_000
    text = (
        "}}{{Infobox a|deep="
        + nested_templates
        + "}}{{"
        + "[[" * 50_001
        + "]]" * 50_000
    )
    page_df = pages(spark, [{"text": text}]).withColumnRenamed("case", "page_id")
    start_time = time.monotonic()
    assert dict(
        templates.template_usage(page_df).select("template", "calls").collect()
    ) == {"Infobox a": 1, "X": 50_000}
    assert templates.infobox_fields(page_df).first().field_value == nested_templates
    assert with_markup_warning(page_df).select(
        "stray_braces", "stray_brackets"
    ).first() == (2, 1)
    assert time.monotonic() - start_time < 60


def test_offsets_are_correct_for_thousands_of_links(spark):
    (row,) = collect_rows(
        to_articles(
            pages(spark, [{"text": " ".join(f"[[T{i}|é{i}]]," for i in range(10_000))}])
        )
    )
    (paragraph,), (links,) = row["paragraphs"], row["links"]
    assert [(link["id"], paragraph[link["start"] : link["end"]]) for link in links] == [
        (f"T{i}", f"é{i}") for i in range(10_000)
    ]


def test_counts_unmatched_braces_and_brackets(spark):
    expected = {
        "}}{{a}}{{": (2, 0),
        "{{{a}}}": (0, 0),
        "[[a\nb]] ]] {{[[}}": (0, 1),
        "<ref>{{</ref>[{{a}}[": (0, 1),
    }
    rows = collect_rows(
        with_markup_warning(pages(spark, [{"text": text} for text in expected]))
    )
    assert {
        row["text"]: (row["stray_braces"], row["stray_brackets"]) for row in rows
    } == expected


@pytest.mark.parametrize(
    ("types", "kept"),
    [
        ([], [0, 1, 12, 13, 446]),
        (["Article"], [0]),
        (["Redirect", "article"], []),
        (["Unknown"], [1, 13, 446]),
    ],
)
def test_type_filter_matches_namespace_labels(spark, types, kept):
    pages_df = pages(
        spark, [{"ns": ns, "text": "#REDIRECT [[A]]"} for ns in (0, 1, 12, 13, 446)]
    )
    assert (
        sorted(row["ns"] for row in collect_rows(filter_types(pages_df, types))) == kept
    )


def test_extracts_headings_and_citations(spark):
    text = (
        "Lead<ref name=a/>\n== [[Lake|''Lakes'']] ===\n\n=== Use ===\nText<!-- <ref>x</ref> -->"
        "<ref group=n name = 'a'>{{Cite|url=https://WWW.Example.org/a|title=T}}</ref><ref>A book</ref>"
    )
    page_df = pages(spark, [{"text": text}]).withColumnRenamed("case", "page_id")
    assert sorted(map(tuple, apparatus.section_outline(page_df).collect())) == [
        (0, 0, 2, "Lakes =", 0),
        (0, 1, 3, "Use", 4),
    ]
    assert sorted(map(tuple, apparatus.cited_sources(page_df).collect())) == [
        (0, 0, "a", 2, "https://WWW.Example.org/a", "example.org"),
        (0, 2, None, 1, None, None),
    ]


def test_disambiguation_phrase_is_configurable(spark):
    page_df = create_local_dataframe(
        spark,
        [("Article", ["X steht für"])],
        "page_type string, paragraphs array<string>",
    )
    assert (
        classify.detect_disambiguation(page_df, "steht für").first().page_type
        == "Disambiguation"
    )
    assert (
        classify.detect_disambiguation(page_df, "steht für", limit=11).first().page_type
        == "Article"
    )


def test_vocabulary_rejects_too_many_entries(spark):
    with pytest.raises(ValueError, match="at most"):
        Vocabulary.from_tables(
            spark.range(MAX_ENTRIES + 1).selectExpr("id AS ns", "'x' AS ns_label")
        )
