"""Link probabilities are exact for edge-case rows, without shuffling one row per word."""

import pytest

from tests import awkward
from tests.support import (
    assert_rows,
    create_table_df,
    count_rows_by_operator,
    collect_rows,
    measure_shuffle_bytes,
)
from wikiframes.operators.phrases import anchor_link_probability, phrase_candidates
from wikiframes.sources.tables import create_local_dataframe


def page(article_id, title, paragraphs, anchors=(), lang="en", **overrides):
    links = [
        [{"anchor": anchor, "id": "T", "start": 0, "end": 1} for anchor in anchors]
    ]
    return awkward.article(
        article_id,
        lang,
        title,
        **{"paragraphs": paragraphs, "links": links} | overrides,
    )


@pytest.mark.parametrize(("second_id", "seen"), [(2, 5), (1, 4), (None, 4)])
def test_counts_distinct_article_ids_with_edge_case_rows(spark, second_id, seen):
    first_page = page(
        1,
        "A",
        ["Blue Lake, the blue lake", None, "the LAKE"],
        ["Blue-Lake", "lake", "Lake", "?", None],
    )
    pages = [
        first_page,
        first_page,
        page(second_id, "B", ["by the blue lake"], ["lake"]),
        page(3, "No text", None, ["blue lake", "lake", "only linked", "alone"]),
        page(4, "No links", ["the blue lake shore"], links=None),
        page(5, "Null links", ["", "blue", "lakes"], links=[None, [None]]),
        page(6, "Longer", ["the blue lake shore"], ["The Blue Lake Shore"]),
        page(0, "A", ["alone"], ["stale"]),
        page(7, "Moved", ["alone"], ["moved"], page_type="Redirect"),
        page(1, "A", ["lake"], ["lake"], lang="de"),
        page(8, "No language", ["blue lake"], ["lake", "blue lake"], lang=None),
    ]
    expected_counts = [
        ("en", "blue lake", 2, seen),
        ("en", "lake", 3, seen),
        ("en", "only linked", 1, 1),
        ("en", "alone", 1, 1),
        ("en", "the blue lake shore", 1, 2),
        ("de", "lake", 1, 1),
    ]
    result_df = anchor_link_probability(create_table_df(spark, "wiki_articles", pages))
    assert_rows(
        result_df,
        [
            dict(zip(result_df.columns, (*row, row[2] / row[3])))
            for row in expected_counts
        ],
    )


def test_empty_input_returns_no_phrases(spark):
    assert (
        collect_rows(
            anchor_link_probability(create_table_df(spark, "wiki_articles", []))
        )
        == []
    )


def test_unigrams_are_aggregated_before_shuffle(spark, work_rows):
    pages = [page(i, f"P{i}", [f"w{j}" for j in range(50)], ["w1"]) for i in range(200)]
    final_step_rows = count_rows_by_operator(
        anchor_link_probability(create_table_df(spark, "wiki_articles", pages))
    )
    assert sum(final_step_rows["Exchange"] + work_rows["Exchange"]) < 200 * 50 / 5


def test_frequent_word_bigrams_matching_no_phrase_prefix_are_not_shuffled(
    spark, work_rows
):
    text = " ".join(f"w{i} blue" for i in range(50)) + " lake"
    pages = [page(i, f"P{i}", [text], ["blue lake"] * (i % 2)) for i in range(200)]
    result_df = anchor_link_probability(create_table_df(spark, "wiki_articles", pages))
    assert (
        sum(count_rows_by_operator(result_df)["Exchange"] + work_rows["Exchange"])
        < 200 * 100 / 5
    )
    assert [
        (row["linked_pages"], row["seen_pages"]) for row in collect_rows(result_df)
    ] == [(100, 200)]


def test_only_frequent_words_are_broadcast(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("wikiframes.operators.phrases.SMALL_TABLE_ROWS", 10)
    pages = [
        page(i, f"P{i}", [f"the rare{i} of the blue lake"], ["the blue lake"] * (i % 2))
        for i in range(200)
    ]
    result_df = anchor_link_probability(create_table_df(spark, "wiki_articles", pages))
    assert max(count_rows_by_operator(result_df)["BroadcastExchange"]) < 10
    assert [
        (row["linked_pages"], row["seen_pages"]) for row in collect_rows(result_df)
    ] == [(100, 200)]


def test_shuffle_size_is_close_to_paragraph_text_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    words = [f"w{i}" for i in range(500)]
    token_lists = [[*words, "blue", "lake"]] * 100 + [None, [], ["blue"]]
    schema = "lang string, article_id bigint, paragraph_no int, words array<string>"
    candidates_df = phrase_candidates(
        create_local_dataframe(
            spark,
            [("en", i, 0, tokens) for i, tokens in enumerate(token_lists)],
            schema,
        ),
        create_local_dataframe(
            spark, [("en", "blue lake")], "lang string, phrase string"
        ),
        create_local_dataframe(
            spark, [("en", word) for word in words], "lang string, word string"
        ),
    )
    assert measure_shuffle_bytes(candidates_df) < 1.5 * 100 * len(" ".join(words))
    assert [row["phrase"] for row in collect_rows(candidates_df)] == ["blue lake"] * 100
