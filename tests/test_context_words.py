"""Context word counts are exact for regular targets, hubs and long link lists, without shuffling one row per word."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests import awkward
from tests.support import (
    assert_rows,
    create_table_df,
    count_rows_by_operator,
    collect_rows,
    measure_shuffle_bytes,
)
from wikiframes.operators import contexts
from wikiframes.sources.workspace import WorkTable


def page(article_id, title, blocks, lang="en", **overrides):
    """Build an article row from ``(paragraph text, link ids)`` pairs."""
    links = [
        [{"anchor": "x", "id": target, "start": 0, "end": 1} for target in ids]
        for _, ids in blocks
    ]
    content = {"paragraphs": [text for text, _ in blocks], "links": links}
    return awkward.article(article_id, lang, title, **content | overrides)


def text(rng, num_words):
    return " ".join(f"w{int(2000 ** rng.random())}" for _ in range(num_words))


def expected_words(pages, top_n):
    blocks = [
        (
            row["lang"],
            re.findall(r"\w+", paragraph.lower()),
            dict(enumerate(row["links"] or [])).get(i) or [],
        )
        for row in pages
        for i, paragraph in enumerate(row["paragraphs"] or [])
        if paragraph is not None
    ]
    totals = Counter(lang for lang, _, _ in blocks)
    doc_freq = Counter((lang, word) for lang, words, _ in blocks for word in set(words))
    words_by_target = defaultdict(list)
    for lang, words, links in blocks:
        for target in {link["id"] for link in links if link and link["id"]}:
            words_by_target[lang, target].append(
                [word for word in words if doc_freq[lang, word] * 10 <= totals[lang]]
            )
    for (lang, target), word_lists in words_by_target.items():
        ranking = sorted(
            Counter(sum(word_lists, [])).items(), key=lambda item: (-item[1], item[0])
        )
        for rank, (word, occurrences) in enumerate(
            ranking[:top_n] if len(word_lists) >= 3 else [], 1
        ):
            yield {
                "lang": lang,
                "id": target,
                "place": rank,
                "word": word,
                "occurrences": occurrences,
            }


@pytest.mark.parametrize("long_list_pairs", [500, contexts.LONG_LIST_PAIRS])
@pytest.mark.parametrize("words_per_task", [50, 300_000])
def test_counts_are_exact_for_hubs_long_lists_and_edge_cases(
    spark, monkeypatch, words_per_task, long_list_pairs
):
    monkeypatch.setattr(contexts, "WORDS_PER_TASK", words_per_task)
    rng = random.Random(3)
    pages = [
        page(i, f"P{i}", [(text(rng, 12), [f"hub{i % 2}", f"t{rng.randrange(50)}"])])
        for i in range(150)
    ]
    pages += [
        page(
            200,
            "Lists",
            [
                (text(rng, 90), ["hub0", "listed", *(f"t{i}" for i in range(n))])
                for n in (6, 12, 24)
            ],
        ),
        page(
            201,
            "Blank",
            [(blank, ["wordless", "sparse"]) for blank in ("", " ", "?!", None)],
        ),
        page(202, "Odd ids", [("Rare, RARE word", ["sparse", "sparse", "", None])]),
        page(202, "Same id", [("another word", ["sparse", "t1", "hub1"])]),
        page(None, "No id", [("nameless", ["sparse"])]),
        page(203, "No text", [("", ["t1"])], paragraphs=None),
        page(204, "No links", [("alone", [])], links=None),
        page(205, "Null links", [("alone", [])] * 3, links=[None, [None]]),
        page(206, "P1", [(f"wort{i}", ["t1"]) for i in range(10)], lang="de"),
    ]
    ignored_pages = [
        pages[0],
        page(-1, "P1", [("stale", ["sparse"])]),
        page(300, "Moved", [("moved", ["sparse"])], page_type="Redirect"),
        page(301, "No language", [(f"word{i}", ["t1"]) for i in range(10)], lang=None),
    ]
    articles_df = create_table_df(spark, "wiki_articles", pages + ignored_pages)
    assert_rows(
        contexts.context_words(articles_df, 5, long_list_pairs=long_list_pairs),
        expected_words(pages, 5),
    )


def test_empty_input_returns_no_context_words(spark):
    assert (
        collect_rows(
            contexts.context_words(create_table_df(spark, "wiki_articles", []))
        )
        == []
    )


@pytest.mark.parametrize("lists", [0, 1])
def test_shuffles_paragraphs_instead_of_exploded_words(spark, work_rows, lists):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(1000)]
    target_ids = [f"t{i}" for i in range(400)]
    blocks = [
        (" ".join(rng.sample(vocabulary, 50)), rng.sample(target_ids, 8))
        for _ in range(300)
    ]
    blocks += [(" ".join(vocabulary[:200]), target_ids[:5])] * lists
    articles_df = create_table_df(
        spark,
        "wiki_articles",
        [page(i, f"P{i}", [block]) for i, block in enumerate(blocks)],
    )
    final_step_rows = count_rows_by_operator(
        contexts.context_words(articles_df, long_list_pairs=500)
    )
    assert sum(final_step_rows["Exchange"] + work_rows["Exchange"]) < 300 * 50 * 8 / 5


def test_hub_target_does_not_cause_partition_skew(spark):
    pages = [
        page(i, f"P{i}", [(f"w{j}", ["hub"]) for j in range(20)]) for i in range(100)
    ]
    result_df = contexts.context_words(create_table_df(spark, "wiki_articles", pages))
    assert max(count_rows_by_operator(result_df)["Exchange"]) < 500
    assert [row["occurrences"] for row in collect_rows(result_df)] == [100] * 20


def test_anchors_are_not_shuffled(spark, monkeypatch):
    shuffle_bytes, original_save = [], WorkTable.save

    def save_spy(table, df, **metrics):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_save(table, df, **metrics)

    monkeypatch.setattr(WorkTable, "save", save_spy)
    links = [[{"anchor": "a" * 100_000, "id": "T", "start": 0, "end": 1}]]
    contexts.context_words(
        create_table_df(
            spark, "wiki_articles", [awkward.article(1, "en", "P", links=links)] * 2
        )
    )
    assert 0 < sum(shuffle_bytes) < 10_000
