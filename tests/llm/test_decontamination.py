"""Tests for benchmark contamination detection, using synthetic questions."""

import re

import pytest

from tests.llm.support import create_documents_df, edge_case_documents, generate_text
from tests.support import collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.decontamination import find_benchmark_items
from wikiframes.sources.tables import create_local_dataframe

ITEM_SCHEMA = "item_id bigint, text string"
RACE_QUESTION_TEMPLATE = "{0} runs {2} {4} while {1} walks {3} {4} along the river, so how far is {5} ahead of {6} at the end?"
LONG_ITEM_TEXT = generate_text(77, 60)
BENCHMARK_ITEMS = [
    (1, RACE_QUESTION_TEMPLATE.format("Alice", "Bob", 12, 5, "km", "Alice", "Bob")),
    (2, LONG_ITEM_TEXT),
    (2, LONG_ITEM_TEXT),
    (3, "Which planet has the shortest day?"),
    (4, "Is 17 + 25 + 3 = 45 or 46?"),
    (5, "Too short"),
    (6, None),
    (7, ""),
    (
        8,
        "A tank holds 80 litres and loses 4 litres every 3 hours. When are 20 litres left?",
    ),
    (None, generate_text(1, 30)),
]

# Each case is (passage, expected item IDs, expected reparameterised flag).
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], [1], False),
    "upper case": (BENCHMARK_ITEMS[0][1].upper(), [1], False),
    "lower case on many lines": (
        BENCHMARK_ITEMS[0][1].lower().replace(" ", "\n").replace(",", ""),
        [1],
        False,
    ),
    "new values": (
        RACE_QUESTION_TEMPLATE.format(
            "Mary Ann", "Zoë", "3.75", "two", "miles", "Mary Ann", "Zoë"
        ),
        [1],
        True,
    ),
    "new values in capitals": (
        "A TANK HOLDS 9 PINTS AND LOSES 0.5L EVERY 2 DAYS. WHEN ARE 3 CUPS LEFT?",
        [8],
        True,
    ),
    "inconsistent names": (
        RACE_QUESTION_TEMPLATE.format("Carl", "Carl", 7, 7, "miles", "Dora", "Emil"),
        [],
        False,
    ),
    "part of an item": (" ".join(LONG_ITEM_TEXT.split()[20:36]), [2], False),
    "a few words of an item": (" ".join(LONG_ITEM_TEXT.split()[20:30]), [], False),
    "words put in": (
        " ".join(
            LONG_ITEM_TEXT.split()[:10] + ["put", "in"] + LONG_ITEM_TEXT.split()[10:20]
        ),
        [2],
        False,
    ),
    "two items": (f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[4][1]}", [3, 4], False),
    "nothing but slots": ("Is 1 + 2 + 3 = 6 or 7? Too short", [], False),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        (100 + i, f"{generate_text(i, 40)} {case[0]} {generate_text(-i, 40)}")
        for i, case in enumerate(CASES.values())
    ]
    rows += [
        *edge_case_documents(),
        (None, LONG_ITEM_TEXT),
        (5, LONG_ITEM_TEXT),
        *[(8, f"{generate_text(5, 60_000)} {LONG_ITEM_TEXT}")] * 2,
    ]
    docs = create_documents_df(
        spark, rows, ["document", "item_ids", "original", "changed"]
    )
    result = collect_rows(
        find_benchmark_items(
            docs, create_local_dataframe(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        )
    )
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("name", CASES)
def test_passage_matches_expected_items(judged, name):
    (row,) = [row for row in judged if row["doc_id"] == 100 + list(CASES).index(name)]
    _, item_ids, reparameterised = CASES[name]
    assert (row["item_ids"], row["contaminated"], row["reparameterised"]) == (
        item_ids,
        bool(item_ids),
        reparameterised,
    )


def test_edge_case_rows_are_matched_independently(judged):
    for row in judged:
        assert row["document"] == row["original"] == row["changed"] == "extra"
        if row["doc_id"] not in range(100, 200):
            assert row["item_ids"] == (
                [2] if LONG_ITEM_TEXT in (row["text"] or "") else []
            )


def test_empty_tables(spark):
    assert (
        not find_benchmark_items(
            create_documents_df(spark, [(1, LONG_ITEM_TEXT)]),
            create_local_dataframe(spark, [], ITEM_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert (
        collect_rows(
            find_benchmark_items(
                create_documents_df(spark, []),
                create_local_dataframe(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
            )
        )
        == []
    )


def test_job_finds_exactly_the_quoted_items(spark, data_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].casefold()))

    items = {
        row["item_id"]: normalize_text(row)
        for row in table(f"{data_dir}/sf0.01", "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in table(f"{data_dir}/sf0.01", "documents")
    }
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    rows = collect_rows(queries.benchmark_contamination(spark, f"{data_dir}/sf0.01"))
    assert {row["doc_id"]: row["item_ids"] for row in rows} == expected and any(
        expected.values()
    )
