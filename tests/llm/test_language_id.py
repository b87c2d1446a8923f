"""Test the forward algorithm against brute-force segmentation, and language ID on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    assign_fold,
)
from tests.support import get_executed_plan, collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_models,
)
from wikiframes.llm.segmentations import Lattice, Pieces
from wikiframes.sources.tables import create_local_dataframe

LABELLED_SCHEMA = "lang string, text string"


def enumerate_segmentations(remaining, pieces):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :], pieces)
            )


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    vocabulary = Pieces(
        [
            piece.encode()
            for piece in (" a", " ab", "ab", "ba", "aba", "abab", "é", "bé")
        ]
    )
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary)))
    words = ["b", "ABabab", "abé", "x😀", "ababa"]
    counts = np.array([1, 2, 3, 4, 5])
    likelihoods, piece_counts = [], Counter()
    for word, count in zip(words, counts):
        segmentations = list(
            enumerate_segmentations(f" {word.lower()}".encode(), vocabulary.pieces)
        )
        likelihoods.append(
            sum(probabilities[segmentation].prod() for segmentation in segmentations)
        )
        for segmentation in segmentations:
            for piece_id in segmentation:
                piece_counts[piece_id] += (
                    count * probabilities[segmentation].prod() / likelihoods[-1]
                )
    lattice = Lattice(pa.array(words), vocabulary)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    expected = [piece_counts[piece_id] for piece_id in range(len(vocabulary))]
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected
    )


def test_edge_case_rows_and_tied_scores(spark):
    # Synthetic languages. Two share the same training text to force a tie.
    training_rows = [
        ("aa", generate_text(1, 500)),
        ("yy", "мир да"),
        ("xx", "мир да"),
        (None, "a"),
        ("no", None),
        ("aa", ""),
    ]
    models = train_language_models(
        create_local_dataframe(spark, training_rows * 2, LABELLED_SCHEMA)
    )
    assert models.languages == ["aa", "xx", "yy"]
    extra_rows = [(8, "12 ?! 😀"), (9, "МИР да " * 5), (10, "καλημέρα κόσμε " * 5)]
    docs = create_documents_df(
        spark, edge_case_documents() + extra_rows, ["score", "lang_pred", "a.b"]
    )
    identified_df = identify_languages(docs, models)
    rows = collect_rows(identified_df)
    predictions = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in rows}
    assert len(rows) == docs.count() and identified_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "lang_pred",
        "score",
    ]
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 8, 6)] == [("und", 0)] * 4 + [
        ("aa", 1)
    ]
    assert predictions[9] == ("xx", pytest.approx(0.5, abs=0.01)) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    filtered_df = filter_by_language_score(docs, models)
    assert (
        {4, 5, 6}
        <= {row["doc_id"] for row in collect_rows(filtered_df)}
        <= predictions.keys() - {1, 2, 3, 8, 9, 10}
    )
    assert (
        get_executed_plan(filter_by_language_score(docs, models)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_empty_training_set_and_empty_input(spark):
    models = train_language_models(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, [(1, "text")]), models)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        collect_rows(identify_languages(create_documents_df(spark, []), models)) == []
    )


def test_held_out_accuracy(spark, data_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in table(f"{data_dir}/sf0.01", "documents")
    }
    rows = collect_rows(queries.language_id(spark, f"{data_dir}/sf0.01"))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
