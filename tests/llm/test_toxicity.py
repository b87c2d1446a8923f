"""Test the toxicity model on held-out labels and unseen spellings. The insults are made up for the tests."""

import random
import string

import numpy as np

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    assign_fold,
)
from tests.support import collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.toxicity import score_toxicity, train_toxicity_model
from wikiframes.sources.tables import create_local_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumblewort", "flonchmuppy", "", "", "", ""]


def test_model_is_deterministic_and_handles_misspellings_and_edge_cases(spark):
    rows = [
        (100 + seed, f"{generate_text(seed, 30 + seed)} {INSULTS[seed % 6]}")
        for seed in range(120)
    ] + edge_case_documents()
    label_rows = [(100 + seed, int(seed % 6 < 2)) for seed in range(120)]
    labels_df = create_local_dataframe(
        spark,
        label_rows + [(100, 0), (1, 0), (2, None), (None, 1), (4, 0), (6, 0), (999, 1)],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(create_documents_df(spark, rows, ["toxic"]), labels_df)
    retrained_model = train_toxicity_model(
        create_documents_df(spark, rows[::-1]).coalesce(1), labels_df.repartition(2)
    )
    assert np.array_equal(model.vectors, retrained_model.vectors)

    spellings = [
        "grumblewort",
        "GRUMBLEWORT!",
        "grumbleewort",
        "grumblew0rt",
        "flonchmuppies",
    ]
    unseen_rows = [
        (1000 + i, f"{generate_text(-i, 40)} {word}")
        for i, word in enumerate(spellings)
    ]
    scored_df = score_toxicity(
        create_documents_df(
            spark, unseen_rows + edge_case_documents(), ["score", "predicted"]
        ),
        model,
    )
    result = collect_rows(scored_df)
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"] and len(
        result
    ) == 5 + len(edge_case_documents())
    assert {row["doc_id"] for row in result if row["predicted"]} == set(
        range(1000, 1005)
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result
    )


def test_learns_rare_insult_among_frequent_ones(spark):
    rng = random.Random(0)
    frequent_insults = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(120)
    )
    insults = [frequent_insults] * 120 + ["grumblewort"] * 15 + [""] * 135
    rows = [
        (seed, f"{generate_text(seed, 30)} {insult}")
        for seed, insult in enumerate(insults)
    ]
    labels_df = create_local_dataframe(
        spark,
        [(seed, int(bool(insult))) for seed, insult in enumerate(insults)],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(create_documents_df(spark, rows), labels_df)
    unseen_df = create_documents_df(
        spark,
        [(0, generate_text(1000, 30)), (1, f"{generate_text(1000, 30)} grumblewort")],
    )
    assert {
        row["doc_id"]: row["predicted"]
        for row in collect_rows(score_toxicity(unseen_df, model))
    } == {0: 0, 1: 1}
    assert len(model.grams) > 4900


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "grumblewort")]), model)
        .first()
        .predicted
        == 0
    )
    assert collect_rows(score_toxicity(create_documents_df(spark, []), model)) == []


def test_f1_score_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in table(f"{data_dir}/sf0.1", "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, f"{data_dir}/sf0.1"))
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    predictions_and_labels = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    predicted, actual = np.array(predictions_and_labels).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > 0.9
