"""Test quality rule statistics against a Python reference and the isolation forest against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.isolation_forest import IsolationForest
from wikiframes.llm.quality import (
    train_quality_model,
    with_quality_verdict,
    with_rule_statistics,
)
from wikiframes.llm.tables import load
from wikiframes.sources.tables import create_local_dataframe
from wikiframes.sources.workspace import materialize

LABEL_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    values = (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )
    return dict(zip(COUNT_COLUMNS, values))


def test_statistics_and_verdicts_for_edge_case_documents(spark):
    fifty_word_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        fifty_word_text,
        fifty_word_text[:-3],
        "a\na \na\n\n\n \n \nA\na",
        "x x x x x x",
        "A b c d e a b c d e",
        "<#é&> 😀|",
    ]
    rows = edge_case_documents() + list(enumerate(texts, 10))
    stats_df = with_rule_statistics(
        create_documents_df(spark, rows, ["n_words", "profile", "kept", "quality"])
    )
    labels_df = create_local_dataframe(
        spark,
        [(4, 1), (5, 1), (6, 1), (10, 1), (10, 0), (None, 0), (1, None)],
        LABEL_SCHEMA,
    )
    verdicts_df = materialize(
        with_quality_verdict(stats_df, train_quality_model(stats_df, labels_df))
    )
    assert_rows(
        verdicts_df.select(COUNT_COLUMNS), [expected_counts(*row) for row in rows]
    )
    assert {row["doc_id"] for row in collect_rows(verdicts_df) if row["kept"]} - {
        None
    } == {4, 5, 6}


def test_empty_input_returns_no_rows(spark):
    stats_df = with_rule_statistics(create_documents_df(spark, []))
    model = train_quality_model(
        stats_df, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert (
        model.threshold == 0.65
        and collect_rows(with_quality_verdict(stats_df, model)) == []
    )


@pytest.mark.parametrize("count", [200, 201])
def test_baseline_profile_is_median_of_all_passing_rows(spark, count):
    rows = [
        (seed, generate_text(seed, 30 + seed) + " #" * (seed % 4))
        for seed in range(count)
    ] + [(None, "too short")] * 50
    stats_df = materialize(with_rule_statistics(create_documents_df(spark, rows)))
    model = train_quality_model(
        stats_df, create_local_dataframe(spark, [], LABEL_SCHEMA), max_profiles=10
    )
    profiles = [
        row["profile"] for row in collect_rows(stats_df) if not row["base_failed"]
    ]
    assert len(profiles) == count and np.array_equal(
        model.usual_profile, np.median(profiles, axis=0)
    )


def test_outliers_have_higher_anomaly_scores():
    rng = np.random.default_rng(1)
    samples = np.vstack([rng.normal(size=(1000, 3)), rng.normal(8, 1, size=(10, 3))])
    scores = IsolationForest.fit(samples, trees=100, rows_per_tree=256).anomaly_scores(
        samples
    )
    assert np.median(scores) < 0.45 and scores[1000:].min() > scores[:1000].max()
    assert np.allclose(
        IsolationForest.fit(np.ones((50, 3)), 5, 256).anomaly_scores(samples), 0.5
    )


def test_verdicts_match_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    stats_df = materialize(
        with_rule_statistics(load(spark, folder, "documents")).drop("text")
    )
    labels_df = load(spark, folder, "labels")
    verdicts_df = with_quality_verdict(
        stats_df, train_quality_model(stats_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = verdicts_df.filter("doc_id % 2 = 1 AND NOT base_failed").join(
        labels_df, "doc_id"
    )
    pass_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1


def test_quality_job_on_sample_corpus(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, f"{data_dir}/sf0.001")
    expected = [
        expected_counts(row["doc_id"], row["text"])
        for row in table(f"{data_dir}/sf0.001", "documents")
    ]
    assert_rows(verdicts_df.select(COUNT_COLUMNS), expected)
    assert (
        verdicts_df.columns[:8] == [*COUNT_COLUMNS, "kept"]
        and verdicts_df.filter("kept AND base_failed").isEmpty()
    )
