"""Test n-gram scores against a reference implementation that applies the smoothing formula to raw counts."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    ASCII_LOWER,
    create_documents_df,
    edge_case_documents,
    generate_text,
    assign_fold,
    split_words,
)
from tests.support import assert_rows, collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.arrays import mix64
from wikiframes.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    find_ngrams,
)
from wikiframes.llm.lm_scoring import score_documents


def brute_force_scores(rows, is_training_doc, order):
    def extract_ngrams(text):
        tokens = [None, *split_words((text or "").translate(ASCII_LOWER)), None]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    training_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram))
    )
    unigram_denominator = (
        len(training_ngrams) + len({ngram[-1] for ngram in training_ngrams}) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        context_count = counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        return (
            (counts[ngram] + 64 * context_count**0.5 * backoff_prob)
            / (context_count + 64 * context_count**0.5)
            if context_count
            else backoff_prob
        )

    for doc_id, text in rows:
        doc_ngrams = extract_ngrams(text)
        score = sum(log10(probability(ngram)) for ngram in doc_ngrams)
        yield {
            "doc_id": doc_id,
            "held_out": not is_training_doc(doc_id),
            "n_tokens": len(doc_ngrams),
            "n_known": sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            "train_tokens": len(training_ngrams),
            "base_score": sum(log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            "score": score,
            "perplexity": 10 ** (-score / len(doc_ngrams)),
        }


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_rows_across_blocks_and_shards(spark, order):
    rows = [
        row for row in edge_case_documents() if row != (5, generate_text(4, 25))
    ] + [(5, "AX Ax ax É é")]
    rows += [(100 + seed, generate_text(seed % 40, seed * 7, 30)) for seed in range(60)]
    docs = create_documents_df(spark, rows, ["train", "block", "score"])
    scores_df = score_documents(
        docs, col("doc_id") % 3 != 1, order, block_bytes=3000, tokens_per_shard=9000
    )
    assert_rows(
        scores_df,
        brute_force_scores(
            rows,
            lambda doc_id: doc_id is not None and (doc_id < 0 or doc_id % 3 != 1),
            order,
        ),
    )


def test_probabilities_sum_to_one_in_every_state():
    vocab_size = 12
    tokens = np.append(
        np.random.default_rng(1).integers(0, vocab_size - 1, 300), END_TOKEN
    )
    ngrams_by_order = find_ngrams(
        tokens, mix64(np.arange(vocab_size, dtype=np.uint64)), 3
    )
    counts = [
        np.bincount(ngrams.ending_at[ngrams.ending_at >= 0], minlength=len(ngrams.keys))
        for ngrams in ngrams_by_order
    ]
    automaton = BackoffAutomaton(
        ngrams_by_order,
        counts,
        Smoothing(len(tokens) + vocab_size, prior=2, prior_growth=0.5),
    )
    states = [0]
    for state in states:
        next_states, log_probs = automaton.step(
            np.full(vocab_size, state), np.arange(vocab_size)
        )
        assert (10**log_probs).sum() == pytest.approx(1)
        states += set(next_states.tolist()) - set(states)
    assert len(states) > 100


def test_empty_training_set_and_empty_input(spark):
    (row,) = collect_rows(
        score_documents(create_documents_df(spark, [(1, "")]), lit(False))
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
        row["score"],
    ) == (1, 0, 0, 0, 0)
    assert (
        collect_rows(score_documents(create_documents_df(spark, []), lit(True))) == []
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in table(f"{data_dir}/sf0.001", "documents")
    ]
    expected = list(
        brute_force_scores(rows, lambda doc_id: assign_fold(doc_id, 7) != 2, 3)
    )
    assert_rows(queries.lm_scores(spark, f"{data_dir}/sf0.001"), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in expected if row["held_out"]) > 0
    )
