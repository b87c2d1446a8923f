"""Toxicity classifier on bags of character n-grams, based on fastText (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each text is represented by the mean embedding of its words' n-grams, which a linear softmax layer maps to
probabilities. Both are trained jointly. A misspelled word retains most of its n-grams, and so most of its weight.

A few words can make a long text toxic, so a model that embedded every n-gram would tend to overfit to the text's
other rare words. Only n-grams significantly associated with a label get an embedding; the rest are treated as zero.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, log, when, xxhash64

from wikiframes.llm.arrays import (
    get_bytes_and_offsets,
    distinct_words,
    hash_windows,
    to_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from wikiframes.llm.optimizer import adam
from wikiframes.llm.sampling import bounded_sample
from wikiframes.llm.tasks import (
    LARGE_CHUNK_BYTES,
    Columns,
    Steps,
    document_chunks,
    map_batches,
    sanitize_text,
    text_chunks,
    with_text_columns,
)
from wikiframes.operators.relational import join_small_lookup, summarize

NGRAM_SIZES = (3, 4, 5, 6)

_WORD_CHUNK_BYTES = 1 << 17
_SAMPLE_CHUNK_BYTES = 1 << 19
_BLOCK_TEXTS = 128

# G-test critical value at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83

# Scale the mean to this many n-grams so that one word can affect a long text without needing a large embedding norm.
_MEAN_SCALE = 2000.0


@dataclass
class ToxicityModel:
    """Model parameters. ``vectors`` has a row per hash in ``grams``; ``softmax`` and ``bias`` a column per label."""

    grams: pd.Index
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity probability and predicted label (1 if the probability is at least 0.5)."""
        # The model is linear, so embeddings can be projected through the softmax weights before averaging.
        ngram_logits = np.append(
            self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0]), 0
        )
        words, word_indices, offsets = distinct_words(texts)
        word_logits = np.zeros(len(words))
        ngrams_per_word = np.zeros(len(words), np.int64)
        for chunk in text_chunks(words, _WORD_CHUNK_BYTES):
            for hashes, ngram_offsets in _hash_ngrams(words[chunk]):
                word_logits[chunk] += row_sums(
                    ngram_logits[self.grams.get_indexer(hashes)],
                    ngram_offsets,
                    np.float64,
                )
                ngrams_per_word[chunk] += np.diff(ngram_offsets)
        ngrams_per_text = np.maximum(
            row_sums(ngrams_per_word[word_indices], offsets), 1
        )
        mean_logits = (
            row_sums(word_logits[word_indices], offsets, np.float64) / ngrams_per_text
        )
        score = _sigmoid(_MEAN_SCALE * mean_logits + self.bias[1] - self.bias[0])
        return score, (score >= 0.5).astype(np.int32)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 6000,
    max_bytes_per_label: int = 1 << 24,
    dimensions: int = 16,
    sparsity: float = 0.5,
    steps: int = 400,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Each class is sampled up to the document and byte limits, with duplicate texts counted once. Rows with a null id or
    label are ignored, and conflicting labels resolve to 1. Spark selects all significant n-grams and only their counts
    in the sample are collected, so the limits also bound driver memory. ``sparsity`` is the regularization strength
    that shrinks uninformative embeddings to zero. With no labels, the model predicts every text as non-toxic.
    """
    doc_labels = summarize(
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL"),
        ["doc_id"],
        toxic="int(max(toxic))",
    )
    sampled_labels = bounded_sample(doc_labels, "toxic", max_docs_per_label)
    labeled_docs = join_small_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
    )
    with Steps() as temp_tables:
        labeled_docs = temp_tables.save(
            labeled_docs.select("toxic", sanitize_text("text").alias("text"))
        )
        sample = bounded_sample(
            labeled_docs, "toxic", max_docs_per_label, max_bytes_per_label
        )
        sample = temp_tables.save(
            sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        vocab = _select_significant_ngrams(sample)
        bags = with_text_columns(
            sample,
            lambda texts: _build_ngram_bags(texts, vocab),
            "grams array<int>, shares array<float>",
        )
        bags = bags.select(
            "toxic", "grams", "shares", xxhash64("text").alias("order")
        ).toArrow()
    return _fit(
        bags.sort_by([("order", "ascending"), ("toxic", "ascending")]),
        vocab,
        dimensions,
        sparsity,
        steps,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, without a shuffle.

    A null or empty text gets the model's prior. Identical texts get identical scores, and exactly 0.5 is predicted 1.
    All rows and columns are preserved, except that existing output columns are replaced. An empty table stays empty.
    """
    return with_text_columns(
        docs,
        model.predict,
        "score double, predicted int",
        chunk_bytes=LARGE_CHUNK_BYTES,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the n-gram hashes of each lowercased ``<word>`` and the per-word offsets."""
    padded = pc.binary_join_element_wise(
        "<", pc.utf8_lower(pc.utf8_trim(words, string.punctuation)), ">", ""
    )
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    for size in NGRAM_SIZES:
        hashes, _, ngram_offsets = hash_windows(code_points, offsets, size)
        yield hashes.view(np.int64), ngram_offsets


def _count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the distinct hashes and parallel arrays of text index, n-gram index and count."""
    words, word_indices, offsets = distinct_words(texts)
    for hashes, ngram_offsets in _hash_ngrams(words):
        codes, distinct_hashes = pd.factorize(hashes)
        sizes = np.diff(ngram_offsets)[word_indices]
        pairs = codes[concat_ranges(ngram_offsets[word_indices], sizes)] * len(
            texts
        ) + np.repeat(offsets_to_row_indices(offsets), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        yield distinct_hashes, pairs % len(texts), pairs // len(texts), counts


def _select_significant_ngrams(sample: DataFrame) -> pd.Index:
    """Select all n-grams whose presence in a text is significantly associated with its label, using a G-test."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in document_chunks(batches, _SAMPLE_CHUNK_BYTES):
            for hashes, text_indices, ngram_ids, _ in _count_ngrams(chunk["text"]):
                yield hashes, np.bincount(ngram_ids), np.bincount(
                    ngram_ids, chunk["toxic"].to_numpy()[text_indices]
                )

    n_docs, n_toxic = sample.agg(count("*"), count_if(col("toxic") == 1)).first()
    if n_toxic in (0, n_docs):
        return pd.Index([], np.int64)
    frequencies = map_batches(
        sample, count_doc_frequencies, "gram bigint, holders int, toxic int"
    )
    frequencies = summarize(
        frequencies, ["gram"], holders="sum(holders)", toxic="sum(toxic)"
    )
    doc_freq = col("holders")
    toxic_doc_freq = col("toxic")
    cells = [
        (toxic_doc_freq, doc_freq * n_toxic),
        (doc_freq - toxic_doc_freq, doc_freq * (n_docs - n_toxic)),
        (n_toxic - toxic_doc_freq, (n_docs - doc_freq) * n_toxic),
        (
            n_docs - n_toxic - doc_freq + toxic_doc_freq,
            (n_docs - doc_freq) * (n_docs - n_toxic),
        ),
    ]
    g = 2 * sum(
        when(observed > 0, observed * log(observed * n_docs / margins)).otherwise(0)
        for observed, margins in cells
    )
    significant = (
        frequencies.where(g >= _G_TEST_CRITICAL_VALUE)
        .select("gram", g.alias("g"))
        .toArrow()
    )
    return pd.Index(
        significant.sort_by([("g", "descending"), ("gram", "ascending")])[
            "gram"
        ].to_numpy()
    )


def _build_ngram_bags(texts: pa.Array, vocab: pd.Index) -> Columns:
    """Return the ``vocab`` indices present in each text and their frequencies relative to all of its n-grams."""
    totals, matches = np.zeros(len(texts)), []
    for hashes, text_indices, ngram_ids, counts in _count_ngrams(texts):
        totals += np.bincount(text_indices, counts, len(texts))
        vocab_ids = vocab.get_indexer(hashes)[ngram_ids]
        matches.append(np.stack([text_indices, vocab_ids, counts])[:, vocab_ids >= 0])
    matches = np.concatenate(matches, axis=1)
    text_indices, vocab_ids, counts = matches[:, np.lexsort(matches[::-1])]
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return to_list_column(vocab_ids, offsets), to_list_column(
        (counts / totals[text_indices]).astype(np.float32), offsets
    )


def _fit(
    bags: pa.Table, vocab: pd.Index, dimensions: int, sparsity: float, steps: int
) -> ToxicityModel:
    """Minimize the total cross-entropy plus ``sparsity`` times the sum of the embeddings' L2 norms."""
    batches = [
        (
            ids.flatten().to_numpy(),
            freqs.flatten().to_numpy(),
            ids.value_lengths().to_numpy(),
            labels.to_numpy(),
        )
        for batch in bags.select(["grams", "shares", "toxic"])
        .combine_chunks()
        .to_batches(_BLOCK_TEXTS)
        for ids, freqs, labels in [batch.columns]
    ]
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (len(vocab), dimensions))
    softmax = rng.normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.zeros(2)

    def compute_gradients() -> list[np.ndarray]:
        ngram_logits = _MEAN_SCALE * (vectors @ (softmax[:, 1] - softmax[:, 0]))
        prior_logit = bias[1] - bias[0]
        # Include one pseudo-example: an empty text labeled non-toxic.
        ngram_errors = np.zeros(len(vocab))
        total_error = _sigmoid(prior_logit)
        for ids, freqs, sizes, labels in batches:
            errors = (
                _sigmoid(
                    row_sums(
                        freqs * ngram_logits.take(ids),
                        lengths_to_offsets(sizes),
                        np.float64,
                    )
                    + prior_logit
                )
                - labels
            )
            ngram_errors += np.bincount(
                ids, freqs * np.repeat(errors, sizes), len(vocab)
            )
            total_error += errors.sum()
        # In binary classification, the two classes have equal and opposite errors.
        signs = np.array([-1, 1])
        logit_grad = np.outer(_MEAN_SCALE * ngram_errors, signs)
        penalty_grad = (
            sparsity * vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-3)
        )
        return [
            logit_grad @ softmax.T + penalty_grad,
            vectors.T @ logit_grad + sparsity * softmax,
            total_error * signs,
        ]

    adam([vectors, softmax, bias], compute_gradients, steps, rate=0.05)
    return ToxicityModel(vocab, vectors, softmax, bias)
