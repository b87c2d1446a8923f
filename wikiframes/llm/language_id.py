"""Language identification with one unigram model per language over a shared, public subword vocabulary.

A text's probability under a language is summed over all its segmentations into pieces, because any single
tokenization would favour the languages the vocabulary was built for. Pieces never span whitespace, so the sum
factorises over words, and each distinct word is scored once per chunk of text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wikiframes.llm.arrays import distinct_words, row_sums
from wikiframes.llm.sampling import bounded_sample
from wikiframes.llm.segmentations import Lattice, Pieces
from wikiframes.llm.tasks import (
    LARGE_CHUNK_BYTES,
    Columns,
    map_groups,
    sanitize_text,
    text_chunks,
    with_text_columns,
)
from wikiframes.llm.tokens import tokenizer_file

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LATTICE_BYTES = 1 << 18
_UNSEEN_PIECE_COUNT = 0.05


@dataclass
class LanguageModels:
    """Unigram models stored as piece log probabilities, with one row per entry in ``languages``."""

    vocabulary: Pieces
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood (natural log) of each text, with one column per language.

        An extra final column holds a uniform background model that represents all other languages.
        """
        words, word_idx, offsets = distinct_words(texts)
        models = [*self.log_probabilities, _uniform_log_probs(self.vocabulary)]
        word_scores = np.empty((len(models), len(words)), np.float32)
        for chunk in text_chunks(words, _LATTICE_BYTES):
            lattice = Lattice(words[chunk], self.vocabulary)
            word_scores[:, chunk] = [lattice.log_likelihoods(model) for model in models]
        return np.column_stack(
            [row_sums(scores[word_idx], offsets, np.float64) for scores in word_scores]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely trained language and its posterior probability under a uniform prior."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.log_likelihoods(texts)
        posterior = np.exp(
            scores[:, :-1].max(axis=1) - np.logaddexp.reduce(scores, axis=1)
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pa.array(self.languages).take(scores[:, :-1].argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, posterior, 0.0
        )


def _uniform_log_probs(vocabulary: Pieces) -> np.ndarray:
    return np.full(len(vocabulary), -np.log(len(vocabulary)))


def train_language_models(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    max_docs_per_language: int = 1000,
    max_bytes_per_language: int = 1 << 22,
    iterations: int = 6,
) -> LanguageModels:
    """Fit piece probabilities on ``text`` and ``lang`` using expectation maximisation, one task per language.

    Each language is trained on a sample capped by the document and byte limits. Rows without a language and
    languages with no words are skipped. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages,
    because the models are broadcast to every executor.
    """
    vocabulary = Pieces.from_sentencepiece(
        vocabulary_path or tokenizer_file("piece_bpe_32k.model")
    )

    def fit_language(batch: pa.RecordBatch) -> Columns:
        words, word_idx, _ = distinct_words(batch["text"])
        if not len(words):
            return [], []
        word_counts = np.bincount(word_idx)
        lattices = [
            (Lattice(words[chunk], vocabulary), word_counts[chunk])
            for chunk in text_chunks(words, _LATTICE_BYTES)
        ]
        log_probs = _uniform_log_probs(vocabulary)
        for _ in range(iterations):
            piece_counts = _UNSEEN_PIECE_COUNT + sum(
                lattice.expected_counts(log_probs, n) for lattice, n in lattices
            )
            log_probs = np.log(piece_counts / piece_counts.sum())
        return batch["lang"][:1], [log_probs.tobytes()]

    sample = bounded_sample(
        labelled_docs.select("lang", "text"),
        "lang",
        max_docs_per_language,
        max_bytes_per_language,
    )
    sample = sample.withColumn("text", sanitize_text("text"))
    fitted_models = map_groups(
        sample, ["lang"], fit_language, "lang string, model binary"
    )
    rows = fitted_models.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageModels(
        vocabulary,
        [row.lang for row in rows],
        np.array([np.frombuffer(row.model) for row in rows]),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, without a shuffle.

    Predictions use the full ``text`` and no other column. Texts in an untrained language score near 0. Texts that
    are null, empty or have no letters get ``und`` and 0, as do all texts if no language was trained. Ties are broken
    alphabetically. All rows and columns are preserved, except that existing ``lang_pred`` and ``score`` columns are
    replaced. Empty input produces empty output.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    schema = "lang_pred string, score double"
    return with_text_columns(
        docs,
        lambda texts: broadcast_models.value.predict(texts),
        schema,
        chunk_bytes=LARGE_CHUNK_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.65
) -> DataFrame:
    """Run ``identify_languages`` and keep rows assigned a trained language with a score of at least ``min_score``."""
    return identify_languages(docs, models).filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
