"""Quality filtering with two fixed rules and an isolation forest over heuristic text statistics.

The forest is trained unsupervised on the corpus. Labels are only used to calibrate the anomaly threshold.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit

from wikiframes.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    flatten,
    hash_strings,
    hash_windows,
    offsets_to_row_indices,
    row_sums,
    split_words,
)
from wikiframes.llm.isolation_forest import IsolationForest
from wikiframes.llm.sampling import bounded_sample
from wikiframes.llm.tasks import Columns, ship_library, with_text_columns
from wikiframes.operators.relational import join_lookup, summarize, with_position

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
PROFILE_FEATURES = (
    "symbols per word",
    "share of punctuation",
    "share of capitals",
    "share of lower-case letters",
    "characters per word",
    "share of short lower-case words",
    "share of words of letters only",
    "share of words that repeat the one before",
)

_REPEAT_WINDOW = 5
_SHORT_WORD_LENGTH = 3
_STATISTICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, profile array<double>"
)
_SCORE_STEPS = 1000

# Ratios are noisy for short texts, so shrink them towards the median as if each text had this many extra typical words.
_SMOOTHING_PSEUDOCOUNT = 50


@dataclass
class QualityModel:
    """Isolation forest model that flags a document as anomalous if its score is at least ``threshold``."""

    usual_profile: np.ndarray
    forest: IsolationForest
    threshold: float = 0.65

    def anomaly_score(self) -> Column:
        """Return a column with the anomaly score computed from ``profile`` and ``n_words``."""

        @arrow_udf("double")
        def anomaly_score(profiles: pa.Array, n_words: pa.Array) -> pa.Array:
            deviations = _smoothed_deviations(
                _profiles_to_matrix(profiles), n_words.to_numpy(), self.usual_profile
            )
            return pa.array(self.forest.anomaly_scores(deviations))

        return anomaly_score("profile", "n_words")


def with_rule_statistics(docs_df: DataFrame) -> DataFrame:
    """Add quality statistics computed over the full ``text``, with words split on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters from ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``profile``: the ratios listed in ``PROFILE_FEATURES``.

    Null or empty text gets zero counts and fails the rules. All rows and columns are preserved, except that existing
    columns with these names are overwritten.
    """
    return with_text_columns(docs_df, _compute_statistics, _STATISTICS_SCHEMA)


def train_quality_model(
    stats_df: DataFrame,
    labels_df: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 256,
    max_profiles: int = 20_000,
) -> QualityModel:
    """Fit a forest on the ``with_rule_statistics`` rows that pass the fixed rules, and calibrate its threshold.

    The baseline profile is the exact median of all passing rows; only the trees use a sample of up to
    ``max_profiles`` rows. The threshold minimises classification errors over all passing rows whose ``doc_id`` has
    a ``quality`` of 0 or 1 in ``labels_df``. Null ids and labels are ignored, and conflicting labels resolve to 0.
    If several thresholds tie, the middle one is used. Without labels, the threshold defaults to 0.65.
    """
    ship_library(stats_df.sparkSession)
    passed_df = stats_df.where("NOT base_failed").selectExpr(
        "bigint(doc_id) AS doc_id", "profile", "n_words"
    )
    sample = bounded_sample(
        passed_df.withColumn("corpus", lit(0)), "corpus", max_profiles
    ).toArrow()
    medians = _median_profile(passed_df)
    deviations = _smoothed_deviations(
        _profiles_to_matrix(sample["profile"].combine_chunks()),
        sample["n_words"].to_numpy(),
        medians,
    )
    model = QualityModel(
        medians,
        IsolationForest.fit(
            deviations[np.lexsort(deviations.T)], n_trees, rows_per_tree
        ),
    )

    valid_labels_df = labels_df.where("quality IN (0, 1)").selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    )
    labelled_df = join_lookup(
        passed_df,
        summarize(valid_labels_df, ["doc_id"], quality="min(quality)"),
        ["doc_id"],
    )
    score_bin = floor(model.anomaly_score() * _SCORE_STEPS).alias("step")
    histogram = np.zeros((2, _SCORE_STEPS + 2), np.int64)
    for quality, score_bin, count in (
        labelled_df.select("quality", score_bin)
        .groupBy("quality", "step")
        .count()
        .collect()
    ):
        histogram[quality, score_bin + 1] = count
    if not histogram.any():
        return model
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return replace(model, threshold=int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS)


def with_quality_verdict(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``anomaly_score`` and ``kept``, which flags non-anomalous rows that pass the fixed rules.

    Identical texts get identical results. No rows are dropped, and empty input produces empty output.
    """
    ship_library(stats_df.sparkSession)
    scored_df = stats_df.withColumn("anomaly_score", model.anomaly_score())
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < model.threshold)
    )


def _median_profile(df: DataFrame) -> np.ndarray:
    """Compute the exact median of each profile feature.

    Uses a distributed sort because Spark's ``median`` collects all values in a single task.
    """
    n_rows = df.count()
    if not n_rows:
        return np.zeros(len(PROFILE_FEATURES))
    exploded_df = df.selectExpr("doc_id", "posexplode(profile) AS (ratio, value)")
    # Include doc_id in the sort key to avoid skew when most texts share a value, such as zero symbols.
    ranked_df = with_position(
        exploded_df.selectExpr("ratio", "struct(value, doc_id) AS entry"),
        "ratio",
        "entry",
    )
    middle_df = ranked_df.where(col("position").isin((n_rows - 1) // 2, n_rows // 2))
    return np.array(
        [
            median
            for _, median in sorted(
                summarize(middle_df, ["ratio"], median="avg(entry.value)").collect()
            )
        ]
    )


def _smoothed_deviations(
    profiles: np.ndarray, n_words: np.ndarray, medians: np.ndarray
) -> np.ndarray:
    return (profiles - medians) * (n_words / (n_words + _SMOOTHING_PSEUDOCOUNT))[
        :, None
    ]


def _profiles_to_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(-1, len(PROFILE_FEATURES))


def _compute_statistics(texts: pa.Array) -> Columns:
    words, offsets = split_words(texts)
    hashes = hash_strings(words)
    lengths = pc.utf8_length(words).to_numpy()
    n_words = np.diff(offsets)
    word_chars = row_sums(lengths, offsets)
    n_repeat_words = _count_repeated_words(hashes, offsets)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )

    data, byte_offsets = get_bytes_and_offsets(texts)
    byte_counts = np.bincount(
        256 * offsets_to_row_indices(byte_offsets) + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    n_symbols, n_punctuation, n_uppercase, n_digits = (
        byte_counts[:, list(characters.encode())].sum(axis=1)
        for characters in (
            SYMBOLS,
            string.punctuation,
            string.ascii_uppercase,
            string.digits,
        )
    )
    is_alphabetic = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    is_lower = pc.utf8_is_lower(words).to_numpy(zero_copy_only=False)
    salted_hashes = _salt_hashes_by_text(hashes, offsets)
    per_word = 1 / np.maximum(n_words, 1)
    per_character = 1 / np.maximum(word_chars, 1)
    profile = [
        n_symbols * per_word,
        n_punctuation * per_character,
        n_uppercase * per_character,
        (word_chars - n_punctuation - n_uppercase - n_digits) * per_character,
        word_chars * per_word,
        row_sums(is_alphabetic & is_lower & (lengths <= _SHORT_WORD_LENGTH), offsets)
        * per_word,
        row_sums(is_alphabetic, offsets) * per_word,
        row_sums(np.diff(salted_hashes, prepend=np.uint64(0)) == 0, offsets) * per_word,
    ]
    counts = (
        n_words,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        n_repeat_words,
    )
    return *counts, base_failed, np.column_stack(profile).tolist()


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that equal values only match within the same text."""
    return hashes + offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_RATIO_64


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_hashes, starts, window_offsets = hash_windows(
        hashes, offsets, _REPEAT_WINDOW
    )
    duplicate_starts = starts[
        pd.Index(_salt_hashes_by_text(window_hashes, window_offsets)).duplicated(
            keep=False
        )
    ]
    is_covered = np.zeros(len(hashes), bool)
    for i in range(_REPEAT_WINDOW):
        is_covered[duplicate_starts + i] = True
    return row_sums(is_covered, offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = flatten(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return row_sums(
        is_non_blank
        & pd.Index(_salt_hashes_by_text(hash_strings(lines), offsets)).duplicated(),
        offsets,
    )
