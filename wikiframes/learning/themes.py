"""Unsupervised clustering of article text into themes, using spherical k-means over TF-IDF vectors.

All languages are clustered in the same iterations. The full vocabulary is used regardless of size: centroid
weights are broadcast for a bounded number of frequent words, and the remaining words go through a shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, repeat
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from wikiframes.learning.features import compute_metrics
from wikiframes.operators.articles import current_articles
from wikiframes.operators.relational import (
    SMALL_TABLE_ROWS,
    repartition_by_load,
    join_lookup,
    join_small_lookup,
    hint_sort_merge,
    summarize,
    top_per_group,
)
from wikiframes.operators.search import word_counts, document_frequencies
from wikiframes.sources.workspace import WorkTable, materialize

# L2 norm of each article vector. Its weights are rounded up to integers.
_VECTOR_NORM = 1000

# Approximate bytes of text per word. Only used to choose the number of partitions for word counting.
_WORD_BYTES = 6

# Fraction of an article's contribution to its own centroid that is excluded in each early iteration.
# Later iterations exclude nothing, so they converge.
_SELF_EXCLUSION_SCHEDULE = (1, 1, 1, 1, 1, 1, 1, 0.7, 0.3)

# Another centroid must be more similar by this factor, so that rounding cannot make identical articles oscillate.
_INERTIA = 1.00001


class ClusteringResult(NamedTuple):
    """The ``assigned`` themes, the number of ``steps`` run, and the fraction of articles ``moved`` in the last one."""

    assigned: DataFrame
    steps: int
    moved: float


def build_word_vectors(articles: DataFrame) -> DataFrame:
    """Build TF-IDF vectors as ``(article_id, lang, word, term, weight)``; ``term`` hashes the language and word."""
    pages = current_articles(articles, "paragraphs")
    page_counts = summarize(current_articles(articles), ["lang"], pages="count(*)")
    doc_freqs = join_small_lookup(document_frequencies(pages), page_counts, ["lang"])
    text_bytes = compute_metrics(
        articles, size="coalesce(sum(octet_length(concat_ws(' ', paragraphs))), 0)"
    )["size"]
    term_freqs = word_counts(
        repartition_by_load(pages, ["article_id"], text_bytes // _WORD_BYTES)
    )
    tf_idf = join_lookup(term_freqs, doc_freqs, ["lang", "word"]).selectExpr(
        "article_id",
        "lang",
        "word",
        "ceil(100 * (1 + ln(occurrences)) * ln((pages + 1) / word_pages)) AS raw",
    )
    weight_expr = f"ceil({_VECTOR_NORM} * raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id)))"
    return materialize(
        tf_idf.selectExpr(
            "article_id",
            "lang",
            "word",
            "xxhash64(lang, word) AS term",
            f"{weight_expr} AS weight",
        )
    )


def cluster(
    vectors: DataFrame,
    num_themes: int = 10,
    settled_share: float = 0.01,
    frequent_words: int = SMALL_TABLE_ROWS,
) -> ClusteringResult:
    """Assign a theme to every article with at least one word, as ``(article_id, lang, theme)``.

    Themes are numbered from 0 in each language. Clustering stops once an iteration reassigns at most
    ``settled_share`` of the articles. Each iteration broadcasts the centroid weights of the top ``frequent_words``
    words. A higher value reduces shuffling but never changes the result.
    """
    table = WorkTable()
    pages = summarize(
        vectors, ["article_id", "lang"], own="sum(weight * weight)", words="count(*)"
    )
    initial_assignments = pages.selectExpr(
        "*", f"int(pmod(xxhash64(article_id), {num_themes})) AS theme"
    )
    assignments = table.save(
        initial_assignments, entries="coalesce(sum(words), 0)"
    ).drop("words")
    with _persist_by_article(
        vectors, table.metrics["entries"], frequent_words
    ) as entries, WorkTable() as dot_product_table:
        for iteration, self_exclusion in enumerate(
            chain(_SELF_EXCLUSION_SCHEDULE, repeat(0)), start=1
        ):
            reassigned = _reassign(
                dot_product_table.save(
                    _add_centroid_dot_products(entries, assignments, num_themes)
                ),
                num_themes,
                self_exclusion,
            )
            assignments = table.save(
                reassigned, moved="coalesce(avg(int(moved)), 0)"
            ).drop("moved")
            if table.metrics["moved"] <= settled_share:
                return ClusteringResult(
                    assignments.select("article_id", "lang", "theme"),
                    iteration,
                    table.metrics["moved"],
                )


@contextmanager
def _persist_by_article(
    vectors: DataFrame, size: int, frequent_words: int
) -> Iterator[DataFrame]:
    """Yield ``(article_id, term, weight, frequent)``, partitioned and sorted by the join key ``article_id``.

    The rows are persisted to executor disk. Lost partitions are recomputed from ``vectors``.
    """
    terms_by_frequency = summarize(vectors, ["term"], holders="count(*)").orderBy(
        desc("holders"), "term"
    )
    joined = vectors.join(
        broadcast(terms_by_frequency.limit(frequent_words)), "term", "left"
    )
    entries = joined.selectExpr(
        "article_id", "term", "weight", "holders IS NOT NULL AS frequent"
    )
    entries = repartition_by_load(entries, ["article_id"], size).sortWithinPartitions(
        "article_id"
    )
    try:
        # Spark knows the partitioning of a persisted DataFrame only once it has been materialized.
        entries.persist(StorageLevel.DISK_ONLY).count()
        yield entries
    finally:
        entries.unpersist()


def _add_centroid_dot_products(
    entries: DataFrame, assignments: DataFrame, num_themes: int
) -> DataFrame:
    """Add each article's dot product with each centroid (the sum of its member vectors) as ``dot0``, ``dot1``, etc."""
    centroid_exprs = {
        f"centre{i}": f"sum(if(theme = {i}, weight, 0))" for i in range(num_themes)
    }
    assigned_entries = entries.join(hint_sort_merge(assignments), "article_id")
    centroids = summarize(
        assigned_entries.filter("frequent"), ["term"], **centroid_exprs
    )
    frequent_entries = (
        entries.filter("frequent")
        .join(broadcast(centroids), "term")
        .select("article_id", "weight", *centroid_exprs)
    )
    rare_entries = assigned_entries.filter("NOT frequent").selectExpr(
        "article_id",
        "weight",
        *[
            f"{sql} OVER (PARTITION BY term) AS {name}"
            for name, sql in centroid_exprs.items()
        ],
    )
    dot_product_exprs = {
        f"dot{i}": f"sum(weight * centre{i})" for i in range(num_themes)
    }
    return summarize(
        frequent_entries.union(rare_entries), ["article_id"], **dot_product_exprs
    ).join(hint_sort_merge(assignments), "article_id")


def _reassign(
    dot_products: DataFrame, num_themes: int, self_exclusion: float
) -> DataFrame:
    """Reassign each article to its nearest centroid.

    ``self_exclusion`` is the fraction of the article's contribution to its current centroid to ignore. Without it,
    rare words would keep the article in its initial cluster. At 0 this is a standard k-means step, which converges.
    """
    theme_ids = range(num_themes)
    # A centroid's squared norm is the sum of its dot products with its member articles.
    norm_exprs = {
        f"length{i}": f"float(sqrt(sum(if(theme = {i}, double(dot{i}), 0))))"
        for i in theme_ids
    }
    centroid_norms = summarize(dot_products, ["lang"], **norm_exprs)
    exclusion_expr = f"{self_exclusion}D * own"
    cosine_exprs = ", ".join(
        f"(dot{i} - if(theme = {i}, {exclusion_expr}, 0)) / greatest(length{i}, 1)"
        for i in theme_ids
    )
    scored = join_small_lookup(dot_products, centroid_norms, ["lang"]).selectExpr(
        "*", f"array({cosine_exprs}) AS cosines"
    )
    argmax_expr = "int(array_position(cosines, array_max(cosines)) - 1)"
    new_theme_expr = (
        f"if(array_max(cosines) > {_INERTIA}D * cosines[theme], {argmax_expr}, theme)"
    )
    return scored.selectExpr(
        "article_id",
        "lang",
        "own",
        f"{new_theme_expr} != theme AS moved",
        f"{new_theme_expr} AS theme",
    )


def describe(
    vectors: DataFrame, assignments: DataFrame, num_words: int = 10
) -> DataFrame:
    """Add ``theme_words``: the words with the most weight in the article's theme and the least outside it."""
    theme_keys = ["lang", "theme"]
    theme_weights = summarize(
        vectors.join(assignments.drop("lang"), "article_id"),
        [*theme_keys, "word"],
        within="sum(weight)",
    )
    weights_with_totals = join_lookup(
        theme_weights,
        summarize(vectors, ["lang", "word"], overall="sum(weight)"),
        ["lang", "word"],
    )
    top_words = top_per_group(
        weights_with_totals,
        theme_keys,
        "within / overall * within DESC, word",
        num_words,
    )
    descriptions = summarize(
        top_words,
        theme_keys,
        theme_words="sort_array(collect_list(struct(place, word))).word",
    )
    return join_small_lookup(assignments, descriptions, theme_keys).select(
        "article_id", *theme_keys, "theme_words"
    )


def evaluate(assignments: DataFrame, labels: DataFrame) -> dict[str, float | None]:
    """Return the labelled article count and cluster purity (the fraction with their theme's most common label)."""
    label_counts = summarize(
        assignments.join(labels, "article_id"),
        ["lang", "theme", "topic"],
        size="count(*)",
    )
    theme_counts = summarize(
        label_counts, ["lang", "theme"], labelled="sum(size)", agreeing="max(size)"
    )
    return compute_metrics(
        theme_counts,
        pages="coalesce(sum(labelled), 0)",
        agreement="sum(agreeing) / sum(labelled)",
    )
