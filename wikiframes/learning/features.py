"""Shared model utilities: article feature extraction and the holdout split for evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, concat, expr, lit

from wikiframes.operators.articles import (
    category_ids,
    current_articles,
    link_ids,
    page_words,
)
from wikiframes.sources.workspace import materialize

# Every page is processed and scored; the labels of held-out pages are used only for evaluation.
HELD_OUT_CONDITION = "article_id % 5 = 0"

# Weights are stored as fixed-point integers with six decimal places.
FIXED_POINT_SCALE = 1_000_000

# Present in every article, even an empty one. Its learned weight is the model's prior.
BIAS_FEATURE = "*"


def article_features(articles: DataFrame, use_categories: bool) -> DataFrame:
    """Return ``(article_id, lang, category_ids, features)`` for each article.

    The features are the bias feature plus the article's distinct words, link targets and, optionally, categories.
    """
    ids_expr = "concat(link_ids, category_ids)" if use_categories else "link_ids"
    features = concat(
        array(lit(BIAS_FEATURE)),
        page_words(),
        expr(f"transform({ids_expr}, id -> concat(lang, '>', id))"),
    )
    pages = current_articles(articles, "paragraphs", link_ids(), category_ids())
    return materialize(
        pages.select(
            "article_id",
            "lang",
            "category_ids",
            array_distinct(features).alias("features"),
        )
    )


def compute_metrics(df: DataFrame, **aggregates: str) -> dict[str, float | None]:
    """Evaluate the named SQL aggregates over all rows and return them as a dict."""
    return (
        df.selectExpr(*[f"{sql} AS {name}" for name, sql in aggregates.items()])
        .first()
        .asDict()
    )
