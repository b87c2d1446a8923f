"""Category size and overlap statistics based on direct membership."""

from pyspark.sql import DataFrame

from wikiframes.operators.articles import category_ids, current_articles, current_pages
from wikiframes.operators.cooccurrence import count_frequent_pairs
from wikiframes.operators.relational import summarize
from wikiframes.schema import CATEGORY_NAMESPACE


def category_sizes(articles: DataFrame) -> DataFrame:
    """Count the direct members of every category that is referenced or has its own page."""
    pages = current_pages(
        articles,
        "page_type",
        f"ns = {CATEGORY_NAMESPACE} AS is_category",
        category_ids(),
    )
    categories_expr = (
        "if(is_category, array_append(category_ids, wiki_title), category_ids)"
    )
    page_categories = pages.selectExpr(
        "*", f"posexplode({categories_expr}) AS (place, category)"
    )
    return summarize(
        page_categories.selectExpr("*", "place < size(category_ids) AS is_member"),
        ["lang", "category"],
        members="count_if(is_member)",
        articles="count_if(is_member AND page_type = 'Article')",
        subcategories="count_if(is_member AND is_category)",
        has_page="bool_or(NOT is_member)",
    )


def category_overlap(articles: DataFrame) -> DataFrame:
    """Return the category pairs that share at least two articles, with their Jaccard similarity."""
    baskets = current_articles(articles, category_ids()).selectExpr(
        "*", "0 AS basket_no", "category_ids AS items"
    )
    return count_frequent_pairs(baskets).selectExpr(
        "lang",
        "a AS category_a",
        "b AS category_b",
        "together AS shared",
        "support_a AS size_a",
        "support_b AS size_b",
        "together / (support_a + support_b - together) AS jaccard",
    )
