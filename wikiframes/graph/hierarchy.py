"""Ancestors and rollups for the category hierarchy, which in practice contains cycles."""

from pyspark.sql import DataFrame

from wikiframes.graph.propagation import propagate_minimum
from wikiframes.operators.articles import category_ids, current_articles, current_pages
from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.schema import CATEGORY_NAMESPACE
from wikiframes.sources.workspace import materialize


def category_ancestors(articles: DataFrame) -> DataFrame:
    """Return each category page's ancestors with their distances. A category in a cycle is its own ancestor."""
    categories = _select_category_pages(articles)
    non_roots = categories.filter("size(parents) > 0").selectExpr(
        "lang", "category AS ancestor", "false AS ancestor_is_root"
    )
    ancestors = join_lookup(
        _find_ancestors(categories), non_roots, ["lang", "ancestor"], "left"
    ).fillna(True)
    return ancestors.select(
        "lang", "category", "ancestor", "distance", "ancestor_is_root"
    )


def category_tree_totals(articles: DataFrame) -> DataFrame:
    """Count the descendant categories and distinct articles under each category page, at any depth."""
    categories = _select_category_pages(articles)
    ancestors = (
        _find_ancestors(categories)
        .filter("category != ancestor")
        .select("lang", "category", "ancestor")
    )
    closure = ancestors.union(categories.select("lang", "category", "category"))

    # Articles with the same categories have the same ancestors, so join each distinct category set only once.
    article_categories = current_articles(articles, category_ids()).selectExpr(
        "lang", "article_id", "sort_array(category_ids) AS ids"
    )
    category_sets = summarize(
        article_categories,
        ["lang", "ids"],
        filing="min(article_id)",
        articles="count(*)",
    )
    expanded = join_lookup(
        category_sets.selectExpr("* EXCEPT (ids)", "explode(ids) AS category"),
        closure,
        ["lang", "category"],
    )
    article_counts = summarize(
        expanded,
        ["lang", "ancestor", "filing", "articles"],
        direct="bool_or(category = ancestor)",
    )

    category_rows = closure.selectExpr(
        "lang",
        "ancestor",
        "category != ancestor AS below",
        "0L AS articles",
        "false AS direct",
    )
    totals = summarize(
        category_rows.unionByName(
            article_counts.drop("filing"), allowMissingColumns=True
        ).withColumnRenamed("ancestor", "category"),
        ["lang", "category"],
        descendants="count_if(below)",
        direct_articles="sum(if(direct, articles, 0))",
        total_articles="sum(articles)",
    )
    return totals.join(categories.drop("parents"), ["lang", "category"])


def _select_category_pages(articles: DataFrame) -> DataFrame:
    pages = current_pages(articles, "ns", category_ids()).filter(
        f"ns = {CATEGORY_NAMESPACE}"
    )
    return materialize(
        pages.selectExpr("lang", "wiki_title AS category", "category_ids AS parents")
    )


def _find_ancestors(categories: DataFrame) -> DataFrame:
    parents = categories.selectExpr("lang", "category", "explode(parents) AS node")
    distances = propagate_minimum(
        parents.selectExpr("*", "1 AS value"),
        parents.toDF("lang", "source", "target"),
        cost=1,
    )
    return distances.selectExpr(
        "lang", "category", "node AS ancestor", "int(value) AS distance"
    )
