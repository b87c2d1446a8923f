"""Select the current pages from a stored article table, the input to all analyses.

The table uses the ``wiki_articles`` schema in ``wikiframes.sources.tables``. Pages loaded more than once
are deduplicated by keeping the row with the highest ``article_id``. Titles and link ids are scoped to a
single language.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr

from wikiframes.functions.arrays import flatten_null_safe
from wikiframes.functions.links import distinct_ids
from wikiframes.functions.text import words
from wikiframes.operators.relational import first_per_group

PAGE_KEYS = ["lang", "wiki_title"]


def records_to_article_table(records: DataFrame, article_id: Column) -> DataFrame:
    """Map converted article records to the article table schema. Materialize the result if ids are generated."""
    return records.withColumn("article_id", article_id).selectExpr(
        "article_id",
        "lang",
        "title",
        "wikiTitle AS wiki_title",
        "integerNamespace AS ns",
        "type AS page_type",
        "redirect",
        "paragraphs",
        "links",
        "categories",
        "externalLinks AS external_links",
        "highlights",
    )


def current_pages(articles: DataFrame, *columns: str | Column) -> DataFrame:
    """Return each page's latest row: ``article_id``, ``lang``, ``wiki_title`` and the given columns or SQL expressions.

    The expressions are evaluated before the shuffle, so prefer ones that reduce row size.
    """
    exprs = [
        expr(column) if isinstance(column, str) else column
        for column in ["article_id", *PAGE_KEYS, *columns]
    ]
    return first_per_group(articles.select(exprs), PAGE_KEYS, "article_id DESC")


def current_articles(articles: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the ``current_pages`` whose ``page_type`` is Article."""
    return (
        current_pages(articles, "page_type = 'Article' AS _wanted", *columns)
        .filter("_wanted")
        .drop("_wanted")
    )


def link_ids() -> Column:
    """Return the distinct non-empty ids of a page's paragraph links as ``link_ids``."""
    return distinct_ids(flatten_null_safe(col("links"))).alias("link_ids")


def category_ids() -> Column:
    """Return the distinct non-empty ids of a page's categories as ``category_ids``."""
    return distinct_ids(col("categories")).alias("category_ids")


def page_words() -> Column:
    """Return the words from all of a page's paragraphs. The result is never null."""
    return words(concat_ws(" ", "paragraphs"))


def paragraph_links(pages: DataFrame) -> DataFrame:
    """Explode ``links`` to one row per link, adding ``paragraph_no``, ``link_no``, ``anchor`` and ``id``."""
    return (
        pages.selectExpr(
            "* EXCEPT (links)", "posexplode(links) AS (paragraph_no, _links)"
        )
        .selectExpr("* EXCEPT (_links)", "posexplode(_links) AS (link_no, _link)")
        .selectExpr("* EXCEPT (_link)", "_link.anchor", "_link.id")
    )


def paragraph_rows(pages: DataFrame) -> DataFrame:
    """Zip and explode ``paragraphs`` and ``links`` into rows with ``paragraph_no``, ``paragraph`` and its ``links``."""
    zip_expr = "arrays_zip(coalesce(paragraphs, array()), coalesce(links, array()))"
    exploded = pages.selectExpr(
        "* EXCEPT (paragraphs, links)",
        f"posexplode({zip_expr}) AS (paragraph_no, _block)",
    )
    return exploded.selectExpr(
        "* EXCEPT (_block)", "_block.`0` AS paragraph", "_block.`1` AS links"
    )
