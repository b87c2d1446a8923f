"""Summary statistics and sampling for an article table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, length, struct

from wikiframes.functions.arrays import count_non_null
from wikiframes.functions.links import extract_url_host
from wikiframes.operators.articles import current_pages
from wikiframes.operators.classify import link_count
from wikiframes.operators.relational import summarize, top_per_group, expand_struct_once
from wikiframes.sources.tables import create_local_dataframe

SUBTOTAL_LABEL = "(all)"


def edition_statistics(articles: DataFrame) -> DataFrame:
    """Aggregate page and content counts by language and type, with a subtotal per language and a grand total."""
    metrics = {
        "paragraphs": count_non_null(col("paragraphs")),
        "characters": length(concat_ws("", "paragraphs")),
        "links": link_count(),
        "categories": count_non_null(col("categories")),
        "external_links": count_non_null(col("external_links")),
    }
    pages = current_pages(
        articles, "page_type", *[metric.alias(name) for name, metric in metrics.items()]
    )
    # A rollup of empty input has no grand total, so add a placeholder row that does not affect the aggregates.
    padded = pages.unionByName(
        create_local_dataframe(articles.sparkSession, [(None,)], "lang string"),
        allowMissingColumns=True,
    )
    sums = [f"coalesce(sum({name}), 0) AS {name}" for name in metrics]
    aggregates = [
        "count(article_id) AS pages",
        *sums,
        "count_if(categories = 0) AS uncategorized",
    ]
    totals = (
        padded.rollup("lang", "page_type")
        .agg(*map(expr, aggregates))
        .filter("pages > 0 OR grouping(lang) = 1")
    )
    return totals.fillna(SUBTOTAL_LABEL).selectExpr(
        "*", "try_divide(links, pages) AS links_per_page"
    )


def type_totals(articles: DataFrame) -> DataFrame:
    """Count stored rows, paragraphs and paragraph links per page type, including superseded rows."""
    counts = articles.select(
        "page_type",
        count_non_null(col("paragraphs")).alias("paragraphs"),
        link_count().alias("links"),
    )
    return summarize(
        counts,
        ["page_type"],
        articles="count(*)",
        paragraphs="sum(paragraphs)",
        links="sum(links)",
    )


def external_link_hosts(articles: DataFrame) -> DataFrame:
    """Count links and distinct URLs, pages and languages per external host."""
    urls = current_pages(articles, "external_links.id AS urls").selectExpr(
        "article_id", "lang", "explode(urls) AS url"
    )
    urls_with_host = expand_struct_once(
        urls, struct(extract_url_host(col("url")).alias("host"))
    ).filter("host != ''")
    return summarize(
        urls_with_host,
        ["host"],
        links="count(*)",
        urls="count(DISTINCT url)",
        pages="count(DISTINCT article_id)",
        languages="int(count(DISTINCT lang))",
        https_links="count_if(url RLIKE '(?i)^https://')",
    )


def sample_by_type(articles: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Return a stratified sample of ``size`` pages per language and type, chosen by title hash for reproducibility."""
    group_cols = ["lang", "page_type"]
    pages = current_pages(articles, "page_type")
    sampled = top_per_group(
        pages, group_cols, f"xxhash64({seed}, lang, wiki_title), wiki_title", size
    )
    with_counts = sampled.join(
        summarize(pages, group_cols, group_pages="count(*)"), group_cols
    )
    return with_counts.select("article_id", *group_cols, "wiki_title", "group_pages")
