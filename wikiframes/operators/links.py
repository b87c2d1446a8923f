"""Link and redirect resolution, with data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, transform

from wikiframes.functions.links import distinct_ids
from wikiframes.operators.articles import (
    PAGE_KEYS,
    current_articles,
    current_pages,
    paragraph_links,
)
from wikiframes.operators.cooccurrence import count_frequent_pairs
from wikiframes.operators.relational import join_lookup, join_small_lookup, summarize


def resolve_link_targets(articles: DataFrame) -> DataFrame:
    """Map the link ``id`` of each existing page to its ``target`` page, following at most one redirect."""
    pages = current_pages(articles, "page_type", "redirect")
    id_to_target = pages.selectExpr(
        "lang",
        "wiki_title AS id",
        "coalesce(redirect, wiki_title) AS target",
        "redirect IS NOT NULL AS via_redirect",
    )
    targets = pages.selectExpr(
        "lang",
        "wiki_title AS target",
        "page_type AS target_type",
        "redirect AS target_redirect",
    )
    return join_lookup(id_to_target, targets, ["lang", "target"])


def resolved_edges(articles: DataFrame) -> DataFrame:
    """Return link graph edges between non-redirect pages, following at most one redirect and excluding self-loops."""
    links = paragraph_links(
        current_pages(articles, "redirect", "links").filter("redirect IS NULL")
    )
    resolved_links = join_lookup(
        links,
        resolve_link_targets(articles).filter("target_redirect IS NULL"),
        ["lang", "id"],
    )
    return summarize(
        resolved_links.withColumnRenamed("wiki_title", "source").filter(
            "source != target"
        ),
        ["lang", "source", "target"],
        mentions="count(*)",
        via_redirect="count_if(via_redirect)",
        first_paragraph="min(paragraph_no)",
    )


def links_to_disambiguation(articles: DataFrame) -> DataFrame:
    """Return article links that resolve to a disambiguation page."""
    disambiguation_targets = resolve_link_targets(articles).filter(
        "target_type = 'Disambiguation'"
    )
    resolved_links = join_lookup(
        paragraph_links(current_articles(articles, "links")),
        disambiguation_targets,
        ["lang", "id"],
    )
    return resolved_links.selectExpr(
        "article_id",
        "paragraph_no",
        "link_no",
        "anchor",
        "target AS disambiguation",
        "via_redirect",
    )


def wanted_pages(articles: DataFrame) -> DataFrame:
    """Return link targets that have no page, with their link counts and first case-insensitive title match."""
    links = current_pages(
        articles, "flatten(array_compact(links)).id AS ids"
    ).selectExpr("*", "explode(ids) AS id")
    link_counts = summarize(
        links.filter("id != ''"),
        ["lang", "id"],
        mentions="count(*)",
        linking_pages="count(DISTINCT article_id)",
    )
    titles = articles.selectExpr("lang", "wiki_title AS id").distinct()
    missing_targets = link_counts.join(titles, ["lang", "id"], "anti").withColumn(
        "folded", lower("id")
    )
    case_variants = summarize(
        titles.withColumn("folded", lower("id")),
        ["lang", "folded"],
        case_match="min(id)",
    )
    return missing_targets.join(case_variants, ["lang", "folded"], "left").drop(
        "folded"
    )


def redirect_problems(articles: DataFrame) -> DataFrame:
    """Find self-referencing, broken, double and cross-namespace redirects."""
    pages = current_pages(articles, "ns", "redirect")
    targets = pages.selectExpr(
        "lang",
        "ns AS target_ns",
        "redirect AS target_redirect",
        "wiki_title AS redirect",
    )
    problem_expr = """
        CASE WHEN redirect = wiki_title THEN 'self'
             WHEN target_ns IS NULL THEN 'broken'
             WHEN target_redirect IS NOT NULL THEN 'double'
             WHEN target_ns != ns THEN 'cross_namespace' END"""
    classified_redirects = join_lookup(
        pages.filter("redirect IS NOT NULL"), targets, ["lang", "redirect"], "left"
    ).selectExpr(
        *PAGE_KEYS,
        "redirect",
        f"{problem_expr} AS problem",
        "if(problem = 'double', target_redirect, NULL) AS next_redirect",
    )
    return classified_redirects.filter("problem IS NOT NULL")


def title_collisions(articles: DataFrame) -> DataFrame:
    """Group titles that differ only in case, and flag the groups that resolve to different pages."""
    pages = current_pages(articles, "coalesce(redirect, wiki_title) AS destination")
    title_groups = summarize(
        pages.withColumn("folded", lower("wiki_title")),
        ["lang", "folded"],
        pages="int(count(*))",
        titles="sort_array(collect_list(wiki_title))",
        conflicting="min(destination) != max(destination)",
    )
    return title_groups.filter("pages > 1")


def paragraph_colinks(articles: DataFrame) -> DataFrame:
    """Return pairs of link targets that co-occur in at least two paragraphs, with their lift."""
    pages = current_articles(
        articles, transform("links", distinct_ids).alias("targets")
    )
    baskets = pages.selectExpr(
        "lang", "article_id", "posexplode(targets) AS (basket_no, items)"
    )
    paragraph_counts = summarize(
        baskets.filter("size(items) > 0"), ["lang"], paragraphs="count(*)"
    )
    return join_small_lookup(
        count_frequent_pairs(baskets), paragraph_counts, ["lang"]
    ).selectExpr(
        "lang",
        "a AS id_a",
        "b AS id_b",
        "together",
        "pages",
        "double(together) * paragraphs / (double(support_a) * support_b) AS lift",
    )
