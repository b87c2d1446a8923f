"""Degree and reachability metrics for the link graph."""

from pyspark.sql import DataFrame

from wikiframes.graph.model import LinkGraph
from wikiframes.operators.articles import PAGE_KEYS, category_ids, current_articles
from wikiframes.operators.relational import summarize, top_per_group

# A HyperLogLog sketch with 2^10 registers has a standard error of 3.3%.
REACH_SKETCH_PRECISION = 10


def link_degrees(graph: LinkGraph) -> DataFrame:
    """Count each page's incoming, outgoing and mutual edges, and flag orphaned and dead-end articles."""
    endpoints = graph.pairs().selectExpr(
        "stack(2, low, up, down, high, down, up) AS (node, outgoing, incoming)"
    )
    degrees = summarize(
        endpoints,
        ["node"],
        in_degree="count_if(incoming)",
        out_degree="count_if(outgoing)",
        mutual="count_if(incoming AND outgoing)",
    )
    pages = graph.pages.join(degrees, "node", "left").fillna(0)
    return pages.selectExpr(
        "* EXCEPT (node, page_type)",
        "page_type = 'Article' AND in_degree = 0 AS orphan",
        "page_type = 'Article' AND out_degree = 0 AS dead_end",
    )


def most_linked_in_category(articles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` articles by in-degree in each category."""
    members = current_articles(articles, category_ids()).withColumnRenamed(
        "article_id", "node"
    )
    with_degrees = members.join(
        LinkGraph.of(articles).in_degrees(), "node", "left"
    ).fillna(0)
    memberships = with_degrees.selectExpr(
        *PAGE_KEYS, "in_degree", "explode(category_ids) AS category"
    )
    top_articles = top_per_group(
        memberships, ["lang", "category"], "in_degree DESC, wiki_title", top_n
    )
    return top_articles.select("lang", "category", "place", "wiki_title", "in_degree")


def estimate_page_reach(graph: LinkGraph, max_hops: int = 3) -> DataFrame:
    """Estimate how many pages can reach each page within ``max_hops``, including the page itself.

    Each page keeps a HyperLogLog sketch of that set and propagates it along its edges (Boldi, Rosa and Vigna, 2011),
    so the cost per edge and hop is constant regardless of set size.
    """
    edges = graph.edges.union(graph.pages.select("node", "node"))
    sketches = summarize(
        edges, ["target"], sketch=f"hll_sketch_agg(source, {REACH_SKETCH_PRECISION})"
    )
    for _ in range(max_hops - 1):
        messages = edges.join(sketches.withColumnRenamed("target", "source"), "source")
        sketches = summarize(messages, ["target"], sketch="hll_union_agg(sketch)")
    reach = sketches.selectExpr(
        "target AS node", "hll_sketch_estimate(sketch) AS reach"
    )
    return graph.pages.join(reach, "node").select(*PAGE_KEYS, "reach")
