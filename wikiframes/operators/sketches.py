"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame

from wikiframes.operators.articles import current_pages
from wikiframes.operators.relational import summarize

# A HyperLogLog sketch with 2^13 registers has a standard error of 1.2% and is nearly exact at low cardinality.
LINKER_SKETCH_BITS = 13

# Pre-merge each language's partial sketches in this many salt buckets, so that no single task merges them all.
_MERGE_SALT_BUCKETS = 256


def distinct_linkers(articles: DataFrame) -> DataFrame:
    """Count exact ``mentions`` and approximate distinct ``linking_pages`` per target, over all stored rows."""
    links = articles.selectExpr(
        "lang", "wiki_title", "explode(flatten(array_compact(links)).id) AS id"
    )
    return summarize(
        links.filter("id != ''"),
        ["lang", "id"],
        mentions="count(*)",
        linking_pages=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(wiki_title), {LINKER_SKETCH_BITS}))",
    )


def frequent_anchors(articles: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all anchors whose share of their language's links is at least ``min_support``, and none below half that.

    A frequent-items sketch with ``m`` counters has an error below ``3 / m`` of the total. With ``12 / min_support``
    counters that is under a quarter of ``min_support``, so a cutoff at three quarters separates the two cases.
    """
    sketch_size = math.ceil(12 / min_support)
    pages = current_pages(
        articles,
        "filter(flatten(array_compact(links)).anchor, anchor -> anchor != '') AS anchors",
    )
    links = pages.selectExpr(
        "lang",
        f"spark_partition_id() % {_MERGE_SALT_BUCKETS} AS lane",
        "explode(anchors) AS anchor",
    )
    partial_sketches = summarize(
        links,
        ["lang", "lane"],
        links="count(*)",
        sketch=f"approx_top_k_accumulate(anchor, {sketch_size})",
    )
    merged_sketches = summarize(
        partial_sketches,
        ["lang"],
        total_links="sum(links)",
        sketch=f"approx_top_k_combine(sketch, {sketch_size})",
    )
    estimates = merged_sketches.selectExpr(
        "lang", f"inline(approx_top_k_estimate(sketch, {sketch_size}))", "total_links"
    )
    return estimates.toDF("lang", "anchor", "mentions", "total_links").filter(
        f"mentions >= {0.75 * min_support}D * total_links"
    )
