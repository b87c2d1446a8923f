"""Shortest paths and transitive resolution of redirects and links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, transform

from wikiframes.functions.arrays import flatten_null_safe, offsets
from wikiframes.graph.model import LinkGraph
from wikiframes.graph.propagation import propagate_minimum
from wikiframes.operators.articles import PAGE_KEYS, current_pages
from wikiframes.operators.relational import first_per_group, join_lookup, summarize
from wikiframes.sources.workspace import WorkTable


def click_distance(graph: LinkGraph) -> DataFrame:
    """Return each page's shortest-path distance to its language's most linked page, and the next hop on that path."""
    with_degrees = graph.pages.join(graph.in_degrees(), "node", "left")
    hubs = first_per_group(
        with_degrees, ["lang"], "in_degree DESC NULLS LAST, wiki_title"
    ).selectExpr("node", "0 AS value")
    distances = propagate_minimum(
        hubs, graph.edges.selectExpr("target AS source", "source AS target"), cost=1
    )
    pages = graph.pages.join(distances, "node", "left")
    candidates = pages.filter("value IS NOT NULL").selectExpr(
        "node AS target", "struct(value, wiki_title) AS way"
    )
    next_hops = summarize(
        join_lookup(graph.edges, candidates, ["target"]), ["source"], way="min(way)"
    )
    return pages.join(
        next_hops.withColumnRenamed("source", "node"), "node", "left"
    ).selectExpr(
        *PAGE_KEYS,
        "int(value) AS click_count",
        "if(value > 0, way.wiki_title, NULL) AS next_title",
    )


def resolve_redirects(articles: DataFrame) -> DataFrame:
    """Return each redirect's final target and status: ``resolved``, ``broken`` (missing target) or ``loop``.

    Uses pointer jumping: each iteration replaces a redirect's target with that target's target, doubling the
    distance covered. Once an iteration makes no progress, no terminating chains remain and the pending
    redirects are loops.
    """
    pages = current_pages(articles, "redirect")
    redirects = pages.filter("redirect IS NOT NULL").selectExpr(
        *PAGE_KEYS, "redirect AS target", "1L AS hops"
    )
    targets = pages.selectExpr(
        "lang",
        "wiki_title AS target",
        "if(redirect IS NULL, 'resolved', 'loop') AS status",
    )
    initial_chains = join_lookup(redirects, targets, ["lang", "target"], "left").fillna(
        {"status": "broken"}
    )

    table = WorkTable()
    pending_count_expr = "count_if(status = 'loop')"
    chains = table.save(initial_chains, unsettled=pending_count_expr)
    prev_pending_count = None
    while table.metrics["unsettled"] not in (0, prev_pending_count):
        prev_pending_count = table.metrics["unsettled"]
        successors = chains.selectExpr(
            "lang", "struct(target, status, hops) AS next", "wiki_title AS target"
        )
        extended_chains = join_lookup(
            chains, successors, ["lang", "target"], "left"
        ).selectExpr(
            *PAGE_KEYS,
            "coalesce(next.target, target) AS target",
            "coalesce(next.status, status) AS status",
            "hops + coalesce(next.hops, 0) AS hops",
        )
        chains = table.save(extended_chains, unsettled=pending_count_expr)
    return chains.selectExpr(
        *PAGE_KEYS,
        "status",
        "if(status = 'loop', NULL, target) AS final_title",
        "int(if(status = 'loop', NULL, hops)) AS hops",
    )


def resolve_links(articles: DataFrame) -> DataFrame:
    """Return non-redirect pages with each paragraph link rewritten to point to its final target.

    A link gets the target's title as ``id`` and its ``article_id`` as ``target_id``; an unresolved link keeps its
    id. ``redirected`` and ``unresolved`` count each page's links of either kind. Nulls are preserved in place.
    """
    targets = current_pages(articles, "redirect").filter("redirect IS NULL")
    targets = targets.selectExpr(
        "lang", "wiki_title AS final_title", "article_id AS target_id"
    )
    redirects = join_lookup(
        resolve_redirects(articles).filter("status = 'resolved'"),
        targets,
        ["lang", "final_title"],
    )
    target_lookup = targets.selectExpr("*", "final_title AS id").union(
        redirects.select(*targets.columns, "wiki_title")
    )

    link_ids = current_pages(
        articles, "redirect", flatten_null_safe(col("links"))["id"].alias("ids")
    ).filter("redirect IS NULL")
    link_ids = link_ids.selectExpr(
        "article_id", "lang", "posexplode(ids) AS (place, id)"
    )
    link_targets = join_lookup(link_ids, target_lookup, ["lang", "id"], "left")
    link_targets = summarize(
        link_targets,
        ["article_id"],
        _landed="sort_array(collect_list(struct(place, final_title, target_id)))",
        _redirected="int(count_if(id != final_title))",
        _resolved="int(count(target_id))",
    )

    pages = current_pages(
        articles,
        *[name for name in articles.columns if name not in ("article_id", *PAGE_KEYS)],
    )
    link_counts = transform("links", lambda links: coalesce(array_size(links), lit(0)))
    pages = pages.filter("redirect IS NULL").withColumn(
        "_firsts", offsets(link_counts, lit(0))
    )
    target_expr = "_landed[_firsts[paragraph_no] + link_no]"
    link_expr = f"struct(link.anchor, coalesce({target_expr}.final_title, link.id) AS id, link.start, link.end, {target_expr}.target_id)"
    links_expr = f"transform(links, (inner, paragraph_no) -> transform(inner, (link, link_no) -> nvl2(link, {link_expr}, NULL)))"
    return pages.join(link_targets, "article_id", "left").selectExpr(
        *[
            f"{links_expr} AS links" if name == "links" else name
            for name in articles.columns
        ],
        "coalesce(_redirected, 0) AS redirected",
        "coalesce(array_size(array_compact(flatten(array_compact(links)))) - _resolved, 0) AS unresolved",
    )
