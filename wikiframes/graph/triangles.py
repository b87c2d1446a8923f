"""Link graph metrics based on triangle counting.

Nodes are ranked by degree, and each adjacency list contains only higher-ranked neighbours. This bounds list
length by the square root of twice the edge count and leaves hubs with nearly empty lists. Each triangle is
found once, at the edge between its two lower-ranked nodes, by intersecting their adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from wikiframes.graph.model import LinkGraph
from wikiframes.operators.articles import PAGE_KEYS
from wikiframes.operators.relational import join_lookup, join_small_lookup, summarize
from wikiframes.sources.workspace import materialize


def compute_clustering_coefficients(graph: LinkGraph) -> DataFrame:
    """Compute each page's neighbour count, triangle count and local clustering coefficient."""
    edges = _orient_edges_by_degree(graph)
    common_neighbours = _join_adjacency_lists(
        edges, above="collect_list(upper)"
    ).selectExpr("lower", "upper", "array_intersect(lower_above, upper_above) AS tips")
    vertices = common_neighbours.selectExpr(
        "size(tips) AS tips",
        "posexplode(concat(array(lower, upper), tips)) AS (place, node)",
    )
    counts = summarize(
        vertices,
        ["node"],
        neighbours="count_if(place < 2)",
        triangles="sum(if(place < 2, tips, 1))",
    )
    pages = graph.pages.join(counts, "node", "left").fillna(0)
    coefficient_expr = (
        "if(neighbours < 2, 0, 2 * triangles / (double(neighbours) * (neighbours - 1)))"
    )
    return pages.selectExpr(
        *PAGE_KEYS, "neighbours", "triangles", f"{coefficient_expr} AS clustering"
    )


def compute_relatedness(graph: LinkGraph) -> DataFrame:
    """Compute the co-citation count and Milne and Witten (2008) distance for each pair of adjacent pages."""
    edges = _orient_edges_by_degree(graph)
    with_adjacency = _join_adjacency_lists(
        edges,
        above="collect_list(upper)",
        cites="collect_list(upper) FILTER (WHERE rises)",
        cited_by="collect_list(upper) FILTER (WHERE falls)",
    )
    # Any vertex of a triangle may link to the other two: the apex (highest rank), the lower or the upper node.
    apex_expr = "array(struct(lower AS a, upper AS b, size(array_intersect(lower_cited_by, upper_cited_by)) AS n))"
    lower_expr = "transform(array_intersect(lower_cites, upper_above), b -> struct(upper AS a, b, 1 AS n))"
    upper_expr = "transform(array_intersect(upper_cites, lower_above), b -> struct(lower AS a, b, 1 AS n))"
    cocitations = with_adjacency.selectExpr(
        f"inline(concat({apex_expr}, if(rises, {lower_expr}, array()), if(falls, {upper_expr}, array())))"
    )
    pairs = summarize(cocitations, ["a", "b"], shared="sum(n)")

    lang_totals = summarize(graph.pages, ["lang"], pages="count(*)")
    endpoints = edges.selectExpr(
        "stack(2, upper, rises, lower, falls) AS (node, incoming)"
    )
    in_degrees = summarize(endpoints, ["node"], in_degree="count_if(incoming)")
    pages = (
        join_small_lookup(graph.pages, lang_totals, ["lang"])
        .join(in_degrees, "node", "left")
        .fillna(0)
    )
    for endpoint in ("a", "b"):
        page_attrs = pages.selectExpr(
            f"node AS {endpoint}",
            f"struct(wiki_title, in_degree, lang, pages) AS page_{endpoint}",
        )
        pairs = join_lookup(pairs, page_attrs, [endpoint])
    ordered = pairs.selectExpr(
        "least(page_a, page_b) AS a", "greatest(page_a, page_b) AS b", "shared"
    )
    return ordered.selectExpr(
        "a.lang",
        "a.wiki_title AS title_a",
        "b.wiki_title AS title_b",
        "a.in_degree AS in_a",
        "b.in_degree AS in_b",
        "shared",
        "if(shared = 0, NULL, ln(greatest(in_a, in_b) / shared) / ln(a.pages / least(in_a, in_b))) AS distance",
    )


def _orient_edges_by_degree(graph: LinkGraph) -> DataFrame:
    """Order each pair of adjacent nodes by degree into ``lower`` and ``upper``.

    ``rises`` flags a link from ``lower`` to ``upper``, and ``falls`` flags the reverse link.
    """
    pairs = materialize(graph.pairs())
    degrees = summarize(
        pairs.selectExpr("explode(array(low, high)) AS node"),
        ["node"],
        degree="count(*)",
    )
    for endpoint in ("low", "high"):
        pairs = join_lookup(
            pairs, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    oriented = pairs.selectExpr(
        "*", "low_degree <= high_degree AS in_order"
    ).selectExpr(
        "if(in_order, low, high) AS lower",
        "if(in_order, high, low) AS upper",
        "if(in_order, up, down) AS rises",
        "if(in_order, down, up) AS falls",
    )
    return materialize(oriented)


def _join_adjacency_lists(edges: DataFrame, **aggregations: str) -> DataFrame:
    """Join both endpoints' named adjacency lists onto each edge as ``lower_<name>`` and ``upper_<name>``."""
    adjacency = summarize(edges, ["lower"], **aggregations)
    for endpoint in ("upper", "lower"):
        edges = join_lookup(
            edges,
            adjacency.toDF(endpoint, *[f"{endpoint}_{name}" for name in aggregations]),
            [endpoint],
            "left",
        )
    return edges.withColumns(
        {f"upper_{name}": coalesce(f"upper_{name}", array()) for name in aggregations}
    )
