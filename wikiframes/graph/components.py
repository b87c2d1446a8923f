"""Weakly and strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from wikiframes.graph.model import LinkGraph
from wikiframes.graph.propagation import propagate_minimum
from wikiframes.operators.relational import (
    first_per_group,
    join_lookup,
    join_small_lookup,
    hint_sort_merge,
    summarize,
)
from wikiframes.sources.workspace import WorkTable, frees_work_tables, materialize

_CONTRACTION_RADIUS = 5


@frees_work_tables
def weak_components(graph: LinkGraph) -> DataFrame:
    """Assign each page to its weakly connected component, ignoring link direction.

    Each node is merged into the node with the lowest hash within a few hops, and this repeats on the contracted
    graph until no edges remain. Randomized contraction (Bögeholz, Brand and Todor, 2020) needs a
    logarithmic number of levels even on a long chain.
    """
    table, levels = WorkTable(), []
    edges = table.save(_symmetrize_with_self_loops(graph.edges), left="count(*)")
    while not levels or table.metrics["left"]:
        label_expr = f"min_by(label, xxhash64(label, {len(levels)}))"
        labels = summarize(
            edges.selectExpr("target AS node", "source AS label"),
            ["node"],
            label=label_expr,
        )
        for _ in range(_CONTRACTION_RADIUS - 1):
            messages = join_lookup(
                edges, labels.withColumnRenamed("node", "source"), ["source"]
            )
            labels = summarize(
                messages.withColumnRenamed("target", "node"), ["node"], label=label_expr
            )
        levels.append(materialize(labels))
        labelled_edges = relabel_edges(edges.filter("source < target"), levels[-1])
        cross_edges = labelled_edges.selectExpr(
            "source_label AS source", "target_label AS target"
        ).filter("source != target")
        edges = table.save(_symmetrize_with_self_loops(cross_edges), left="count(*)")
    return graph.name_groups(compose_labels(levels), "component")


@frees_work_tables
def strong_components(graph: LinkGraph) -> DataFrame:
    """Assign each page to its strongly connected component, flagging each language's largest with ``in_core``.

    The component of each language's best-connected node covers most of a wiki, so it is extracted first. The
    remaining nodes are ranked by connectivity, and the minimum rank is propagated forward and backward. A node
    whose two minima match belongs to that rank's component. Other nodes can only share a component if they have
    the same pair of minima, so all other edges are dropped before the next iteration.
    """
    table = WorkTable()
    edges = table.save(_trim_sources_and_sinks(graph.edges))
    labels = _hub_components(graph.pages, edges)
    for endpoint in ("source", "target"):
        edges = join_lookup(
            hint_sort_merge(edges),
            labels.selectExpr(f"node AS {endpoint}"),
            [endpoint],
            "anti",
        )
    edges = table.save(_trim_sources_and_sinks(table.save(edges)), left="count(*)")
    while table.metrics["left"]:
        ranks = _ranks(edges)
        min_ranks = _best_ranks(ranks, edges)
        pivots = ranks.selectExpr("value AS above", "node AS label")
        labels = labels.union(
            join_lookup(min_ranks.filter("above = below"), pivots, ["above"]).select(
                "node", "label"
            )
        )
        unassigned = min_ranks.filter("above != below").selectExpr(
            "node", "struct(above, below) AS label"
        )
        remaining_edges = (
            relabel_edges(edges, unassigned)
            .filter("source_label = target_label")
            .select("source", "target")
        )
        edges = table.save(remaining_edges, left="count(*)")
        if table.metrics["left"]:
            edges = table.save(_trim_sources_and_sinks(edges), left="count(*)")

    pages = graph.name_groups(labels, "component")
    cores = first_per_group(
        pages, ["lang"], "component_size DESC, component"
    ).selectExpr("lang", "component AS core")
    return join_small_lookup(pages, cores, ["lang"]).selectExpr(
        "* EXCEPT (core)", "component = core AS in_core"
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label`` from ``(node, label)`` rows; drop edges with an unlabelled endpoint."""
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Return each node's final label, where each level's ``(node, label)`` rows group the previous level's labels."""
    labels = levels[-1]
    for finer in reversed(levels[:-1]):
        coarser = labels.selectExpr("label AS final", "node AS label")
        labels = join_lookup(finer, coarser, ["label"], "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    stack_expr = "stack(4, source, target, target, source, source, source, target, target) AS (source, target)"
    return edges.selectExpr(stack_expr).distinct()


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, outgoing, incoming)"
    )
    return summarize(endpoints, ["node"], passages="sum(outgoing) * sum(incoming)")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or out-degree, since they cannot be part of a cycle."""
    internal_nodes = (
        _degrees(edges).filter("passages > 0").selectExpr("node", "true AS label")
    )
    return relabel_edges(edges, internal_nodes).select("source", "target")


def _hub_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the strongly connected component of each language's best-connected node.

    Edges never cross languages, so all hubs can propagate the same value. A node then converges as soon as it is
    reached, and a long chain in one language does not keep every other language's edges in the search.
    """
    linked_nodes = materialize(
        hint_sort_merge(pages.select("node", "lang")).join(_degrees(edges), "node")
    )
    hubs = first_per_group(linked_nodes, ["lang"], "passages DESC, node")
    members = _best_ranks(hubs.selectExpr("node", "0 AS value"), edges).filter(
        "above = below"
    )
    labels = hubs.selectExpr("lang", "node AS label")
    return materialize(
        join_small_lookup(
            hint_sort_merge(linked_nodes).join(members, "node"), labels, ["lang"]
        ).select("node", "label")
    )


def _ranks(edges: DataFrame) -> DataFrame:
    """Assign a unique rank ``value`` by descending in-degree * out-degree, so large components are found first."""
    ordered = _degrees(edges).orderBy(desc("passages"), xxhash64("node"))
    return materialize(
        ordered.selectExpr("node", "monotonically_increasing_id() AS value")
    )


def _best_ranks(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum rank that reaches each node (``above``) and that is reachable from it (``below``)."""
    seeds = ranks.selectExpr("*", "explode(array(true, false)) AS forward")
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, source, target)"
    )
    min_ranks = propagate_minimum(seeds, bidirectional_edges, cost=0)
    return summarize(
        min_ranks,
        ["node"],
        above="min(if(forward, value, NULL))",
        below="min(if(forward, NULL, value))",
    )
