"""Community detection using the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).

Every node starts in its own community and moves to the neighbouring community with the highest modularity gain. Each
community is then contracted into one node, and the process repeats until no move improves modularity. The number of
communities is determined by the graph. Labels only propagate along edges, so a community never spans multiple
connected components.
"""

from itertools import count

from pyspark.sql import DataFrame

from wikiframes.graph.components import compose_labels, relabel_edges
from wikiframes.graph.model import LinkGraph
from wikiframes.operators.relational import (
    join_lookup,
    join_small_lookup,
    hint_sort_merge,
    summarize,
)
from wikiframes.sources.workspace import WorkTable, frees_work_tables

# Move only a sample of nodes per iteration; otherwise neighbours would swap labels indefinitely.
_MOVE_SAMPLE_PERCENT = 70

# Contract communities once the available modularity gain drops to this fraction of its peak.
_MIN_GAIN_FRACTION = 0.15


@frees_work_tables
def link_communities(graph: LinkGraph) -> DataFrame:
    """Return each page's ``community``, identified by its minimum title, and the ``community_size``."""
    return graph.name_groups(cluster_by_modularity(*graph.undirected()), "community")


def cluster_by_modularity(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` assignments, given ``nodes`` as ``(node, lang, degree)`` and symmetric ``edges``."""
    nodes = join_small_lookup(
        nodes, summarize(nodes, ["lang"], all_degrees="sum(degree)"), ["lang"]
    ).drop("lang")
    edges = edges.selectExpr("*", "1L AS weight")
    levels = []
    with WorkTable() as table:
        while True:
            # A zero-weight self-loop lets a node stay in its current community.
            adjacency = edges.union(nodes.selectExpr("node", "node", "0L"))
            adjacency = table.save(
                join_lookup(
                    hint_sort_merge(adjacency),
                    nodes.withColumnRenamed("node", "target"),
                    ["target"],
                )
            )
            labels, gain = _move_until_converged(nodes, adjacency, len(levels))
            levels.append(hint_sort_merge(labels.select("node", "label")))
            if not gain:
                return compose_labels(levels)
            cross_edges = relabel_edges(adjacency, levels[-1]).filter(
                "source_label != target_label"
            )
            edges = summarize(
                cross_edges, ["source_label", "target_label"], weight="sum(weight)"
            ).toDF(*edges.columns)
            nodes = summarize(
                labels, ["label", "all_degrees"], degree="sum(degree)"
            ).withColumnRenamed("label", "node")


def _move_until_converged(
    nodes: DataFrame, adjacency: DataFrame, level: int
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the labelled nodes and the peak modularity gain available."""
    table = WorkTable()
    labels = nodes.selectExpr("*", "node AS label")
    max_gain = 0.0
    for iteration in count():
        should_move = f"gain > 0 AND pmod(xxhash64(node, {level}, {iteration}), 100) < {_MOVE_SAMPLE_PERCENT}"
        updated = _best_moves(labels, adjacency).selectExpr(
            *nodes.columns, "gain", f"if({should_move}, best, own) AS label"
        )
        labels = table.save(
            updated, gain="coalesce(sum(ceil(1e12 * gain / all_degrees)), 0)"
        )
        max_gain = max(max_gain, table.metrics["gain"])
        if table.metrics["gain"] <= _MIN_GAIN_FRACTION * max_gain:
            return labels, max_gain


def _best_moves(labels: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return each node's current label (``own``), its ``best`` label and the ``gain`` from switching.

    The gain is measured in edges above the number expected by chance.
    """
    volumes = summarize(labels, ["label"], volume="sum(degree)")
    communities = join_lookup(
        hint_sort_merge(labels.selectExpr("node AS source", "label")),
        volumes,
        ["label"],
    )
    messages = join_lookup(
        hint_sort_merge(adjacency), communities, ["source"]
    ).withColumnRenamed("target", "node")
    node_cols = ["node", "degree", "all_degrees"]
    candidates = summarize(
        messages,
        [*node_cols, "label", "volume"],
        edges="sum(weight)",
        is_own="bool_or(source = node)",
    )
    scored = candidates.selectExpr(
        "*",
        "edges - degree / all_degrees * (volume - if(is_own, degree, 0)) AS surplus",
    )
    return summarize(
        scored,
        node_cols,
        own="max(if(is_own, label, NULL))",
        best="min(struct(-surplus, label)).label",
        gain="round(max(surplus) - max(if(is_own, surplus, NULL)), 9)",
    )
