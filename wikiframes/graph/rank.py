"""PageRank and personalized PageRank."""

from pyspark.sql import DataFrame

from wikiframes.graph.model import LinkGraph
from wikiframes.operators.articles import PAGE_KEYS
from wikiframes.operators.relational import join_lookup, join_small_lookup, summarize
from wikiframes.sources.workspace import WorkTable, frees_work_tables, materialize

DAMPING = 0.85
_STEPS_PER_BLOCK = 7


@frees_work_tables
def page_rank(
    graph: LinkGraph, damping: float = DAMPING, tolerance: float = 0.009
) -> DataFrame:
    """Compute each page's PageRank within its language, with a relative error of at most ``tolerance``.

    Teleportation is uniform, so ranks are proportional to the visit counts of random walks that start once on
    each page and end at their first teleport. Visits are accumulated in blocks of steps. Once a block adds at most
    a fraction ``e`` of every page's first-block visits, all later blocks combined add at most ``e`` of its
    total, since they repeat the same walk from at most ``e`` times the initial weight.
    """
    pages = materialize(graph.pages.drop("page_type"))
    table, residual = WorkTable(), 1.0
    with WorkTable() as transition_table:
        transitions = transition_table.save(_build_transitions(graph.edges, damping))
        visits = table.save(_compute_first_block(pages, transitions))
        while residual > tolerance / (1 + tolerance):
            visits = table.save(
                _compute_next_block(visits, transitions),
                gain="coalesce(max(weight / first), 0)",
            )
            residual = table.metrics["gain"]

    scored = pages.join(visits, "node")
    lang_totals = summarize(scored, ["lang"], all_visits="sum(total)")
    return join_small_lookup(scored, lang_totals, ["lang"]).selectExpr(
        *PAGE_KEYS, "total / all_visits AS score"
    )


@frees_work_tables
def personalized_page_rank(
    graph: LinkGraph, start_nodes: DataFrame, steps: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Score each page after exactly ``steps`` steps of a random walk that teleports only to ``start_nodes``.

    Languages without a start page produce no rows. Teleported weight is held in one virtual node per language,
    which represents a uniform distribution over the start pages and follows their transitions. Each step is
    therefore a single join, with no intermediate total to compute.
    """
    pages = graph.pages.join(
        start_nodes.selectExpr("node", "true AS is_start"), "node", "left"
    ).fillna(False)
    virtual_nodes = summarize(
        pages.filter("is_start"), ["lang"], starts="count(*)", pool="min(node)"
    )
    pages = materialize(
        join_small_lookup(pages, virtual_nodes, ["lang"]).drop("page_type")
    )
    transitions = materialize(
        _build_transitions_with_virtual_nodes(
            pages, materialize(_build_transitions(graph.edges, damping))
        )
    )

    table = WorkTable()
    weights = pages.filter("node = pool").selectExpr(
        "node", "true AS pooled", "1D AS weight"
    )
    for step in range(1, steps + 1):
        contributions = join_lookup(transitions, weights, ["node", "pooled"])
        weights = summarize(
            contributions, ["target", "to_pool"], weight="sum(weight * share)"
        ).toDF(*weights.columns)
        if step % _STEPS_PER_BLOCK == 0 or step == steps:
            weights = table.save(weights)

    teleport_weights = weights.filter("pooled").selectExpr(
        "node AS pool", "weight AS parked"
    )
    scored = join_small_lookup(
        pages.join(weights.filter("NOT pooled"), "node", "left"),
        teleport_weights,
        ["pool"],
    )
    return scored.selectExpr(
        *PAGE_KEYS,
        "is_start",
        "coalesce(weight, 0) + if(is_start, parked / starts, 0) AS score",
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability. A window partition holds only one page's outgoing links."""
    return edges.selectExpr(
        "source AS node",
        "target",
        f"{damping}D / count(*) OVER (PARTITION BY source) AS share",
    )


def _propagate_weights(weights: DataFrame, transitions: DataFrame) -> DataFrame:
    return weights.join(transitions, "node").selectExpr(
        "target AS node", "weight * share AS weight"
    )


def _compute_first_block(pages: DataFrame, transitions: DataFrame) -> DataFrame:
    """Initialize each node's visit counts for the latest block (``weight``), the ``first`` block and the ``total``."""
    visits = initial_weights = pages.selectExpr("node", "1D AS weight")
    for _ in range(_STEPS_PER_BLOCK - 1):
        visits = summarize(
            _propagate_weights(visits, transitions).union(initial_weights),
            ["node"],
            weight="sum(weight)",
        )
    return visits.selectExpr("*", "weight AS first", "weight AS total")


def _compute_next_block(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate the previous block's visits by ``_STEPS_PER_BLOCK`` steps and update the running totals."""
    block = visits.filter("weight > 0")
    for _ in range(_STEPS_PER_BLOCK - 1):
        block = summarize(
            _propagate_weights(block, transitions), ["node"], weight="sum(weight)"
        )
    prev_totals = visits.selectExpr("node", "0D AS weight", "first", "total")
    combined = _propagate_weights(block, transitions).unionByName(
        prev_totals, allowMissingColumns=True
    )
    return summarize(
        combined,
        ["node"],
        weight="sum(weight)",
        first="max(first)",
        total="max(total) + sum(weight)",
    )


def _build_transitions_with_virtual_nodes(
    pages: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Add transitions to and from each language's virtual node, encoded as the ``pool`` node ID plus a flag."""
    follow_probs = summarize(transitions, ["node"], followed="sum(share)")
    source_cols = ["node", "is_start", "starts", "pool"]
    links = pages.join(transitions, "node").selectExpr(
        *source_cols, "target", "false AS to_pool", "share"
    )
    teleports = pages.join(follow_probs, "node", "left").selectExpr(
        *source_cols, "pool", "true", "1 - coalesce(followed, 0)"
    )
    # Copy each start page's transitions to the virtual node, weighted evenly across start pages.
    expanded = links.union(teleports).selectExpr(
        "*", "explode(if(is_start, array(false, true), array(false))) AS pooled"
    )
    keyed = expanded.selectExpr(
        "if(pooled, pool, node) AS node",
        "pooled",
        "target",
        "to_pool",
        "share",
        "starts",
    )
    return summarize(
        keyed,
        ["node", "pooled", "target", "to_pool"],
        share="sum(if(pooled, share / starts, share))",
    )
