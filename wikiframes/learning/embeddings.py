"""Page embeddings from the link graph, using fast random projection (FastRP; Chen et al., 2019)."""

from pyspark.sql import DataFrame

from wikiframes.graph.model import LinkGraph
from wikiframes.graph.propagation import diffuse
from wikiframes.operators.articles import PAGE_KEYS
from wikiframes.operators.relational import join_lookup
from wikiframes.sources.workspace import materialize

# Added to every degree, so that loosely connected chains of pages do not dominate the result.
_DEGREE_SMOOTHING = 5
# Self-loop weight: the fraction of its own vector that a page retains in each iteration.
_INERTIA = 0.3


def embed_pages(
    graph: LinkGraph, dimensions: int = 32, num_iterations: int = 8
) -> DataFrame:
    """Compute a unit-length ``embedding`` for every page that has an edge, comparable within its language.

    Each page starts with a random vector and aggregates its neighbours' vectors ``num_iterations`` times, with hubs
    down-weighted. Nearby pages end up with similar embeddings, and more iterations capture broader topics.
    A page's embedding depends only on its connected component.
    """
    nodes, edges = graph.undirected()
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            nodes.selectExpr(
                f"node AS {endpoint}",
                f"degree + {_DEGREE_SMOOTHING}D AS {endpoint}_degree",
            ),
            [endpoint],
        )
    normalized_edges = edges.selectExpr(
        "source", "target", "1 / sqrt(source_degree * target_degree) AS share"
    )
    transitions = materialize(
        normalized_edges.union(nodes.selectExpr("node", "node", f"{_INERTIA}D"))
    )

    vector_cols = [f"x{i}" for i in range(dimensions)]
    random_vectors = nodes.selectExpr(
        "node",
        *[
            f"shiftright(xxhash64(node, '{name}'), 24) AS {name}"
            for name in vector_cols
        ],
    )
    diffused = diffuse(random_vectors, transitions, num_iterations).selectExpr(
        "node", f"CAST(array({', '.join(vector_cols)}) AS array<double>) AS vector"
    )
    with_norms = diffused.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x)) AS length"
    )
    unit_vector_expr = f"zip_with(vector, array_repeat(length, {dimensions}), (x, length) -> float(x / length))"
    return graph.pages.join(with_norms, "node").selectExpr(
        *PAGE_KEYS, f"{unit_vector_expr} AS embedding"
    )
