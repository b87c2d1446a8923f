"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiframes.llm.tasks import Steps
from wikiframes.operators.relational import join_lookup
from wikiframes.sources.workspace import WorkTable


def find_component_roots(edges: DataFrame, temp_tables: Steps) -> DataFrame:
    """Return the component ``root`` of each non-root ``node``, given edges ``(high, low)`` with ``high > low``.

    Each node takes its smallest neighbour as its parent. Parent edges are shortcut to the grandparent, and all other
    edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve on each iteration,
    and the loop converges when every component is a star. The result is valid until ``temp_tables`` is closed.
    """
    table = temp_tables.enter_context(WorkTable())
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        low_parents = parents.selectExpr("high AS low", "parent AS above")
        joined = join_lookup(
            join_lookup(edges, parents, ["high"]), low_parents, ["low"], "left"
        )
        joined = table.save(
            joined, unsettled="count_if(low != parent OR above IS NOT NULL)"
        )
        if not table.metrics.get("unsettled"):
            return joined.selectExpr("high AS node", "low AS root").distinct()
        endpoints = joined.selectExpr(
            "if(low = parent, high, parent) AS one", "coalesce(above, low) AS other"
        )
        edges = endpoints.filter("one != other").selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
        edges = edges.distinct()
