"""Message passing: minimum propagation for shortest paths and reachability, vector diffusion for proximity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wikiframes.operators.relational import join_lookup, hint_sort_merge, summarize
from wikiframes.sources.workspace import WorkTable, materialize

_HOPS_PER_QUERY = 6
_HOP_ENCODING_BASE = _HOPS_PER_QUERY + 1


def propagate_minimum(seeds: DataFrame, edges: DataFrame, cost: int) -> DataFrame:
    """Return the minimum ``value + cost * hops`` over all seeds and paths for each reachable node.

    ``seeds`` has ``node`` and a non-negative ``value``; ``edges`` has ``source`` and ``target``. Extra columns
    in ``seeds`` identify independent searches, and extra columns in ``edges`` are joined against them.

    Most of a wiki converges within a dozen hops, but chains of pages can run for hundreds. Converged nodes
    are therefore pruned periodically, so later hops only process the remaining nodes.
    """
    keys = [name for name in seeds.columns if name != "value"]
    scope_cols = [name for name in edges.columns if name not in ("source", "target")]
    has_per_search_edges = set(keys) == {*scope_cols, "node"}
    # Add a zero-cost self-loop to every node so that it retains its value.
    transitions_expr = f"stack(3, source, target, {cost * _HOP_ENCODING_BASE + 1}, source, source, 0, target, target, 0)"
    table = WorkTable()
    converged_dfs = []
    num_queries = 0
    with WorkTable() as transition_table:
        transitions = transition_table.save(
            edges.selectExpr(
                *scope_cols, f"{transitions_expr} AS (node, target, step)"
            ).distinct()
        )
        state = table.save(
            seeds.selectExpr(*keys, "bigint(value) AS value", "true AS open"),
            open="count(*)",
        )
        while table.metrics["open"]:
            if has_per_search_edges and num_queries == 2 ** (len(converged_dfs) + 1):
                is_converged = expr(
                    f"NOT open AND value <= {table.metrics['lowest_open'] + cost}"
                )
                converged_dfs.append(materialize(state.filter(is_converged)))
                converged_targets = hint_sort_merge(
                    converged_dfs[-1].withColumnRenamed("node", "target")
                )
                transitions, state = transition_table.save(
                    join_lookup(
                        transitions, converged_targets, [*scope_cols, "target"], "anti"
                    )
                ), state.filter(~is_converged)
            state = table.save(
                _advance_frontier(state, transitions),
                open="count_if(open)",
                lowest_open="min(if(open, value, NULL))",
            )
            num_queries += 1
    return reduce(DataFrame.union, converged_dfs, state).drop("open")


def _advance_frontier(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate the frontier (rows flagged ``open``) by several hops in a single query.

    The lowest digit of each encoded value holds its hop count within the query. Each hop propagates only the values
    improved by the previous hop. Values improved by the final hop have not been propagated yet and remain open.
    """
    keys = [name for name in state.columns if name not in ("value", "open")]
    target_keys = ["target AS node" if name == "node" else name for name in keys]
    encoded = state.selectExpr(*keys, f"value * {_HOP_ENCODING_BASE} AS code", "open")
    reached = encoded.filter("open")
    # Spark infers this filter for all hops but the last. Adding it lets every hop reuse one shuffle of the transitions.
    transitions = transitions.filter("target IS NOT NULL")
    for hop in range(1, _HOPS_PER_QUERY + 1):
        joined = join_lookup(
            transitions, reached, [name for name in keys if name in transitions.columns]
        )
        messages = joined.filter(
            f"step = 0 OR code % {_HOP_ENCODING_BASE} = {hop - 1}"
        ).selectExpr(*target_keys, "code + step AS code")
        if hop == _HOPS_PER_QUERY:
            messages = messages.union(encoded.drop("open"))
        reached = summarize(messages, keys, code="min(code)")
    return reached.selectExpr(
        *keys,
        f"code DIV {_HOP_ENCODING_BASE} AS value",
        f"code % {_HOP_ENCODING_BASE} = {_HOPS_PER_QUERY} AS open",
    )


def diffuse(vectors: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Replace each ``node``'s vector with the weighted sum of its in-neighbours' vectors, ``steps`` times.

    The other columns of ``vectors`` are the components; ``edges`` is ``(source, target, share)``. Components
    are large integers, so sums are independent of row order and results are deterministic.
    """
    aggregations = {
        name: f"sum(bigint({name} * share))"
        for name in vectors.columns
        if name != "node"
    }
    transitions = edges.withColumnRenamed("source", "node")
    for _ in range(steps):
        vectors = summarize(
            join_lookup(transitions, vectors, ["node"]), ["target"], **aggregations
        ).withColumnRenamed("target", "node")
    return vectors
