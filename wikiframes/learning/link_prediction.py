"""Link prediction: suggest the pages that are most often linked from an article's community."""

from pyspark.sql import DataFrame

from wikiframes.graph.communities import cluster_by_modularity
from wikiframes.graph.model import LinkGraph
from wikiframes.learning.features import compute_metrics
from wikiframes.operators.relational import (
    join_lookup,
    hint_sort_merge,
    summarize,
    top_per_group,
)
from wikiframes.sources.workspace import WorkTable

# Selects the edges that are held out for evaluation.
HELD_OUT_EDGE_CONDITION = "(source % 10 + target % 10) % 10 = 0"

_AUDIENCE_KEY = ["lang", "audience"]


def suggest_links(graph: LinkGraph, count: int = 10) -> DataFrame:
    """Suggest up to ``count`` new link targets per article, as ``(article_id, place, target_id, score)``.

    Each article belongs to two groups (``audience``): its community and its whole language. A target's score is the
    fraction of a group's links that point to it, taking the larger of the two. The best targets are therefore at the
    top of one of the two rankings, so each is scanned only deep enough to skip the article and its existing links.
    """
    communities = cluster_by_modularity(*graph.undirected())
    out_degrees = summarize(
        graph.edges.selectExpr("source AS node"), ["node"], links="count(*)"
    )
    pages = graph.pages.join(hint_sort_merge(communities), "node", "left").join(
        hint_sort_merge(out_degrees), "node", "left"
    )
    table = WorkTable()
    members = table.save(
        pages.selectExpr(
            "node AS source",
            "lang",
            "page_type",
            f"int(coalesce(links, 0) + 1 + {count}) AS depth",
            "explode(array_compact(array('all', string(label)))) AS audience",
        ),
        deepest="coalesce(max(depth), 1)",
    )

    member_edges = hint_sort_merge(members).join(graph.edges, "source")
    link_counts = summarize(member_edges, [*_AUDIENCE_KEY, "target"], votes="count(*)")
    rankings = top_per_group(
        link_counts, _AUDIENCE_KEY, "votes DESC, target", table.metrics["deepest"]
    )
    rankings_with_totals = rankings.join(
        summarize(link_counts, _AUDIENCE_KEY, total="sum(votes)"), _AUDIENCE_KEY
    )
    lookup_ranks = members.filter("page_type = 'Article'").selectExpr(
        "*", "explode(sequence(1, depth)) AS place"
    )
    candidates = join_lookup(
        hint_sort_merge(lookup_ranks), rankings_with_totals, [*_AUDIENCE_KEY, "place"]
    ).filter("source != target")
    scored = summarize(candidates, ["source", "target"], score="max(votes / total)")
    new_links = scored.join(hint_sort_merge(graph.edges), ["source", "target"], "anti")
    top_links = top_per_group(new_links, ["source"], "score DESC, target", count)
    return top_links.selectExpr(
        "source AS article_id", "place", "target AS target_id", "score"
    )


def evaluate(
    suggestions: DataFrame, held_out_edges: DataFrame
) -> dict[str, float | None]:
    """Return the number of held-out edges and the recall of the suggestions."""
    join_keys = ["article_id", "target_id"]
    joined = held_out_edges.toDF(*join_keys).join(
        hint_sort_merge(suggestions), join_keys, "left"
    )
    return compute_metrics(
        joined, hidden="count(*)", recovered="avg(int(place IS NOT NULL))"
    )
