"""Link prediction must not broadcast tables that grow with the graph, as broadcasts are collected on the driver."""

from tests import awkward
from tests.support import create_table_df, count_rows_by_operator, collect_rows
from wikiframes.graph.communities import cluster_by_modularity
from wikiframes.graph.model import LinkGraph
from wikiframes.learning.link_prediction import suggest_links

NUM_PAGES = 30


def triangle_graph(spark):
    rows = [
        awkward.article(i, "en", str(i), [str(i - i % 3 + (i + 1) % 3)])
        for i in range(NUM_PAGES)
    ]
    return LinkGraph.of(create_table_df(spark, "wiki_articles", rows)).stored()


def test_suggest_links_broadcast_size_is_bounded(spark):
    suggestions_df = suggest_links(triangle_graph(spark))
    assert (
        max(count_rows_by_operator(suggestions_df)["BroadcastExchange"], default=0)
        <= 2 * NUM_PAGES
    )
    assert suggestions_df.count() == 10 * NUM_PAGES


def test_community_detection_broadcasts_only_per_language_totals(spark, work_rows):
    nodes_df, edges_df = triangle_graph(spark).undirected()
    work_rows.clear()
    assignments = collect_rows(cluster_by_modularity(nodes_df, edges_df))
    assert set(work_rows["BroadcastExchange"]) == {1}
    assert (
        len(assignments) == NUM_PAGES
        and len({row["label"] for row in assignments}) == NUM_PAGES // 3
    )
