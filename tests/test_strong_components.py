"""Check that converged subgraphs are pruned from the search for strongly connected components."""

from collections import Counter

from tests import awkward
from tests.support import create_table_df, collect_rows
from wikiframes.graph.components import strong_components
from wikiframes.graph.model import LinkGraph


def test_long_cycle_does_not_delay_pruning_of_other_languages(
    spark, settings, work_rows
):
    def build_clique(lang, first_id, size):
        return {
            (lang, i): list(range(first_id, first_id + size))
            for i in range(first_id, first_id + size)
        }

    links = (
        build_clique("en", 0, 32)
        | build_clique("de", 100, 30)
        | build_clique("de", 200, 2)
    )
    links |= {("en", i): [(i + 1) % 60] for i in range(32, 60)}
    links["en", 31].append(32)
    links["de", 100].append(200)
    rows = [
        awkward.article(i, lang, str(i), map(str, targets))
        for (lang, i), targets in links.items()
    ]
    graph = LinkGraph.of(create_table_df(spark, "wiki_articles", rows)).stored()
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    work_rows.clear()
    component_sizes = Counter(
        (row["component"], row["in_core"])
        for row in collect_rows(strong_components(graph))
    )
    assert component_sizes == {("0", True): 60, ("100", True): 30, ("200", False): 2}
    assert (
        sum(shuffled_rows >= 2 * 30 * 29 for shuffled_rows in work_rows["Exchange"])
        <= 8
    )
