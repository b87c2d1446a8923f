"""Test the graph jobs and approximate queries against brute-force reference implementations."""

from collections import Counter, defaultdict

from tests.naive.graphs import Graph, bfs_distances, get_links
from tests.support import assert_rows, collect_rows, table
from wikiframes.queries import analysis, network


def load_graph(folder):
    return Graph(table(folder, "wiki_articles"))


def page(key, **fields):
    return {"lang": key[0], "wiki_title": key[1], **fields}


def expected_components(graph, find_component):
    component_by_page = {}
    for key in graph.pages:
        if key not in component_by_page:
            members = find_component(key)
            component_by_page.update(
                dict.fromkeys(members, (min(members)[1], len(members)))
            )
    return [
        page(key, component=name, component_size=size)
        for key, (name, size) in component_by_page.items()
    ]


def test_page_rank_is_within_one_percent(spark, folder):
    graph = load_graph(folder)
    expected = [
        page(key, score=score)
        for edition in graph.editions()
        for key, score in graph.walk(edition, 120).items()
    ]
    assert_rows(network.page_rank(spark, folder), expected, tolerance=0.0099)


def test_topic_page_rank(spark, folder):
    graph, expected = load_graph(folder), []
    music_ids = {
        row["article_id"]
        for row in table(folder, "article_topics")
        if row["topic"] == "music"
    }
    for edition in graph.editions():
        if seeds := {
            key for key in edition if graph.pages[key]["article_id"] in music_ids
        }:
            scores = graph.walk(seeds, 20)
            expected += [
                page(key, is_start=key in seeds, score=float(scores[key]))
                for key in edition
            ]
    assert_rows(network.topic_page_rank(spark, folder), expected)


def test_weakly_connected_components(spark, folder):
    graph = load_graph(folder)
    assert_rows(
        network.weak_components(spark, folder),
        expected_components(graph, lambda key: bfs_distances(key, graph.near)),
    )


def test_strongly_connected_components(spark, folder):
    graph = load_graph(folder)
    expected = expected_components(
        graph,
        lambda key: bfs_distances(key, graph.out).keys()
        & bfs_distances(key, graph.into).keys(),
    )
    largest_by_lang = {}
    for row in sorted(
        expected, key=lambda row: (-row["component_size"], row["component"])
    ):
        row["in_core"] = (
            largest_by_lang.setdefault(row["lang"], row["component"])
            == row["component"]
        )
    assert_rows(network.strong_components(spark, folder), expected)


def test_click_distance(spark, folder):
    graph, expected = load_graph(folder), []
    for edition in graph.editions():
        distances = bfs_distances(
            min(edition, key=lambda key: (-len(graph.into[key]), key)), graph.into
        )
        for key in edition:
            next_hops = [
                dst[1]
                for dst in graph.out[key]
                if dst in distances and distances[dst] < distances[key]
            ]
            expected.append(
                page(
                    key,
                    click_count=distances.get(key),
                    next_title=min(next_hops, default=None),
                )
            )
    assert_rows(network.click_distance(spark, folder), expected)


def test_communities_stay_within_components(spark, folder):
    graph = load_graph(folder)
    communities = defaultdict(set)
    rows = collect_rows(network.link_communities(spark, folder))
    for row in rows:
        communities[row["lang"], row["community"]].add((row["lang"], row["wiki_title"]))
    assert len(rows) == len(graph.pages) == sum(map(len, communities.values()))
    assert all(
        row["community_size"] == len(communities[row["lang"], row["community"]])
        for row in rows
    )
    for community_key, members in communities.items():
        assert (
            community_key == min(members)
            and members <= bfs_distances(community_key, graph.near).keys()
        )


def fraction_within_tolerance(estimates, exact_counts, rel_tol, abs_tol):
    assert estimates.keys() == exact_counts.keys()
    is_close = [
        abs(estimates[key] - exact) <= max(rel_tol * exact, abs_tol)
        for key, exact in exact_counts.items()
    ]
    return sum(is_close) / len(is_close) if is_close else 1


def test_approx_page_reach_is_within_error_bounds(spark, folder):
    graph = load_graph(folder)
    exact_counts = {
        key: len(bfs_distances(key, graph.into, limit=3)) for key in graph.pages
    }
    estimates = {
        (row["lang"], row["wiki_title"]): row["reach"]
        for row in collect_rows(network.approx_page_reach(spark, folder))
    }
    assert fraction_within_tolerance(estimates, exact_counts, 0.15, 2) >= 0.95
    assert fraction_within_tolerance(estimates, exact_counts, 0.5, 5) == 1
    assert all(estimates[key] == 1 for key in graph.pages if not graph.into[key])


def test_approx_distinct_linkers_are_within_error_bounds(spark, folder):
    sources_by_target = defaultdict(list)
    for row in table(folder, "wiki_articles"):
        for link in filter(lambda link: link["id"], get_links(row)):
            sources_by_target[row["lang"], link["id"]].append(row["wiki_title"])
    rows = collect_rows(analysis.approx_distinct_linkers(spark, folder))
    assert all(
        row["mentions"] == len(sources_by_target[row["lang"], row["id"]])
        for row in rows
    )
    estimates = {(row["lang"], row["id"]): row["linking_pages"] for row in rows}
    exact_counts = {key: len(set(titles)) for key, titles in sources_by_target.items()}
    assert fraction_within_tolerance(estimates, exact_counts, 0.05, 1) >= 0.99
    assert fraction_within_tolerance(estimates, exact_counts, 0.2, 3) == 1


def test_approx_frequent_anchors_are_within_error_bounds(spark, folder):
    pages = load_graph(folder).pages.values()
    exact_counts = Counter(
        (row["lang"], link["anchor"])
        for row in pages
        for link in get_links(row)
        if link["anchor"]
    )
    totals = Counter(lang for lang, _ in exact_counts.elements())
    reported = {
        (row["lang"], row["anchor"]): row
        for row in collect_rows(analysis.approx_frequent_anchors(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row["total_links"] == totals[key[0]]
        assert (
            exact_counts[key]
            >= 0.0005 * row["total_links"]
            >= abs(row["mentions"] - exact_counts[key])
        )


def test_stratified_sample_has_up_to_fifty_pages_per_group(spark, folder):
    pages = load_graph(folder).pages
    group_sizes = Counter((row["lang"], row["page_type"]) for row in pages.values())
    rows = collect_rows(analysis.sample_articles_by_type(spark, folder))
    assert Counter((row["lang"], row["page_type"]) for row in rows) == {
        key: min(size, 50) for key, size in group_sizes.items()
    }
    for row in rows:
        assert row["group_pages"] == group_sizes[row["lang"], row["page_type"]]
        assert (
            row["article_id"]
            == pages.pop((row["lang"], row["wiki_title"]))["article_id"]
        )
