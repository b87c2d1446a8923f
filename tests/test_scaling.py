"""Query plans and algorithms on data that is expensive at scale: skewed keys, large arrays and long chains."""

import random
import re
import time
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import awkward
from tests.support import assert_rows, create_table_df, get_executed_plan, collect_rows
from wikiframes import Dump, filter_types, page_fields, to_articles
from wikiframes.graph.components import strong_components, weak_components
from wikiframes.graph.model import LinkGraph
from wikiframes.graph.paths import click_distance, resolve_redirects
from wikiframes.operators.contexts import context_words, link_contexts
from wikiframes.operators.cooccurrence import count_frequent_pairs
from wikiframes.operators.links import redirect_problems
from wikiframes.operators.relational import (
    SMALL_TABLE_ROWS,
    join_lookup,
    join_small_lookup,
    summarize,
    top_per_group,
)
from wikiframes.operators.sketches import frequent_anchors
from wikiframes.operators.statistics import sample_by_type
from wikiframes.sources.tables import load, create_local_dataframe
from wikiframes.sources.workspace import materialize, get_checkpoint_dir


def test_conversion_runs_in_single_jvm_pass(spark, tmp_path):
    (tmp_path / "a.xml").write_text(awkward.build_dump_xml([]))
    articles = to_articles(
        filter_types(
            page_fields(Dump(spark, str(tmp_path), quick=True).records()), ["Article"]
        )
    )
    plan = get_executed_plan(articles)
    filtered_plan = get_executed_plan(
        articles.filter("type = 'Article' AND size(links) > 1")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("from_xml") == filtered_plan.count("from_xml") == 1
    assert plan.count("zip_with") == filtered_plan.count("zip_with")


def test_analyses_prune_columns_and_deduplicate_before_shuffle(spark, data_dir):
    plan = get_executed_plan(
        redirect_problems(load(spark, f"{data_dir}/sf0.001", "wiki_articles"))
    )
    assert "paragraphs" not in plan and "links" not in plan
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 100,
        }
    )
    facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = join_lookup(
        facts, summarize(facts, ["key"], size="count(*)"), ["key"], how
    )
    result = summarize(
        joined, ["key"], rows="count(*)", largest="max(xxhash64(*))"
    ).filter("rows > 1")
    assert [row.rows for row in result.collect()] == [30_000]
    assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize(
    ("size", "broadcast"), [(5, True), (SMALL_TABLE_ROWS + 1, False)]
)
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, settings, size, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined = join_small_lookup(
        spark.range(2 * size),
        spark.range(size).selectExpr("id", "-id AS value"),
        ["id"],
    )
    assert ("Broadcast" in get_executed_plan(joined)) == broadcast
    assert joined.filter("value = -id").count() == size


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        join_lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_top_per_group_is_exact_for_large_limit(spark):
    df = spark.range(9000).selectExpr("id % 2 AS half", "id")
    expected = [{"half": i % 2, "id": i, "place": i // 2 + 1} for i in range(3000)]
    assert_rows(top_per_group(df, ["half"], "id", 1500), expected)


@pytest.mark.parametrize("short_basket", [0, 16])
def test_counts_pairs_in_large_and_near_duplicate_baskets(spark, short_basket):
    rng = random.Random(5)
    items = [f"i{i}" for i in range(400)]
    baskets = [
        rng.sample(items, rng.choice([1, 2, 5, 20, 150])) + ["hub"] for _ in range(40)
    ]
    baskets += [rng.sample(items[:40], 35) for _ in range(8)] + [["x", "y", "z"]] * 3
    rows = [("en", i // 2, i % 2, basket) for i, basket in enumerate(baskets)]
    occurrences = [
        (pair, i // 2)
        for i, basket in enumerate(baskets)
        for pair in combinations(sorted(basket), 2)
    ]
    pair_counts = Counter(pair for pair, _ in occurrences)
    page_counts = Counter(pair for pair, _ in set(occurrences))
    expected = [
        {"a": a, "b": b, "together": count, "pages": page_counts[a, b]}
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    baskets_df = create_local_dataframe(
        spark,
        rows,
        "lang string, article_id bigint, basket_no int, items array<string>",
    )
    assert_rows(
        count_frequent_pairs(baskets_df, short_basket).select(
            "a", "b", "together", "pages"
        ),
        expected,
    )


def test_long_list_optimization_preserves_context_words(spark, data_dir):
    articles = load(spark, f"{data_dir}/sf0.01", "wiki_articles")
    assert_rows(
        context_words(articles, long_list_pairs=40),
        collect_rows(context_words(articles)),
    )


def test_long_link_list_avoids_pairwise_explosion(spark):
    names = [f"w{i:04}" for i in range(4000)]
    links = [
        {"anchor": name, "id": name, "start": 7 * i, "end": 7 * i + 5}
        for i, name in enumerate(names)
    ]
    page = awkward.article(
        1,
        "en",
        "List",
        paragraphs=["\ufeff😀".join(names)] * 3 + ["x"] * 40,
        links=[links] * 3,
    )
    articles = create_table_df(spark, "wiki_articles", [page])
    start_time = time.monotonic()
    assert Counter(
        row["word"] for row in collect_rows(context_words(articles))
    ) == dict.fromkeys(names[:20], len(names))
    assert {
        row["right_text"] for row in collect_rows(link_contexts(articles, width=2))
    } == {"\ufeff😀", ""}
    assert time.monotonic() - start_time < 60


def count_spark_jobs(spark, job_group, action):
    spark.sparkContext.setJobGroup(job_group, job_group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_long_chains_converge_in_few_spark_jobs(spark):
    size = 3000
    chain = [
        awkward.article(i, "en", f"P{i}", [f"P{i + 1}"], redirect=f"P{i + 1}")
        for i in range(size)
    ]
    articles = create_table_df(spark, "wiki_articles", chain)

    def check_components():
        expected = [{**row, "component": "P0", "component_size": size} for row in chain]
        assert_rows(weak_components(LinkGraph.of(articles)), expected)

    def check_redirects():
        expected = [
            {
                **row,
                "status": "broken",
                "final_title": f"P{size}",
                "hops": size - row["article_id"],
            }
            for row in chain
        ]
        assert_rows(resolve_redirects(articles), expected)

    assert count_spark_jobs(spark, "components", check_components) < 150
    assert count_spark_jobs(spark, "redirects", check_redirects) < 50


def test_paths_have_no_length_limit(spark):
    size = 40
    cycle = [
        awkward.article(i, "en", f"P{i}", [f"P{(i + 1) % size}"]) for i in range(size)
    ]
    graph = LinkGraph.of(create_table_df(spark, "wiki_articles", cycle)).stored()
    expected = [{"wiki_title": f"P{i}", "click_count": -i % size} for i in range(size)]
    assert_rows(click_distance(graph).select("wiki_title", "click_count"), expected)
    assert {
        row["component_size"] for row in collect_rows(strong_components(graph))
    } == {size}


def test_finds_frequent_anchors_when_cardinality_exceeds_sketch_capacity(spark):
    anchor_expr = "CASE WHEN id % 1000 = 0 THEN 'often' WHEN id % 2100 = 1 THEN 'seldom' ELSE string(id) END"
    articles = spark.range(210_000).selectExpr(
        "id AS article_id",
        "'en' AS lang",
        "string(id) AS wiki_title",
        f"array(array(struct({anchor_expr} AS anchor))) AS links",
    )
    (row,) = collect_rows(frequent_anchors(articles))
    assert (row["anchor"], row["total_links"]) == ("often", 210_000) and abs(
        row["mentions"] - 210
    ) <= 105


def test_sample_is_uniform_and_deterministic(spark):
    articles = spark.range(1000).selectExpr(
        "id AS article_id",
        "'en' AS lang",
        "string(id) AS wiki_title",
        "'A' AS page_type",
    )
    sampled_rows = collect_rows(sample_by_type(articles))
    assert 10 <= sum(row["article_id"] < 500 for row in sampled_rows) <= 40
    assert_rows(sample_by_type(articles.repartition(3)), sampled_rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_job_keeps_only_intermediate_tables_read_by_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows = [awkward.article(i, "en", f"P{i}", [f"P{1 - i}"]) for i in range(2)]
    existing_tables = set(checkpoint_dir.glob("step-*"))
    result = strong_components(
        LinkGraph.of(create_table_df(spark, "wiki_articles", rows))
    )
    assert (
        len(set(checkpoint_dir.glob("step-*")) - existing_tables) == 1
        and result.count() == 2
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
