"""Tests for the machine learning jobs: output invariants on any dataset and model quality on a sample wiki."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import awkward
from tests.naive.graphs import Graph
from tests.support import (
    assert_rows,
    create_table_df,
    read_last_report,
    collect_rows,
    table,
)
from wikiframes.graph.communities import link_communities
from wikiframes.graph.model import LinkGraph
from wikiframes.learning import categories, embeddings, page_kinds, themes
from wikiframes.learning.features import FIXED_POINT_SCALE
from wikiframes.queries import models, network
from wikiframes.sources.tables import load, create_local_dataframe


class Sample(Graph):
    def __init__(self, folder):
        super().__init__(table(folder, "wiki_articles"))
        self.folder = folder
        self.by_id = {row["article_id"]: row for row in self.pages.values()}
        self.articles = {
            article_id: row
            for article_id, row in self.by_id.items()
            if row["page_type"] == "Article"
        }
        self.topics = {
            row["article_id"]: row["topic"] for row in table(folder, "article_topics")
        }
        id_by_key = {key: row["article_id"] for key, row in self.pages.items()}
        self.edges = {
            (id_by_key[key], id_by_key[target])
            for key in self.pages
            for target in self.out[key]
        }
        self.remaining = {edge for edge in self.edges if sum(edge) % 10}

    def filed(self, article_id):
        return {
            link["id"]
            for link in self.by_id[article_id]["categories"] or []
            if link and link["id"]
        }

    def known_categories(self):
        counts_by_lang = defaultdict(Counter)
        for article_id, row in self.articles.items():
            counts_by_lang[row["lang"]].update(
                self.filed(article_id) if article_id % 5 else []
            )
        return counts_by_lang

    def ambiguous_links(self):
        """Return the true target ID and candidate counts for each held-out link with multiple candidates."""
        candidate_counts = defaultdict(Counter)
        held_out_links = {}
        for article_id, row in self.by_id.items():
            for paragraph_no, links in enumerate(row["links"] or []):
                for link_no, link in enumerate(links or []):
                    if link and link["anchor"] and link["id"]:
                        counts = candidate_counts[row["lang"], link["anchor"]]
                        if article_id % 5:
                            counts[link["id"]] += 1
                        else:
                            held_out_links[article_id, paragraph_no, link_no] = (
                                link["id"],
                                counts,
                            )
        return {
            link_key: expected
            for link_key, expected in held_out_links.items()
            if len(expected[1]) > 1
        }


@pytest.fixture(scope="module")
def large(data_dir):
    return Sample(f"{data_dir}/sf0.1")


def ranked_lists(rows, column):
    """Return each article's suggestions, asserting that they are distinct and ranked by descending score."""
    rows_by_article = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["place"]):
        rows_by_article[row["article_id"]].append(row)
    for entries in rows_by_article.values():
        assert [row["place"] for row in entries] == list(
            range(1, len({row[column] for row in entries}) + 1)
        )
        assert all(a["score"] >= b["score"] for a, b in zip(entries, entries[1:]))
    return {
        article_id: [row[column] for row in entries]
        for article_id, entries in rows_by_article.items()
    }


def test_every_article_gets_a_topic(spark, folder):
    wiki = Sample(folder)
    rows = collect_rows(models.classify_article_topics(spark, folder))
    training_ids = {
        article_id
        for article_id in wiki.articles
        if article_id in wiki.topics and article_id % 5
    }
    assert sorted(row["article_id"] for row in rows) == sorted(wiki.articles)
    assert {row["article_id"] for row in rows if row["in_training"]} == training_ids
    assert {row["predicted_topic"] for row in rows} <= {
        wiki.topics[article_id] for article_id in training_ids
    }
    assert all(0 < row["confidence"] <= 1 for row in rows)


def test_topic_accuracy_on_held_out_articles(spark, large, capsys):
    rows = collect_rows(models.classify_article_topics(spark, large.folder))
    eval_rows = [
        row
        for row in rows
        if row["article_id"] % 5 == 0 and row["article_id"] in large.topics
    ]
    accuracy = sum(
        row["predicted_topic"] == large.topics[row["article_id"]] for row in eval_rows
    ) / len(eval_rows)
    assert accuracy > 0.8
    assert read_last_report(capsys)["accuracy"] == pytest.approx(accuracy)


def test_every_candidate_page_gets_a_probability(spark, folder):
    candidate_ids = [
        article_id
        for article_id, row in Sample(folder).by_id.items()
        if row["page_type"] in ("Article", "Disambiguation")
    ]
    rows = collect_rows(models.learn_disambiguation_pages(spark, folder))
    assert sorted((row["article_id"], row["held_out"]) for row in rows) == sorted(
        (article_id, article_id % 5 == 0) for article_id in candidate_ids
    )
    assert all(
        0 <= row["probability"] <= 1 and row["predicted"] == (row["probability"] >= 0.5)
        for row in rows
    )


def test_disambiguation_f1_on_held_out_pages(spark, large, capsys):
    rows = [
        row
        for row in collect_rows(models.learn_disambiguation_pages(spark, large.folder))
        if row["held_out"]
    ]
    predicted = {row["article_id"] for row in rows if row["predicted"]}
    actual = {
        row["article_id"] for row in rows if row["article_id"] not in large.articles
    }
    assert 2 * len(predicted & actual) / (len(predicted) + len(actual)) > 0.8
    assert read_last_report(capsys)["recall"] == pytest.approx(
        len(predicted & actual) / len(actual)
    )


def test_held_out_labels_do_not_leak_into_disambiguation_model(spark, data_dir):
    articles_df = load(spark, f"{data_dir}/sf0.01", "wiki_articles")
    relabel_expr = "if(article_id % 5 = 0 AND page_type = 'Article', 'Disambiguation', page_type) AS page_type"
    relabelled_predictions_df = page_kinds.predict_disambiguation(
        articles_df.selectExpr("* EXCEPT (page_type)", relabel_expr).repartition(5)
    )
    assert_rows(
        page_kinds.predict_disambiguation(articles_df).drop("label"),
        collect_rows(relabelled_predictions_df),
        tolerance=0,
    )


def test_every_ambiguous_link_gets_one_of_its_candidates(spark, folder):
    ambiguous_links = Sample(folder).ambiguous_links()
    for row in collect_rows(models.disambiguate_anchors(spark, folder)):
        _, candidates = ambiguous_links.pop(
            (row["article_id"], row["paragraph_no"], row["link_no"])
        )
        assert (
            row["candidates"] == len(candidates) and row["predicted_id"] in candidates
        )
    assert not ambiguous_links


def test_anchor_disambiguation_beats_most_frequent_sense_baseline(spark, large, capsys):
    ambiguous_links = large.ambiguous_links()
    rows = collect_rows(models.disambiguate_anchors(spark, large.folder))
    model_hits = sum(
        row["predicted_id"]
        == ambiguous_links[row["article_id"], row["paragraph_no"], row["link_no"]][0]
        for row in rows
    )
    baseline_hits = sum(
        true_id == max(sorted(counts), key=counts.get)
        for true_id, counts in ambiguous_links.values()
    )
    assert (model_hits - baseline_hits) / len(ambiguous_links) > 0.08
    assert read_last_report(capsys)["commonest"] == pytest.approx(
        baseline_hits / len(ambiguous_links)
    )


def test_suggested_links_are_new_and_in_the_same_language(spark, folder):
    wiki = Sample(folder)
    for source, targets in ranked_lists(
        collect_rows(models.predict_missing_links(spark, folder)), "target_id"
    ).items():
        assert len(targets) <= 10 and source not in targets
        assert not any((source, target) in wiki.remaining for target in targets)
        assert {wiki.by_id[target]["lang"] for target in targets} == {
            wiki.articles[source]["lang"]
        }


def test_suggested_links_beat_popularity_baseline(spark, large):
    held_out_edges = large.edges - large.remaining
    in_degree = Counter(target for _, target in large.remaining)
    ranking_by_lang = defaultdict(list)
    for article_id in sorted(
        in_degree, key=lambda article_id: (-in_degree[article_id], article_id)
    ):
        ranking_by_lang[large.by_id[article_id]["lang"]].append(article_id)

    def suggest_by_popularity(source):
        ranking = ranking_by_lang[large.by_id[source]["lang"]]
        return [
            target
            for target in ranking
            if target != source and (source, target) not in large.remaining
        ][:10]

    baseline_hits = sum(
        target in suggest_by_popularity(source)
        for source, target in held_out_edges
        if source in large.articles
    )
    rows = collect_rows(models.predict_missing_links(spark, large.folder))
    assert (
        sum((row["article_id"], row["target_id"]) in held_out_edges for row in rows)
        > 1.2 * baseline_hits
    )


def test_every_held_out_article_gets_five_known_categories(spark, folder):
    wiki = Sample(folder)
    known_categories = wiki.known_categories()
    suggestions = ranked_lists(
        collect_rows(models.suggest_categories(spark, folder)), "category"
    )
    for article_id, row in wiki.articles.items():
        category_names = suggestions.pop(article_id, [])
        assert len(category_names) == (
            0 if article_id % 5 else min(5, len(known_categories[row["lang"]]))
        )
        assert set(category_names) <= known_categories[row["lang"]].keys()
    assert not suggestions


def test_suggested_categories_beat_popularity_baseline(spark, large):
    top_categories = {
        lang: {name for name, _ in counts.most_common(5)}
        for lang, counts in large.known_categories().items()
    }
    suggestions = ranked_lists(
        collect_rows(models.suggest_categories(spark, large.folder)), "category"
    )
    baseline_hits = sum(
        len(large.filed(article_id) & top_categories[large.by_id[article_id]["lang"]])
        for article_id in suggestions
    )
    assert (
        sum(
            len(large.filed(article_id) & set(names))
            for article_id, names in suggestions.items()
        )
        > 1.8 * baseline_hits
    )


def test_every_article_with_words_gets_a_theme_and_keywords(spark, folder):
    articles = Sample(folder).articles
    vocabulary = defaultdict(set)
    keywords_by_theme = {}
    words_by_article = {
        article_id: [
            word.lower()
            for text in row["paragraphs"] or []
            for word in re.findall(r"[^\W_]+", text or "")
        ]
        for article_id, row in articles.items()
    }
    for article_id, words in words_by_article.items():
        vocabulary[articles[article_id]["lang"]].update(words)
    rows = collect_rows(models.discover_topics(spark, folder))
    assert sorted(row["article_id"] for row in rows) == sorted(
        article_id for article_id in words_by_article if words_by_article[article_id]
    )
    for row in rows:
        keywords = keywords_by_theme.setdefault(
            (row["lang"], row["theme"]), row["theme_words"]
        )
        assert keywords == row["theme_words"] and 0 <= row["theme"] <= 9
        assert (
            1 <= len(set(keywords)) == len(keywords) <= 10
            and set(keywords) <= vocabulary[row["lang"]]
        )


def test_themes_match_topic_labels(spark, large, capsys):
    label_counts = defaultdict(Counter)
    for row in collect_rows(models.discover_topics(spark, large.folder)):
        if row["article_id"] in large.topics and row["lang"] == "en":
            label_counts[row["theme"]][large.topics[row["article_id"]]] += 1
    assert sum(max(counts.values()) for counts in label_counts.values()) > 0.6 * sum(
        counts.total() for counts in label_counts.values()
    )
    assert float(re.search(r'"moved": ([^}]+)', capsys.readouterr().err)[1]) <= 0.01


def test_every_linked_page_gets_a_unit_vector(spark, folder):
    rows = collect_rows(models.entity_embeddings(spark, folder))
    linked_keys = [key for key, neighbours in Sample(folder).near.items() if neighbours]
    assert sorted((row["lang"], row["wiki_title"]) for row in rows) == sorted(
        linked_keys
    )
    assert all(
        len(row["embedding"]) == 32 and abs(math.hypot(*row["embedding"]) - 1) < 1e-5
        for row in rows
    )


def test_embedding_nearest_neighbours_share_a_topic(spark, large):
    samples_by_lang = defaultdict(list)
    for row in collect_rows(models.entity_embeddings(spark, large.folder)):
        if topic := large.topics.get(
            large.pages[row["lang"], row["wiki_title"]]["article_id"]
        ):
            samples_by_lang[row["lang"]].append((row["embedding"], topic))
    for samples in samples_by_lang.values():
        vectors, topics = map(np.array, zip(*samples))
        similarities = vectors @ vectors.T - 9 * np.eye(len(vectors))
        assert np.mean(topics[similarities.argmax(axis=1)] == topics) > 0.7


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_communities_have_high_modularity(spark, data_dir, scale):
    wiki = Sample(f"{data_dir}/{scale}")
    community_by_page = {
        (row["lang"], row["wiki_title"]): row["community"]
        for row in collect_rows(network.link_communities(spark, wiki.folder))
    }
    for edition in filter(lambda pages: len(pages) >= 500, wiki.editions()):
        community_pairs = [
            (community_by_page[key], community_by_page[neighbour])
            for key in edition
            for neighbour in wiki.near[key]
        ]
        expected_fraction = sum(
            (volume / len(community_pairs)) ** 2
            for volume in Counter(
                community for community, _ in community_pairs
            ).values()
        )
        assert (
            sum(a == b for a, b in community_pairs) / len(community_pairs)
            - expected_fraction
            > 0.45
        )


@pytest.mark.parametrize(
    "learn",
    [
        lambda df: link_communities(LinkGraph.of(df)),
        lambda df: themes.cluster(themes.build_word_vectors(df)).assigned,
    ],
    ids=["communities", "themes"],
)
def test_results_are_independent_of_partitioning(spark, data_dir, settings, learn):
    articles_df = load(spark, f"{data_dir}/sf0.001", "wiki_articles")
    expected = collect_rows(learn(articles_df))
    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_rows(learn(articles_df.repartition(5)), expected)


def test_recovers_planted_communities_in_graph_with_clique(spark):
    rng, links = random.Random(1), {}
    for page_id in range(2000):
        block_start = page_id - page_id % 20
        links[page_id] = rng.sample(range(block_start, block_start + 20), 5) + [
            rng.randrange(2000)
        ] * (page_id % 10 == 0)
    links |= dict.fromkeys(range(2000, 2020), range(2000, 2020))
    rows = [
        awkward.article(page_id, "en", str(page_id), map(str, targets))
        for page_id, targets in links.items()
    ]
    assignments = collect_rows(
        link_communities(LinkGraph.of(create_table_df(spark, "wiki_articles", rows)))
    )
    overlap_counts = Counter(
        (int(row["wiki_title"]) // 20, row["community"]) for row in assignments
    )
    assert len({row["community"] for row in assignments}) > 80
    assert sum(size for _, size in overlap_counts.most_common(101)) > 0.97 * len(
        assignments
    )


def test_embeddings_are_independent_of_other_languages(spark):
    def build_ring(lang, start_id, size):
        return [
            awkward.article(start_id + i, lang, str(i), [str((i + 1) % size)])
            for i in range(size)
        ]

    english_df, bilingual_df = (
        embeddings.embed_pages(
            LinkGraph.of(create_table_df(spark, "wiki_articles", rows)), dimensions=2
        )
        for rows in (
            build_ring("en", 0, 9),
            build_ring("en", 0, 9) + build_ring("de", 9, 2000),
        )
    )
    assert_rows(bilingual_df.filter("lang = 'en'"), collect_rows(english_df))


def relinked(links):
    return links and [
        link and {**link, "id": link["id"] and "Elsewhere"} for link in links
    ]


def other_topics(wiki):
    rows = [
        {"article_id": article_id, "topic": topic if article_id % 5 else "x"}
        for article_id, topic in wiki.topics.items()
    ]
    return {"article_topics": rows}


def other_categories(wiki):
    rows = [
        row if article_id % 5 else {**row, "categories": relinked(row["categories"])}
        for article_id, row in wiki.by_id.items()
    ]
    return {"wiki_articles": rows}


def other_targets(wiki):
    retargeted_links = {
        article_id: list(map(relinked, row["links"] or []))
        for article_id, row in wiki.by_id.items()
    }
    rows = [
        row if article_id % 5 else {**row, "links": retargeted_links[article_id]}
        for article_id, row in wiki.by_id.items()
    ]
    return {"wiki_articles": rows}


def no_hidden_edges(wiki):
    def remove_held_out_links(article_id, row):
        titles = [
            wiki.by_id[target]["wiki_title"]
            for source, target in wiki.remaining
            if source == article_id
        ]
        return {**row, "links": awkward.article(article_id, "", "", titles)["links"]}

    return {
        "wiki_articles": [
            remove_held_out_links(article_id, row)
            for article_id, row in wiki.by_id.items()
        ]
    }


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (models.classify_article_topics, other_topics),
        (models.suggest_categories, other_categories),
        (models.disambiguate_anchors, other_targets),
        (models.predict_missing_links, no_hidden_edges),
    ],
)
def test_predictions_are_independent_of_held_out_labels(
    spark, data_dir, tmp_path, job, changed
):
    wiki = Sample(f"{data_dir}/sf0.001")
    tables = {
        "wiki_articles": table(wiki.folder, "wiki_articles")[::-1],
        **changed(wiki),
    }
    assert_rows(
        job(spark, awkward.write_data_folder(tmp_path, **tables)),
        collect_rows(job(spark, wiki.folder)),
    )


def test_single_article_category_can_rank_first(spark, tmp_path):
    def build_article(article_id, text, category):
        category_links = [{"anchor": category, "id": category, "start": 0, "end": 0}]
        return awkward.article(
            article_id,
            "en",
            str(article_id),
            paragraphs=[text],
            categories=category_links,
        )

    rows = [
        build_article(5 * i + 1, f"the topic{i % 8}", f"Large {i % 8}")
        for i in range(80)
    ]
    rows += [build_article(2, "the quasar", "Rare"), build_article(0, "the quasar", "")]
    folder = awkward.write_data_folder(tmp_path, wiki_articles=rows)
    assert (
        ranked_lists(
            collect_rows(models.suggest_categories(spark, folder)), "category"
        )[0][0]
        == "Rare"
    )


def test_category_ranked_last_per_word_can_rank_first_by_total_score(spark, tmp_path):
    def build_article(article_id, text, category_names):
        category_links = [
            {"anchor": name, "id": name, "start": 0, "end": 0}
            for name in category_names
        ]
        return awkward.article(
            article_id,
            "en",
            str(article_id),
            paragraphs=[text],
            categories=category_links,
        )

    words = ["quasar", "pulsar", "nebula"]
    rows = [
        build_article(article_id, word, [*(f"A {word} {n}" for n in range(25)), "Sky"])
        for article_id, word in enumerate(words, 1)
    ]
    folder = awkward.write_data_folder(
        tmp_path, wiki_articles=[*rows, build_article(0, " ".join(words), [])]
    )
    assert (
        ranked_lists(
            collect_rows(models.suggest_categories(spark, folder)), "category"
        )[0][0]
        == "Sky"
    )


def test_suggestions_match_brute_force_rule_scoring(spark):
    rng = random.Random(0)
    rules = [
        ("en", f"word{word}", f"Category {category}", int(12 * rng.random() ** 4))
        for word in range(30)
        for category in rng.sample(range(40), rng.randint(1, 30))
    ]
    held_out_rows = [
        (i, "en", [f"word{word}" for word in rng.sample(range(32), rng.randint(1, 8))])
        for i in range(200)
    ]
    expected = []
    for article_id, _, words in held_out_rows:
        total_weights = Counter()
        for _, _, category, weight in (rule for rule in rules if rule[1] in words):
            total_weights[category] += weight
        for rank, category in enumerate(
            sorted(total_weights, key=lambda name: (-total_weights[name], name))[:5], 1
        ):
            expected.append(
                {
                    "article_id": article_id,
                    "place": rank,
                    "category": category,
                    "weight": total_weights[category],
                }
            )
    features_df = create_local_dataframe(
        spark, held_out_rows, "article_id bigint, lang string, features array<string>"
    )
    rules = create_local_dataframe(
        spark, rules, "lang string, feature string, category string, weight bigint"
    )
    suggestions_df = categories.suggest(features_df, rules, votes=2)
    assert_rows(
        suggestions_df.selectExpr(
            "* EXCEPT (score)", f"bigint(round(score * {FIXED_POINT_SCALE})) AS weight"
        ),
        expected,
    )
