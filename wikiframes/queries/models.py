"""Jobs that train models on the stored articles and report evaluation metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from wikiframes.graph.model import LinkGraph
from wikiframes.learning import (
    anchors,
    categories,
    embeddings,
    link_prediction,
    page_kinds,
    themes,
    topics,
)
from wikiframes.learning.features import HELD_OUT_CONDITION, article_features
from wikiframes.queries.reports import report_metrics
from wikiframes.sources.articles import write_partitioned_table
from wikiframes.sources.tables import load
from wikiframes.sources.workspace import frees_work_tables, materialize, new_temp_path


@frees_work_tables
def classify_article_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on editors' labels, save and reload it, and predict a topic for each article."""
    features = article_features(
        load(spark, sf_dir, "wiki_articles"), use_categories=True
    )
    labels = load(spark, sf_dir, "article_topics")
    train_labels = labels.filter(f"NOT {HELD_OUT_CONDITION}")
    model = write_partitioned_table(
        topics.train(features, train_labels), new_temp_path(spark, "topic-model")
    )
    predictions = materialize(topics.predict(features, model))
    report_metrics(
        "topics of held-out articles",
        topics.evaluate(predictions, labels.filter(HELD_OUT_CONDITION)),
    )
    return predictions.join(train_labels, "article_id", "left").selectExpr(
        "article_id",
        "topic IS NOT NULL AS in_training",
        "predicted_topic",
        "confidence",
    )


@frees_work_tables
def learn_disambiguation_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each page is a disambiguation page, in any language."""
    predictions = page_kinds.predict_disambiguation(
        load(spark, sf_dir, "wiki_articles")
    )
    report_metrics("held-out disambiguation pages", page_kinds.evaluate(predictions))
    return predictions.drop("label")


@frees_work_tables
def disambiguate_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the most likely target of each ambiguous anchor text on the held-out pages."""
    articles = load(spark, sf_dir, "wiki_articles")
    predictions = materialize(
        anchors.disambiguate(
            articles,
            _cluster_vectors(themes.build_word_vectors(articles), anchors.NUM_THEMES),
        )
    )
    report_metrics("held-out ambiguous links", anchors.evaluate(predictions))
    return predictions.drop("id", "commonest_id")


@frees_work_tables
def predict_missing_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest ten link targets per article, training with 10% of the edges held out."""
    graph = LinkGraph.of(load(spark, sf_dir, "wiki_articles")).stored()
    train_graph = LinkGraph(
        graph.pages,
        graph.edges.filter(f"NOT {link_prediction.HELD_OUT_EDGE_CONDITION}"),
    )
    suggestions = materialize(link_prediction.suggest_links(train_graph))
    report_metrics(
        "hidden links",
        link_prediction.evaluate(
            suggestions, graph.edges.filter(link_prediction.HELD_OUT_EDGE_CONDITION)
        ),
    )
    return suggestions


@frees_work_tables
def suggest_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest five categories per held-out article, training on the other articles' categories."""
    features = article_features(
        load(spark, sf_dir, "wiki_articles"), use_categories=False
    )
    held_out = features.filter(HELD_OUT_CONDITION)
    suggestions = materialize(
        categories.suggest(
            held_out, categories.train(features.filter(f"NOT {HELD_OUT_CONDITION}"))
        )
    )
    report_metrics(
        "categories of held-out articles", categories.evaluate(suggestions, held_out)
    )
    return suggestions


@frees_work_tables
def discover_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster article text into ten themes per language and return each article's theme with its top terms."""
    vectors = themes.build_word_vectors(load(spark, sf_dir, "wiki_articles"))
    assignments = _cluster_vectors(vectors, 10)
    report_metrics(
        "themes against editors' labels",
        themes.evaluate(assignments, load(spark, sf_dir, "article_topics")),
    )
    return themes.describe(vectors, assignments)


@frees_work_tables
def entity_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table of page embeddings, in which related pages have similar vectors."""
    vectors = embeddings.embed_pages(LinkGraph.of(load(spark, sf_dir, "wiki_articles")))
    return write_partitioned_table(vectors, new_temp_path(spark, "embeddings"), "lang")


def _cluster_vectors(vectors: DataFrame, num_clusters: int) -> DataFrame:
    clustering = themes.cluster(vectors, num_clusters)
    report_metrics(
        "clustering settled", {"steps": clustering.steps, "moved": clustering.moved}
    )
    return clustering.assigned
