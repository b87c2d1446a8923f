"""A naive Bayes classifier that assigns editor-defined topics to articles."""

from pyspark.sql import DataFrame

from wikiframes.learning.features import (
    BIAS_FEATURE,
    FIXED_POINT_SCALE,
    compute_metrics,
)
from wikiframes.operators.relational import (
    repartition_by_load,
    join_lookup,
    join_small_lookup,
    hint_sort_merge,
    summarize,
)

# Pseudocount that smooths each feature's topic distribution towards the distribution over all features.
SMOOTHING = 2


def train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a ``(feature, topic, weight)`` model from ``article_features`` and ``(article_id, topic)`` labels.

    Each weight is a log-likelihood ratio against the feature never having occurred with the topic, so only
    observed pairs need a row.
    """
    labelled = features.join(labels, "article_id")
    pair_counts = summarize(
        labelled.selectExpr("topic", "explode(features) AS feature"),
        ["feature", "topic"],
        pages="count(*)",
    )
    total_occurrences = compute_metrics(
        labelled, total="coalesce(sum(size(features)), 1)"
    )["total"]
    topic_distribution = summarize(
        labelled, ["topic"], share=f"sum(size(features)) / {total_occurrences}"
    )
    weight_expr = f"if(feature = '{BIAS_FEATURE}', ln(pages), ln(1 + pages / ({SMOOTHING} * share)))"
    return join_small_lookup(pair_counts, topic_distribution, ["topic"]).selectExpr(
        "feature", "topic", f"bigint({weight_expr} * {FIXED_POINT_SCALE}) AS weight"
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(article_id, predicted_topic, confidence)``; topic and confidence are null if the model is empty.

    An article's features are far from independent, so scores are divided by the square root of the feature count
    before computing the confidence. Each feature's weights are shuffled as one array and exploded only after
    repartitioning by article, so a task holds the scores of its own articles only.
    """
    exploded = features.selectExpr(
        "article_id", "size(features) AS size", "explode(features) AS feature"
    )
    weights_by_feature = summarize(
        model, ["feature"], weights="collect_list(struct(topic, weight))"
    )
    estimated_rows = features.count() * model.select("topic").distinct().count()
    matched = repartition_by_load(
        join_lookup(hint_sort_merge(exploded), weights_by_feature, ["feature"]),
        ["article_id"],
        estimated_rows,
    )
    weights = matched.selectExpr("article_id", "size", "inline(weights)")
    scores = summarize(weights, ["article_id", "size", "topic"], score="sum(weight)")
    scaled_scores = scores.selectExpr(
        "article_id", "topic", f"score / {FIXED_POINT_SCALE} / sqrt(size) AS score"
    )
    ranked = summarize(
        scaled_scores,
        ["article_id"],
        topics="sort_array(collect_list(struct(score, topic)), false)",
    )
    predictions = ranked.selectExpr(
        "article_id",
        "topics[0].topic AS predicted_topic",
        "1 / aggregate(topics, 0D, (total, other) -> total + exp(other.score - topics[0].score)) AS confidence",
    )
    return features.select("article_id").join(predictions, "article_id", "left")


def evaluate(predictions: DataFrame, labels: DataFrame) -> dict[str, float | None]:
    """Return the number of labelled articles and the prediction accuracy on them."""
    return compute_metrics(
        predictions.join(labels, "article_id"),
        pages="count(*)",
        accuracy="avg(int(predicted_topic = topic))",
    )
