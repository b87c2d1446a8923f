"""Check that each article's topics are scored in a single task."""

import math

from tests.support import assert_rows, count_rows_by_operator
from wikiframes.learning import topics
from wikiframes.learning.features import FIXED_POINT_SCALE
from wikiframes.sources.tables import create_local_dataframe


def test_article_scores_are_aggregated_in_single_task(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    words = [f"word{i}" for i in range(25)]
    features = create_local_dataframe(
        spark,
        [(i, words) for i in range(100)],
        "article_id bigint, features array<string>",
    )
    weights = [
        (word, f"topic{i}", i * FIXED_POINT_SCALE // 5)
        for word in words
        for i in range(4)
    ]
    predictions = topics.predict(
        features,
        create_local_dataframe(
            spark, weights, "feature string, topic string, weight bigint"
        ),
    )
    assert max(count_rows_by_operator(predictions)["HashAggregate"]) == 100 * 4
    expected = {
        "predicted_topic": "topic3",
        "confidence": 1 / sum(math.exp(-score_diff) for score_diff in range(4)),
    }
    assert_rows(predictions, [{"article_id": i, **expected} for i in range(100)])
