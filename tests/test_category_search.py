"""Test that category rule training and search process a bounded number of rows per task."""

import math
from collections import Counter

from tests.support import assert_rows, collect_rows
from wikiframes.learning import categories
from wikiframes.learning.features import BIAS_FEATURE, FIXED_POINT_SCALE
from wikiframes.operators import relational
from wikiframes.sources.tables import create_local_dataframe

FEATURES_SCHEMA = "article_id bigint, lang string, features array<string>"
RULES_SCHEMA = "lang string, feature string, category string, weight bigint"


def test_empty_articles_are_not_joined_with_every_category(spark, work_rows):
    category_names = [f"Category {i:04}" for i in range(1000)]
    rules = [("en", BIAS_FEATURE, name, 0) for name in category_names] + [
        ("en", BIAS_FEATURE, category_names[-1 - i], 4 - i) for i in range(5)
    ]
    empty_articles_df = create_local_dataframe(
        spark,
        [(article_id, "en", [BIAS_FEATURE]) for article_id in range(40)],
        FEATURES_SCHEMA,
    )
    expected = [
        {
            "article_id": article_id,
            "place": rank,
            "category": name,
            "score": (5 - rank) / FIXED_POINT_SCALE,
        }
        for article_id in range(40)
        for rank, name in enumerate([*category_names[:-5:-1], category_names[0]], 1)
    ]
    assert_rows(
        categories.suggest(
            empty_articles_df, create_local_dataframe(spark, rules, RULES_SCHEMA)
        ),
        expected,
    )
    assert max(work_rows["HashAggregate"]) < 3 * len(category_names)


def test_rule_weights_match_reference_for_large_and_small_categories(spark):
    labeled_rows = [
        (
            i,
            "en",
            [BIAS_FEATURE, f"a{i % 7}", f"b{i % 90}"],
            ["Large", f"Small {i // 2}"],
        )
        for i in range(800)
    ]
    feature_counts = Counter(
        feature for _, _, features, _ in labeled_rows for feature in features
    )
    cooccurrence_counts = Counter(
        (feature, name)
        for _, _, features, category_names in labeled_rows
        for feature in features
        for name in category_names
    )
    expected = [{"feature": BIAS_FEATURE, "category": "Large", "weight": 0}]
    for (feature, name), count in cooccurrence_counts.items():
        weight = (
            count
            / (feature_counts[feature] + categories.SHRINKAGE)
            * math.log(len(labeled_rows) / feature_counts[feature])
        )
        expected.append(
            {
                "feature": feature,
                "category": name,
                "weight": int(weight * FIXED_POINT_SCALE),
            }
        )
    rules_df = categories.train(
        create_local_dataframe(
            spark, labeled_rows, f"{FEATURES_SCHEMA}, category_ids array<string>"
        ),
        count=1,
    )
    assert_rows(rules_df.drop("lang"), expected)


def test_repartition_by_load_bounds_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 200)
    partition_ids_df = relational.repartition_by_load(
        spark.range(8000), ["id"], 8000
    ).selectExpr("spark_partition_id() AS task")
    assert (
        max(Counter(row["task"] for row in collect_rows(partition_ids_df)).values())
        < 300
    )
