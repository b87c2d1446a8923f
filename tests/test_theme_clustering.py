"""Check that clustering iterations use every term without shuffling the full article vectors."""

import random

from tests.support import assert_rows, collect_rows
from wikiframes.learning import themes
from wikiframes.sources.tables import create_local_dataframe


def random_vectors(spark, num_articles, terms_per_article, vocab_size):
    rng = random.Random(0)
    rows = [
        (i, "en", term, rng.randint(1, 300))
        for i in range(num_articles)
        for term in rng.sample(range(vocab_size), terms_per_article)
    ]
    return create_local_dataframe(
        spark, rows, "article_id bigint, lang string, term bigint, weight bigint"
    )


def test_iteration_does_not_shuffle_frequent_words_per_article(
    spark, settings, work_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    clustering = themes.cluster(random_vectors(spark, 400, 30, 40), 16, settled_share=1)
    assert clustering.assigned.count() == 400
    assert max(work_rows["Exchange"]) < 400 * 30 / 2


def test_cluster_assignments_are_independent_of_frequent_word_limit(spark):
    vectors = random_vectors(spark, 200, 10, 300)
    expected = collect_rows(themes.cluster(vectors, 4, settled_share=1).assigned)
    for frequent_words in (0, 100):
        assert_rows(
            themes.cluster(
                vectors, 4, settled_share=1, frequent_words=frequent_words
            ).assigned,
            expected,
        )
