"""Check shuffle volume and cache cleanup in topic discovery."""

from tests import awkward
from tests.support import collect_rows
from wikiframes.queries import models


def test_words_are_not_reshuffled_per_iteration_and_are_unpersisted(
    spark, tmp_path, settings, work_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [" ".join(f"w{topic}x{word}" for word in range(20)) for topic in range(2)]
    rows = [
        awkward.article(i, "en", str(i), paragraphs=[texts[i % 2]]) for i in range(300)
    ]
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    result = collect_rows(
        models.discover_topics(
            spark, awkward.write_data_folder(tmp_path, wiki_articles=rows)
        )
    )
    assert len(result) == len(rows)
    assert all(
        set(row["theme_words"]) <= set(texts[row["article_id"] % 2].split())
        for row in result
    )
    assert (
        sum(shuffled_rows >= 20 * len(rows) for shuffled_rows in work_rows["Exchange"])
        <= 2
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count
