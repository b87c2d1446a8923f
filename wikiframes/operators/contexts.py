"""Link context extraction and context word frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, lit, transform

from wikiframes.functions.links import distinct_ids, span_matches_anchor
from wikiframes.functions.text import code_points, slice_code_points, words
from wikiframes.operators.articles import current_articles, paragraph_rows
from wikiframes.operators.relational import (
    SMALL_TABLE_ROWS,
    join_lookup,
    join_small_lookup,
    summarize,
    top_per_group,
)
from wikiframes.sources.workspace import WorkTable, materialize

# A paragraph with more (target, word) pairs than this threshold is treated as a long list.
LONG_LIST_PAIRS = 100_000

# A task stores each word up to three times: for partial aggregation, final aggregation and ranking.
WORDS_PER_TASK = 300_000

_TARGET_KEYS = ["lang", "id"]
_PARAGRAPH_KEYS = ["article_id", "paragraph_no"]
_FREQUENCY_ORDER = "occurrences DESC, word"


def link_contexts(articles: DataFrame, width: int = 50) -> DataFrame:
    """Return each valid article link with up to ``width`` code points of its paragraph on either side."""
    paragraphs = paragraph_rows(current_articles(articles, "paragraphs", "links"))
    paragraphs_with_chars = paragraphs.withColumn(
        "points", code_points(col("paragraph"))
    )
    links = paragraphs_with_chars.selectExpr(
        *_PARAGRAPH_KEYS, "points", "posexplode(links) AS (link_no, link)"
    )
    chars = col("points")
    start = col("link.start")
    end = col("link.end")
    valid_links = links.filter("link.id != '' AND link.anchor != ''").filter(
        span_matches_anchor(chars, col("link"))
    )
    return valid_links.select(
        *_PARAGRAPH_KEYS,
        "link_no",
        "link.id",
        "link.anchor",
        slice_code_points(chars, greatest(start - width, lit(0)), start).alias(
            "left_text"
        ),
        slice_code_points(chars, end, end + width).alias("right_text"),
    )


def context_words(
    articles: DataFrame,
    count: int = 20,
    min_paragraphs: int = 3,
    long_list_pairs: int = LONG_LIST_PAIRS,
) -> DataFrame:
    """Return the most frequent words in the paragraphs that link to each target.

    Words that occur in more than 10% of a language's paragraphs are excluded as stop words.

    Paragraphs are partitioned by target, so one task counts and ranks a target's words. Individual words are shuffled
    only for hubs (skewed targets with too much text for one task) and for targets linked from long lists.
    """
    pages = current_articles(
        articles, "paragraphs", transform("links", distinct_ids).alias("links")
    )
    non_null_paragraphs = paragraph_rows(pages).filter("paragraph IS NOT NULL")
    tokenized = non_null_paragraphs.withColumns(
        {"words": words(col("paragraph")), "ids": coalesce("links", array())}
    )
    pair_count_expr = "bigint(size(ids)) * size(words)"
    table = WorkTable()
    paragraphs = table.save(
        tokenized.selectExpr(
            *_PARAGRAPH_KEYS,
            "lang",
            "words",
            "ids",
            f"{pair_count_expr} > {long_list_pairs} AS is_long",
        ),
        lists="count_if(is_long)",
        load=f"coalesce(sum(if(is_long, 0, {pair_count_expr})), 0)",
    )

    paragraph_words = paragraphs.selectExpr(
        "lang", "explode(array_distinct(words)) AS word"
    )
    document_frequencies = summarize(
        paragraph_words, ["lang", "word"], holders="count(*)"
    )
    paragraph_counts = summarize(paragraphs, ["lang"], total="count(*)")
    stop_words = materialize(
        join_small_lookup(document_frequencies, paragraph_counts, ["lang"]).filter(
            "holders * 10 > total"
        )
    )

    total_load = table.metrics["load"]
    num_partitions = max(
        int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_load // WORDS_PER_TASK + 1,
    )
    # The hub threshold is a fraction of the total load, so the hub table stays small regardless of wiki size.
    hub_threshold = total_load // min(num_partitions, SMALL_TABLE_ROWS)
    targets = materialize(
        _targets(paragraphs, hub_threshold).filter(f"contexts >= {min_paragraphs}")
    )
    hubs = targets.filter("is_hub").select(_TARGET_KEYS)

    contexts = paragraphs.filter("NOT is_long AND size(words) > 0").selectExpr(
        "lang", "explode(ids) AS id", "words"
    )
    partitioned = _partition_by_target(
        join_small_lookup(contexts, hubs, _TARGET_KEYS, "anti"), targets, num_partitions
    )
    rank_expr = f"row_number() OVER (PARTITION BY lang, id ORDER BY {_FREQUENCY_ORDER}) AS place"
    ranked = (
        _count_context_words(partitioned, stop_words, "in_list")
        .selectExpr("*", rank_expr)
        .filter(f"place <= {count} OR in_list")
    )

    word_counts = _count_context_words(
        join_small_lookup(contexts, hubs, _TARGET_KEYS, "semi"), stop_words
    )
    if table.metrics["lists"]:
        ranked = materialize(ranked)
        word_counts = word_counts.union(
            ranked.filter("in_list").select(word_counts.columns)
        )
        word_counts = _add_long_list_counts(
            word_counts, paragraphs.filter("is_long"), stop_words, count
        )
        top_words = top_per_group(
            word_counts, _TARGET_KEYS, _FREQUENCY_ORDER, count
        ).join(targets.filter("is_hub OR in_list"), _TARGET_KEYS)
    else:
        top_words = top_per_group(word_counts, _TARGET_KEYS, _FREQUENCY_ORDER, count)
    columns = [*_TARGET_KEYS, "place", "word", "occurrences"]
    return ranked.filter("NOT in_list").select(columns).union(top_words.select(columns))


def _targets(paragraphs: DataFrame, hub_threshold: int) -> DataFrame:
    """Compute each target's ``contexts`` count, ``load`` (word count outside long lists), ``in_list`` and ``is_hub``."""
    links = paragraphs.selectExpr(
        "lang", "explode(ids) AS id", "is_long", "if(is_long, 0, size(words)) AS load"
    )
    targets = summarize(
        links,
        _TARGET_KEYS,
        contexts="count(*)",
        load="sum(load)",
        in_list="bool_or(is_long)",
    )
    return targets.selectExpr("*", f"load > {hub_threshold} AS is_hub")


def _partition_by_target(
    contexts: DataFrame, targets: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition the contexts of ``targets`` by target. Words are shuffled as a string, which is smaller than an array."""
    serialized = contexts.selectExpr(
        *_TARGET_KEYS, "array_join(words, ' ') AS text"
    ).repartition(num_partitions, *_TARGET_KEYS)
    # A partition has no more of these targets than words, so they fit in a hash join, which avoids sorting the text.
    joined = serialized.join(
        targets.filter("load > 0").hint("shuffle_hash"), _TARGET_KEYS
    )
    return joined.selectExpr(*_TARGET_KEYS, "in_list", "split(text, ' ') AS words")


def _count_context_words(
    contexts: DataFrame, stop_words: DataFrame, *carry: str
) -> DataFrame:
    """Count the ``occurrences`` of each word in each target's contexts, excluding stop words."""
    tokens = contexts.selectExpr(*_TARGET_KEYS, *carry, "explode(words) AS word")
    filtered_tokens = join_small_lookup(tokens, stop_words, ["lang", "word"], "anti")
    return summarize(
        filtered_tokens, [*_TARGET_KEYS, *carry, "word"], occurrences="count(*)"
    )


def _add_long_list_counts(
    word_counts: DataFrame, lists: DataFrame, stop_words: DataFrame, count: int
) -> DataFrame:
    """Add word counts from long lists. Totals are exact for every word that can rank in a target's top ``count``.

    Targets that appear in the same lists share the same list word counts, so these are computed once for a
    representative target (``peer``). A word that occurs only in a target's long lists can be among its top words
    only if it is among the representative's top list words.
    """
    list_targets = lists.selectExpr(*_PARAGRAPH_KEYS, "lang", "explode(ids) AS id")
    fingerprint_expr = ", ".join(
        f"bit_xor(xxhash64({seed}, article_id, paragraph_no))" for seed in range(2)
    )
    fingerprints = summarize(
        list_targets, _TARGET_KEYS, kind=f"struct({fingerprint_expr})"
    )
    peers = materialize(
        join_lookup(
            fingerprints, summarize(fingerprints, ["kind"], peer="min(id)"), ["kind"]
        ).drop("kind")
    )

    peer_links = list_targets.join(peers.filter("id = peer"), _TARGET_KEYS).select(
        *_PARAGRAPH_KEYS, "id"
    )
    peer_lists = (
        lists.drop("ids")
        .join(peer_links, _PARAGRAPH_KEYS)
        .repartition(*_PARAGRAPH_KEYS, "id")
    )
    peer_counts = materialize(
        _count_context_words(peer_lists, stop_words).toDF(
            "lang", "peer", "word", "listed"
        )
    )

    top_list_words = join_lookup(
        peers,
        top_per_group(peer_counts, ["lang", "peer"], "listed DESC, word", count),
        ["lang", "peer"],
    )
    candidates = word_counts.union(
        top_list_words.selectExpr(*_TARGET_KEYS, "word", "0")
    )
    non_list_counts = summarize(
        candidates, [*_TARGET_KEYS, "word"], own="sum(occurrences)"
    )
    joined = join_lookup(
        join_lookup(non_list_counts, peers, _TARGET_KEYS, "left"),
        peer_counts,
        ["lang", "peer", "word"],
        "left",
    )
    return joined.selectExpr(
        *_TARGET_KEYS, "word", "own + coalesce(listed, 0) AS occurrences"
    )
