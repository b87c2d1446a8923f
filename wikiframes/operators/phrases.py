"""Dictionary phrase matching in article text, for dictionaries as large as the wiki itself."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_join, col, split, transform

from wikiframes.functions.text import phrase, words
from wikiframes.operators.articles import current_articles, link_ids
from wikiframes.operators.relational import (
    SMALL_TABLE_ROWS,
    join_lookup,
    join_small_lookup,
    summarize,
)
from wikiframes.sources.workspace import WorkTable, materialize

_PARAGRAPH_KEYS = ["article_id", "paragraph_no"]
_PHRASE_KEYS = ["lang", "phrase"]
_WORD_KEYS = ["lang", "word"]


def phrase_candidates(
    paragraphs: DataFrame, phrases: DataFrame, frequent_words: DataFrame | None = None
) -> DataFrame:
    """Return candidate n-grams that include every occurrence of the multi-word ``(lang, phrase)`` rows.

    ``paragraphs`` has ``lang``, ``article_id``, ``paragraph_no`` and ``words``. Each bigram is hashed and joined
    to the leading bigrams of the phrases. A match gives the n-gram lengths to extract at that position, so
    phrases may have any length. The caller joins the ``phrase`` column to its dictionary.

    ``frequent_words`` is a small ``(lang, word)`` table used to prune bigrams before the shuffle.
    """
    phrase_tokens = phrases.selectExpr("lang", "split(phrase, ' ') AS words").filter(
        "size(words) > 1"
    )
    prefixes = summarize(
        phrase_tokens.selectExpr(
            "xxhash64(lang, words[0], words[1]) AS opening", "size(words) AS length"
        ),
        ["opening"],
        lengths="collect_set(length)",
    )
    positions = paragraphs.filter("size(words) > 1").selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS place"
    )
    if frequent_words is not None:
        positions = _filter_phrase_starts(positions, phrase_tokens, frequent_words)
    bigrams = positions.selectExpr(
        *_PARAGRAPH_KEYS,
        "place",
        "xxhash64(lang, words[place - 1], words[place]) AS opening",
    )
    matches = join_lookup(bigrams, prefixes, ["opening"]).selectExpr(
        *_PARAGRAPH_KEYS, "place", "explode(lengths) AS length"
    )
    spans = summarize(
        matches, _PARAGRAPH_KEYS, spans="collect_list(struct(place, length))"
    )
    # Words contain no spaces, so shuffle them as a space-delimited string, which is smaller than an array.
    texts = paragraphs.withColumn("words", array_join("words", " ")).join(
        spans, _PARAGRAPH_KEYS
    )
    candidates = texts.withColumn("words", split("words", " ")).selectExpr(
        "* EXCEPT (spans)", "inline(spans)"
    )
    return candidates.filter("place + length - 1 <= size(words)").selectExpr(
        "* EXCEPT (words, place, length)",
        "array_join(slice(words, place, length), ' ') AS phrase",
    )


def anchor_link_probability(articles: DataFrame) -> DataFrame:
    """For each anchor text, compute the fraction of articles containing it that use it as a link."""
    pages = current_articles(
        articles, "paragraphs", "flatten(array_compact(links)).anchor AS anchors"
    )
    linked_phrases = array_distinct(transform("anchors", phrase))
    pages = materialize(
        _with_words(pages).withColumn("anchors", linked_phrases).drop("wiki_title")
    )
    anchors = pages.selectExpr(
        "lang", "article_id", "explode(anchors) AS phrase"
    ).filter("phrase != ''")
    dictionary = materialize(summarize(anchors, _PHRASE_KEYS, linked_pages="count(*)"))

    table = WorkTable()
    unigram_counts = table.save(
        _count_pages_per_word(pages), total="coalesce(sum(seen_pages), 0)"
    )
    # The frequency threshold is a fraction of the total, so this table stays small regardless of wiki size.
    frequent_words = unigram_counts.filter(
        col("seen_pages") > table.metrics["total"] // SMALL_TABLE_ROWS
    ).select(_WORD_KEYS)

    candidates = phrase_candidates(
        _explode_paragraphs(pages), dictionary, frequent_words
    ).select(anchors.columns)
    ngrams = anchors.filter("contains(phrase, ' ')").union(candidates)
    page_counts = summarize(
        ngrams, _PHRASE_KEYS, seen_pages="count(DISTINCT article_id)"
    ).union(unigram_counts)
    return dictionary.join(page_counts, _PHRASE_KEYS).selectExpr(
        "*", "linked_pages / seen_pages AS link_probability"
    )


def unlinked_title_mentions(articles: DataFrame) -> DataFrame:
    """Find articles that mention another article's multi-word title without linking to it."""
    pages = current_articles(
        articles, "paragraphs", link_ids(), phrase(col("title")).alias("title_phrase")
    )
    pages = materialize(_with_words(pages))
    titles = pages.selectExpr("lang", "title_phrase AS phrase", "wiki_title AS target")
    candidates = phrase_candidates(
        _explode_paragraphs(pages, "wiki_title AS source"), titles
    )
    candidate_counts = summarize(
        candidates,
        ["lang", "source", "phrase"],
        mentions="int(count(*))",
        first_paragraph="min(paragraph_no)",
    )
    mentions = join_lookup(candidate_counts, titles, ["lang", "phrase"]).filter(
        "source != target"
    )
    links = pages.selectExpr(
        "lang", "wiki_title AS source", "explode(link_ids) AS target"
    )
    return mentions.join(links, ["lang", "source", "target"], "anti").drop("phrase")


def _with_words(pages: DataFrame) -> DataFrame:
    return pages.withColumn("texts", transform("paragraphs", words)).drop("paragraphs")


def _explode_paragraphs(pages: DataFrame, *extra_cols: str) -> DataFrame:
    return pages.selectExpr(
        "lang", "article_id", *extra_cols, "posexplode(texts) AS (paragraph_no, words)"
    )


def _count_pages_per_word(pages: DataFrame) -> DataFrame:
    """Count the articles that contain each word in their text or as a whole anchor, as ``seen_pages``."""
    terms_sql = "array_union(coalesce(flatten(array_compact(texts)), array()), coalesce(anchors, array()))"
    tokens = pages.selectExpr(
        "lang", "article_id", f"explode({terms_sql}) AS word"
    ).filter("NOT contains(word, ' ')")
    # Words are deduplicated per page, so the distinct count, which shuffles ids, is only needed for duplicate ids.
    has_unique_ids = (
        summarize(pages, ["lang", "article_id"], pages="count(article_id)")
        .filter("pages > 1")
        .isEmpty()
    )
    return summarize(
        tokens,
        _WORD_KEYS,
        seen_pages=(
            "count(article_id)" if has_unique_ids else "count(DISTINCT article_id)"
        ),
    )


def _filter_phrase_starts(
    positions: DataFrame, phrases: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """Drop start positions whose first or second word is a frequent word that no phrase has at that offset."""
    for offset in range(2):
        excluded_words = join_lookup(
            frequent_words,
            phrases.selectExpr("lang", f"words[{offset}] AS word").distinct(),
            _WORD_KEYS,
            "anti",
        )
        tokens = positions.selectExpr("*", f"words[place - 1 + {offset}] AS word")
        positions = join_small_lookup(tokens, excluded_words, _WORD_KEYS, "anti").drop(
            "word"
        )
    return positions
