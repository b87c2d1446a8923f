"""Term statistics for articles: an inverted index, keywords and ranked search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode

from wikiframes.functions.text import words
from wikiframes.operators.articles import PAGE_KEYS, current_articles, page_words
from wikiframes.operators.relational import (
    join_lookup,
    join_small_lookup,
    summarize,
    top_per_group,
)
from wikiframes.sources.workspace import materialize

# Pages are already partitioned by PAGE_KEYS, so a grouping that includes those columns needs no shuffle.
_PAGE_WORD_KEYS = [*PAGE_KEYS, "article_id", "word"]
_WORD_KEYS = ["lang", "word"]

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def word_counts(pages: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per page."""
    return summarize(
        pages.withColumn("word", explode(page_words())),
        _PAGE_WORD_KEYS,
        occurrences="count(*)",
    )


def document_frequencies(pages: DataFrame) -> DataFrame:
    """Count the pages containing each word per language, as ``word_pages``."""
    page_terms = pages.withColumn("word", explode(array_distinct(page_words())))
    return summarize(page_terms, _WORD_KEYS, word_pages="count(*)")


def inverted_index(articles: DataFrame) -> DataFrame:
    """Build one posting per word and article. Postings are rows, so frequent words need no special handling."""
    pages = current_articles(articles, "paragraphs")
    paragraphs = pages.selectExpr(
        "*", "posexplode(paragraphs) AS (paragraph_no, paragraph)"
    )
    postings = summarize(
        paragraphs.withColumn("word", explode(words(col("paragraph")))),
        _PAGE_WORD_KEYS,
        occurrences="int(count(*))",
        paragraph_nos="sort_array(collect_set(paragraph_no))",
    )
    return join_lookup(
        postings.drop("wiki_title"), document_frequencies(pages), _WORD_KEYS
    )


def keywords(articles: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each article's ``top_k`` words by TF-IDF within its language. The text is tokenized only once."""
    term_freqs = materialize(
        word_counts(current_articles(articles, "paragraphs")).drop("wiki_title")
    )
    lang_stats = summarize(current_articles(articles), ["lang"], pages="count(*)")
    doc_freqs = summarize(term_freqs, _WORD_KEYS, word_pages="count(*)")
    idf = join_small_lookup(doc_freqs, lang_stats, ["lang"]).selectExpr(
        *_WORD_KEYS, "ln(pages / word_pages) AS idf"
    )
    scored = join_lookup(term_freqs, idf, _WORD_KEYS).selectExpr(
        "article_id", "word", "occurrences * idf AS score"
    )
    top_words = top_per_group(
        scored, ["article_id"], "rint(score * 1e9) DESC, word", top_k
    )
    return top_words.select("article_id", "place", "word", "score")


def search(articles: DataFrame, queries: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` articles by BM25 score for each ``search_text`` in each language.

    The text is read once and never shuffled. Besides its matching query terms, each row emits an empty-string
    sentinel token so that its length is included in the per-language statistics.
    """
    query_terms = queries.select(
        "search_text", explode(words(col("search_text"))).alias("word")
    ).distinct()
    lookup_terms = query_terms.selectExpr("explode(array(word, '')) AS word").distinct()
    docs = articles.filter("page_type = 'Article'").select(
        "article_id", page_words().alias("words")
    )
    tokens = docs.selectExpr(
        "article_id",
        "size(words) AS length",
        "explode(array_append(words, '')) AS word",
    )
    term_freqs = summarize(
        join_small_lookup(tokens, lookup_terms, ["word"]),
        ["article_id", "length", "word"],
        tf="count(*)",
    )
    postings = materialize(term_freqs.join(current_articles(articles), "article_id"))

    lang_stats = summarize(
        postings.filter("word = ''"),
        ["lang"],
        pages="count(*)",
        mean_length="avg(length)",
    )
    term_stats = (
        summarize(postings, _WORD_KEYS, df="count(*)")
        .join(lang_stats, "lang")
        .join(query_terms, "word")
    )
    idf = "ln(1 + (pages - df + 0.5D) / (df + 0.5D))"
    saturation = f"tf + {BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / mean_length)"
    score = f"sum({idf} * (1 + {BM25_K1}D) * tf / ({saturation}))"
    scored = summarize(
        join_small_lookup(postings, term_stats, _WORD_KEYS),
        [*PAGE_KEYS, "search_text"],
        score=score,
    )
    top_results = top_per_group(
        scored, ["lang", "search_text"], "rint(score * 1e9) DESC, wiki_title", top_k
    )
    return top_results.select("lang", "search_text", "place", "wiki_title", "score")
