"""Reports and derived tables built from the data directory's article table."""

from pyspark.sql import DataFrame, SparkSession

from wikiframes.operators import (
    categories,
    contexts,
    entities,
    links,
    mentions,
    phrases,
    search,
    similarity,
    sketches,
    statistics,
)
from wikiframes.sources.articles import write_partitioned_table
from wikiframes.sources.tables import load, create_local_dataframe
from wikiframes.sources.workspace import new_temp_path

SEARCH_QUERIES = [
    "river valley",
    "comet orbit crater",
    "the railway station",
    "Orvanthia treaty",
]


def edition_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the article table by language and page type, with subtotals."""
    return statistics.edition_statistics(_load_articles(spark, sf_dir))


def sample_articles_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 pages per language and type for manual review."""
    return statistics.sample_by_type(_load_articles(spark, sf_dir))


def external_link_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the external hosts that the wiki links to."""
    return statistics.external_link_hosts(_load_articles(spark, sf_dir))


def category_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each category's direct members, including empty categories and those without a page."""
    return categories.category_sizes(_load_articles(spark, sf_dir))


def category_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of categories that share articles, as candidates for merging."""
    return categories.category_overlap(_load_articles(spark, sf_dir))


def link_graph_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the link graph's edges with redirects resolved, partitioned by language."""
    return write_partitioned_table(
        links.resolved_edges(_load_articles(spark, sf_dir)),
        new_temp_path(spark, "edges"),
        "lang",
    )


def wanted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find link targets that have no page."""
    return links.wanted_pages(_load_articles(spark, sf_dir))


def redirect_problems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find redirects that an editor should repair."""
    return links.redirect_problems(_load_articles(spark, sf_dir))


def links_to_disambiguation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links that resolve to a disambiguation page instead of the intended article."""
    return links.links_to_disambiguation(_load_articles(spark, sf_dir))


def title_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles that collide in a case-insensitive lookup."""
    return links.title_collisions(_load_articles(spark, sf_dir))


def paragraph_colinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of link targets that co-occur in the same paragraphs."""
    return links.paragraph_colinks(_load_articles(spark, sf_dir))


def similar_pages_by_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of articles that share at least half of their link targets, for see-also lists."""
    return similarity.similar_pages(_load_articles(spark, sf_dir))


def anchor_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the mapping of anchor texts to link targets, partitioned by language."""
    return write_partitioned_table(
        entities.anchor_dictionary(_load_articles(spark, sf_dir)),
        new_temp_path(spark, "anchors"),
        "lang",
    )


def anchor_link_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability that an occurrence of each anchor text is a link, to separate names from common words."""
    return phrases.anchor_link_probability(_load_articles(spark, sf_dir))


def unlinked_title_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find articles that mention another article's title without linking to it."""
    return phrases.unlinked_title_mentions(_load_articles(spark, sf_dir))


def annotate_entity_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact spans of unlinked mentions of an article's own entity or of entities it links to elsewhere."""
    return mentions.entity_mentions(_load_articles(spark, sf_dir))


def entity_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the aliases of each article's entity and their sources."""
    return entities.entity_aliases(_load_articles(spark, sf_dir))


def disambiguation_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ambiguous names and their candidate entities."""
    return entities.disambiguation_candidates(_load_articles(spark, sf_dir))


def link_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every link with its left and right context."""
    return contexts.link_contexts(_load_articles(spark, sf_dir))


def entity_context_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most distinctive context words for each link target."""
    return contexts.context_words(_load_articles(spark, sf_dir))


def article_abstracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write lead paragraphs for previews as JSON Lines, partitioned by language."""
    abstracts = entities.abstracts(_load_articles(spark, sf_dir))
    return write_partitioned_table(
        abstracts, new_temp_path(spark, "abstracts"), "lang", output_format="json"
    )


def inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the inverted index for full-text search, partitioned by language."""
    return write_partitioned_table(
        search.inverted_index(_load_articles(spark, sf_dir)),
        new_temp_path(spark, "index"),
        "lang",
    )


def article_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most distinctive keywords for each article."""
    return search.keywords(_load_articles(spark, sf_dir))


def article_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 articles per language for each query in ``SEARCH_QUERIES``."""
    queries = create_local_dataframe(
        spark, [(text,) for text in SEARCH_QUERIES], "search_text string"
    )
    return search.search(_load_articles(spark, sf_dir), queries)


def approx_distinct_linkers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct pages that link to each target."""
    return sketches.distinct_linkers(_load_articles(spark, sf_dir))


def approx_frequent_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find anchor texts that account for at least 0.1% of their language's links."""
    return sketches.frequent_anchors(_load_articles(spark, sf_dir))


def _load_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "wiki_articles")
