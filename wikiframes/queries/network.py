"""Graph analytics queries over the stored articles."""

from pyspark.sql import DataFrame, SparkSession

from wikiframes.graph import (
    communities,
    components,
    degrees,
    hierarchy,
    paths,
    rank,
    triangles,
)
from wikiframes.graph.model import LinkGraph
from wikiframes.sources.articles import write_partitioned_table
from wikiframes.sources.tables import load
from wikiframes.sources.workspace import new_temp_path

SEED_TOPIC = "music"


def page_link_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incoming, outgoing and mutual links per page, and flag orphan and dead-end pages."""
    return degrees.link_degrees(_load_graph(spark, sf_dir))


def most_linked_in_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most linked articles in each category."""
    return degrees.most_linked_in_category(load(spark, sf_dir, "wiki_articles"))


def approx_page_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within three hops."""
    return degrees.estimate_page_reach(_load_graph(spark, sf_dir))


def link_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each page's local clustering coefficient."""
    return triangles.compute_clustering_coefficients(_load_graph(spark, sf_dir))


def link_relatedness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the relatedness of linked pages by their shared inlinks."""
    return triangles.compute_relatedness(_load_graph(spark, sf_dir))


def page_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each page's PageRank within its language."""
    return rank.page_rank(_load_graph(spark, sf_dir))


def topic_page_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute personalized PageRank, seeded with the articles labelled ``SEED_TOPIC``."""
    topics = load(spark, sf_dir, "article_topics")
    seed_nodes = topics.filter(topics["topic"] == SEED_TOPIC).selectExpr(
        "article_id AS node"
    )
    return rank.personalized_page_rank(_load_graph(spark, sf_dir), seed_nodes)


def weak_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weak_components(_load_graph(spark, sf_dir))


def strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the strongly connected components of the link graph."""
    return components.strong_components(_load_graph(spark, sf_dir).stored())


def click_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest path length from each page to the most linked page in its language."""
    return paths.click_distance(_load_graph(spark, sf_dir).stored())


def link_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities of densely linked pages, to identify subject areas without using categories."""
    return communities.link_communities(_load_graph(spark, sf_dir))


def resolve_redirect_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table that maps each redirect to its final target."""
    return write_partitioned_table(
        paths.resolve_redirects(load(spark, sf_dir, "wiki_articles")),
        new_temp_path(spark, "redirect-map"),
    )


def category_ancestors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return all ancestors of each category, partitioned by language."""
    ancestors = hierarchy.category_ancestors(load(spark, sf_dir, "wiki_articles"))
    return write_partitioned_table(ancestors, new_temp_path(spark, "ancestors"), "lang")


def category_tree_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the articles in each category, including all descendant categories."""
    return hierarchy.category_tree_totals(load(spark, sf_dir, "wiki_articles"))


def _load_graph(spark: SparkSession, sf_dir: str) -> LinkGraph:
    return LinkGraph.of(load(spark, sf_dir, "wiki_articles"))
