"""The link graph of an article table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wikiframes.operators.articles import PAGE_KEYS, current_pages, link_ids
from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.sources.workspace import materialize


@dataclass(frozen=True)
class LinkGraph:
    """A directed graph of ``pages(node, lang, wiki_title, page_type)`` and distinct ``edges(source, target)``.

    Nodes are identified by ``article_id``. Redirects are treated as ordinary pages, and there are no self-loops.
    """

    pages: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, articles: DataFrame) -> LinkGraph:
        """Build a graph with an edge from each page to every page it links to in the same language."""
        links = current_pages(articles, link_ids()).selectExpr(
            "article_id AS source", "lang", "explode(link_ids) AS wiki_title"
        )
        title_lookup = summarize(articles, PAGE_KEYS, target="max(article_id)")
        edges = (
            join_lookup(links, title_lookup, PAGE_KEYS)
            .filter("source != target")
            .select("source", "target")
        )
        return cls(
            current_pages(articles, "page_type").withColumnRenamed(
                "article_id", "node"
            ),
            edges,
        )

    def stored(self) -> LinkGraph:
        """Return the graph with its edges materialized, for algorithms that read them repeatedly."""
        return LinkGraph(self.pages, materialize(self.edges))

    def pairs(self) -> DataFrame:
        """Return one row per pair of adjacent nodes, with ``low`` < ``high``.

        ``up`` flags an edge from ``low`` to ``high``, and ``down`` flags the reverse edge.
        """
        ordered = self.edges.selectExpr(
            "least(source, target) AS low", "greatest(source, target) AS high", "source"
        )
        return summarize(
            ordered,
            ["low", "high"],
            up="bool_or(source = low)",
            down="bool_or(source = high)",
        )

    def undirected(self) -> tuple[DataFrame, DataFrame]:
        """Materialize the non-isolated nodes ``(node, lang, degree)`` and symmetric edges ``(source, target)``."""
        edges = materialize(
            self.pairs().selectExpr(
                "stack(2, low, high, high, low) AS (source, target)"
            )
        )
        degrees = summarize(
            edges.selectExpr("source AS node"), ["node"], degree="count(*)"
        )
        return (
            materialize(self.pages.select("node", "lang").join(degrees, "node")),
            edges,
        )

    def in_degrees(self) -> DataFrame:
        """Return ``(node, in_degree)`` for nodes with at least one incoming edge."""
        return summarize(
            self.edges.selectExpr("target AS node"), ["node"], in_degree="count(*)"
        )

    def name_groups(self, labels: DataFrame, output_col: str) -> DataFrame:
        """Return every page with its group's minimum title in ``output_col`` and size in ``<output_col>_size``.

        ``labels`` is ``(node, label)``, where each label is the ID of a labelled node. Unlabelled pages form
        singleton groups.
        """
        labelled = self.pages.join(labels, "node", "left")
        members = materialize(
            labelled.selectExpr(*PAGE_KEYS, "coalesce(label, node) AS label")
        )
        groups = summarize(
            members,
            ["label"],
            **{output_col: "min(wiki_title)", f"{output_col}_size": "count(*)"},
        )
        return join_lookup(members, groups, ["label"]).drop("label")
