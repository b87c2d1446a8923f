"""Entity linking tables: entity aliases, candidate entities for a name, and abstracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, get, transform

from wikiframes.functions.links import distinct_ids
from wikiframes.functions.text import has_content, remove_qualifier
from wikiframes.operators.articles import (
    PAGE_KEYS,
    current_articles,
    current_pages,
    paragraph_links,
    paragraph_rows,
)
from wikiframes.operators.relational import first_per_group, join_lookup, summarize
from wikiframes.sources.workspace import materialize


def anchor_dictionary(articles: DataFrame) -> DataFrame:
    """Return each anchor text's targets and their share of its links (commonness), following at most one redirect."""
    links = paragraph_links(current_articles(articles, "links")).filter(
        "anchor != '' AND id != ''"
    )
    redirects = current_pages(articles, "redirect").selectExpr(
        "lang", "wiki_title AS id", "redirect"
    )
    resolved_links = join_lookup(
        links, redirects.filter("redirect IS NOT NULL"), ["lang", "id"], "left"
    )
    target_counts = summarize(
        resolved_links.withColumn("target", coalesce("redirect", "id")),
        ["lang", "anchor", "target"],
        mentions="count(*)",
        pages="count(DISTINCT article_id)",
    )
    target_counts = materialize(target_counts)
    anchor_totals = summarize(target_counts, ["lang", "anchor"], total="sum(mentions)")
    return join_lookup(target_counts, anchor_totals, ["lang", "anchor"]).selectExpr(
        "* EXCEPT (total)", "mentions / total AS commonness"
    )


def entity_aliases(articles: DataFrame) -> DataFrame:
    """Collect each article's aliases from its title, redirects, first highlight and incoming link anchors."""
    anchors_expr = "transform(flatten(array_compact(links)), link -> struct(link.id, link.anchor, 'anchor')) AS anchors"
    pages = current_pages(
        articles, "title", "redirect", "get(highlights, 0) AS highlight", anchors_expr
    )
    alias_sources = [
        ("wiki_title", "bare_title", "title"),
        ("wiki_title", "highlight", "highlight"),
        ("redirect", "title", "redirect"),
    ]
    alias_structs = ", ".join(
        f"struct({id_col} AS id, {alias_col} AS anchor, '{origin}')"
        for id_col, alias_col, origin in alias_sources
    )
    alias_rows = pages.withColumn(
        "bare_title", remove_qualifier(col("title"))
    ).selectExpr(
        "lang",
        f"inline(concat(array({alias_structs}), if(redirect IS NULL, coalesce(anchors, array()), array())))"
        " AS (wiki_title, alias_name, origin)",
    )
    aliases = summarize(
        alias_rows.filter("alias_name != ''"),
        [*PAGE_KEYS, "alias_name"],
        from_title="bool_or(origin = 'title')",
        from_redirect="bool_or(origin = 'redirect')",
        from_highlight="bool_or(origin = 'highlight')",
        anchor_links="count_if(origin = 'anchor')",
    )
    return join_lookup(
        aliases, current_articles(articles).select(*PAGE_KEYS), PAGE_KEYS
    )


def disambiguation_candidates(articles: DataFrame) -> DataFrame:
    """Return each disambiguation page's candidate entities, taken from the first link in each paragraph."""
    disambiguation_columns = [
        f"if(page_type = 'Disambiguation', {name}, NULL) AS {name}"
        for name in ("title", "paragraphs", "links")
    ]
    paragraphs = paragraph_rows(
        current_pages(articles, *disambiguation_columns)
    ).withColumn("candidate", get(distinct_ids(col("links")), 0))
    candidates = first_per_group(
        paragraphs.filter("candidate IS NOT NULL"),
        [*PAGE_KEYS, "candidate"],
        "paragraph_no",
    )
    candidate_types = current_pages(articles, "page_type").selectExpr(
        "lang", "wiki_title AS candidate", "page_type AS candidate_type"
    )
    return (
        join_lookup(candidates, candidate_types, ["lang", "candidate"], "left")
        .withColumn("term", remove_qualifier(col("title")))
        .selectExpr(
            *PAGE_KEYS,
            "candidate",
            "term",
            "paragraph_no",
            "paragraph AS description",
            "candidate_type",
        )
    )


def abstracts(articles: DataFrame) -> DataFrame:
    """Return each article's first non-blank paragraph, that paragraph's link targets and the article's category names."""
    lead_index = (array_position(transform("paragraphs", has_content), True) - 1).cast(
        "int"
    )
    category_names_expr = "coalesce(sort_array(array_distinct(filter(categories.anchor, name -> name != ''))), array())"
    pages = current_articles(
        articles.withColumn("lead_no", lead_index),
        "title",
        "get(paragraphs, lead_no) AS abstract",
        distinct_ids(get("links", "lead_no")).alias("lead_links"),
        f"{category_names_expr} AS category_names",
    )
    return pages.filter("abstract IS NOT NULL").drop("article_id")
