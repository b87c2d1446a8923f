"""Data quality checks that validate stored article rows against their schema constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    transform,
    zip_with,
)

from wikiframes.functions.arrays import flatten_null_safe, total
from wikiframes.functions.links import span_matches_anchor
from wikiframes.functions.text import code_points, has_content, wiki_title
from wikiframes.operators.articles import PAGE_KEYS
from wikiframes.operators.relational import join_lookup, summarize


def article_faults(articles: DataFrame) -> DataFrame:
    """Return one row per ``article_id`` and ``fault`` with its number of ``occurrences``. Valid rows are omitted."""
    map_args = [
        value
        for name, count in _fault_count_columns().items()
        for value in (lit(name), count.cast("int"))
    ]
    row_faults = articles.select(
        "article_id", explode(create_map(*map_args)).alias("fault", "occurrences")
    )
    duplicate_keys = summarize(
        articles, PAGE_KEYS, newest="max(article_id)", loads="count(*)"
    ).filter("loads > 1")
    superseded = join_lookup(articles, duplicate_keys, PAGE_KEYS).filter(
        "article_id < newest"
    )
    return row_faults.filter("occurrences > 0").union(
        superseded.selectExpr("article_id", "'superseded'", "1")
    )


def _fault_count_columns() -> dict[str, Column]:
    def count_invalid_spans(links: Column, points: Column) -> Column:
        return array_size(
            F.filter(
                array_compact(links), lambda link: ~span_matches_anchor(points, link)
            )
        )

    paragraph_code_points = transform(coalesce("paragraphs", array()), code_points)
    target_ids = array_compact(flatten_null_safe(col("links")))["id"]
    return {
        "wrong_wiki_title": col("wiki_title") != wiki_title(col("title")),
        "no_content": isnull("paragraphs"),
        "misaligned": expr(
            "coalesce(array_size(paragraphs), 0) != coalesce(array_size(links), 0)"
        ),
        "blank_paragraph": array_size(
            F.filter("paragraphs", lambda text: text.isNull() | ~has_content(text))
        ),
        "null_link_list": array_size(F.filter("links", lambda links: links.isNull())),
        "empty_target": array_size(
            F.filter(target_ids, lambda target: target.isNull() | (target == ""))
        ),
        "bad_span": total(
            zip_with("links", paragraph_code_points, count_invalid_spans),
            lambda count: count,
        ),
    }
