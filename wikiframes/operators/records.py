"""Build article records from markup or from the output of an external markup parser."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform, when

from wikiframes.functions.links import link, link_id
from wikiframes.functions.text import has_content
from wikiframes.operators import classify, extract
from wikiframes.operators.pages import with_wiki_title
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Log levels for conversion events: unbalanced markup delimiters and the two page type corrections.
EVENT_LEVELS = {
    "broken_markup": "WARN",
    "to_redirect": "INFO",
    "to_disambiguation": "INFO",
}


def to_articles(
    pages: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    carry: Sequence[str] = (),
    with_events: bool = False,
) -> DataFrame:
    """Convert ``(lang, title, ns, text)`` pages to article records, preceded by the ``carry`` columns.

    ``with_events`` appends a boolean column per event in ``EVENT_LEVELS``, indicating whether it occurred.
    """
    extracted = (
        pages.select(*dict.fromkeys([*carry, "lang", "title", "ns", "text"]))
        .transform(with_wiki_title)
        .transform(extract.with_redirect, vocabulary)
        .transform(classify.with_base_type, vocabulary)
        .transform(extract.with_clean_markup)
        .transform(classify.with_content_type, vocabulary)
        .transform(extract.with_categories, vocabulary)
        .transform(extract.with_external_links)
        .transform(extract.with_highlights)
        .transform(extract.with_links, vocabulary)
    )
    if not with_events:
        return _finish(extracted, carry)
    flagged = extract.with_markup_warning(extracted).withColumn(
        "_first_type", col("page_type")
    )
    return _finish(flagged, [*carry, "warning", "_first_type"]).selectExpr(
        "* EXCEPT (warning, _first_type)",
        "warning AS broken_markup",
        "type != _first_type AND type = 'Redirect' AS to_redirect",
        "type != _first_type AND type = 'Disambiguation' AS to_disambiguation",
    )


def parsed_to_articles(
    parsed: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert a parser's ``blocks``, raw links and ``parser_type`` to article records.

    Parsers recognize few namespaces, so a namespace label in the vocabulary overrides their Unknown and Help types.
    """
    has_label = col("ns").isin([ns for ns, _ in vocabulary.namespace_labels])
    is_generic_type = col("parser_type").isin("Unknown", "Help")
    page_type = when(is_generic_type & has_label, vocabulary.label()).otherwise(
        col("parser_type")
    )
    cleaned = (
        parsed.transform(drop_blank_paragraphs)
        .transform(normalize_links)
        .transform(normalize_redirect)
    )
    return _finish(with_wiki_title(cleaned).withColumn("page_type", page_type), carry)


def drop_blank_paragraphs(parsed: DataFrame) -> DataFrame:
    """Add aligned ``paragraphs`` and ``links`` arrays from non-blank ``blocks``, and count the rest in ``dropped``."""
    filtered = parsed.withColumn(
        "_kept", F.filter("blocks", lambda block: has_content(block["paragraph"]))
    )
    return filtered.selectExpr(
        "* EXCEPT (_kept)",
        "_kept.paragraph AS paragraphs",
        "_kept.links AS links",
        "coalesce(array_size(blocks) - array_size(_kept), 0) AS dropped",
    )


def normalize_links(parsed: DataFrame) -> DataFrame:
    """Convert raw ``links``, ``categories`` and ``external_links`` to link structs, preserving order and nulls."""

    def to_link_structs(raw_links: Column, to_id) -> Column:
        return transform(
            raw_links,
            lambda raw: when(
                raw.isNotNull(),
                link(raw["anchor"], to_id(raw["target"]), raw["start"], raw["end"]),
            ),
        )

    return parsed.withColumns(
        {
            "links": transform(
                "links", lambda raw_links: to_link_structs(raw_links, link_id)
            ),
            "categories": to_link_structs(col("categories"), link_id),
            "external_links": to_link_structs(col("external_links"), lambda url: url),
        }
    )


def normalize_redirect(parsed: DataFrame) -> DataFrame:
    """Replace an empty ``redirect`` with null."""
    return parsed.withColumn("redirect", expr("nullif(redirect, '')"))


def _finish(pages: DataFrame, carry: Sequence[str]) -> DataFrame:
    return classify.correct_types(pages).selectExpr(
        *carry,
        "categories",
        "external_links AS externalLinks",
        "highlights",
        "ns AS integerNamespace",
        "lang",
        "links",
        "paragraphs",
        "redirect",
        "CAST(NULL AS string) AS timestamp",
        "title",
        "wiki_title AS wikiTitle",
        "page_type AS type",
    )
