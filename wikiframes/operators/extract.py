"""Content extraction from pages with markup in ``text`` and a language in ``lang``.

Every extractor preserves all rows and requires no shuffle. Null text is treated as empty. When running several
extractors, call ``with_clean_markup`` first so that they reuse the cleaned markup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, size, struct, transform

from wikiframes.functions import markup, prose
from wikiframes.functions.arrays import offsets
from wikiframes.functions.links import extract_redirect_target
from wikiframes.functions.marks import ESCAPE
from wikiframes.operators.relational import expand_struct_once
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def with_clean_markup(pages: DataFrame) -> DataFrame:
    """Add ``_markup``, then successively strip hidden elements (``_visible``), templates (``_outside``) and tables (``_body``)."""
    if "_body" in pages.columns:
        return pages
    return (
        pages.withColumn("_markup", markup.sanitize_markup("text"))
        .withColumn("_visible", markup.without_hidden("_markup"))
        .withColumn("_outside", markup.outside_templates("_visible"))
        .withColumn("_body", markup.body("_outside"))
    )


def with_extracted(pages: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column computed from the cleaned markup, without adding intermediate columns to the result."""
    return with_clean_markup(pages).select(*pages.columns, value.alias(name))


def with_categories(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``categories``, the page's category links."""
    return with_extracted(pages, "categories", prose.categories("_body", vocabulary))


def with_external_links(pages: DataFrame) -> DataFrame:
    """Add ``external_links``, the links that point outside the wiki."""
    return with_extracted(pages, "external_links", prose.external_links("_body"))


def with_highlights(pages: DataFrame) -> DataFrame:
    """Add ``highlights``, the bold and italic phrases."""
    return with_extracted(pages, "highlights", prose.highlights("_body"))


def with_redirect(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``redirect``, the link id of the redirect target, or null if there is none."""
    return pages.withColumn(
        "redirect", extract_redirect_target(col("text"), vocabulary)
    )


def with_paragraphs(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``paragraphs``, the non-blank paragraphs as plain text."""
    paragraphs_struct = struct(prose.split_paragraphs("_shown").alias("paragraphs"))
    return expand_struct_once(_with_prose(pages, vocabulary), paragraphs_struct).select(
        *pages.columns, "paragraphs"
    )


def with_links(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``paragraphs`` and ``links``; ``links[i]`` contains the internal links of ``paragraphs[i]``."""
    blocks_struct = struct(
        prose.blocks("_running", "_shown", "_has_literals").alias("_blocks")
    )
    return expand_struct_once(_with_prose(pages, vocabulary), blocks_struct).select(
        *pages.columns,
        expr("_blocks.paragraph AS paragraphs"),
        expr("_blocks.links AS links"),
    )


def explode_links(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode the output of ``with_links`` into one row per link, numbered sequentially within each page."""
    pages_with_offsets = pages.withColumn(
        "first_no", offsets(transform("links", lambda links: size(links)), lit(0))
    )
    blocks = pages_with_offsets.selectExpr(
        *passthrough_columns,
        "posexplode(arrays_zip(paragraphs, links, first_no)) AS (paragraph_no, block)",
    )
    return blocks.selectExpr(
        "*", "posexplode(block.links) AS (place, link)"
    ).selectExpr(
        *passthrough_columns,
        "block.first_no + place AS link_no",
        "link.id",
        "link.anchor",
        "paragraph_no",
        "block.paragraphs AS paragraph",
        "link.start",
        "link.end",
    )


def with_markup_warning(pages: DataFrame) -> DataFrame:
    """Add the unmatched delimiter counts ``stray_braces`` and ``stray_brackets``, and ``warning``, true if either is nonzero."""
    brace_count = markup.stray_braces("_outside")
    bracket_count = markup.stray_brackets("_outside")
    count_columns = brace_count.alias("stray_braces"), bracket_count.alias(
        "stray_brackets"
    )
    pages_with_counts = with_clean_markup(pages).select(*pages.columns, *count_columns)
    return pages_with_counts.selectExpr(
        "*", "stray_braces + stray_brackets > 0 AS warning"
    )


def _with_prose(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return (
        with_clean_markup(pages)
        .withColumn(
            "_has_literals",
            col("_markup").contains("<nowiki>") | col("_markup").contains(ESCAPE),
        )
        .withColumn(
            "_prose", markup.body_with_literals("_markup", "_body", "_has_literals")
        )
        .withColumn("_running", prose.running_text("_prose", vocabulary))
        .withColumn("_shown", prose.rendered("_running", "_has_literals"))
    )
