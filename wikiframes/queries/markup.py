"""Queries that extract content from wiki markup and normalize parser output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wikiframes.operators import (
    apparatus,
    census,
    classify,
    extract,
    records,
    templates,
)
from wikiframes.operators.pages import with_wiki_title
from wikiframes.queries.reports import report_metrics
from wikiframes.sources.tables import load, load_vocabulary, repartition_if_needed
from wikiframes.sources.workspace import WorkTable


def article_records_from_markup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each page to a full article record, with ``page_id`` as the first column."""
    return records.to_articles(
        _load_pages(spark, sf_dir), load_vocabulary(spark, sf_dir), ["page_id"]
    )


def extract_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract paragraphs as plain text, one per row."""
    pages = extract.with_paragraphs(
        _load_pages(spark, sf_dir), load_vocabulary(spark, sf_dir, labels=False)
    )
    return pages.selectExpr(
        "page_id", "posexplode(paragraphs) AS (paragraph_no, paragraph)"
    )


def extract_paragraph_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract internal links from the body text, each with its paragraph and character offsets."""
    pages = extract.with_links(
        _load_pages(spark, sf_dir), load_vocabulary(spark, sf_dir, labels=False)
    )
    return extract.explode_links(pages, "page_id")


def extract_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract category memberships, one per row."""
    pages = extract.with_categories(
        _load_pages(spark, sf_dir), load_vocabulary(spark, sf_dir, labels=False)
    )
    return _explode_with_position(pages, "categories", "category_no").select(
        "page_id", "category_no", "item.anchor", "item.id"
    )


def extract_external_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract external links, one per row."""
    pages = extract.with_external_links(_load_pages(spark, sf_dir))
    return _explode_with_position(pages, "external_links", "link_no").select(
        "page_id", "link_no", "item.anchor", "item.id"
    )


def extract_highlights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract bold and italic phrases, one per row."""
    pages = extract.with_highlights(_load_pages(spark, sf_dir))
    return _explode_with_position(
        pages, "highlights", "highlight_no"
    ).withColumnRenamed("item", "highlight")


def extract_redirects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract redirect targets across all namespaces."""
    pages = extract.with_redirect(
        load(spark, sf_dir, "wiki_pages"), load_vocabulary(spark, sf_dir, labels=False)
    )
    return (
        with_wiki_title(pages)
        .filter("redirect IS NOT NULL")
        .select("page_id", "lang", "wiki_title", "redirect")
    )


def markup_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each page for unbalanced braces and brackets, and report the number of affected pages."""
    pages = extract.with_markup_warning(_load_pages(spark, sf_dir))
    table = WorkTable()
    checked_pages = table.save(
        pages.select("page_id", "title", "stray_braces", "stray_brackets", "warning"),
        pages="count(*)",
        warnings="count_if(warning)",
    )
    report_metrics("unbalanced markup", table.metrics)
    return checked_pages


def content_page_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by namespace and by content, before the two disambiguation corrections."""
    vocabulary = load_vocabulary(spark, sf_dir)
    return (
        _load_pages(spark, sf_dir)
        .transform(extract.with_redirect, vocabulary)
        .transform(classify.with_base_type, vocabulary)
        .transform(classify.with_content_type, vocabulary)
        .select("page_id", "base_type", "page_type")
    )


def template_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the calls to each template and flag whether it exists."""
    return templates.template_usage(_load_pages(spark, sf_dir))


def infobox_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the named fields of each infobox."""
    return templates.infobox_fields(_load_pages(spark, sf_dir))


def section_outline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each heading with its level and section size, for building tables of contents and finding empty sections."""
    return apparatus.section_outline(_load_pages(spark, sf_dir))


def cited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each footnote with its citation count and target, to show which sources the wiki relies on."""
    return apparatus.cited_sources(_load_pages(spark, sf_dir))


def approx_page_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of markup size, for sizing a conversion job."""
    return census.page_size_quantiles(
        load(spark, sf_dir, "wiki_pages"),
        load_vocabulary(spark, sf_dir, keywords=False),
    )


def drop_blank_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed paragraphs and links with blank paragraphs removed."""
    cleaned_pages = records.drop_blank_paragraphs(load(spark, sf_dir, "parsed_pages"))
    return cleaned_pages.select("parse_id", "paragraphs", "links", "dropped")


def link_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert all parsed links to link records with normalized IDs."""
    parsed = load(spark, sf_dir, "parsed_pages")
    return records.normalize_links(
        parsed.select("parse_id", "blocks.links", "categories", "external_links")
    )


def fix_false_disambiguation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return page types after reclassifying redirects that the parser labelled as disambiguation pages."""
    pages = classify.fix_false_disambiguation(
        _load_with_parser_type(spark, sf_dir)
    ).withColumn("link_count", classify.link_count())
    return pages.selectExpr(
        "parse_id", "link_count", "page_type", "page_type != parser_type AS changed"
    )


def detect_disambiguation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return page types after detecting unmarked disambiguation pages in the parser output."""
    pages = classify.detect_disambiguation(
        _load_with_parser_type(spark, sf_dir)
    ).withColumn("first_length", classify.lead_length())
    return pages.selectExpr(
        "parse_id", "first_length", "page_type", "page_type != parser_type AS changed"
    )


def assemble_article_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each parsed page to a full article record, with ``parse_id`` as the first column."""
    vocabulary = load_vocabulary(spark, sf_dir, keywords=False)
    return records.parsed_to_articles(
        load(spark, sf_dir, "parsed_pages"), vocabulary, ["parse_id"]
    )


def _load_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_needed(load(spark, sf_dir, "wiki_pages"))


def _explode_with_position(
    pages: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array to one row per ``item``. A non-outer explode would recompute the array for its emptiness check."""
    return pages.selectExpr(
        "page_id", f"posexplode_outer({array_col}) AS ({position_col}, item)"
    ).filter("item IS NOT NULL")


def _load_with_parser_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    parsed = records.normalize_redirect(
        records.drop_blank_paragraphs(load(spark, sf_dir, "parsed_pages"))
    )
    return parsed.withColumn("page_type", col("parser_type"))
