"""Profiling statistics for dumps and page tables, used to plan a conversion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, octet_length

from wikiframes.operators.pages import page_fields, with_namespace_label
from wikiframes.operators.relational import summarize
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def file_health(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return compression, validation counts and XML size per ``(lang, file_name)``, including files with no pages."""
    counts = summarize(
        page_fields(records, "keep"),
        ["lang", "file_name"],
        valid="count_if(error IS NULL)",
        unclosed="count_if(NOT closed)",
        bad_xml="count_if(closed AND error = 'bad_xml')",
        bad_namespace="count_if(closed AND error = 'bad_namespace')",
        xml_bytes="sum(octet_length(page_xml))",
    )
    codec_expr = "CASE substring_index(file_name, '.', -1) WHEN 'gz' THEN 'gzip' WHEN 'bz2' THEN 'bzip2' ELSE 'plain' END"
    return (
        files.selectExpr("*", f"{codec_expr} AS packing")
        .join(counts, ["lang", "file_name"], "left")
        .fillna(0)
    )


def namespace_statistics(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Aggregate page counts, distinct title counts and markup lengths by language and namespace."""
    pages_with_length = with_namespace_label(pages, vocabulary).withColumn(
        "length", length("text")
    )
    return summarize(
        pages_with_length,
        ["lang", "ns", "ns_label"],
        pages="count(*)",
        titles="count(DISTINCT title)",
        characters="sum(length)",
        longest="max(length)",
        empty_pages="count_if(length = 0)",
    )


def page_size_quantiles(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Estimate markup size quantiles in bytes per language and namespace label, with at most 0.05% rank error."""
    pages_with_size = with_namespace_label(
        pages.filter("text IS NOT NULL"), vocabulary
    ).withColumn("size", octet_length("text"))
    quantiles_expr = "percentile_approx(size, array(0.5, 0.9, 0.99), 2000)"
    stats = summarize(
        pages_with_size,
        ["lang", "ns_label"],
        pages="count(*)",
        sizes=quantiles_expr,
        largest="max(size)",
    )
    quantile_columns = ["sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"]
    return stats.selectExpr("lang", "ns_label", "pages", *quantile_columns, "largest")
