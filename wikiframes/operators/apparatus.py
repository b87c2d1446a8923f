"""Extract headings and footnotes, which are omitted from plain-text paragraphs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_extract,
    regexp_substr,
)

from wikiframes.functions import markup, prose
from wikiframes.functions.links import extract_url_host
from wikiframes.operators.extract import with_clean_markup
from wikiframes.operators.relational import summarize

_FOOTNOTE_NAME_PATTERN = (
    r"""\A<ref[^>]*?\sname\s*+=\s*+(?:"([^">]*+)"|'([^'>]*+)'|([^\s/>]++))"""
)
_URL_PATTERN = r"https?://[^\s|\[\]{}<>]++"


def section_outline(pages: DataFrame) -> DataFrame:
    """Return one row per heading with its ``level``, plain text and ``characters`` of markup until the next heading."""
    sections = posexplode(prose.extract_sections("_body")).alias(
        "section_no", "section"
    )
    return (
        with_clean_markup(pages)
        .select("page_id", sections)
        .select("page_id", "section_no", "section.*")
    )


def cited_sources(pages: DataFrame) -> DataFrame:
    """Return one row per footnote with its first ``url``. Refs sharing a name are ``citations`` of one footnote."""
    exploded_refs = posexplode(markup.extract_ref_elements("_markup")).alias(
        "ref_no", "element"
    )
    refs = with_clean_markup(pages.filter("contains(text, '<ref')")).select(
        "page_id", exploded_refs
    )
    ref_name = concat(
        *[
            regexp_extract("element", _FOOTNOTE_NAME_PATTERN, group)
            for group in (1, 2, 3)
        ]
    )
    parsed_refs = refs.withColumns(
        {"name": ref_name, "url": regexp_substr("element", lit(_URL_PATTERN))}
    )
    footnotes = summarize(
        parsed_refs.selectExpr(
            "*",
            "nullif(name, '') AS ref_name",
            "if(name = '', ref_no, NULL) AS unnamed",
        ),
        ["page_id", "ref_name", "unnamed"],
        first_ref_no="min(ref_no)",
        citations="count(*)",
        url="min_by(url, ref_no) FILTER (WHERE url IS NOT NULL)",
    )
    host = extract_url_host(col("url")).alias("host")
    return footnotes.select(
        "page_id", "first_ref_no", "ref_name", "citations", "url", host
    )
