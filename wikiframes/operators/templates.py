"""Extract the template usage and infobox data that text extraction discards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, inline, posexplode

from wikiframes.functions import templates
from wikiframes.operators.extract import with_clean_markup
from wikiframes.operators.relational import summarize
from wikiframes.schema import TEMPLATE_NAMESPACE


def template_usage(pages: DataFrame) -> DataFrame:
    """Count calls and distinct calling pages per template, and flag whether its template page exists."""
    cleaned = with_clean_markup(pages.filter("contains(text, '{')"))
    calls = cleaned.select(
        "lang",
        "page_id",
        explode(templates.extract_template_names(col("_visible"))).alias("template"),
    )
    usage = summarize(
        calls, ["lang", "template"], calls="count(*)", pages="count(DISTINCT page_id)"
    )
    template_pages = pages.filter(
        f"ns = {TEMPLATE_NAMESPACE} AND contains(title, ':')"
    ).selectExpr(
        "lang", "substr(title, instr(title, ':') + 1) AS template", "true AS has_page"
    )
    return usage.join(template_pages.distinct(), ["lang", "template"], "left").fillna(
        False
    )


def infobox_fields(pages: DataFrame) -> DataFrame:
    """Return one row per infobox and field name, keeping the last value for duplicate names."""
    cleaned = with_clean_markup(pages.filter("contains(text, '{')"))
    infoboxes = cleaned.select(
        "page_id",
        posexplode(templates.extract_infoboxes(col("_visible"))).alias(
            "box_no", "pieces"
        ),
    )
    named = infoboxes.withColumn(
        "infobox", templates.extract_infobox_name(col("pieces"))
    )
    return named.select(
        "page_id",
        "box_no",
        "infobox",
        inline(templates.extract_infobox_fields(col("pieces"))),
    )
