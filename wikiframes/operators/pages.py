"""Page XML parsing: validation, field extraction, namespace labels and filtering by type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_xml,
    get,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    struct,
    substring,
    when,
)

from wikiframes.functions.reuse import built_once
from wikiframes.functions.text import wiki_title
from wikiframes.operators.relational import expand_struct_once
from wikiframes.sources.dump import UNCLOSED_RECORD
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

ERROR_POLICIES = ("fail", "skip", "keep")
INVALID_PAGE = "invalid page"

_REVISION_TEXT_FIELDS = "text array<string>"
_REVISION_HISTORY_FIELDS = "id string, timestamp string, contributor struct<username: string>, text array<string>"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Matches a title or text element that contains nested XML markup.
_INNER_MARKUP_PATTERN = r"<t(?:itle|ext)(?:\s[^>]*+)?+(?<!/)>[^<]*+<(?!/)"
_ESCAPED_ANGLE_PATTERN = r"(?s)<!\[CDATA\[.*?(?:\]\]>|\z)|(&(?:lt|#0*+60|#x0*+3[cC]);)"
_ANGLE_IN_CDATA_PATTERN = r"(?:<!\[CDATA\[|\G(?!\A))(?:[^<\]]++|\](?!\]>))*+<"
_DOUBLED_ANGLE_OR_TAG_PATTERN = r'<(<)|<(?:[^>"]++|"[^"]*+")*+>'

# Matches comments, processing instructions and CDATA. CDATA counts as text, so one character is captured as a placeholder.
_UNPARSED_SECTION_PATTERN = r"(?s)<(?:!--.*?-->|\?.*?\?>|(!)\[CDATA\[.*?\]\]>)"
_TRAILING_CONTENT_PATTERN = r"</page[ \t\r\n]*+>[ \t\r\n]*+(?!\z)"


def page_fields(
    records: DataFrame, on_error: str = "fail", with_id: bool = False
) -> DataFrame:
    """Parse ``page_xml`` and add ``title``, ``ns`` and ``text``, the concatenated text of all revisions.

    Repeated elements are concatenated and nested tags are stripped, keeping their text. ``with_id`` adds
    ``page_id``, which is null unless the page's first ``id`` contains only digits.

    Validation errors are ``missing``, ``bad_xml`` and ``bad_namespace``. By default an invalid record
    fails the job, even if a downstream filter would drop it. ``on_error="skip"`` drops the record,
    and ``"keep"`` retains it with null fields and the reason in an ``error`` column.
    """
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {', '.join(ERROR_POLICIES)}")
    fields = {
        "title": _extract_text("_page.title"),
        "ns": _extract_text("_page.ns").try_cast("int"),
        "text": _extract_text("flatten(array_compact(_page.revision.text))"),
    }
    if with_id:
        fields["page_id"] = _strict_cast(get("_page.id", 0), r"\A[0-9]++\z", "bigint")
    validated_records = expand_struct_once(
        _parse_page_xml(records, _REVISION_TEXT_FIELDS),
        struct(_validation_error().alias("error")),
    )
    pages = validated_records.withColumns(
        {name: when(isnull("error"), value) for name, value in fields.items()}
    )
    pages = pages.drop("_page", "_has_inner_markup")
    if on_error == "fail":
        pages = fail_on_invalid(pages)
    return pages if on_error == "keep" else pages.filter("error IS NULL").drop("error")


def fail_on_invalid(pages: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job when a row with an ``error`` is evaluated, identifying the record."""
    file_info = [lit("in"), col("file_name")] if "file_name" in pages.columns else []
    unclosed_note = (
        [when(~col("closed"), f"({UNCLOSED_RECORD})")]
        if "closed" in pages.columns
        else []
    )
    xml_snippet = regexp_replace(substring("page_xml", 1, 160), r"\s++", " ")
    message = concat_ws(
        " ",
        lit(f"{INVALID_PAGE}:"),
        "error",
        *file_info,
        lit("at"),
        xml_snippet,
        *unclosed_note,
    )
    # Route every field through the check so that downstream filters on them cannot be pushed down past it.
    fields = ["title", "ns", "text", "error"]
    validated_struct = when(isnull("error"), struct(*fields)).otherwise(
        raise_error(message)
    )
    return expand_struct_once(
        pages.withColumn("_checked", validated_struct).drop(*fields), col("_checked")
    ).drop("_checked")


def revision_rows(records: DataFrame) -> DataFrame:
    """Return one row per revision of each valid record, including the id, timestamp and editor that articles omit."""
    passthrough_columns = [name for name in records.columns if name != "page_xml"]
    valid_records = _parse_page_xml(records, _REVISION_HISTORY_FIELDS).filter(
        _validation_error().isNull()
    )
    exploded_revisions = posexplode("_page.revision").alias("revision_no", "revision")
    revisions = valid_records.select(
        *passthrough_columns,
        "_has_inner_markup",
        _extract_text("_page.title").alias("title"),
        exploded_revisions,
    )
    return revisions.select(
        *passthrough_columns,
        "revision_no",
        "title",
        _strict_cast(col("revision.id"), _INTEGER_PATTERN, "bigint").alias(
            "revision_id"
        ),
        _strict_cast(col("revision.timestamp"), _TIMESTAMP_PATTERN, "timestamp").alias(
            "saved_at"
        ),
        _strip_tags(col("revision.contributor.username")).alias("editor"),
        _extract_text("revision.text").alias("text"),
    )


def with_namespace_label(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``ns_label``, the label of ``ns``."""
    return pages.withColumn("ns_label", vocabulary.label())


def with_wiki_title(pages: DataFrame) -> DataFrame:
    """Add ``wiki_title``, the normalized ``title`` that link ids refer to."""
    return pages.withColumn("wiki_title", wiki_title(col("title")))


def has_type(
    types: Sequence[str], vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> Column:
    """Check whether a page's namespace label is in ``types`` (case-sensitive). An empty list matches every page.

    The label is determined before any markup is parsed, so ``Article`` also matches that namespace's redirects
    and disambiguation pages, and ``Redirect`` matches nothing.
    """
    return vocabulary.label().isin(list(types)) if types else lit(True)


def filter_types(
    pages: DataFrame,
    types: Sequence[str] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Keep the pages that satisfy ``has_type``."""
    return pages.filter(has_type(types, vocabulary))


def _parse_page_xml(records: DataFrame, revision_fields: str) -> DataFrame:
    """Parse ``page_xml`` into a ``_page`` struct column.

    The parser decodes XML entities but leaves nested tags in the text. In affected records, each literal ``<`` is
    escaped by doubling before parsing, so that ``_strip_tags`` can distinguish it from the start of a tag.
    """
    array_fields = ", ".join(f"{name} array<string>" for name in ("title", "ns", "id"))
    schema = (
        f"{array_fields}, revision array<struct<{revision_fields}>>, _unparsed string"
    )
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "_unparsed",
    }
    escaped_xml = regexp_replace(
        regexp_replace("page_xml", _ANGLE_IN_CDATA_PATTERN, "$0<"),
        _ESCAPED_ANGLE_PATTERN,
        "$0$1",
    )
    xml = when(col("_has_inner_markup"), escaped_xml).otherwise(col("page_xml"))
    flagged_records = records.withColumn(
        "_has_inner_markup", col("page_xml").rlike(_INNER_MARKUP_PATTERN)
    )
    return expand_struct_once(
        flagged_records, struct(from_xml(xml, schema, options).alias("_page"))
    )


def _extract_text(elements_expr: str) -> Column:
    return _strip_tags(concat_ws("", expr(elements_expr)))


def _strip_tags(text: Column) -> Column:
    return when(
        col("_has_inner_markup"),
        regexp_replace(text, _DOUBLED_ANGLE_OR_TAG_PATTERN, "$1"),
    ).otherwise(text)


@built_once
def _validation_error() -> Column:
    """Return a parsed record's error code, or null if it is valid.

    Invalid characters and trailing content are checked explicitly because the XML parser does not reject them.
    """
    xml = col("page_xml")
    has_unparsed_sections = xml.contains("<!") | xml.contains("<?")
    stripped_xml = when(
        has_unparsed_sections, regexp_replace(xml, _UNPARSED_SECTION_PATTERN, "$1")
    ).otherwise(xml)
    has_trailing_content = stripped_xml.rlike(_TRAILING_CONTENT_PATTERN)
    has_invalid_chars = (
        ~is_valid_utf8(xml) | xml.contains("\ufffe") | xml.contains("\uffff")
    )
    return (
        when(xml.isNull() | (xml == ""), "missing")
        .when(
            col("_page._unparsed").isNotNull()
            | has_invalid_chars
            | has_trailing_content,
            "bad_xml",
        )
        .when(
            _strict_cast(_extract_text("_page.ns"), _INTEGER_PATTERN, "int").isNull(),
            "bad_namespace",
        )
    )


def _strict_cast(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` if it matches ``pattern``, otherwise return null. Spark's built-in cast is more lenient."""
    return when(text.rlike(pattern), text.try_cast(data_type))
