"""Page type classification. The four steps run in the order they are defined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, regexp_like, when

from wikiframes.functions.arrays import count_non_null, flatten_null_safe
from wikiframes.functions.text import SPACE_CLASS, utf16_length
from wikiframes.operators.extract import with_extracted
from wikiframes.schema import MAIN_NAMESPACE
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# A lead paragraph that contains this phrase and is under this length (in UTF-16 code units) marks a disambiguation page.
DISAMBIGUATION_PHRASE = "may refer to"
DISAMBIGUATION_LEAD_LIMIT = 110

_DISAMBIGUATION_TITLE_PATTERN = r"<disambiguation_suffix>\z"
_DISAMBIGUATION_TEMPLATE_PATTERN = (
    rf"\{{\{{{SPACE_CLASS}*+<disambiguation_template>{SPACE_CLASS}*+(?:\||\}}\}})"
)


def with_base_type(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``base_type``, the page type derived from the namespace alone."""
    return pages.withColumn("base_type", vocabulary.label())


def with_content_type(
    pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``page_type``. Requires the ``base_type`` and ``redirect`` columns.

    A main-namespace page is classified as Disambiguation if it has a disambiguation template or title suffix,
    or else as Redirect if it has a redirect target. All other pages keep their base type.
    """
    title_matches = regexp_like(
        "title", vocabulary.pattern(_DISAMBIGUATION_TITLE_PATTERN)
    )
    template_matches = col("_visible").contains("{{") & regexp_like(
        "_visible", vocabulary.pattern(_DISAMBIGUATION_TEMPLATE_PATTERN)
    )
    page_type = (
        when(col("ns") != MAIN_NAMESPACE, col("base_type"))
        .when(title_matches | template_matches, "Disambiguation")
        .when(col("redirect").isNotNull(), "Redirect")
        .otherwise(col("base_type"))
    )
    return with_extracted(pages, "page_type", page_type)


def fix_false_disambiguation(pages: DataFrame) -> DataFrame:
    """Reclassify a Disambiguation as Redirect if it has a ``redirect`` and exactly one paragraph link."""
    is_misclassified = expr("page_type = 'Disambiguation' AND redirect IS NOT NULL") & (
        link_count() == 1
    )
    return _update_page_type(pages, is_misclassified, "Redirect")


def detect_disambiguation(
    pages: DataFrame,
    phrase: str = DISAMBIGUATION_PHRASE,
    limit: int = DISAMBIGUATION_LEAD_LIMIT,
) -> DataFrame:
    """Reclassify an Article as Disambiguation if its first paragraph contains ``phrase`` and is shorter than ``limit``."""
    is_disambiguation = (
        expr("page_type = 'Article'")
        & get("paragraphs", 0).contains(phrase)
        & (lead_length() < limit)
    )
    return _update_page_type(pages, is_disambiguation, "Disambiguation")


def correct_types(pages: DataFrame) -> DataFrame:
    """Apply both type corrections. The order ensures that a page is reclassified at most once."""
    return detect_disambiguation(fix_false_disambiguation(pages))


def link_count() -> Column:
    """Return the number of links in a page's paragraphs."""
    return count_non_null(flatten_null_safe(col("links")))


def lead_length() -> Column:
    """Return the length of a page's first paragraph in UTF-16 code units, or null if it has no paragraphs."""
    return utf16_length(get("paragraphs", 0))


def _update_page_type(pages: DataFrame, condition: Column, page_type: str) -> DataFrame:
    return pages.withColumn(
        "page_type", when(condition, page_type).otherwise(col("page_type"))
    )
