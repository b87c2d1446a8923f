"""Column expressions for link targets, link records and URL hosts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from wikiframes.functions.arrays import let
from wikiframes.functions.text import SPACE_CLASS, slice_code_points, wiki_title
from wikiframes.vocabulary import Vocabulary

# Matches [[target]] or [[target|label]] after the opening brackets and captures the target.
LINK_BODY_PATTERN = r"([^\[\]|\n]*+)(?:\|[^\[\]\n]*+)?+\]\]"
INTERNAL_LINK_PATTERN = rf"\[\[{LINK_BODY_PATTERN}"
_REDIRECT_PATTERN = rf"\A{SPACE_CLASS}*+<redirect>[\x00-\x20:]*+{INTERNAL_LINK_PATTERN}"


def link(
    anchor: Column, target_id: Column, start: Column | int = 0, end: Column | int = 0
) -> Column:
    """Build a link record. Links outside the running text have ``start`` and ``end`` set to 0."""
    return struct(
        anchor.alias("anchor"),
        target_id.alias("id"),
        lit(start).alias("start"),
        lit(end).alias("end"),
    )


def link_id(target: Column) -> Column:
    """Normalise a target: strip its fragment, padding and leading colon, and replace spaces with underscores."""
    return wiki_title(
        regexp_replace(trim(substring_index(target, "#", 1)), r"\A: *+", "")
    )


def extract_link_ids(markup: Column) -> Column:
    """Extract the distinct non-empty link ids from anywhere in raw markup."""
    targets = regexp_extract_all(
        coalesce(markup, lit("")), lit(INTERNAL_LINK_PATTERN), 1
    )
    return array_remove(array_distinct(transform(targets, link_id)), "")


def distinct_ids(links: Column) -> Column:
    """Return the distinct non-empty ids in an array of link records, in order of first appearance; never null."""
    return coalesce(
        array_remove(array_compact(array_distinct(links["id"])), ""), array()
    )


def extract_redirect_target(markup: Column, vocabulary: Vocabulary) -> Column:
    """Extract the link id after a leading redirect keyword for the row's ``lang``, or null if there is none."""
    target = get(
        regexp_extract_all(markup, vocabulary.pattern(_REDIRECT_PATTERN), 1), 0
    )
    return let(link_id(target), lambda target_id: when(target_id != "", target_id))


def extract_url_host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or leading ``www.``; empty if the URL has no host."""
    authority = substring_index(regexp_extract(url, "//([^/?#]*+)", 1), "@", -1)
    return regexp_replace(
        lower(regexp_replace(authority, r":[0-9]++\z", "")), r"\Awww\.", ""
    )


def span_matches_anchor(encoded_text: Column, link_record: Column) -> Column:
    """Check that a link's span is within its paragraph's ``code_points`` and matches its anchor; false for any null."""
    start = link_record["start"]
    end = link_record["end"]
    in_bounds = (start >= 0) & (start <= end) & (end <= octet_length(encoded_text) / 4)
    return coalesce(
        when(
            in_bounds,
            slice_code_points(encoded_text, start, end) == link_record["anchor"],
        ),
        lit(False),
    )
