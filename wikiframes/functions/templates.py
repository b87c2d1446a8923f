"""Column expressions that extract template calls and infobox fields from markup with hidden elements removed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    concat,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    upper,
    when,
)

from wikiframes.functions.arrays import let
from wikiframes.functions.marks import PAIR_CLOSE, PAIR_OPEN, unescaped
from wikiframes.functions.markup import mark_brackets, rewrite_by_depth
from wikiframes.functions.text import SPACE_CLASS, replace, strip

# Matches a closed template, from its opening marker to the next closing marker at the same depth.
_TEMPLATE_PATTERN = rf"{PAIR_OPEN}(?<depth>[0-9]++);(?s:(.*?)){PAIR_CLOSE}\k<depth>;"
_TEMPLATE_NAME_PATTERN = (
    rf"{PAIR_OPEN}[0-9]++;([^{PAIR_OPEN}{PAIR_CLOSE}{{:#|]*+)[|{PAIR_CLOSE}]"
)


def _pattern_until_separator(separator: str) -> str:
    """Build a pattern that matches up to the next separator outside nested templates and links."""
    return rf"(?:[^{PAIR_OPEN}\[{separator}]++|{_TEMPLATE_PATTERN}|\[\[[^\[\]\n]*+\]\]|\[)*+"


def _annotate_depths(visible_markup: Column) -> Column:
    """Label both ends of each closed template with its nesting depth, starting at 1 for top-level templates.

    Nested templates always have a greater depth, so a template ends at the next closing marker at its own depth.
    """

    def annotate_marker(
        segment: Column, marker: Column, depth_before: Column, depth_after: Column
    ) -> Column:
        pair_marker = when(depth_after > depth_before, PAIR_OPEN).otherwise(PAIR_CLOSE)
        label = concat(
            pair_marker, greatest(depth_before, depth_after).cast("string"), lit(";")
        )
        return concat(
            segment, when(depth_before == depth_after, marker).otherwise(label)
        )

    return rewrite_by_depth(mark_brackets(visible_markup, "{{", "}}"), annotate_marker)


def _restore_markup(text: Column) -> Column:
    with_open_braces = regexp_replace(text, f"{PAIR_OPEN}[0-9]++;", "{{")
    return unescaped(
        strip(regexp_replace(with_open_braces, f"{PAIR_CLOSE}[0-9]++;", "}}"))
    )


def extract_template_names(visible_markup: Column) -> Column:
    """Extract the normalised name of each closed template call, including nested calls but not parser functions."""
    raw_names = regexp_extract_all(
        _annotate_depths(visible_markup), lit(_TEMPLATE_NAME_PATTERN), 1
    )
    names = array_remove(
        transform(raw_names, lambda name: unescaped(strip(replace(name, "_", " ")))), ""
    )
    return transform(
        names, lambda name: concat(upper(left(name, lit(1))), substr(name, lit(2)))
    )


def extract_infoboxes(visible_markup: Column) -> Column:
    """Extract the outermost infobox templates, each split into an array of segments on top-level pipes."""
    contents = regexp_extract_all(
        _annotate_depths(visible_markup), lit(_TEMPLATE_PATTERN), 2
    )
    infoboxes = F.filter(
        contents, lambda content: content.rlike(rf"\A{SPACE_CLASS}*+(?i:infobox)")
    )
    return transform(
        infoboxes,
        lambda infobox: regexp_extract_all(
            concat(infobox, lit("|")), lit(rf"({_pattern_until_separator('|')})\|")
        ),
    )


def extract_infobox_name(segments: Column) -> Column:
    """Extract the name from an ``extract_infoboxes`` element."""
    return _restore_markup(get(segments, 0))


def extract_infobox_fields(segments: Column) -> Column:
    """Extract ``(field_name, field_value)`` pairs from an ``extract_infoboxes`` element, keeping the last per name."""

    def parse_field(segment: Column) -> Column:
        name = regexp_extract(segment, rf"\A({_pattern_until_separator('=')})=", 1)
        value = substr(segment, length(name) + 2)
        return struct(
            _restore_markup(name).alias("field_name"),
            _restore_markup(value).alias("field_value"),
        )

    def deduplicate_by_name(fields: Column) -> Column:
        def select_first_occurrences(names: Column) -> Column:
            distinct_names = array_remove(array_distinct(names), "")
            return transform(
                distinct_names,
                lambda name: element_at(
                    fields, array_position(names, name).cast("int")
                ),
            )

        return let(fields["field_name"], select_first_occurrences)

    return let(
        reverse(transform(F.slice(segments, 2, size(segments)), parse_field)),
        deduplicate_by_name,
    )
