"""Column expressions that remove non-prose elements from markup.

Malformed markup never causes an error: unclosed elements are kept as text. Repeated groups are
possessive, because Java's regex engine otherwise recurses once per repetition and overflows the stack on
long pages. No pattern rescans the rest of the page for each unclosed opener.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from wikiframes.functions.arrays import let, prefix_scan
from wikiframes.functions.marks import (
    CLOSE,
    UNCLOSED_OPENER,
    LITERAL_BOUNDARY,
    SYNTAX_PLACEHOLDERS,
    OPEN,
    RESERVED_UTF8_PREFIX,
    SYNTAX_CHARACTERS,
    escape_reserved,
    unescaped,
)
from wikiframes.functions.reuse import built_once
from wikiframes.functions.text import (
    SPACE_CLASS,
    apply_if_contains,
    replace,
    regexp_replace_if_contains,
)

_REF_START_PATTERN = rf"ref(?:{SPACE_CLASS}[^<>]*+)?+(?<!/)>"
_EMPTY_REF_PATTERN = rf"ref(?:{SPACE_CLASS}[^<>]*+|/)(?<=/)>"
_HIDDEN_PATTERN = rf"(?s)<(?:!--.*?-->|{_EMPTY_REF_PATTERN}|{_REF_START_PATTERN}.*?</ref>|nowiki>(.*?)</nowiki>)"

# One tuple per hidden element type: (literal prefix, opener pattern after "<", closer).
_HIDDEN_KINDS = [
    ("<!--", "!--", "-->"),
    ("<ref", _REF_START_PATTERN, "</ref>"),
    ("<nowiki>", "nowiki>", "</nowiki>"),
]

# The second alternative keeps everything from the first unclosed table, since no later table can be closed either.
_TABLE_PATTERN = r"(?s)\{(?<![^\n]\{)\|.*?\n\|\}|(\{(?<![^\n]\{)\|.*+)"

# Matches a simple link, which is already balanced, or captures one opening or closing double bracket.
_BRACKETS_PATTERN = r"\[\[[^\[\]]*+\]\]|(\[\[|\]\])"

_MARKER_PATTERN = f"[{OPEN}{CLOSE}]"
_MAX_REGEX_DEPTH = 8


def sanitize_markup(markup: str) -> Column:
    """Prepare markup for rewriting: replace null with an empty string and escape reserved marker characters."""
    may_contain_reserved = contains(
        col(markup).cast("binary"), lit(RESERVED_UTF8_PREFIX)
    )
    return when(may_contain_reserved, escape_reserved(col(markup))).otherwise(
        coalesce(markup, lit(""))
    )


@built_once
def without_hidden(markup: str) -> Column:
    """Remove comments, ref elements and nowiki elements from the output of ``sanitize_markup``."""
    return _replace_hidden(markup, "")


def _remove_hidden_keep_literals(markup: str) -> Column:
    """Like ``without_hidden``, but keep nowiki content between markers, with placeholders for its syntax characters."""

    def protect_literal(segment: Column, index: Column) -> Column:
        literal = concat(
            lit(LITERAL_BOUNDARY),
            translate(segment, SYNTAX_CHARACTERS, SYNTAX_PLACEHOLDERS),
            lit(LITERAL_BOUNDARY),
        )
        return when((index % 2 == 1) & (segment != ""), literal).otherwise(segment)

    segments = split(
        _replace_hidden(markup, f"{LITERAL_BOUNDARY}$1{LITERAL_BOUNDARY}"),
        LITERAL_BOUNDARY,
    )
    return array_join(transform(segments, protect_literal), "")


def extract_ref_elements(markup: str) -> Column:
    """Extract the complete ref elements that ``without_hidden`` removes, in document order."""
    hidden_elements = regexp_extract_all(
        _mark_unclosed_openers(markup), lit(_HIDDEN_PATTERN), 0
    )
    return transform(
        F.filter(hidden_elements, lambda element: element.startswith("<ref")),
        lambda ref: unescaped(replace(ref, UNCLOSED_OPENER, "")),
    )


def _replace_hidden(markup: str, replacement: str) -> Column:
    text = col(markup)
    unclosed_conditions = [
        text.contains(prefix) & substring_index(text, closer, -1).contains(prefix)
        for prefix, _, closer in _HIDDEN_KINDS
    ]
    slow_path = replace(
        regexp_replace(_mark_unclosed_openers(markup), _HIDDEN_PATTERN, replacement),
        UNCLOSED_OPENER,
        "",
    )
    fast_path = regexp_replace(text, _HIDDEN_PATTERN, replacement)
    return (
        when(~text.contains("<"), text)
        .when(reduce(or_, unclosed_conditions), slow_path)
        .otherwise(fast_path)
    )


def _mark_unclosed_openers(markup: str) -> Column:
    """Mark openers after the last closer of their type, so the regex does not scan for a missing closer."""
    text = col(markup)
    for _, opener, closer in _HIDDEN_KINDS:
        unclosed_pattern = rf"(?s)(?:\A(?:.*{closer})?+|\G(?!\A)).*?<(?={opener})"
        text = regexp_replace(text, unclosed_pattern, f"$0{UNCLOSED_OPENER}")
    return text


def mark_brackets(text: Column, opener: str, closer: str) -> Column:
    """Replace two-character brackets with ``OPEN`` and ``CLOSE``, so deleting text cannot create new brackets."""
    return replace(replace(text, opener, OPEN), closer, CLOSE)


def rewrite_by_depth(
    marked: Column, rewrite: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Concatenate ``rewrite(segment, marker, depth_before, depth_after)`` for each marker and its preceding text.

    Runs in linear time. Depth is the number of matched pairs enclosing a position, so unmatched markers do not affect
    it. It is computed as the minimum of the pending openers in a forward scan and the pending closers in a backward
    scan. The segment after the last marker is passed with an empty marker.
    """

    def count_pending(markers: Column, marker_type: str) -> Column:
        def update_count(count: Column, marker: Column) -> Column:
            return when(marker == marker_type, count + 1).otherwise(
                greatest(count - 1, lit(0))
            )

        return prefix_scan(markers, lit(0), update_count)

    def rewrite_text(text: Column, markers: Column) -> Column:
        def rewrite_segments(depths: Column) -> Column:
            def rewrite_segment(segment: Column, index: Column) -> Column:
                marker = coalesce(get(markers, index), lit(""))
                depth_after = coalesce(get(depths, index + 1), lit(0))
                return rewrite(segment, marker, get(depths, index), depth_after)

            return transform(split(text, _MARKER_PATTERN), rewrite_segment)

        pending_closers = reverse(count_pending(reverse(markers), CLOSE))
        return array_join(
            let(
                zip_with(
                    count_pending(markers, OPEN),
                    pending_closers,
                    lambda a, b: least(a, b),
                ),
                rewrite_segments,
            ),
            "",
        )

    return let(
        marked,
        lambda text: let(
            regexp_extract_all(text, lit(_MARKER_PATTERN), 0),
            lambda markers: rewrite_text(text, markers),
        ),
    )


def _delete_pairs(marked: Column) -> Column:
    """Delete matched marker pairs and their content at any nesting depth, keeping unmatched markers.

    A single regex handles typical shallow nesting. Only deeper markup falls back to a marker-by-marker scan.
    """

    def keep_top_level(
        segment: Column, marker: Column, depth_before: Column, depth_after: Column
    ) -> Column:
        return (
            when(depth_before > 0, "")
            .when(depth_after > 0, segment)
            .otherwise(concat(segment, marker))
        )

    def delete_remaining_pairs(text: Column) -> Column:
        has_pair = text.contains(CLOSE) & text.rlike(innermost_pattern)
        return when(has_pair, rewrite_by_depth(text, keep_top_level)).otherwise(text)

    pair_pattern = innermost_pattern = f"{OPEN}[^{OPEN}{CLOSE}]*+{CLOSE}"
    for _ in range(_MAX_REGEX_DEPTH - 1):
        pair_pattern = f"{OPEN}(?:[^{OPEN}{CLOSE}]++|{pair_pattern})*+{CLOSE}"
    return let(regexp_replace(marked, pair_pattern, ""), delete_remaining_pairs)


@built_once
def outside_templates(visible: str) -> Column:
    """Remove closed templates from the output of ``without_hidden``. Unmatched braces are left as markers."""
    return _remove_templates(col(visible))


@built_once
def body(outside: str) -> Column:
    """Convert the output of ``outside_templates`` back to markup and remove tables."""
    return _remove_tables(col(outside))


@built_once
def body_with_literals(markup: str, plain_body: str, has_literals: str) -> Column:
    """Return the page body with nowiki content preserved. Only pages with such content are cleaned a second time."""
    with_literals = _remove_tables(
        _remove_templates(_remove_hidden_keep_literals(markup))
    )
    return when(col(has_literals), with_literals).otherwise(col(plain_body))


def _remove_templates(visible: Column) -> Column:
    return apply_if_contains(mark_brackets(visible, "{{", "}}"), OPEN, _delete_pairs)


def _remove_tables(outside: Column) -> Column:
    return regexp_replace_if_contains(
        replace(replace(outside, OPEN, "{{"), CLOSE, "}}"), "{|", _TABLE_PATTERN, "$1"
    )


@built_once
def stray_braces(outside: str) -> Column:
    """Count unmatched double braces in the output of ``outside_templates``."""
    text = col(outside)
    return when(
        text.contains(OPEN) | text.contains(CLOSE),
        regexp_count(text, lit(_MARKER_PATTERN)),
    ).otherwise(0)


@built_once
def stray_brackets(outside: str) -> Column:
    """Count unmatched double square brackets in the output of ``outside_templates``."""

    def build_state(open_count: Column, unmatched_count: Column) -> Column:
        return struct(open_count.alias("waiting"), unmatched_count.alias("strays"))

    def update_state(state: Column, bracket: Column) -> Column:
        delta = when(bracket == "[[", 1).when(state["waiting"] > 0, -1)
        return build_state(
            state["waiting"] + coalesce(delta, lit(0)),
            state["strays"] + coalesce(delta, lit(1)),
        )

    brackets = array_remove(regexp_extract_all(outside, lit(_BRACKETS_PATTERN), 1), "")
    return aggregate(brackets, build_state(lit(0), lit(0)), update_state)["strays"]
