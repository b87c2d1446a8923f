"""Column expressions that extract paragraphs, links, categories, highlights and sections.

All start from a page's *body*: its markup without hidden elements, templates and tables. Paragraphs need
two more steps: ``running_text`` marks their boundaries, and ``rendered`` replaces links with their anchor text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from wikiframes.functions.arrays import let, offsets
from wikiframes.functions.links import LINK_BODY_PATTERN, link, link_id
from wikiframes.functions.marks import (
    ANCHOR_BOUNDARY,
    LITERAL_BOUNDARY,
    SYNTAX_PLACEHOLDERS,
    PARAGRAPH_BOUNDARY,
    SYNTAX_CHARACTERS,
    unescaped,
)
from wikiframes.functions.reuse import built_once
from wikiframes.functions.text import (
    WHITESPACE,
    decode_entities,
    replace,
    strip,
    regexp_replace_if_contains,
)
from wikiframes.vocabulary import Vocabulary

_CATEGORY_LINK_PATTERN = rf"\[\[(<category>:[^\[\]|\n]*+){LINK_BODY_PATTERN}"
_NON_PROSE_LINK_PATTERN = (
    r"\[\[(?:<category>:[^\[\]\n]*+|<file>:(?:[^\[\]\n]++|\[\[[^\[\]\n]*+\]\])*+)\]\]"
)
_BEHAVIOR_SWITCH_PATTERN = "__[A-Z]++__"

# The second alternative keeps everything from the first unclosed tag, since no later tag can be closed either.
_TAG_PATTERN = r"(?s)</?+[A-Za-z][^>]*+>|(</?+[A-Za-z].*+)"

_LINE_SPACE_PATTERN = rf"[\x00-\x09\x0b-\x20{LITERAL_BOUNDARY}]*+"
_HEADING_PATTERN = f"=(?:.*=)?{_LINE_SPACE_PATTERN}"
_BEFORE_HEADING_PATTERN = rf"(?md)\n(?={_LINE_SPACE_PATTERN}{_HEADING_PATTERN}$)"
# Matches a list item (capturing its text), a heading or a blank line.
_STANDALONE_LINE_PATTERN = (
    rf"(?md)^(?:[*#:;]++(.*+)|{_LINE_SPACE_PATTERN}(?:{_HEADING_PATTERN})?)$"
)
# Captures a heading's balanced equals signs and the text between them.
_HEADING_PARTS_PATTERN = r"(?s)\A(={1,6})(.*)\1\z"

# Matches an internal link and captures its trimmed label, or its trimmed target if the label is blank.
_LINK_ANCHOR_PATTERN = (
    rf"\[\[(?: *+((?: *+[^ \[\]|\n]++)*+) *+(?:\|{_LINE_SPACE_PATTERN})?+\]\]"
    r"|[^\[\]|\n]*+\| *+((?: *+[^ \[\]\n]++)*+) *+\]\])"
)
_EXTERNAL_LINK_PATTERN = rf"\[((?:https?://|ftp://|//)[^ \[\]\n{ANCHOR_BOUNDARY}]*+(?:{_LINE_SPACE_PATTERN}(?=\])| )([^\[\]\n{ANCHOR_BOUNDARY}]*+))\]"
_EMPHASIS_PATTERN = "''++"
# Captures the raw target of each link that is rendered after emphasis is removed.
_RAW_TARGET_PATTERN = rf"\[(?:{_EMPHASIS_PATTERN})?+\[([^\[\]|\n]*+)[^\[\]\n]*+\](?:{_EMPHASIS_PATTERN})?+\]"
_LITERAL_PATTERN = f"{LITERAL_BOUNDARY}[^{LITERAL_BOUNDARY}]*+{LITERAL_BOUNDARY}"

# Matches from a run of exactly 5, 3 or 2 apostrophes to the next run of that length on the same line.
_HIGHLIGHT_PATTERN = r"(?d)'(?<!'')('{4}|'{2}|')(?!')(.*?)'(?<!'')\1(?!')"


@built_once
def categories(body: str, vocabulary: Vocabulary) -> Column:
    """Extract category links in document order. The id keeps the original prefix; the anchor omits it."""

    def build_category_link(target: Column) -> Column:
        prefix = substring_index(target, ":", 1)
        name = substr(target, length(prefix) + 2)
        return link(trim(name), concat(prefix, lit(":"), link_id(name)))

    return transform(
        regexp_extract_all(
            unescaped(col(body)), vocabulary.pattern(_CATEGORY_LINK_PATTERN), 1
        ),
        build_category_link,
    )


@built_once
def external_links(body: str) -> Column:
    """Extract bracketed external links in document order. The id is the unmodified URL."""

    def build_external_link(content: Column) -> Column:
        url = substring_index(content, " ", 1)
        return link(
            trim(decode_entities(_remove_emphasis(substr(content, length(url) + 2)))),
            url,
        )

    return transform(
        transform(_extract_matches(body, "//", _EXTERNAL_LINK_PATTERN, 1), unescaped),
        build_external_link,
    )


@built_once
def highlights(body: str) -> Column:
    """Extract the plain text of the outermost bold and italic spans, in document order."""
    spans = _extract_matches(body, "''", _HIGHLIGHT_PATTERN, 2)
    return array_remove(transform(spans, _to_plain_text), "")


def extract_sections(body: str) -> Column:
    """Extract ``(level, heading, characters)`` per heading; ``characters`` is the length of the markup below it."""

    def parse_section(text: Column) -> Column:
        heading_line = substring_index(text, "\n", 1)
        equals_signs, title = (
            regexp_extract(strip(heading_line), _HEADING_PARTS_PATTERN, group)
            for group in (1, 2)
        )
        return struct(
            greatest(length(equals_signs), lit(1)).alias("level"),
            _to_plain_text(title).alias("heading"),
            length(unescaped(strip(substr(text, length(heading_line) + 1)))).alias(
                "characters"
            ),
        )

    segments = split(concat(lit("\n"), body), _BEFORE_HEADING_PATTERN)
    return transform(F.filter(segments, lambda _, index: index > 0), parse_section)


@built_once
def running_text(body: str, vocabulary: Vocabulary) -> Column:
    """Remove behavior switches, category and file links, tags and headings, and mark paragraph boundaries."""
    text = regexp_replace_if_contains(col(body), "__", _BEHAVIOR_SWITCH_PATTERN, "")
    text = regexp_replace(text, vocabulary.pattern(_NON_PROSE_LINK_PATTERN), "")
    text = regexp_replace_if_contains(text, "<", _TAG_PATTERN, "$1")
    return regexp_replace(
        text, _STANDALONE_LINE_PATTERN, f"{PARAGRAPH_BOUNDARY}$1{PARAGRAPH_BOUNDARY}"
    )


@built_once
def rendered(running: str, has_literals: str) -> Column:
    """Render running text as display text, wrapping each internal link's anchor in boundary markers."""
    rendered_text = replace(
        _render_inline_markup(replace(col(running), LITERAL_BOUNDARY, "")), "\n", " "
    )
    return let(
        rendered_text,
        lambda text: when(col(has_literals), _restore_literals(text)).otherwise(text),
    )


def split_paragraphs(shown: str) -> Column:
    """Split rendered text into non-blank paragraphs."""
    paragraphs = split(replace(col(shown), ANCHOR_BOUNDARY, ""), PARAGRAPH_BOUNDARY)
    return array_remove(transform(paragraphs, lambda text: unescaped(strip(text))), "")


@built_once
def blocks(running: str, shown: str, has_literals: str) -> Column:
    """Build a ``(paragraph, links)`` struct per non-blank paragraph from running text and its rendered form."""

    def restore_texts(texts: Column) -> Column:
        cleaned = transform(
            texts, lambda text: unescaped(regexp_replace(text, _LITERAL_PATTERN, ""))
        )
        return when(col(has_literals), cleaned).otherwise(texts)

    def build_block(source_text: Column, rendered_text: Column) -> Column:
        targets = restore_texts(
            regexp_extract_all(source_text, lit(_RAW_TARGET_PATTERN), 1)
        )
        with_links = let(
            restore_texts(split(rendered_text, ANCHOR_BOUNDARY)),
            lambda segments: _build_paragraph_with_links(segments, targets),
        )
        without_links = struct(
            unescaped(strip(rendered_text)).alias("paragraph"), array().alias("links")
        )
        return when(rendered_text.contains(ANCHOR_BOUNDARY), with_links).when(
            rendered_text != "", without_links
        )

    all_blocks = zip_with(
        split(running, PARAGRAPH_BOUNDARY),
        split(shown, PARAGRAPH_BOUNDARY),
        build_block,
    )
    return F.filter(all_blocks, lambda block: block["paragraph"] != "")


def _build_paragraph_with_links(segments: Column, targets: Column) -> Column:
    """Build a paragraph and its links from segments that alternate between plain text and anchors."""

    def build_block(untrimmed: Column, text: Column) -> Column:
        links = let(
            _segment_offsets(segments, untrimmed, text),
            lambda starts: _build_link_records(text, segments, starts, targets),
        )
        return struct(text.alias("paragraph"), links.alias("links"))

    return let(
        array_join(segments, ""),
        lambda untrimmed: let(
            strip(untrimmed), lambda text: build_block(untrimmed, text)
        ),
    )


def _segment_offsets(segments: Column, untrimmed: Column, text: Column) -> Column:
    """Return the start offset of each segment of ``untrimmed`` within the trimmed ``text``.

    Cumulative lengths give each link the correct offset, whereas searching for the anchor could match an earlier
    occurrence of the same text.
    """
    base_offset = octet_length(ltrim(untrimmed, lit(WHITESPACE))) - octet_length(
        untrimmed
    )
    starts = offsets(transform(segments, lambda segment: length(segment)), base_offset)
    return let(
        length(text),
        lambda end: transform(
            starts, lambda start: least(greatest(start, lit(0)), end)
        ),
    )


def _build_link_records(
    text: Column, segments: Column, starts: Column, targets: Column
) -> Column:
    """Build a link record per target. An anchor is sliced from the text only if trimming truncated it."""

    def build_record(target: Column, link_index: Column) -> Column:
        segment_index = link_index * 2 + 1
        segment = get(segments, segment_index)
        start = get(starts, segment_index)
        end = get(starts, segment_index + 1)
        anchor = when(length(segment) == end - start, segment).otherwise(
            F.substring(text, start + 1, end - start)
        )
        return link(anchor, link_id(target), start, end)

    return transform(targets, build_record)


def _restore_literals(text: Column) -> Column:
    return translate(text, SYNTAX_PLACEHOLDERS, SYNTAX_CHARACTERS)


def _extract_matches(text: str, substring: str, pattern: str, group: int) -> Column:
    matches = regexp_extract_all(text, lit(pattern), group)
    return when(col(text).contains(substring), matches).otherwise(array())


def _to_plain_text(text: Column) -> Column:
    return unescaped(trim(replace(_render_inline_markup(text), ANCHOR_BOUNDARY, "")))


def _render_inline_markup(text: Column) -> Column:
    """Render inline markup. Remove emphasis first so labels trim correctly and apostrophes joined by a link are kept."""
    marked = regexp_replace_if_contains(
        _remove_emphasis(text),
        "[[",
        _LINK_ANCHOR_PATTERN,
        f"{ANCHOR_BOUNDARY}$1$2{ANCHOR_BOUNDARY}",
    )
    return decode_entities(
        regexp_replace_if_contains(marked, "//", _EXTERNAL_LINK_PATTERN, "$2")
    )


def _remove_emphasis(text: Column) -> Column:
    return regexp_replace_if_contains(text, "''", _EMPHASIS_PATTERN, "")
