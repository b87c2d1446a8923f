"""Sentinel characters used as position markers while text is being rewritten.

The markers are Unicode noncharacters, which are reserved for internal use. Any that already occur in a page
are escaped first and restored in the extracted output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    overlay,
    split,
    substring,
    transform,
    translate,
    when,
)

from wikiframes.functions.text import apply_if_contains

RESERVED_PATTERN = "[\ufdd0-\ufdef]"
RESERVED_UTF8_PREFIX = b"\xef\xb7"

OPEN = "\ufdd0"
CLOSE = "\ufdd1"
PAIR_OPEN = "\ufdd2"
PAIR_CLOSE = "\ufdd3"
UNCLOSED_OPENER = "\ufdd4"
LITERAL_BOUNDARY = "\ufdd5"
ANCHOR_BOUNDARY = "\ufdd6"
PARAGRAPH_BOUNDARY = "\ufdd7"
ESCAPE = "\ufdd8"

# Markup syntax characters and the placeholders that preserve them as literal text during parsing.
SYNTAX_CHARACTERS = "{}[]<>|'=*#:;&_\n"
SYNTAX_PLACEHOLDERS = "".join(
    chr(0xFDE0 + index) for index in range(len(SYNTAX_CHARACTERS))
)

# An escape sequence is ESCAPE followed by a private-use character.
_RESERVED_CHARACTERS = "".join(map(chr, range(0xFDD0, 0xFDF0)))
_ESCAPE_CODES = "".join(map(chr, range(0xE000, 0xE020)))


def escape_reserved(text: Column) -> Column:
    """Escape characters matching ``RESERVED_PATTERN`` so they are not mistaken for markers."""

    def escape_segment(segment: Column) -> Column:
        escape_sequence = concat(
            lit(ESCAPE), translate(segment, _RESERVED_CHARACTERS, _ESCAPE_CODES)
        )
        return when(segment.rlike(RESERVED_PATTERN), escape_sequence).otherwise(segment)

    return array_join(
        transform(
            split(text, f"(?={RESERVED_PATTERN})|(?<={RESERVED_PATTERN})"),
            escape_segment,
        ),
        "",
    )


def unescaped(text: Column) -> Column:
    """Reverse ``escape_reserved``. All markers must already have been removed from the text."""

    def unescape_segment(segment: Column, index: Column) -> Column:
        character = translate(
            substring(segment, 1, 1), _ESCAPE_CODES, _RESERVED_CHARACTERS
        )
        return when(index > 0, overlay(segment, character, 1)).otherwise(segment)

    return apply_if_contains(
        text,
        ESCAPE,
        lambda value: array_join(transform(split(value, ESCAPE), unescape_segment), ""),
    )
