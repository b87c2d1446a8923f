"""Column expressions for plain text. Whitespace is any character up to and including U+0020."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    encode,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    split,
    trim,
    when,
)

from wikiframes.functions.arrays import let

WHITESPACE = "".join(map(chr, range(0x21)))
SPACE_CLASS = r"[\x00-\x20]"

# HTML entities and their decoded characters. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\u00a0",
    "&ndash;": "–",
    "&mdash;": "—",
    "&amp;": "&",
}


def replace(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal string, scanning from left to right."""
    return F.replace(text, lit(old), lit(new))


def apply_if_contains(
    text: Column, substring: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` only if the text contains ``substring``. A substring search costs a fifth of a regex pass."""
    return let(
        text,
        lambda value: when(value.contains(substring), func(value)).otherwise(value),
    )


def regexp_replace_if_contains(
    text: Column, substring: str, pattern: str | Column, replacement: str
) -> Column:
    """Apply ``regexp_replace`` only if the text contains ``substring``, which the pattern must require to match."""
    return apply_if_contains(
        text, substring, lambda value: regexp_replace(value, pattern, replacement)
    )


def strip(text: Column) -> Column:
    """Trim whitespace; Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITESPACE))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(r"[^\x00-\x20]")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, where supplementary characters such as emoji count as two."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def code_points(text: Column) -> Column:
    """Encode text as UTF-32. Four bytes per code point allow random access, whereas UTF-8 needs a linear scan."""
    return encode(text, "UTF-32")


def slice_code_points(encoded_text: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based range ``[start, end)`` from the output of ``code_points``."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    with_bom = concat(
        lit(b"\x00\x00\xfe\xff"),
        F.substring(encoded_text, start * 4 + 1, (end - start) * 4),
    )
    return F.decode(with_bom, "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode the HTML entities in ``ENTITIES`` without double decoding."""

    def decode(value: Column) -> Column:
        for entity, character in ENTITIES.items():
            value = replace(value, entity, character)
        return value

    return apply_if_contains(text, "&", decode)


def wiki_title(title: Column) -> Column:
    """Convert a title to the form used by link ids: replace spaces with underscores and change nothing else."""
    return replace(title, " ", "_")


def remove_qualifier(title: Column) -> Column:
    """Remove a trailing parenthetical qualifier, e.g. ``Mercury (planet)`` becomes ``Mercury``."""
    return regexp_replace(title, r" \([^()]*+\)\z", "")


def phrase(text: Column) -> Column:
    """Normalise text to lowercase words separated by single spaces.

    Word boundaries are found first, because lowercasing can produce combining marks.
    """
    return lower(trim(regexp_replace(text, r"[^\p{L}\p{N}]++", " ")))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, defined as maximal runs of Unicode letters and numbers."""
    return array_remove(split(phrase(text), " "), "")
