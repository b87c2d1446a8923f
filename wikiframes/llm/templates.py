"""Normalize texts into templates: lowercase tokens, no punctuation, and typed slots for numbers, units and names."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wikiframes.llm.arrays import (
    distinct_words,
    flatten,
    hash_strings,
    hash_windows,
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
)

WORD, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, area, mass, volume, time, speed, currency, etc. Each also matches with a plural "s" suffix.
UNIT_WORDS = """
mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet yard
mile acre hectare mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound ml l milliliter millilitre liter
litre cup pint quart gallon ms sec second min minute h hr hour day week month year mph kph knot cent dollar euro usd
eur gbp yen rupee percent degree celsius fahrenheit kelvin calorie joule watt kw kwh volt amp newton hz byte kb mb gb
""".split()


@dataclass(frozen=True)
class Template:
    """A batch of tokenized texts, stored as lowercase token hashes, token kinds and per-text offsets."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Template":
        """Tokenize texts into alphanumeric runs. Capitalized words are names, and a unit must follow a number."""
        words, word_indices, offsets = distinct_words(texts)
        spaced_words = pc.replace_substring_regex(words, r"([0-9])([^0-9])", r"\1 \2")
        parts, part_offsets = flatten(
            pc.split_pattern_regex(spaced_words, r"[^\pL\pM\pN]+")
        )
        is_token = pc.binary_length(parts).to_numpy() > 0
        tokens = parts.filter(is_token)
        token_offsets = lengths_to_offsets(is_token)[part_offsets]
        normalized = pc.utf8_lower(pc.replace_substring(tokens, "ß", "ss"))
        conditions = [
            pc.or_(
                pc.utf8_is_numeric(tokens), pc.is_in(normalized, pa.array(NUMBER_WORDS))
            ),
            pc.utf8_is_title(tokens),
            pc.is_in(
                normalized,
                pa.array(
                    [unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]
                ),
            ),
        ]
        kinds = np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in conditions],
            [NUMBER, NAME, UNIT],
            WORD,
        )

        counts = np.diff(token_offsets)[word_indices]
        token_indices = concat_ranges(token_offsets[word_indices], counts)
        offsets = lengths_to_offsets(counts)[offsets]
        kinds = kinds.astype(np.uint8)[token_indices]
        kinds[(kinds == UNIT) & (_previous_token_kinds(kinds, offsets) != NUMBER)] = (
            WORD
        )
        return cls(hash_strings(normalized)[token_indices], kinds, offsets)

    def with_slots(self, slot_kinds: Sequence[int]) -> "Template":
        """Treat only ``slot_kinds`` as slots, merging adjacent slots of the same kind (e.g. "3.50" or "Mary Ann")."""
        kinds = np.array(
            [kind if kind in slot_kinds else WORD for kind in range(NAME + 1)], np.uint8
        )[self.kinds]
        merged = np.flatnonzero(
            (kinds != WORD) & (kinds == _previous_token_kinds(kinds, self.offsets))
        )
        values = np.delete(self.values, merged)
        np.add.at(values, merged - np.arange(1, len(merged) + 1), self.values[merged])
        return Template(
            values,
            np.delete(kinds, merged),
            self.offsets - np.searchsorted(merged, self.offsets),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start of each ``width``-token window within a text. Slots are hashed by kind only."""
        return hash_windows(
            np.where(self.kinds == WORD, self.values, self.kinds), self.offsets, width
        )[:2]

    def describe(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each window's text index, position in the text, text token count and slot values (null for words)."""
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        token_indices = (starts[:, None] + np.arange(width)).reshape(-1)
        values = pa.array(
            self.values[token_indices].view(np.int64),
            mask=self.kinds[token_indices] == WORD,
        )
        slots = to_list_column(values, width * np.arange(len(starts) + 1))
        return (
            text_indices,
            starts - self.offsets[text_indices],
            np.diff(self.offsets)[text_indices],
            slots,
        )


def _previous_token_kinds(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the kind of each token's predecessor, or ``WORD`` for the first token of a text."""
    previous = np.insert(kinds, 0, WORD)
    previous[offsets] = WORD
    return previous[:-1]
