"""Wiki namespace labels and per-language markup keywords."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

from wikiframes.functions.reuse import built_once

UNKNOWN_LABEL = "Unknown"
FALLBACK_LANG = "en"

# A vocabulary is embedded in the query plan, so its source tables must be small.
MAX_ENTRIES = 10_000

# Namespace numbers and their labels.
NAMESPACE_LABELS = {
    0: "Article",
    2: "User",
    4: "Project",
    6: "File",
    10: "Template",
    12: "Help",
    14: "Category",
    100: "Portal",
    108: "Book",
    118: "Draft",
    446: "Unknown",
    710: "Unknown",
    828: "Module",
    2300: "Gadget",
    2302: "Gadget",
}

# Markup keywords by language and kind. The English ones apply in every language.
KEYWORDS = {
    "en": {
        "redirect": ["#REDIRECT"],
        "category": ["Category"],
        "file": ["File", "Image"],
        "disambiguation_template": ["disambiguation", "disambig", "dab"],
        "disambiguation_suffix": ["(disambiguation)"],
    },
    "de": {
        "redirect": ["#WEITERLEITUNG"],
        "category": ["Kategorie"],
        "file": ["Datei", "Bild"],
        "disambiguation_template": ["Begriffsklärung"],
        "disambiguation_suffix": ["(Begriffsklärung)"],
    },
    "fr": {
        "redirect": ["#REDIRECTION"],
        "category": ["Catégorie"],
        "file": ["Fichier"],
        "disambiguation_template": ["homonymie"],
        "disambiguation_suffix": ["(homonymie)"],
    },
    "es": {
        "redirect": ["#REDIRECCIÓN"],
        "category": ["Categoría"],
        "file": ["Archivo", "Imagen"],
        "disambiguation_template": ["desambiguación"],
        "disambiguation_suffix": ["(desambiguación)"],
    },
}


@dataclass(frozen=True)
class Vocabulary:
    """Namespace labels as ``(ns, label)`` and markup keywords as ``(lang, kind, keyword)``."""

    namespace_labels: tuple[tuple[int, str], ...] = tuple(NAMESPACE_LABELS.items())
    keywords: tuple[tuple[str, str, str], ...] = tuple(
        (lang, kind, word)
        for lang, kinds in KEYWORDS.items()
        for kind, words in kinds.items()
        for word in words
    )

    @classmethod
    def from_tables(
        cls,
        namespace_labels: DataFrame | None = None,
        keywords: DataFrame | None = None,
    ) -> Vocabulary:
        """Load ``(ns, ns_label)`` and ``(lang, kind, keyword)`` rows; an omitted table keeps its default."""
        overrides = {}
        if namespace_labels is not None:
            overrides["namespace_labels"] = _collect_entries(
                namespace_labels.select("ns", "ns_label")
            )
        if keywords is not None:
            overrides["keywords"] = _collect_entries(
                keywords.select("lang", "kind", "keyword")
            )
        return cls(**overrides)

    @built_once
    def label(self) -> Column:
        """Return a column that maps ``ns`` to its namespace label."""
        labels = create_map(
            *[lit(value) for entry in self.namespace_labels for value in entry]
        )
        return coalesce(
            try_element_at(labels.cast("map<int,string>"), "ns"), lit(UNKNOWN_LABEL)
        )

    @built_once
    def pattern(self, template: str) -> Column:
        """Return a column with the regex ``template`` expanded for the row's ``lang``.

        Each ``<kind>`` placeholder matches any keyword of that kind, case-insensitively. Spark recompiles
        the pattern only when it differs from the previous row's, which is once per dump file.
        """
        languages = sorted({entry[0] for entry in self.keywords} | {FALLBACK_LANG})
        patterns = create_map(
            *[
                lit(value)
                for code in languages
                for value in (code, self._fill(template, code))
            ]
        )
        return coalesce(
            try_element_at(patterns, "lang"), lit(self._fill(template, FALLBACK_LANG))
        )

    def _fill(self, template: str, code: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            words = {
                word
                for lang, kind, word in self.keywords
                if kind == match[1] and lang in (code, FALLBACK_LANG)
            }
            return (
                f"(?iu:{'|'.join(map(re.escape, sorted(words)))})" if words else "(?!)"
            )

        return re.sub(r"<(\w+)>", expand_placeholder, template)


def _collect_entries(df: DataFrame) -> tuple[tuple, ...]:
    rows = df.take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"a vocabulary table may hold at most {MAX_ENTRIES} rows")
    return tuple(sorted(tuple(row) for row in rows))


DEFAULT_VOCABULARY = Vocabulary()
