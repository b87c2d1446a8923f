"""Detect benchmark contamination in a corpus, including copies with changed numbers, units or names.

Items and documents are converted to ``templates``, and their sliding token windows are joined on hash. Windows that
match at the same relative offset form one occurrence of the item. An occurrence counts only if its slots are
consistent: equal values in the item must be equal in the document, and distinct values must remain distinct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, lit

from wikiframes.llm.tables import DOCUMENT_KEY
from wikiframes.llm.tasks import (
    Columns,
    Steps,
    document_chunks,
    map_batches,
    sanitize_text,
)
from wikiframes.llm.templates import NAME, NUMBER, UNIT, Template
from wikiframes.operators.relational import join_lookup, join_small_lookup, summarize
from wikiframes.sources.workspace import materialize

# Lower masking levels catch case-changed copies (names are detected by capitalisation) and items that are mostly slots.
_MASKING_LEVELS = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME))

_WINDOW_SCHEMA = "reading int, width int, hash bigint, position bigint, n_tokens bigint, slots array<bigint>"
_CHUNK_BYTES = 1 << 22

_FILTER_BITS_PER_WINDOW = 128
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window spans ``window`` tokens, or the whole item if shorter, and needs ``min_window_words`` non-slot words.
    An occurrence needs ``min_words`` non-slot words, since fewer could match by chance, and a slot consistency of
    at least ``min_consistency``, where 1 means slot values map one to one. Together, the occurrences must cover
    at least ``min_tokens`` tokens or a ``min_share`` fraction of the item.
    """

    window: int = 8
    min_window_words: int = 3
    min_words: int = 5
    min_tokens: int = 13
    min_share: float = 0.5
    min_consistency: float = 0.8


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Adds ``contaminated``, the sorted matching ``item_ids``, and ``reparameterised``, which is true if any item
    matched only after masking. Existing columns with these names are replaced.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Texts are searched in full. Null and
    empty texts never match on either side, items with a null id are ignored, and items are deduplicated. Every row
    of ``docs`` is returned and evaluated on its own text, even if its id is null or duplicated. If the benchmark
    is empty, no document is flagged.
    """
    items = (
        benchmark.select(col("item_id").cast("bigint").alias("doc_id"), "text")
        .dropna()
        .distinct()
    )
    with Steps() as temp_tables:
        item_windows = _extract_windows(
            items, range(min(rules.min_words, rules.window), rules.window + 1)
        )
        item_windows = item_windows.filter(f"width = least(n_tokens, {rules.window})")
        item_windows = temp_tables.save(
            item_windows.filter(
                f"width - size(array_compact(slots)) >= {rules.min_window_words}"
            )
        )
        count, widths = item_windows.agg(F.count("*"), collect_set("width")).first()
        matches = _find_matches(
            _extract_windows(docs, widths, _build_bloom_filter(item_windows, count)),
            item_windows,
            rules,
        )
        item_ids_expr = "sort_array(collect_list(item_id))"
        doc_matches = summarize(
            matches, ["document"], item_ids=item_ids_expr, changed="max(reading) > 0"
        )
        doc_matches = materialize(doc_matches)
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS original")
    keyed_docs = join_small_lookup(keyed_docs, doc_matches, ["document"], "left")
    annotated_row = (
        col("original")
        .withField("contaminated", col("item_ids").isNotNull())
        .withField("item_ids", coalesce("item_ids", array()))
        .withField("reparameterised", coalesce("changed", lit(False)))
    )
    return keyed_docs.select(annotated_row.alias("row")).select("row.*")


def _extract_windows(
    docs: DataFrame, widths: Sequence[int], bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Extract the template windows of each ``document`` at every masking level, with an optional Bloom prefilter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in document_chunks(batches, _CHUNK_BYTES):
            tokens = Template.of(chunk["text"])
            for masking_level, slot_kinds in enumerate(_MASKING_LEVELS):
                template = tokens.with_slots(slot_kinds)
                for width in widths:
                    hashes, starts = _apply_bloom_filter(
                        broadcast_filter.value, *template.windows(width)
                    )
                    doc_idx, *details = template.describe(starts, width)
                    join_key = (
                        np.full(len(doc_idx), masking_level),
                        np.full(len(doc_idx), width),
                        hashes.view(np.int64),
                    )
                    yield chunk["document"].take(doc_idx), *join_key, *details

    texts = docs.select(
        expr(DOCUMENT_KEY).alias("document"), sanitize_text("text").alias("text")
    )
    return map_batches(
        texts,
        generate_windows,
        f"document struct<doc_id: bigint, version: bigint>, {_WINDOW_SCHEMA}",
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB that prunes nearly all non-matching windows before the join.

    Overfilling the filter only raises its false positive rate.
    """
    num_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * (num_windows + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftrightunsigned(hash, {shift}) & {num_bits - 1}"
        for shift in _FILTER_SHIFTS
    )
    set_bits = windows.selectExpr(f"explode(array({probes})) AS bit").withColumn(
        "place", expr("bit DIV 64")
    )
    word_masks = summarize(
        set_bits, ["place"], bits="bit_or(shiftleft(1L, int(bit % 64)))"
    ).toArrow()
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset.view(np.uint8)


def _apply_bloom_filter(
    bloom_filter: np.ndarray | None, hashes: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for shift in _FILTER_SHIFTS if bloom_filter is not None else ():
        bit_idx = (hashes >> np.uint64(shift)).view(np.int64) & 8 * len(
            bloom_filter
        ) - 1
        hits = np.flatnonzero(
            bloom_filter[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1
        )
        hashes, starts = hashes[hits], starts[hits]
    return hashes, starts


def _find_matches(
    doc_windows: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each matching ``document`` and ``item_id`` pair with its lowest matching masking level (``reading``)."""
    join_keys = ["reading", "width", "hash"]
    items = item_windows.selectExpr(
        *join_keys,
        "document AS item",
        "position AS item_position",
        "n_tokens",
        "slots AS item_slots",
    )
    hits = join_lookup(doc_windows.drop("n_tokens"), items, join_keys).withColumn(
        "shift", expr("position - item_position")
    )
    group_keys = ["document", "item", "reading", "n_tokens"]
    aligned = "arrays_zip(sequence(item_position, item_position + width - 1), item_slots, slots)"
    aligned = (
        f"CAST({aligned} AS array<struct<place: bigint, old: bigint, new: bigint>>)"
    )
    occurrences = summarize(
        hits,
        [*group_keys, "shift"],
        tokens=f"array_distinct(flatten(collect_set({aligned})))",
    )
    occurrences = occurrences.withColumn(
        "slots", F.filter("tokens", lambda token: token["old"].isNotNull())
    )
    min_distinct_expr = (
        "least(size(array_distinct(slots.old)), size(array_distinct(slots.new)))"
    )
    consistent = occurrences.filter(
        f"size(tokens) - size(slots) >= {rules.min_words}"
    ).filter(
        f"{min_distinct_expr} >= {rules.min_consistency} * size(array_distinct(arrays_zip(slots.old, slots.new)))"
    )
    coverage = summarize(
        consistent.selectExpr(*group_keys, "inline(tokens)"),
        group_keys,
        covered="count(DISTINCT place)",
    )
    matches = coverage.filter(
        f"covered >= least({rules.min_tokens}, {rules.min_share} * n_tokens)"
    )
    matches_with_id = matches.withColumn("item_id", col("item.doc_id"))
    return summarize(matches_with_id, ["document", "item_id"], reading="min(reading)")
