"""Near-duplicate document clustering using HyperMinHash LSH, with verification on the full shingle sets.

Documents with identical sets are merged first. The remaining candidates are sets that agree in a band and so share a
bucket. Candidate pairs are never materialized: each task runs a breadth-first search over a bounded cell of a bucket
and returns only enough edges to connect each group. The search runs first on sketches, to select the texts worth
fetching, and then on those texts.

A bucket too large for one cell is split into blocks, which are searched separately. This connects a large cluster of
near-duplicates in linear time. Members outside the bucket's largest component are then compared against every block,
so no edge is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from wikiframes.llm import hyperminhash
from wikiframes.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from wikiframes.llm.components import find_component_roots
from wikiframes.llm.tables import DOCUMENT_KEY
from wikiframes.llm.tasks import (
    Columns,
    Steps,
    map_batches,
    map_groups,
    sanitize_text,
    cleanup_shuffle_files,
    with_text_columns,
)
from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.sources.workspace import materialize

_SKETCH_SCHEMA = "n_shingles bigint, set_id bigint, set_check bigint, registers binary"
_CELL_KEYS = ["bucket", "first_block", "second_block"]

# A pair is verified unless its estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The default bands have a false negative rate of 2e-6 at a similarity of exactly 0.75, and 5e-9 at 0.8.
    The block sizes bound task memory and do not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    rows_per_band: int = 5
    block_documents: int = 2048
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.bands * self.rows_per_band <= hyperminhash.NUM_BUCKETS
        ):
            raise ValueError(
                f"threshold must be in (0, 1] and the bands must fit {hyperminhash.NUM_BUCKETS} registers"
            )

    def sketch_texts(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle set size, 128-bit set digest and sketch registers."""
        hashes, offsets = hyperminhash.shingle_sets(texts, self.shingle_words)
        digests = [
            row_sums(values.view(np.int64), offsets)
            for values in (hashes, mix64(hashes))
        ]
        registers = hyperminhash.compute_sketches(hashes, offsets).reshape(-1)
        return (
            np.diff(offsets),
            *digests,
            to_binary_column(
                registers, hyperminhash.NUM_BUCKETS * np.arange(len(offsets))
            ),
        )

    def band_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Emit one row per set and band, with the LSH bucket, the set id and the set's weight for block sizing."""
        for batch in batches:
            buckets = hyperminhash.band_keys(
                _decode_registers(batch), self.bands, self.rows_per_band
            )
            weights = np.maximum(
                batch["n_shingles"].to_numpy(),
                self.block_shingles // self.block_documents,
            )
            weights = np.minimum(weights, self.block_shingles // 2)
            yield buckets.reshape(-1).view(np.int64), *np.repeat(
                [batch["set_id"].to_numpy(), weights], self.bands, 1
            )

    def screen_cell(self, cell: pa.RecordBatch) -> Columns:
        """Group a cell's members by estimated similarity. Identical groups get the same ``group`` key across cells."""
        groups = _find_connected_groups(
            len(cell),
            self._plausible(
                cell, _decode_registers(cell), cell["n_shingles"].to_numpy()
            ),
        )
        members = np.array([member for group in groups for member in group], np.int64)
        offsets = lengths_to_offsets(
            np.array([len(group) for group in groups], np.int64)
        )
        keys = np.repeat(
            row_sums(cell["set_id"].to_numpy()[members], offsets), np.diff(offsets)
        )
        return (
            keys,
            cell["doc_id"].take(members),
            cell["version"].take(members),
            cell["component"].take(members),
        )

    def verify_group(self, group: pa.RecordBatch) -> Columns:
        """Return edges between the components of a group's members, verified by exact Jaccard similarity."""
        hashes, offsets = hyperminhash.shingle_sets(group["text"], self.shingle_words)
        sizes = np.diff(offsets)
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        filter_candidates = self._plausible(
            group, hyperminhash.compute_sketches(hashes, offsets), sizes
        )
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        last_seen_in = np.full(len(shingle_ids), -1, np.int32)

        def find_similar(member: int, candidates: np.ndarray) -> np.ndarray:
            candidates = filter_candidates(member, candidates)
            last_seen_in[shingle_ids[offsets[member] : offsets[member + 1]]] = member
            is_shared = (
                last_seen_in[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == member
            )
            overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
            return candidates[
                ratio.denominator * overlap
                >= ratio.numerator * (sizes[member] + sizes[candidates] - overlap)
            ]

        clusters = [
            np.unique(group["component"].to_numpy()[members])
            for members in _find_connected_groups(len(group), find_similar)
        ]
        return [high for ids in clusters for high in ids[1:]], [
            ids[0] for ids in clusters for _ in ids[1:]
        ]

    def _plausible(
        self, members: pa.RecordBatch, registers: np.ndarray, sizes: np.ndarray
    ) -> Callable:
        """Return a filter that keeps candidates from other components whose sketches could match a given member."""
        components = members["component"].to_numpy()

        def filter_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[components[candidates] != components[member]]
            estimate, num_buckets = hyperminhash.estimate_jaccard(
                registers[member],
                sizes[member],
                registers[candidates],
                sizes[candidates],
            )
            std_dev = np.sqrt(self.threshold * (1 - self.threshold) / num_buckets)
            return candidates[
                estimate + 0.5 / num_buckets
                >= self.threshold - _ESTIMATE_MARGIN * std_dev
            ]

        return filter_candidates


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the documents with that id.
    Null or blank texts match nothing. Rows with a null id also match nothing; they get a null component and are kept.
    Texts are never truncated. Duplicate rows are all returned, and rows with the same id share its edges. Other
    columns are ignored, and empty input produces empty output. Shingles are identified by 64-bit hashes.
    """
    return _find_components(docs, similarity).drop("version")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns. Repeated rows are deduplicated."""
    kept_keys = (
        _find_components(docs, similarity)
        .filter("kept")
        .selectExpr("struct(doc_id, version) AS document")
        .distinct()
    )
    unique_docs = docs.selectExpr(
        f"{DOCUMENT_KEY} AS document", "struct(*) AS original"
    ).dropDuplicates(["document"])
    return unique_docs.join(kept_keys, "document", "left_semi").select("original.*")


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed_docs = docs.select(
        expr(DOCUMENT_KEY).alias("document"), sanitize_text("text").alias("text")
    )
    texts = keyed_docs.select("document.*", "text")
    digest_cols = ["set_id", "set_check"]
    with Steps() as temp_tables:
        sketches = temp_tables.save(
            with_text_columns(texts, similarity.sketch_texts, _SKETCH_SCHEMA).drop(
                "text"
            )
        )
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sets = summarize(
            eligible,
            digest_cols,
            first="min(struct(doc_id, version, n_shingles, registers))",
        )
        sets = temp_tables.save(sets.select(*digest_cols, "first.*")).withColumn(
            "component", col("doc_id")
        )
        canonical_ids = sets.selectExpr(*digest_cols, "doc_id AS low")
        exact_matches = join_lookup(
            eligible.selectExpr(*digest_cols, "doc_id AS high"),
            canonical_ids,
            digest_cols,
        )
        members = temp_tables.save(_bucket_members(sets, similarity))
        cleanup_shuffle_files(docs.sparkSession)

        edges = _find_verified_edges(
            _intra_block_cells(members), sets, texts, similarity
        )
        roots = find_component_roots(
            temp_tables.save(
                edges.union(exact_matches.filter("high > low").select("high", "low"))
            ),
            temp_tables,
        )
        labelled = _relabel_components(
            sketches.withColumn("component", col("doc_id")), roots
        )
        large_bucket_members = members.filter("blocks > 1")
        if not large_bucket_members.isEmpty():
            cells = temp_tables.save(
                _cells_outside_largest_component(
                    large_bucket_members, _relabel_components(sets, roots), similarity
                )
            )
            cleanup_shuffle_files(docs.sparkSession)
            if not cells.isEmpty():
                edges = temp_tables.save(
                    _find_verified_edges(
                        cells, _relabel_components(sets, roots), texts, similarity
                    )
                )
                labelled = _relabel_components(
                    labelled, find_component_roots(edges, temp_tables)
                )
        result_exprs = "component AS component_id", "doc_id <=> component AS kept"
        return materialize(
            labelled.selectExpr("doc_id", "version", "n_shingles", *result_exprs)
        )


def _bucket_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets in each non-singleton bucket, with its number of ``blocks``, deduplicating identical buckets."""
    banded = map_batches(
        sets.select("set_id", "n_shingles", "registers"),
        similarity.band_sets,
        "bucket bigint, set_id bigint, weight int",
    )
    buckets = summarize(
        banded,
        ["bucket"],
        sets="count(*)",
        members="bit_xor(set_id)",
        total="sum(weight)",
    )
    buckets = summarize(
        buckets.filter("sets > 1"), ["sets", "members", "total"], bucket="min(bucket)"
    )
    buckets = buckets.selectExpr(
        "bucket", f"ceil(total / {similarity.block_shingles}) AS blocks"
    )
    return join_lookup(banded, buckets, ["bucket"])


def _intra_block_cells(members: DataFrame) -> DataFrame:
    block = "pmod(xxhash64(bucket, set_id), blocks)"
    return members.selectExpr(
        "set_id", "bucket", f"{block} AS first_block", f"{block} AS second_block"
    )


def _cells_outside_largest_component(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells that pair each member outside its bucket's largest component with every other bucket member."""
    members = join_lookup(
        members.drop("blocks"), sets.select("set_id", "component"), ["set_id"]
    )
    buckets = summarize(
        summarize(members, ["bucket", "component"], total="sum(weight)"),
        ["bucket"],
        largest="max(struct(total, component)).component",
        outer_blocks=f"ceil((sum(total) - max(total)) / {similarity.block_shingles})",
        inner_blocks=f"ceil(max(total) / {similarity.block_shingles})",
    )
    hash_expr = "xxhash64(bucket, set_id)"
    assignments = join_lookup(
        members, buckets.filter("outer_blocks > 0"), ["bucket"]
    ).selectExpr(
        "set_id",
        "bucket",
        f"if(component = largest, outer_blocks + pmod({hash_expr}, inner_blocks), pmod({hash_expr}, outer_blocks)) AS own",
        "explode(sequence(0, outer_blocks + if(component = largest, 0, inner_blocks) - 1)) AS other",
    )
    cell_exprs = (
        "least(own, other) AS first_block",
        "greatest(own, other) AS second_block",
    )
    return assignments.selectExpr("set_id", "bucket", *cell_exprs)


def _find_verified_edges(
    cells: DataFrame, sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified ``(high, low)`` edges between components to connect all similar members of each cell."""
    candidate_schema = "group bigint, doc_id bigint, version bigint, component bigint"
    groups = map_groups(
        join_lookup(cells, sets, ["set_id"]),
        _CELL_KEYS,
        similarity.screen_cell,
        candidate_schema,
    ).distinct()
    with_texts = groups.join(
        texts.dropDuplicates(["doc_id", "version"]), ["doc_id", "version"]
    )
    return map_groups(
        with_texts, ["group"], similarity.verify_group, "high bigint, low bigint"
    ).distinct()


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = join_lookup(
        df, roots.withColumnRenamed("node", "component"), ["component"], "left"
    )
    return with_roots.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )


def _decode_registers(batch: pa.RecordBatch) -> np.ndarray:
    return (
        get_bytes_and_offsets(batch["registers"])[0]
        .view("<u2")
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def _find_connected_groups(
    num_members: int, find_neighbors: Callable[[int, np.ndarray], np.ndarray]
) -> list[list[int]]:
    """Find connected components of two or more members by breadth-first search. Visited members are not retested."""
    groups, unvisited = [], np.ones(num_members, bool)
    for start in range(num_members):
        if not unvisited[start]:
            continue
        unvisited[start] = False
        group = [start]
        for member in group:
            if not unvisited.any():
                break
            neighbors = find_neighbors(member, np.flatnonzero(unvisited))
            unvisited[neighbors] = False
            group.extend(neighbors.tolist())
        if len(group) > 1:
            groups.append(group)
    return groups
