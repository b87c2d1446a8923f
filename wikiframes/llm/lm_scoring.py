"""Document scoring with a distributed n-gram language model that is too large for a single machine.

No n-gram is pruned and nothing is broadcast. Documents are grouped into blocks. For each order, a block sends its
distinct n-grams and their local training counts to shards, which sum them and respond with the corpus counts.
Each block uses the responses to build the reachable part of the backoff automaton and runs its text through it.
N-grams are hash-partitioned across shards and deduplicated within each block, so frequent words cause no skew.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from wikiframes.llm import addressable_codes
from wikiframes.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    distinct_words,
    hash_strings,
    row_sums,
    run_start_mask,
)
from wikiframes.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    find_ngrams,
)
from wikiframes.llm.tasks import (
    Columns,
    Steps,
    document_chunks,
    select_id_and_text,
    map_batches,
    map_groups,
    cleanup_shuffle_files,
)
from wikiframes.sources.workspace import materialize

_BLOCK_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, n_tokens bigint, word_keys binary, tokens binary"
_COUNTS_SCHEMA = "small_counts binary, large_counts binary"
_REQUEST_SCHEMA = f"block bigint, shard bigint, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"block bigint, shard bigint, shard_tokens bigint, shard_types bigint, {_COUNTS_SCHEMA}"
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)

# Counts are serialized as one byte each. This sentinel means the actual count is stored in ``large_counts``.
_LARGE_COUNT_THRESHOLD = 255


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    prior: float = 64.0,
    prior_growth: float = 0.5,
    block_bytes: int = 3 << 20,
    tokens_per_shard: int = 1 << 21,
) -> DataFrame:
    """Train an n-gram model on the rows where ``learn_from`` is true, and score all rows with it.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended; words and n-grams are
    identified by 64-bit hashes. To score one corpus with a model trained on another, pass their union.
    ``prior`` and ``prior_growth`` control the smoothing in ``backoff_automaton``. ``block_bytes`` and
    ``tokens_per_shard`` only bound memory use.

    For each row, returns ``doc_id``, ``held_out`` (not used for training), ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), ``score`` (log10
    probability under the model) and ``perplexity``. A null or empty text is just the end token, and long texts are
    not truncated. Duplicate rows are each counted and returned, ids may be null, and other columns are ignored.
    Without training rows both scores are 0. Empty input produces empty output.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, coalesce(learn_from, lit(False)).alias("train"))
    with Steps() as temp_tables:
        blocks = temp_tables.save(_build_blocks(texts, block_bytes))
        num_shards = (
            blocks.agg(F.sum("n_tokens")).first()[0] or 0
        ) // tokens_per_shard + 1
        responses = []
        for length in range(1, order + 1):
            response = map_groups(
                _build_count_requests(blocks, length, num_shards),
                ["shard"],
                _answer_shard,
                _RESPONSE_SCHEMA,
            )
            responses.append(
                temp_tables.save(response).withColumn("length", lit(length))
            )
            cleanup_shuffle_files(spark)

        shard_stats = (
            responses[0].select("shard", "shard_tokens", "shard_types").distinct()
        )
        train_tokens, vocab_size = (
            total or 0
            for total in shard_stats.agg(
                F.sum("shard_tokens"), F.sum("shard_types")
            ).first()
        )
        smoothing = Smoothing(train_tokens + vocab_size + 1, prior, prior_growth)

        def score_block(batch: pa.RecordBatch) -> Columns:
            return _score_block(batch, order, num_shards, smoothing, train_tokens)

        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            responses,
            blocks,
        )
        scores = materialize(
            map_groups(combined, ["block"], score_block, _SCORES_SCHEMA)
        )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _build_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode each block of documents as one row, assigning token ids by frequency to keep the encoding compact."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in document_chunks(batches, block_bytes):
            words, word_indices, offsets = distinct_words(pc.ascii_lower(chunk["text"]))
            by_frequency = np.argsort(-np.bincount(word_indices), kind="stable")
            token_ids = np.empty(len(words), np.uint32)
            token_ids[by_frequency] = np.arange(1, len(words) + 1)
            tokens = np.insert(token_ids[word_indices], offsets[1:], END_TOKEN)
            keys = np.insert(hash_strings(words)[by_frequency], END_TOKEN, 0)
            doc_columns = [chunk["doc_id"].to_pylist()], [chunk["train"].to_pylist()]
            yield *doc_columns, [len(tokens)], [keys.tobytes()], [
                addressable_codes.encode(tokens)
            ]

    return map_batches(texts, encode_blocks, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _decode_block(
    block: dict, order: int
) -> tuple[np.ndarray, np.ndarray, list[NGrams]]:
    """Decode a block into its tokens, document offsets and n-grams."""
    codes = addressable_codes.AddressableCodes(block["tokens"])
    tokens = codes.between(0, len(codes)).astype(np.int64)
    offsets = np.concatenate([[0], np.flatnonzero(tokens == END_TOKEN) + 1])
    return (
        tokens,
        offsets,
        find_ngrams(tokens, np.frombuffer(block["word_keys"], np.uint64), order),
    )


def _build_count_requests(blocks: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Build one row per block and shard, with the keys and local training counts of n-grams of the given ``length``."""

    def generate_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            _, offsets, (*_, ngrams) = _decode_block(block, length)
            train_ngram_ids = ngrams.ending_at[
                np.repeat(block["trains"], np.diff(offsets)) & (ngrams.ending_at >= 0)
            ]
            shard_ids, by_shard = _sort_by_shard(ngrams.keys, num_shards)
            counts = np.bincount(train_ngram_ids, minlength=len(ngrams.keys))[by_shard]
            starts = np.flatnonzero(run_start_mask(shard_ids))
            shard_offsets = np.append(starts, len(shard_ids))
            keys = to_binary_column(ngrams.keys[by_shard], shard_offsets)
            yield np.full(len(starts), block["block"]), shard_ids[
                starts
            ], keys, *_pack_counts(counts, shard_offsets)

    return map_batches(blocks.drop("doc_ids"), generate_requests, _REQUEST_SCHEMA)


def _sort_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' shard ids in ascending order, and the permutation that sorts the keys by shard."""
    shard_ids = (keys % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    by_shard = np.argsort(shard_ids, kind="stable")
    return shard_ids[by_shard], by_shard


def _answer_shard(questions: pa.RecordBatch) -> Columns:
    """Replace each local count with its sum over all blocks. Responses do not need to repeat the keys."""
    key_bytes, offsets = get_bytes_and_offsets(questions["keys"])
    key_indices, _ = pd.factorize(key_bytes.view(np.uint64))
    totals = np.bincount(key_indices, _unpack_counts(questions)).astype(np.int64)
    shard_stats = np.full(len(questions), totals.sum()), np.full(
        len(questions), np.count_nonzero(totals)
    )
    return (
        questions["block"],
        questions["shard"],
        *shard_stats,
        *_pack_counts(totals[key_indices], offsets // 8),
    )


def _score_block(
    batch: pa.RecordBatch,
    order: int,
    num_shards: int,
    smoothing: Smoothing,
    train_tokens: int,
) -> Columns:
    """Score the documents in one block. ``batch`` holds the block's row and its shard responses."""
    (block,) = batch.filter(batch["length"].is_null()).to_pylist()
    tokens, offsets, ngrams_by_order = _decode_block(block, order)
    counts = []
    for length, ngrams in enumerate(ngrams_by_order, start=1):
        responses = batch.filter(pc.equal(batch["length"], length)).sort_by("shard")
        counts.append(np.empty(len(ngrams.keys), np.int64))
        counts[-1][_sort_by_shard(ngrams.keys, num_shards)[1]] = _unpack_counts(
            responses
        )
    return (
        block["doc_ids"],
        ~np.array(block["trains"]),
        np.diff(offsets),
        row_sums((counts[0] > 0)[tokens], offsets),
        np.full(len(offsets) - 1, train_tokens),
        row_sums(
            np.log10(smoothing.root_probability(counts[0]))[tokens], offsets, np.float64
        ),
        row_sums(
            BackoffAutomaton(ngrams_by_order, counts, smoothing).traverse(tokens),
            offsets,
            np.float64,
        ),
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    small_counts = np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8)
    return to_binary_column(small_counts, offsets), to_binary_column(
        counts[large_indices], np.searchsorted(large_indices, offsets)
    )


def _unpack_counts(batch: pa.RecordBatch) -> np.ndarray:
    counts = get_bytes_and_offsets(batch["small_counts"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = get_bytes_and_offsets(
        batch["large_counts"]
    )[0].view(np.int64)
    return counts
