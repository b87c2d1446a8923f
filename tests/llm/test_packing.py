"""Test that sequence packing places each token exactly once, fills sequences and matches a greedy reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    token_ids,
)
from tests.support import assert_rows, collect_rows, table
from wikiframes.llm import queries
from wikiframes.llm.packing import assemble_sequences, assign_pieces, pack_documents


def pack_greedily(lengths, capacity, attention_cost):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    placements = []
    for piece, length in enumerate(lengths):
        candidates = [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]
        start = 0
        while start < length:
            cheapest = min(
                candidates,
                key=lambda sequence: sum(n + attention_cost * n * n for n in sequence),
                default=None,
            )
            target = min(sequences, key=sum) if cheapest is None else cheapest
            chunk_length = min(length - start, capacity - sum(target))
            placements.append(
                (
                    piece,
                    start,
                    chunk_length,
                    [sequence is target for sequence in sequences].index(True),
                    sum(target),
                )
            )
            target.append(chunk_length)
            start += chunk_length
    return placements


def test_piece_assignment_matches_greedy_reference():
    for seed in range(30):
        rng = random.Random(seed)
        lengths = sorted(
            (rng.randint(1, rng.choice([5, 40, 64])) for _ in range(seed * 3)),
            reverse=True,
        )
        assert assign_pieces(lengths, 64, 0.25)[0] == pack_greedily(lengths, 64, 0.25)


def test_quadratic_term_balances_attention_cost():
    rng = random.Random(1)
    lengths = sorted((int(300 ** rng.random()) for _ in range(3000)), reverse=True)

    def compute_cost_stddev(attention_cost):
        _, _, piece_lengths, sequence_ids, _ = np.array(
            assign_pieces(lengths, 1024, attention_cost)[0]
        ).T
        return np.bincount(sequence_ids, piece_lengths**2).std()

    assert compute_cost_stddev(0.05) < 0.7 * compute_cost_stddev(0)


def sequence_sizes(pieces, capacity):
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]] and piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    assert max(sizes.values()) <= capacity
    return sizes


def test_packs_edge_case_documents_across_multiple_pools(spark):
    rows = edge_case_documents() + [
        (100 + seed, generate_text(seed, seed)) for seed in range(80)
    ]
    docs_df = create_documents_df(spark, rows, ["pool", "start", "length"])
    packed_df = pack_documents(
        docs_df, end_id=0, capacity=100, text_bytes_per_pool=100_000
    )
    pieces = collect_rows(packed_df)
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["token_ids"], "<u4").tolist(), piece["start"]
        )
    ) == Counter(
        (doc_id, len(token_ids(text, 0)), *entry)
        for doc_id, text in rows
        for entry in enumerate(token_ids(text, 0))
    )
    sizes = sequence_sizes(pieces, 100)
    assert 100 * len(sizes) - sum(sizes.values()) < 4 * 100
    assert_rows(
        pack_documents(
            docs_df.coalesce(1), end_id=0, capacity=100, text_bytes_per_pool=100_000
        ),
        pieces,
    )

    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_rows(assemble_sequences(packed_df, 100, pad_id=7))
    }
    assert all(
        sequences[piece["sequence_id"]].startswith(
            piece["token_ids"], 4 * piece["offset"]
        )
        for piece in pieces
    )
    assert all(
        sequences[sequence_id][4 * size :] == b"\7\0\0\0" * (100 - size)
        for sequence_id, size in sizes.items()
    )


def test_empty_input_returns_no_pieces(spark):
    assert collect_rows(pack_documents(create_documents_df(spark, []), end_id=0)) == []


def test_packing_job_on_sample_corpus(spark, data_dir):
    tokens_by_doc = {
        row["doc_id"]: token_ids(row["text"], 0)
        for row in table(f"{data_dir}/sf0.001", "documents")
    }
    pieces = collect_rows(queries.packed_sequences(spark, f"{data_dir}/sf0.001"))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(doc_token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(doc_token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(doc_token_ids) for doc_id, doc_token_ids in tokens_by_doc.items()
    }
    assert len(sequence_sizes(pieces, 1024)) == -(-packed_counts.total() // 1024)
