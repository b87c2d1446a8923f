"""Test HyperMinHash estimates against exact Jaccard similarity and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    ASCII_LOWER,
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, collect_rows
from wikiframes.llm import hyperminhash
from wikiframes.llm.components import find_component_roots
from wikiframes.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wikiframes.llm.tasks import Steps
from wikiframes.sources.tables import create_local_dataframe


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    shingle_sets, components = {doc_id: shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in components.items()
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}.{number}" for number in range(start, stop))


def build_sketches(texts):
    hashes, offsets = hyperminhash.shingle_sets(pa.array(texts), 1)
    return hyperminhash.compute_sketches(hashes, offsets), np.diff(offsets)


@pytest.mark.parametrize("size", [7, 70, 1400])
def test_estimates_and_band_match_rates_track_exact_jaccard(size):
    estimates, band_match_rates = [], []
    for pair in range(150):
        registers, sizes = build_sketches(
            [
                make_numbered_words(pair, 0, size),
                make_numbered_words(pair, size // 7, size + size // 7),
            ]
        )
        estimates += [
            *hyperminhash.estimate_jaccard(
                registers[0], sizes[0], registers[1:], sizes[1:]
            )[0]
        ]
        band_match_rates.append(
            np.equal(*hyperminhash.band_keys(registers, 48, 5)).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert (
        np.mean(band_match_rates) == pytest.approx(0.75**5, abs=0.025)
        and min(band_match_rates) > 0
    )


def test_random_collisions_match_expected_count():
    registers, sizes = build_sketches(
        [make_numbered_words(prefix, 0, 2000) for prefix in range(200)]
    )
    mean_collisions = np.mean([(a == b).sum() for a, b in combinations(registers, 2)])
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(2000, sizes)[0], rel=0.15
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=8)],
    ids=["whole", "split"],
)
def test_clusters_near_threshold_match_brute_force(spark, similarity):
    rng, texts = random.Random(1), []
    for cluster, copies in enumerate([40, 9, 3, 2, 2, 2]):
        for _ in range(copies):
            words = make_numbered_words(cluster, 0, 90).split()
            for position in rng.sample(range(90), rng.randint(0, 3)):
                words[position] = f"other{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        make_numbered_words("chain", 5 * step, 5 * step + 60) for step in range(25)
    ]
    texts += [
        f"{make_numbered_words('shared', 0, 60)} {generate_text(seed, 25)}"
        for seed in range(20)
    ]
    texts += [
        make_numbered_words("edge", 0, 7),
        make_numbered_words("edge", 0, 8),
        make_numbered_words("below", 0, 6),
        make_numbered_words("below", 0, 7),
    ]
    texts += ["A  b\tC", "a b c", "a b", "É", "é", "", " "]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_rows(
        find_near_duplicates(create_documents_df(spark, rows), similarity),
        brute_force_near_dedup(rows),
    )


def test_finds_isolated_pairs_in_split_bucket(spark):
    rows = [
        (
            doc_id,
            f"{make_numbered_words('s', 0, 400)} {doc_id // 2}a {doc_id // 2}b {doc_id % 2}",
        )
        for doc_id in range(24)
    ]
    similarity = SimilarityConfig(
        threshold=0.992, bands=1, rows_per_band=1, block_documents=3
    )
    result = collect_rows(
        find_near_duplicates(create_documents_df(spark, rows), similarity)
    )
    assert {row["doc_id"]: row["component_id"] for row in result} == {
        doc_id: doc_id // 2 * 2 for doc_id in range(24)
    }


def test_deduplicates_edge_case_documents(spark):
    rows = [
        *edge_case_documents(),
        (8, generate_text(5, 59_000)),
        (9, generate_text(1, 30)),
        (10, generate_text(4, 25)),
        (0, generate_text(3, 25)),
    ]
    docs_df = create_documents_df(
        spark, rows, ["document", "version", "component", "original", "kept"]
    )
    roots = {8: 6, 5: 0, 10: 0}
    expected = [
        dict(
            doc_id=doc_id,
            n_shingles=len(shingles(text)),
            component_id=roots.get(doc_id, doc_id),
            kept=doc_id not in roots,
        )
        for doc_id, text in rows
    ]
    assert_rows(find_near_duplicates(docs_df), expected)
    extra_columns = dict.fromkeys(docs_df.columns, "extra")
    expected_deduplicated = [
        {**extra_columns, "doc_id": doc_id, "text": text}
        for doc_id, text in set(rows)
        if doc_id not in roots
    ]
    assert_rows(drop_near_duplicates(docs_df), expected_deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(create_documents_df(spark, []))) == []


def test_finds_connected_components_of_long_chains(spark):
    shuffled = random.Random(1).sample(range(200), 200)
    edges = [
        sorted(pair)[::-1]
        for chain in (shuffled, range(500, 800))
        for pair in zip(chain, chain[1:])
    ]
    with Steps() as temp_tables:
        roots_df = find_component_roots(
            create_local_dataframe(spark, edges, "high bigint, low bigint"), temp_tables
        )
        assert dict(roots_df.collect()) == dict.fromkeys(
            range(1, 200), 0
        ) | dict.fromkeys(range(501, 800), 500)
