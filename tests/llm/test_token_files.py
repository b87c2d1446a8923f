"""Test tokenization and lossless round trips through addressable codes and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    token_ids,
)
from tests.support import assert_rows, collect_rows, table
from wikiframes.llm import queries, tokens
from wikiframes.llm.addressable_codes import CHUNK_WIDTHS, AddressableCodes, encode
from wikiframes.llm.token_files import (
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from wikiframes.sources.tables import create_local_dataframe

TEXT_FRAGMENTS = [
    *" \n\t\r'sé1.😀\u00a0\u0085\u1680\u180e\u2003\u2028\u205f\u3000\x1c",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(None, end_id=2)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text, 2) for text in texts]


def test_encoding_with_cache_eviction_and_custom_tokenizer(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    custom_encoder = tokens.Encoder(
        tokens.tokenizer_file("word_bpe_49k.json"), end_id=70_000
    )
    for text in (generate_text(seed, 80) for seed in range(4)):
        assert encode_texts(encoder, [text]) == [token_ids(text, 2)]
        assert encode_texts(custom_encoder, [text, ""]) == [
            token_ids(text, 70_000, "word_bpe_49k.json"),
            [70_000],
        ]


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (1, 2, 4, 1, 8, 8, 8)])
def test_codes_support_random_access_and_range_reads(count, widths):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    codes = AddressableCodes(encode(values, widths))
    positions = rng.permutation(count)
    assert np.array_equal(codes.take(positions), values[positions])
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(codes.between(start, stop), values[start:stop])
    with pytest.raises(IndexError):
        codes.take([count])


def test_encode_compresses_small_values_and_rejects_invalid_widths():
    assert (
        len(encode(np.append(np.arange(10_000) % 256, 2**32 - 1).astype(np.uint32)))
        < 12_000
    )
    with pytest.raises(ValueError, match="widths"):
        encode(np.zeros(1, np.uint32), (8, 8))


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    rows = edge_case_documents() + [
        (100 - seed, generate_text(seed, 50)) for seed in range(60)
    ]
    path = str(tmp_path / "a b%[1]")
    write_token_files(
        create_documents_df(spark, rows, ["start", "file"]),
        path,
        end_id=2,
        text_bytes_per_file=2000,
    )
    result = sorted(
        collect_rows(read_token_files(spark, path)), key=lambda row: row["start"]
    )
    ids = [np.frombuffer(row["token_ids"], "<u4").tolist() for row in result]

    assert len(list(tmp_path.rglob("*.dac"))) > 6
    assert [row["doc_id"] for row in result] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row["start"] for row in result] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    expected = [repr((doc_id, token_ids(text, 2))) for doc_id, text in rows]
    assert sorted(
        repr((row["doc_id"], doc_token_ids)) for row, doc_token_ids in zip(result, ids)
    ) == sorted(expected)

    corpus = np.concatenate(ids)
    positions = [*range(0, len(corpus), 97), len(corpus) - 1]
    positions_df = create_local_dataframe(
        spark, zip([*positions, None, -1, len(corpus)]), "position bigint"
    )
    assert_rows(
        lookup_tokens(positions_df, path),
        [
            {"position": position, "token_id": int(corpus[position])}
            for position in positions
        ],
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), path, end_id=2)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path / "out"), end_id=2)
    assert collect_rows(read_token_files(spark, str(tmp_path / "out"))) == []


def test_token_files_job_on_sample_corpus(spark, data_dir):
    expected, start = [], 0
    for row in sorted(
        table(f"{data_dir}/sf0.001", "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(token_ids(row["text"], 2), "<u4")
        expected.append(
            {**row, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
        )
        start += len(ids)
    assert_rows(queries.token_files(spark, f"{data_dir}/sf0.001"), expected)
