"""Test corpus pipeline stages, job parity with reference SQL, and bounded sampling."""

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import edge_case_documents, generate_text, token_ids
from tests.support import assert_rows, collect_rows
from wikiframes.llm import queries, statements
from wikiframes.llm.sampling import bounded_sample
from wikiframes.llm.tables import SCHEMAS, load
from wikiframes.sources.tables import create_local_dataframe
from wikiframes.sources.workspace import materialize


def write_corpus_folder(spark, folder, document_rows, benchmark_rows):
    for name, rows in (("documents", document_rows), ("benchmark", benchmark_rows)):
        create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    words = generate_text(20, 200).split()
    benchmark_text = generate_text(21, 30)
    injected_docs = [
        (20, " ".join(words)),
        (21, " ".join(words[:100]) + "\n" + " ".join(words[100:])),
        (22, f"{generate_text(22, 50)} {benchmark_text}"),
        (23, f"{generate_text(2, 40)}\n{generate_text(23, 50)}"),
        (24, generate_text(2, 40)),
        (25, "1234 ---"),
    ]
    rows = [
        (doc_id, text, None if doc_id == 20 else "xx", None, None)
        for doc_id, text in edge_case_documents() + injected_docs
    ]
    folder = write_corpus_folder(spark, tmp_path, rows, [(1, benchmark_text)])
    docs_df, columns, dropped_ids_by_stage = (
        load(spark, folder, "documents"),
        corpus_pipeline.DOCUMENT_COLUMNS,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(
                spark,
                docs_df.selectExpr("*", "0 AS score", "0 AS kept", "0 AS contaminated"),
                folder,
            )
        )
        assert output_df.columns == columns and output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = output_df
    non_alphabetic_ids = {None, 1, 2, 3, 25}
    other_language_ids = {-(2**63), 2**63 - 1}
    assert dropped_ids_by_stage == [
        non_alphabetic_ids | other_language_ids,
        {24},
        {4, 21},
        {22},
    ]
    remaining_rows = collect_rows(docs_df)
    assert all(
        row["n_chars"] == len(row["text"]) and row["lang"] == "xx"
        for row in remaining_rows
    )
    assert [row["text"] for row in remaining_rows if row["doc_id"] == 23] == [
        generate_text(23, 50)
    ]
    pieces = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))
    assert sum(piece["length"] for piece in pieces) == sum(
        len(token_ids(row["text"], 0)) for row in remaining_rows
    )


def test_line_dedup_job_and_stage_remove_short_line_differing_by_one_word(
    spark, tmp_path
):
    texts = ["a b c d e f g", "a b c d e f h\nfresh", "a b c d e i j"]
    folder = write_corpus_folder(
        spark,
        tmp_path,
        [(doc_id, text, "xx", None, None) for doc_id, text in enumerate(texts)],
        [],
    )
    expected = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([texts[0], "fresh", texts[2]])
    ]
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark, load(spark, folder, "documents"), folder
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_rows(queries.line_dedup(spark, folder).select("doc_id", "text"), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.line_dedup, statements.LINE_DEDUP),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
    ],
    ids=["lines", "documents"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_rows(job(spark, f"{data_dir}/sf0.01"), expected)


def test_sample_is_bounded_and_deterministic(spark):
    kind_expr = "if(id < 5, 'rare', if(id % 3 = 0, NULL, 'hot')) AS kind"
    df = spark.range(9000).selectExpr(kind_expr, "lpad(id, 10) AS text")
    sample = collect_rows(bounded_sample(df, "kind", 100))
    assert sorted(row["kind"] for row in sample) == ["hot"] * 100 + ["rare"] * 5
    assert_rows(bounded_sample(df.repartition(3), "kind", 100), sample)
    assert bounded_sample(df, "kind", 100, max_bytes=195).count() == 20 + 5
