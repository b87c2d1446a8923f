"""Test reading dump files and writing converted output. The invalid pages are synthetic test data."""

import bz2
import gzip
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, spark_partition_id, xxhash64

from tests.awkward import build_dump_xml, page_xml
from tests.support import data_files, get_executed_plan, collect_rows
from wikiframes import (
    Dump,
    InvalidPageError,
    convert_dump,
    filter_types,
    page_fields,
    read_articles,
    read_dump,
)
from wikiframes.operators.articles import records_to_article_table
from wikiframes.operators.links import resolved_edges
from wikiframes.plans import cli

VALID_RECORDS = [
    page_xml("Blue River", 0, "'''Blue River''' joins [[Lake|the \"lake\" 😀]]."),
    page_xml("Green Lake", 0, "Deep."),
    page_xml("Lake", 0, "#REDIRECT [[Green Lake]]"),
    page_xml("Category:Rivers", 14, ""),
]
MALFORMED_RECORD = page_xml("Talk:Broken", "one", "text")


def write_dump(tmp_path, records):
    path = tmp_path / "dump.xml"
    path.write_text(build_dump_xml(records), encoding="utf-8")
    return str(path)


@pytest.fixture(scope="module")
def many_pages():
    rng = random.Random(1)
    return [
        page_xml(f"Page {i}", 0, "é<page>" + rng.randbytes(300).hex())
        for i in range(1200)
    ]


def with_page_language(xml):
    return xml.replace("<id>5</id>", "<id>5</id><pagelang>de</pagelang>")


def in_streams(content):
    return b"".join(
        bz2.compress(content[offset : offset + 70_001], 1)
        for offset in range(0, len(content), 70_001)
    )


@pytest.mark.parametrize(
    ("name", "pack", "splits"),
    [
        ("a.xml", bytes, True),
        ("a.xml.gz", gzip.compress, False),
        ("a.xml.bz2", lambda content: bz2.compress(content, 1), True),
        ("streams.xml.bz2", in_streams, True),
    ],
)
def test_compression_and_input_splits_preserve_records(
    spark, tmp_path, settings, many_pages, name, pack, splits
):
    settings({"spark.sql.files.maxPartitionBytes": 50_021})
    many_pages = [
        with_page_language(xml) if i % 3 else xml for i, xml in enumerate(many_pages)
    ]
    (tmp_path / name).write_bytes(pack(build_dump_xml(many_pages).encode()))
    dump = Dump(spark, str(tmp_path / name))
    rows = collect_rows(dump.records().withColumn("task", spark_partition_id()))
    assert sorted(row["page_xml"] for row in rows) == sorted(many_pages)
    assert (
        len({row["task"] for row in rows if "pagelang" not in row["page_xml"]}) > 1
    ) == splits
    assert sorted(
        row["page_xml"] for row in collect_rows(dump.first_records(1000))
    ) == sorted(many_pages[:1000])


def test_handles_split_boundary_inside_start_tag(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 7, "spark.sql.files.openCostInBytes": 1}
    )
    records = [f"<page><ns>{10**exponent}</ns></page>" for exponent in range(9)]
    records += [
        "<page><pagelang/><pag/></page>",
        "<page><pagelang>cut",
        "<page></page>",
    ]
    rows = collect_rows(
        read_dump(spark, write_dump(tmp_path, [*records, "<pages>between</pages>"]))
    )
    assert sorted(row["page_xml"] for row in rows) == sorted(
        xml.replace("cut", "cut\n") for xml in records
    )


@pytest.mark.parametrize("on_error", ["fail", "skip"])
def test_pagelang_tag_is_not_treated_as_record_delimiter(spark, tmp_path, on_error):
    source = write_dump(tmp_path, map(with_page_language, VALID_RECORDS))
    assert convert_dump(spark, source, str(tmp_path / "out"), on_error=on_error)[
        :3
    ] == (4, 0, 4)


def test_cli_loads_keywords_and_writes_event_log(spark, tmp_path, capsys):
    (tmp_path / "keywords.csv").write_text(
        "lang,kind,keyword\nnl,redirect,#DOORVERWIJZING\n"
    )
    pages = [
        page_xml("A", 0, "#doorverwijzing [[B]]"),
        page_xml("B", 0, "B may refer to [[A"),
        MALFORMED_RECORD,
    ]
    args = [
        "--inputPath",
        write_dump(tmp_path, pages),
        "--lang",
        "nl",
        "--onError",
        "skip",
        "--outputPath",
    ]
    assert cli.main([*args, str(tmp_path / "plain")], spark) == 0
    assert "no keywords for language nl" in capsys.readouterr().err
    extra_args = [
        "--keywordsPath",
        str(tmp_path / "keywords.csv"),
        "--eventLogPath",
        str(tmp_path / "log"),
    ]
    assert cli.main([*args, str(tmp_path / "out"), *extra_args], spark) == 0
    summary = "wikiframes: 2 articles from 3 records, 1 invalid, 1 with broken markup, 1 retyped\n"
    assert capsys.readouterr().err == summary
    output_rows = (
        read_articles(spark, str(tmp_path / "out")).select("title", "type").collect()
    )
    assert sorted(map(tuple, output_rows)) == [
        ("A", "Redirect"),
        ("B", "Disambiguation"),
    ]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "log")).collect())) == [
        ("dump.xml", "nl", "B", "broken_markup", "WARN", "Disambiguation"),
        ("dump.xml", "nl", "B", "to_disambiguation", "INFO", "Disambiguation"),
    ]


def test_dump_with_many_splits_repartitions_only_large_gzip_files(
    spark, tmp_path, settings, many_pages
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 50_000
            // spark.sparkContext.defaultParallelism
        }
    )
    (tmp_path / "a.xml.gz").write_bytes(
        gzip.compress(build_dump_xml(many_pages).encode())
    )
    write_dump(tmp_path, many_pages)
    dump = Dump(spark, str(tmp_path), quick=True)
    balanced_df = dump.balanced_records(large_gzip_bytes=1000)
    assert "Exchange" in get_executed_plan(
        balanced_df
    ) and "Exchange" not in get_executed_plan(dump.balanced_records())
    assert sorted(row["page_xml"] for row in collect_rows(balanced_df)) == sorted(
        many_pages * 2
    )


def test_record_limit_skips_remaining_files(spark, tmp_path):
    write_dump(tmp_path, VALID_RECORDS)
    (tmp_path / "z.xml.gz").write_bytes(b"not gzip at all")
    assert (
        sorted(
            row["page_xml"]
            for row in collect_rows(Dump(spark, str(tmp_path)).first_records(2))
        )
        == VALID_RECORDS[:2]
    )


def test_invalid_utf8_is_flagged_as_bad_xml(spark, tmp_path):
    (tmp_path / "a.xml").write_bytes(
        build_dump_xml(VALID_RECORDS[1:2]).encode().replace(b"Deep", b"D\xffep")
    )
    assert (
        page_fields(read_dump(spark, str(tmp_path)), "keep")
        .select("error")
        .first()
        .error
        == "bad_xml"
    )


def test_invalid_page_fails_job_even_if_filtered_out(spark, tmp_path):
    source = write_dump(tmp_path, [*VALID_RECORDS, MALFORMED_RECORD])
    output = tmp_path / "out"
    with pytest.raises(
        InvalidPageError, match="bad_namespace in dump.xml .*Talk:Broken"
    ):
        convert_dump(spark, source, str(output), types=["Article"])
    assert not output.exists()
    with pytest.raises(PySparkException, match="invalid page"):
        filter_types(page_fields(read_dump(spark, source)), ["Article"]).select(
            "lang"
        ).collect()
    assert convert_dump(
        spark, source, str(output), types=["Article"], on_error="skip"
    ) == (5, 1, 3, 0, 0, 0)
    assert sorted(path.name for path in output.glob("type=*")) == [
        "type=Article",
        "type=Redirect",
    ]


@pytest.mark.parametrize("output_format", ["parquet", "json"])
def test_invalid_records_are_quarantined_unchanged(spark, tmp_path, output_format):
    source = write_dump(tmp_path, [MALFORMED_RECORD, "<page>\x01cut", *VALID_RECORDS])
    output = tmp_path / "out"
    quarantine = tmp_path / "q/x"
    convert_dump(
        spark,
        source,
        str(output),
        output_format=output_format,
        quarantine_path=str(quarantine),
    )
    assert sorted(path.name for path in output.glob("type=*")) == [
        "type=Article",
        "type=Category",
        "type=Redirect",
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["dump.xml", "out", "q"]
    assert sorted(map(tuple, spark.read.parquet(str(quarantine)).collect())) == [
        ("dump.xml", "en", "<page>\x01cut\n", False, "bad_xml"),
        ("dump.xml", "en", MALFORMED_RECORD, True, "bad_namespace"),
    ]


@pytest.mark.parametrize("output_format", ["parquet", "json"])
def test_large_invalid_record_is_quarantined_without_truncation(
    spark, tmp_path, output_format
):
    record = page_xml("Large", "one", "x" * 21_000_000)
    output = str(tmp_path / "out")
    quarantine = str(tmp_path / "q")
    convert_dump(
        spark,
        write_dump(tmp_path, [record]),
        output,
        output_format=output_format,
        quarantine_path=quarantine,
    )
    assert spark.read.parquet(quarantine).select(length("page_xml")).first()[0] == len(
        record
    )


def test_json_output_has_one_article_per_line(spark, tmp_path):
    args = [
        "--inputPath",
        write_dump(tmp_path, VALID_RECORDS),
        "--outputPath",
        str(tmp_path / "out"),
        "--outputFormat",
        "json",
    ]
    assert cli.main([*args, "--types", "Article", "--lang", "de"], spark) == 0
    records = [
        json.loads(line)
        for content in data_files(tmp_path / "out").values()
        for line in content.splitlines()
    ]
    assert sorted((record["wikiTitle"], record["lang"]) for record in records) == [
        ("Blue_River", "de"),
        ("Green_Lake", "de"),
        ("Lake", "de"),
    ]


def test_invalid_invocations_fail_without_side_effects(spark, tmp_path, capsys):
    input_args = ["--inputPath", write_dump(tmp_path, [MALFORMED_RECORD])]
    output_args = ["--outputPath", str(tmp_path / "out")]
    files_before = data_files(tmp_path)
    for args, exit_code, message in [
        (input_args, 2, "usage:"),
        (output_args, 2, "usage:"),
        ([*input_args, *output_args, "--outputFormat", "csv"], 2, "csv"),
        ([*input_args, "--outputPath", str(tmp_path)], 1, "already exists"),
        (["--inputPath", str(tmp_path / "absent"), *output_args], 1, "absent"),
        (
            [*input_args, *output_args, "--quarantinePath", str(tmp_path / "out/bad")],
            1,
            "outside the article table",
        ),
        ([*input_args, *output_args], 1, "invalid page"),
    ]:
        assert cli.main(args, spark) == exit_code
        assert message in capsys.readouterr().err
    assert data_files(tmp_path) == files_before and not (tmp_path / "out").exists()
    with pytest.raises(ValueError, match="csv"):
        convert_dump(spark, "absent", "out", output_format="csv")


def test_converted_table_supports_partition_pruning_and_link_resolution(
    spark, tmp_path
):
    convert_dump(spark, write_dump(tmp_path, VALID_RECORDS), str(tmp_path / "out"))
    articles_df = read_articles(spark, str(tmp_path / "out"))
    assert "PartitionFilters: [isnotnull(type" in get_executed_plan(
        articles_df.filter("type = 'Redirect'")
    )
    edges_df = resolved_edges(
        records_to_article_table(articles_df, xxhash64("lang", "wikiTitle"))
    )
    assert list(map(tuple, edges_df.collect())) == [
        ("en", "Blue_River", "Green_Lake", 1, 1, 0)
    ]
