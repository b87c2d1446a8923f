"""Test the conversion and maintenance jobs against pure Python reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pytest

from tests import awkward
from tests.naive import dumps
from tests.naive.graphs import get_links
from tests.naive.markup import count_unmatched_brackets
from tests.support import assert_rows, read_last_report, collect_rows, table, load_wiki
from wikiframes import ARTICLE
from wikiframes.queries import conversion, streams, upkeep


def scan_dump_records(folder):
    """Return all records in the folder's dump files, ordered by file name and position in the file."""
    return [
        {
            "file_name": file["file_name"],
            "lang": file["lang"],
            "page_xml": xml,
            "closed": closed,
            "error": dumps.error(xml),
        }
        for file in sorted(
            table(folder, "dump_files"), key=lambda file: file["file_name"]
        )
        for xml, closed in dumps.records(file)
    ]


def convert_records(folder, records, labels=None, lang=None):
    wiki = load_wiki(folder)
    pages = [
        {**dumps.parse_fields(row["page_xml"]), "lang": lang or row["lang"]}
        for row in records
        if not row["error"]
    ]
    return [
        wiki.article(**page)
        for page in pages
        if not labels or wiki.labels.get(page["ns"], "Unknown") in labels
    ]


def count_articles_and_redirects(articles):
    return {
        "articles": len(articles),
        "redirects": sum(row["redirect"] is not None for row in articles),
    }


def numbered_records(folder):
    rows_by_id = {row["record_id"]: row for row in table(folder, "dump_records")}
    return [
        {**row, "error": dumps.error(row["page_xml"])} for row in rows_by_id.values()
    ]


def pages_after_changes(folder):
    pages_by_id = {
        page["page_id"]: {**page, "rev_id": None}
        for page in table(folder, "wiki_pages")
    }
    for revision in sorted(
        table(folder, "page_revisions"),
        key=lambda row: (row["saved_at"], row["rev_id"]),
    ):
        pages_by_id[revision["page_id"]] = revision
    return [
        page for page in pages_by_id.values() if page.get("change_kind") != "delete"
    ]


def test_dump_scan(spark, folder):
    assert_rows(conversion.dump_scan(spark, folder), scan_dump_records(folder))


def test_file_health(spark, folder):
    def expected_health(file):
        records = dumps.records(file)
        status_counts = Counter(
            (dumps.error(xml) or "valid") if closed else "unclosed"
            for xml, closed in records
        )
        return {
            **file,
            **{
                status: status_counts[status]
                for status in ("valid", "unclosed", "bad_xml", "bad_namespace")
            },
            "packing": {b"\x1f\x8b": "gzip", b"BZ": "bzip2"}.get(
                file["file_bytes"][:2], "plain"
            ),
            "xml_bytes": sum(len(xml.encode()) for xml, _ in records),
        }

    assert_rows(
        conversion.dump_file_health(spark, folder),
        map(expected_health, table(folder, "dump_files")),
    )


def test_page_fields(spark, folder):
    labels = load_wiki(folder).labels
    pages = [
        {**row, **dumps.parse_fields(row["page_xml"])}
        for row in numbered_records(folder)
        if not row["error"]
    ]
    for page in pages:
        page.update(
            wiki_title=page["title"].replace(" ", "_"),
            ns_label=labels.get(page["ns"], "Unknown"),
        )
    assert_rows(conversion.page_fields(spark, folder), pages)


def test_revision_rows(spark, folder):
    def parse_timestamp(text):
        try:
            return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            return None

    expected = [
        {
            "record_id": row["record_id"],
            "revision_no": revision_no,
            "title": dumps.parse_fields(row["page_xml"])["title"],
            "revision_id": (
                int(revision.findtext("id"))
                if revision.findtext("id", "").isdigit()
                else None
            ),
            "saved_at": parse_timestamp(revision.findtext("timestamp", "")),
            "editor": revision.findtext("contributor/username"),
            "text": dumps.extract_text(revision, "text"),
        }
        for row in numbered_records(folder)
        if not row["error"]
        for revision_no, revision in enumerate(
            ElementTree.fromstring(row["page_xml"]).findall("revision")
        )
    ]
    assert_rows(conversion.dump_revision_rows(spark, folder), expected)


def test_namespace_statistics(spark, folder):
    pages_by_namespace = defaultdict(list)
    for row in scan_dump_records(folder):
        if not row["error"]:
            page = dumps.parse_fields(row["page_xml"])
            pages_by_namespace[row["lang"], page["ns"]].append(page)
    expected = [
        {
            "lang": lang,
            "ns": ns,
            "ns_label": load_wiki(folder).labels.get(ns, "Unknown"),
            "pages": len(pages),
            "titles": len({page["title"] for page in pages}),
            "characters": sum(len(page["text"]) for page in pages),
            "longest": max(len(page["text"]) for page in pages),
            "empty_pages": sum(not page["text"] for page in pages),
        }
        for (lang, ns), pages in pages_by_namespace.items()
    ]
    assert_rows(conversion.namespace_census(spark, folder), expected)


@pytest.mark.parametrize(
    "job", [conversion.convert_dump_parquet, conversion.convert_dump_json]
)
def test_full_conversion(spark, folder, job):
    articles_df = job(spark, folder)
    assert articles_df.schema == ARTICLE
    assert_rows(articles_df, convert_records(folder, scan_dump_records(folder)))


def test_streaming_conversion(spark, folder):
    assert_rows(
        streams.stream_convert_dump_files(spark, folder),
        convert_records(folder, scan_dump_records(folder)),
    )


def test_conversion_filters_by_type(spark, folder):
    expected = convert_records(
        folder, scan_dump_records(folder), {"Article", "Category", "Gadget"}
    )
    assert_rows(conversion.convert_dump_selected_types(spark, folder), expected)


def test_conversion_with_record_limit(spark, folder):
    assert_rows(
        conversion.convert_dump_with_limit(spark, folder),
        convert_records(folder, scan_dump_records(folder)[:1000], {"Article"}),
    )


def test_record_limit_spans_multiple_files(spark, tmp_path):
    def make_dump_file(name, count):
        pages = [
            awkward.page_xml(f"{name} {i}", "bad" if i % 100 == 7 else 0, "text")
            for i in range(count)
        ]
        return {
            "file_name": name,
            "lang": "en",
            "file_bytes": awkward.build_dump_xml(pages).encode(),
        }

    files = [
        make_dump_file("c.xml", 50),
        make_dump_file("b.xml", 700),
        make_dump_file("a.xml", 400),
    ]
    folder = awkward.write_data_folder(
        tmp_path, dump_files=files, namespace_labels=[{"ns": 0, "ns_label": "Article"}]
    )
    records_read = {"a.xml": 400, "b.xml": 600}
    expected = {
        f"{name} {i}"
        for name, count in records_read.items()
        for i in range(count)
        if i % 100 != 7
    }
    assert sorted(
        row["title"]
        for row in collect_rows(conversion.convert_dump_with_limit(spark, folder))
    ) == sorted(expected)


def test_event_log(spark, folder, capsys):
    wiki, expected = load_wiki(folder), []
    for row in filter(lambda row: not row["error"], scan_dump_records(folder)):
        page = {**dumps.parse_fields(row["page_xml"]), "lang": row["lang"]}
        entry = {**row, **wiki.article(**page)}
        if any(count_unmatched_brackets(page["text"])):
            expected.append({**entry, "event": "broken_markup", "level": "WARN"})
        if entry["type"] != wiki.content_type(**page):
            expected.append(
                {**entry, "event": f"to_{entry['type'].lower()}", "level": "INFO"}
            )
    assert_rows(conversion.conversion_event_log(spark, folder), expected)
    assert (
        read_last_report(capsys).items()
        >= Counter(row["event"] for row in expected).items()
    )


def test_strict_conversion(spark, folder):
    def expected_outcome(lang):
        records = [row for row in scan_dump_records(folder) if row["lang"] == lang]
        if any(row["error"] for row in records):
            return {
                "lang": lang,
                "outcome": "failed",
                **count_articles_and_redirects([]),
            }
        return {
            "lang": lang,
            "outcome": "written",
            **count_articles_and_redirects(
                convert_records(folder, records, {"Article"})
            ),
        }

    languages = {file["lang"] for file in table(folder, "dump_files")}
    assert_rows(
        conversion.convert_dump_strict(spark, folder), map(expected_outcome, languages)
    )


def test_entry_point_calls(spark, folder):
    records = scan_dump_records(folder)
    outputs_by_call = {
        "defaults": ("parquet", "en", convert_records(folder, records, lang="en")),
        "json_de": (
            "json",
            "de",
            convert_records(folder, records, {"Article", "Category"}, "de"),
        ),
        "trial": ("parquet", "en", convert_records(folder, records[:1000], lang="en")),
    }
    expected = [
        {
            "call_name": name,
            "wrote": True,
            "output_format": output_format,
            "lang": lang,
            **count_articles_and_redirects(articles),
        }
        for name, (output_format, lang, articles) in outputs_by_call.items()
    ]
    for name in ("existing_output", "no_input", "no_output", "csv"):
        expected.append(defaultdict(lambda: None, call_name=name, wrote=False))
    assert_rows(conversion.convert_dump_entry_point(spark, folder), expected)


def test_restarted_conversion(spark, folder):
    records_by_file = {file["file_name"]: [] for file in table(folder, "dump_files")}
    for row in scan_dump_records(folder):
        records_by_file[row["file_name"]].append(row)
    expected = [
        {
            "file_name": name,
            **count_articles_and_redirects(convert_records(folder, records)),
            "invalid_pages": sum(bool(row["error"]) for row in records),
        }
        for name, records in records_by_file.items()
    ]
    assert_rows(conversion.convert_dump_restart(spark, folder), expected)


def test_every_record_is_converted_or_quarantined(spark, folder):
    def expected_row(row):
        article = {} if row["error"] else convert_records(folder, [row])[0]
        return defaultdict(
            lambda: None, {**row, **article, "status": row["error"] or "converted"}
        )

    assert_rows(
        conversion.convert_records_with_quarantine(spark, folder),
        map(expected_row, numbered_records(folder)),
    )


def test_upserted_table_matches_full_conversion(spark, folder):
    wiki = load_wiki(folder)
    assert_rows(
        upkeep.upsert_article_table(spark, folder),
        [page | wiki.article(**page) for page in pages_after_changes(folder)],
    )


def test_streaming_redirects_match_final_snapshot(spark, folder):
    wiki = load_wiki(folder)
    pages = [
        {
            **page,
            "wiki_title": page["title"].replace(" ", "_"),
            "redirect": wiki.redirect(page["lang"], page["text"]),
        }
        for page in pages_after_changes(folder)
    ]
    assert_rows(
        streams.stream_redirect_table(spark, folder),
        [page for page in pages if page["redirect"]],
    )


def test_compaction_keeps_all_rows_in_one_file_per_type(spark, folder):
    expected = defaultdict(Counter)
    for row in table(folder, "wiki_articles"):
        paragraph_count = sum(text is not None for text in row["paragraphs"] or [])
        expected[row["page_type"]].update(
            articles=1, paragraphs=paragraph_count, links=len(get_links(row))
        )
    report_df = upkeep.compact_article_table(spark, folder)
    assert_rows(
        report_df.drop("files_before"),
        [
            {"page_type": name, "files_after": 1, **totals}
            for name, totals in expected.items()
        ],
    )
    lang_count_by_type = Counter(
        page_type
        for page_type, _ in {
            (row["page_type"], row["lang"]) for row in table(folder, "wiki_articles")
        }
    )
    assert all(
        row["files_before"] >= lang_count_by_type[row["page_type"]]
        for row in collect_rows(report_df)
    )
