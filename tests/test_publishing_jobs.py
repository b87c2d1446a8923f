"""Test the jobs that publish cleaned dumps, resolved links and mentions against Python reference implementations."""

import bz2
from collections import Counter, defaultdict
from xml.etree import ElementTree

from tests.awkward import build_dump_xml, page_xml
from tests.naive.graphs import Graph, get_links
from tests.support import assert_rows, collect_rows, table
from tests.test_conversion_jobs import scan_dump_records
from wikiframes import Dump
from wikiframes.plans.consolidate import consolidate
from wikiframes.queries import analysis, conversion, upkeep


def test_consolidation_keeps_last_record_per_page(spark, folder):
    last_records, page_counts = {}, Counter()
    for row in filter(lambda row: not row["error"], scan_dump_records(folder)):
        if (
            page_id := ElementTree.fromstring(row["page_xml"]).findtext("id", "")
        ).isdigit():
            last_records[row["lang"], int(page_id)] = {**row, "page_id": int(page_id)}
    for lang, page_id in sorted(last_records):
        last_records[lang, page_id]["part_no"] = page_counts[lang] // 1000
        page_counts[lang] += 1
    assert_rows(conversion.consolidate_dump_files(spark, folder), last_records.values())


def test_consolidation_writes_full_well_formed_parts_and_is_idempotent(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    pages = [
        page_xml("A", 0, "a\r\nb").replace("<id>5<", f"<id>{7 * i % 25}<")
        for i in range(30)
    ]
    (tmp_path / "a.xml").write_text(build_dump_xml(pages))
    first_run_df = consolidate(
        Dump(spark, str(tmp_path / "a.xml")),
        str(tmp_path / "one"),
        str(tmp_path / "bad"),
        10,
    )
    parts = [
        ElementTree.fromstring(bz2.decompress(file.read_bytes()))
        for file in sorted(tmp_path.rglob("*.bz2"))
    ]
    ids = [[int(page.findtext("id")) for page in part] for part in parts]
    assert ids == [list(range(0, 10)), list(range(10, 20)), list(range(20, 25))]
    second_run_df = consolidate(
        Dump(spark, str(tmp_path / "one"), None),
        str(tmp_path / "two"),
        str(tmp_path / "none"),
        10,
    )
    assert_rows(second_run_df, collect_rows(first_run_df))


def test_published_links_resolve_to_final_redirect_targets(spark, folder):
    pages = Graph(table(folder, "wiki_articles")).pages

    def resolve_link(lang, link):
        page = pages.get((lang, link["id"]))
        for _ in pages:
            if not page or page["redirect"] is None:
                break
            page = pages.get((lang, page["redirect"]))
        if not page or page["redirect"] is not None:
            return {**link, "target_id": None}
        return {**link, "id": page["wiki_title"], "target_id": page["article_id"]}

    def build_expected_row(row):
        links = row["links"] and [
            paragraph_links
            and [link and resolve_link(row["lang"], link) for link in paragraph_links]
            for paragraph_links in row["links"]
        ]
        link_pairs = list(zip(get_links(row), get_links({"links": links})))
        redirected_count = sum(
            before["id"] != after["id"] for before, after in link_pairs
        )
        unresolved_count = sum(after["target_id"] is None for _, after in link_pairs)
        return {
            **row,
            "links": links,
            "redirected": redirected_count,
            "unresolved": unresolved_count,
        }

    expected = [
        build_expected_row(row) for row in pages.values() if row["redirect"] is None
    ]
    assert_rows(upkeep.publish_resolved_articles(spark, folder), expected)


def test_entity_mentions(spark, folder):
    def find_mentions(row):
        targets_by_anchor = defaultdict(set)
        for anchor, target in [
            (row["title"], row["wiki_title"]),
            *((link["anchor"], link["id"]) for link in get_links(row)),
        ]:
            if anchor and target:
                targets_by_anchor[anchor].add(target)
        unambiguous_anchors = sorted(
            (
                anchor
                for anchor in targets_by_anchor
                if len(targets_by_anchor[anchor]) == 1
            ),
            key=len,
            reverse=True,
        )
        for paragraph_no, text in enumerate(row["paragraphs"] or []):
            spans = [
                (link["start"], link["end"])
                for link in get_links(
                    {"links": (row["links"] or [])[paragraph_no:][:1]}
                )
            ]
            spans, last_match_end = [span for span in spans if None not in span], 0
            for start in range(len(text or "")):
                for anchor in (
                    unambiguous_anchors
                    if start >= last_match_end
                    and not text[max(start - 1, 0) : start].isalnum()
                    else ()
                ):
                    end = start + len(anchor)
                    if (
                        not text.startswith(anchor, start)
                        or text[end : end + 1].isalnum()
                    ):
                        continue
                    if not any(
                        max(start, span_start) < min(end, span_end)
                        for span_start, span_end in spans
                    ):
                        mention = {
                            "paragraph_no": paragraph_no,
                            "start": start,
                            "end": end,
                            "anchor": anchor,
                        }
                        yield {**row, **mention, "id": min(targets_by_anchor[anchor])}
                        last_match_end = end
                        break

    articles = [
        row
        for row in Graph(table(folder, "wiki_articles")).pages.values()
        if row["page_type"] == "Article"
    ]
    expected = [mention for row in articles for mention in find_mentions(row)]
    assert_rows(analysis.annotate_entity_mentions(spark, folder), expected)
