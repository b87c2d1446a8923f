"""Test the markup jobs against pure Python reference implementations."""

import re
from collections import defaultdict

from tests.naive import markup as naive
from tests.support import assert_rows, read_last_report, collect_rows, table, load_wiki
from wikiframes.queries import markup


def flat_map_pages(folder, extract_rows):
    return [
        {**page, **row}
        for page in table(folder, "wiki_pages")
        for row in extract_rows(page)
    ]


def add_row_index(index_col, rows):
    return [{index_col: i, **row} for i, row in enumerate(rows)]


def test_article_records(spark, folder):
    wiki = load_wiki(folder)
    assert_rows(
        markup.article_records_from_markup(spark, folder),
        flat_map_pages(folder, lambda page: [wiki.article(**page)]),
    )


def test_paragraphs(spark, folder):
    wiki = load_wiki(folder)

    def expected_paragraphs(page):
        return add_row_index(
            "paragraph_no",
            [
                {"paragraph": text}
                for text, _ in wiki.blocks(page["lang"], page["text"])
            ],
        )

    assert_rows(
        markup.extract_paragraphs(spark, folder),
        flat_map_pages(folder, expected_paragraphs),
    )


def test_paragraph_links(spark, folder):
    wiki = load_wiki(folder)

    def expected_links(page):
        blocks = enumerate(wiki.blocks(page["lang"], page["text"]))
        return add_row_index(
            "link_no",
            [
                {"paragraph_no": i, "paragraph": text, **link}
                for i, (text, links) in blocks
                for link in links
            ],
        )

    assert_rows(
        markup.extract_paragraph_links(spark, folder),
        flat_map_pages(folder, expected_links),
    )


def test_categories(spark, folder):
    wiki = load_wiki(folder)
    expected = flat_map_pages(
        folder,
        lambda page: add_row_index(
            "category_no", wiki.categories(page["lang"], page["text"])
        ),
    )
    assert_rows(markup.extract_categories(spark, folder), expected)


def test_external_links(spark, folder):
    expected = flat_map_pages(
        folder,
        lambda page: add_row_index("link_no", naive.external_links(page["text"])),
    )
    assert_rows(markup.extract_external_links(spark, folder), expected)


def test_highlights(spark, folder):
    def expected_highlights(page):
        return add_row_index(
            "highlight_no",
            [{"highlight": text} for text in naive.extract_highlights(page["text"])],
        )

    assert_rows(
        markup.extract_highlights(spark, folder),
        flat_map_pages(folder, expected_highlights),
    )


def test_redirects(spark, folder):
    wiki = load_wiki(folder)

    def expected_redirects(page):
        target = wiki.redirect(page["lang"], page["text"])
        return (
            [{"wiki_title": page["title"].replace(" ", "_"), "redirect": target}]
            if target
            else []
        )

    assert_rows(
        markup.extract_redirects(spark, folder),
        flat_map_pages(folder, expected_redirects),
    )


def test_warnings_are_counted_and_reported(spark, folder, capsys):
    def expected_warnings(page):
        braces, brackets = naive.count_unmatched_brackets(page["text"])
        return [
            {
                "stray_braces": braces,
                "stray_brackets": brackets,
                "warning": braces + brackets > 0,
            }
        ]

    expected = flat_map_pages(folder, expected_warnings)
    assert_rows(markup.markup_warnings(spark, folder), expected)
    assert read_last_report(capsys)["warnings"] == sum(
        row["warning"] for row in expected
    )


def test_content_types(spark, folder):
    wiki = load_wiki(folder)

    def expected_types(page):
        page_type = wiki.content_type(
            page["lang"], page["title"], page["ns"], page["text"]
        )
        return [
            {
                "base_type": wiki.labels.get(page["ns"], "Unknown"),
                "page_type": page_type,
            }
        ]

    assert_rows(
        markup.content_page_type(spark, folder), flat_map_pages(folder, expected_types)
    )


def test_template_usage(spark, folder):
    pages = table(folder, "wiki_pages")
    page_ids_by_template = defaultdict(list)
    for page in pages:
        for name in naive.extract_template_names(page["text"]):
            page_ids_by_template[page["lang"], name].append(page["page_id"])
    defined = {
        (page["lang"], page["title"].partition(":")[2])
        for page in pages
        if page["ns"] == 10
    }
    expected = [
        {
            "lang": lang,
            "template": name,
            "calls": len(ids),
            "pages": len(set(ids)),
            "has_page": (lang, name) in defined,
        }
        for (lang, name), ids in page_ids_by_template.items()
    ]
    assert_rows(markup.template_usage(spark, folder), expected)


def test_infobox_fields(spark, folder):
    def expected_fields(page):
        return [
            {
                "box_no": box_no,
                "infobox": infobox,
                "field_name": name,
                "field_value": value,
            }
            for box_no, (infobox, fields) in enumerate(
                naive.extract_infoboxes(page["text"])
            )
            for name, value in fields.items()
        ]

    assert_rows(
        markup.infobox_fields(spark, folder), flat_map_pages(folder, expected_fields)
    )


def test_section_outline(spark, folder):
    def expected_outline(page):
        rows = [
            {
                "level": level,
                "heading": heading,
                "characters": len("\n".join(lines).strip(naive.WHITESPACE)),
            }
            for level, heading, lines in naive.extract_sections(page["text"])
        ]
        return add_row_index("section_no", rows)

    assert_rows(
        markup.section_outline(spark, folder), flat_map_pages(folder, expected_outline)
    )


def test_cited_sources(spark, folder):
    def expected_sources(page):
        sources = {}
        for ref_no, ref in enumerate(
            token
            for token in naive.tokenize_hidden(page["text"])
            if token.startswith("<ref")
        ):
            name = (
                ref.partition(">")[0].partition('name="')[2].partition('"')[0] or None
            )
            row = sources.setdefault(
                name or ref_no,
                {"first_ref_no": ref_no, "ref_name": name, "citations": 0},
            )
            url_match = re.search(r"https?://[^\s|\[\]{}<>]+", ref)
            row.update(
                citations=row["citations"] + 1,
                url=row.get("url") or (url_match and url_match[0]),
            )
        return sources.values()

    assert_rows(
        markup.cited_sources(spark, folder).drop("host"),
        flat_map_pages(folder, expected_sources),
    )


def test_approx_size_quantiles_are_within_rank_error_bounds(spark, folder):
    labels = load_wiki(folder).labels
    sizes_by_group = defaultdict(list)
    for page in table(folder, "wiki_pages"):
        if page["text"] is not None:
            sizes_by_group[page["lang"], labels.get(page["ns"], "Unknown")].append(
                len(page["text"].encode())
            )
    rows = collect_rows(markup.approx_page_size_quantiles(spark, folder))
    assert len(rows) == len(sizes_by_group)
    for row in rows:
        sorted_sizes = sorted(sizes_by_group[row["lang"], row["ns_label"]])
        assert (row["pages"], row["largest"]) == (len(sorted_sizes), sorted_sizes[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [
                rank for rank, size in enumerate(sorted_sizes, 1) if size == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(sorted_sizes)) for rank in ranks)
                <= 0.005 * len(sorted_sizes) + 1
            )


def map_nullable(values, transform):
    return values and [None if value is None else transform(value) for value in values]


def normalize_links(raw_links, to_id=naive.link_id):
    return map_nullable(
        raw_links,
        lambda raw: naive.link(
            raw["anchor"],
            raw["target"] and to_id(raw["target"]),
            raw["start"],
            raw["end"],
        ),
    )


def test_link_records(spark, folder):
    expected = [
        {
            "parse_id": page["parse_id"],
            "links": map_nullable(
                page["blocks"], lambda block: normalize_links(block["links"])
            ),
            "categories": normalize_links(page["categories"]),
            "external_links": normalize_links(page["external_links"], str),
        }
        for page in table(folder, "parsed_pages")
    ]
    assert_rows(markup.link_records(spark, folder), expected)


def test_assembled_records(spark, folder):
    labels = load_wiki(folder).labels

    def expected_record(page):
        non_empty_blocks = page["blocks"] and [
            block
            for block in page["blocks"]
            if block and (block["paragraph"] or "").strip(naive.WHITESPACE)
        ]
        paragraphs = map_nullable(non_empty_blocks, lambda block: block["paragraph"])
        links = map_nullable(
            non_empty_blocks, lambda block: normalize_links(block["links"])
        )
        base_type = page["parser_type"]
        base_type = (
            labels.get(page["ns"], base_type)
            if base_type in ("Unknown", "Help")
            else base_type
        )
        return {
            **page,
            "categories": normalize_links(page["categories"]),
            "externalLinks": normalize_links(page["external_links"], str),
            "integerNamespace": page["ns"],
            "links": links,
            "paragraphs": paragraphs,
            "redirect": page["redirect"] or None,
            "timestamp": None,
            "wikiTitle": page["title"].replace(" ", "_"),
            "type": naive.correct_page_type(
                base_type, page["redirect"], paragraphs, links
            ),
        }

    assert_rows(
        markup.assemble_article_records(spark, folder),
        map(expected_record, table(folder, "parsed_pages")),
    )
