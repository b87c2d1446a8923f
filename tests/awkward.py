"""Generate a small synthetic wiki dataset covering the data quality issues that the jobs must handle.

It deliberately includes malformed XML and markup, nulls at every nesting level, duplicates, ties, skewed keys,
long chains and cycles.
"""

import bz2
import gzip
import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiframes.sources.tables import SCHEMAS
from wikiframes.vocabulary import DEFAULT_VOCABULARY

LANGS = ["en", "en", "en", "de", "es", "it"]
SAMPLE_WORDS = "river valley comet orbit the railway station treaty Été 😀 x2 über blue lake north old".split()
MARKUP_FRAGMENTS = [
    *[
        "{{",
        "}}",
        "{",
        "}",
        "[[",
        "]]",
        "[",
        "]",
        "|",
        "=",
        "''",
        "'''",
        "''''",
        "'''''",
        "'",
        ":",
        "#",
        "<",
        ">",
    ],
    *[
        "\n",
        "\n",
        "\n\n",
        "\n \t\n",
        "\n* ",
        "\n#: ",
        "\n; ",
        "\n== H ==\n",
        "\n=\n",
        "\n{| c\n",
        "\n|}",
        " ",
        " ",
        "\t",
    ],
    *[
        "<!--",
        "-->",
        "<ref>",
        "</ref>",
        '<ref name="a" />',
        '<ref name="a/b">',
        "<references/>",
        "<br />",
        "</b>",
    ],
    *[
        "<nowiki>",
        "</nowiki>",
        "<nowiki>[[N]] ''&amp;''</nowiki>",
        "&amp;",
        "&lt;",
        "&amp;lt;",
        "&nbsp;",
        "&",
        "__TOC__",
    ],
    *[
        "[[Blue lake]]",
        "[[ :Old river#top | old ]]",
        "[[A|''b'']]",
        "[[#here]]",
        "[[A|]]",
        "[[A|\tb\t]]",
        "[[A &amp; B]]",
    ],
    *[
        "[[Category:Lakes|k]]",
        "[[kategorie: See #x]]",
        "[[CATEGORÍA:Río]]",
        "[[:Category:X]]",
        "[[File:a.png|see [[A]]]]",
    ],
    *[
        "[http://a.example/x?y=1 the ''site'']",
        "[//b.example]",
        "[HTTP://c.example c]",
        "http://d.example",
    ],
    *[
        "{{dab}}",
        "{{ BEGRIFFSKLÄRUNG |x}}",
        "{{dabble}}",
        "{{cite_web|a={{b}}}}",
        "{{#if:x}}",
        "{{{1|d}}}",
    ],
    *[
        "{{Infobox lake|a=1|b = [[C|d=e]] {{f|g=h}}|a=2|=3|x|c=}}",
        "{{ infobox\n|k=",
        "may refer to",
        *SAMPLE_WORDS,
    ],
    *["﷐", "﷖﷢", "﷘", "[[A﷗<nowiki>y</nowiki>|'' b '']]", "{{x﷑}}"],
    "[//e.example \t]",
]
TEXT_PREFIXES = [
    "",
    "",
    "",
    "",
    "#REDIRECT [[Blue lake]]",
    "\n#redirección: [[ :Río#a|b]]",
    "#WEITERLEITUNG[[#a]]",
]


def markup(rng):
    return rng.choice(TEXT_PREFIXES) + "".join(
        rng.choices(MARKUP_FRAGMENTS, k=rng.choice([0, 1, 3, 8, 20, 50]))
    )


def random_title(rng):
    return " ".join(rng.choices(SAMPLE_WORDS, k=rng.randint(1, 3))) + rng.choice(
        ["", "", "", " (film)", " (Disambiguation)"]
    )


def page(rng):
    return {
        "lang": rng.choice(LANGS),
        "title": random_title(rng),
        "ns": rng.choice([0, 0, 0, 0, 1, 10, 12, 14, 2300]),
    }


def randomly_null(rng, value, null_rate=0.08):
    return None if rng.random() < null_rate else value


def page_xml(name, ns, *texts, attributes=""):
    revisions = "".join(
        f"<revision><id>{rev_id}</id><timestamp>2024-01-31T09:05:0{rev_id}Z</timestamp>"
        f"<contributor><username>A &amp; B</username><id>77</id></contributor>"
        f'<text xml:space="preserve">{escape(text)}</text></revision>'
        for rev_id, text in enumerate(texts)
    )
    return f"<page{attributes}>\n<title>{escape(name)}</title><ns>{ns}</ns><id>5</id>{revisions}\n</page>"


def random_page_record(rng, corruption_rate):
    fields = page(rng)
    texts = [markup(rng) for _ in range(rng.choice([0, 1, 1, 1, 3]))]
    xml = page_xml(
        fields["title"],
        fields["ns"],
        *texts,
        attributes=rng.choice(["", ' lang="x"', "\n"]),
    )
    replacements = [
        ("<title>", "<title> "),
        ("title>", "other>"),
        ("<ns>", "<ns>+0"),
        ("<id>0", "<id> 0"),
        ("T09", " 09"),
        ("-01-31", "-02-31"),
        ("username>", "ip>"),
        ("<id>5", "<pagelang>de</pagelang><pag/><id>5"),
        ("</title>", '<b a="&gt;">&lt;i&gt;<br/></b></title><title>&#60;2</title>'),
        (
            "</text>",
            "<!-- c --><![CDATA[<b>&lt;]]]></text><text>&lt;ref/&gt;more</text>",
        ),
        ("<id>5<", f"<id>{rng.randrange(20)}</id><id>9<"),
        ("<id>5<", "<id>+5<"),
    ]
    if rng.random() < corruption_rate:
        replacements = [
            ("<ns>", "<ns> "),
            ("<ns>", "<ns>9999999999"),
            ("ns>", "sn>"),
            ("<id>5", "<id>&"),
            ("</page>", "<"),
        ]
    return xml.replace(*rng.choice(replacements)) if rng.random() < 0.6 else xml


def build_dump_xml(records):
    return (
        "<mediawiki>\n<siteinfo><pages>3</pages></siteinfo>\n"
        + "\n".join(records)
        + "\n</mediawiki>\n"
    )


def dump_files(rng):
    def generate_dump_bytes(page_count, corruption_rate):
        return build_dump_xml(
            random_page_record(rng, corruption_rate) for _ in range(page_count)
        ).encode()

    multistream_xml = generate_dump_bytes(40, 0.2)
    files = [
        ("b plain+100%[1].xml", "en", b"\n " + generate_dump_bytes(40, 0.2)),
        (
            "a.xml.bz2",
            "en",
            bz2.compress(multistream_xml[:5000]) + bz2.compress(multistream_xml[5000:]),
        ),
        ("clean.xml.gz", "de", gzip.compress(generate_dump_bytes(30, 0))),
        ("_odd:name%3A.xml", "de", generate_dump_bytes(3, 0)),
        ("cut.xml", "es", generate_dump_bytes(10, 0).rpartition(b"</page>")[0]),
        ("empty.xml", "it", generate_dump_bytes(0, 0)),
        ("nothing.xml", "it", b""),
    ]
    return [dict(zip(["file_name", "lang", "file_bytes"], file)) for file in files]


def dump_records(rng):
    xml_records = [
        None,
        "",
        " ",
        page_xml("A", 0, "b") + "junk",
        page_xml("A", 0, "\uffff"),
    ]
    xml_records += [
        page_xml("A", 0, "b") + suffix
        for suffix in ("\n<!-- </page> x -->", "<![CDATA[]]>", "<page/>")
    ]
    xml_records += [
        "<page><ns>0</ns></page >junk",
        "<page><ns>0</ns><title><![CDATA[</page>]]></title></page >\n",
    ]
    xml_records += [random_page_record(rng, 0.2) for _ in range(150)]
    rows = [
        {"record_id": record_id, "lang": rng.choice(LANGS), "page_xml": xml}
        for record_id, xml in enumerate(xml_records)
    ]
    return rows + rows[:10] + [rows[20]] * 40


def wiki_pages(rng):
    rows = [
        {"page_id": page_id, **page(rng), "text": randomly_null(rng, markup(rng))}
        for page_id in range(1500)
    ]
    return [
        *rows,
        {
            "page_id": -1,
            "lang": "en",
            "title": "Template:Cite web",
            "ns": 10,
            "text": "{{a|" * 30 + "}}" * 30,
        },
    ]


def page_revisions(rng):
    start_time = datetime(2025, 3, 15, 12, tzinfo=UTC)
    texts = ["", *[markup(rng) for _ in range(25)]]
    rows = []
    for rev_id in rng.sample(range(10_000), 600):
        saved_at = start_time + timedelta(
            minutes=rng.randrange(0, 1500, 30), seconds=rng.choice([0, 0, 1])
        )
        change_kind = rng.choice(["create", "edit", "edit", "edit", "move", "delete"])
        rows.append(
            {
                "rev_id": rev_id,
                "page_id": 7 if rng.random() < 0.34 else rng.randrange(1470, 1530),
                **page(rng),
                "change_kind": change_kind,
                "saved_at": saved_at,
                "received_at": saved_at
                + timedelta(seconds=rng.choice([0, 3600, 3601, 90_000, 200_000])),
                "editor": rng.choice([None, "Bot", "bot", "Kim"]),
                "text": (
                    None
                    if change_kind == "delete"
                    else randomly_null(rng, rng.choice(texts))
                ),
            }
        )
    return rows + rng.choices(rows, k=60)


def parsed_pages(rng):
    def generate_raw_links():
        targets = [None, "", " : A  b #c", "::x", "#top", "http://a.example/#b c"]
        links = [
            {
                "anchor": randomly_null(rng, "a"),
                "target": rng.choice(targets),
                "start": 1,
                "end": randomly_null(rng, 2),
            }
            for _ in "ab"
        ]
        return randomly_null(
            rng, [randomly_null(rng, link) for link in links[: rng.randrange(3)]]
        )

    lead = "X may refer to"
    texts = [
        None,
        "",
        " \t\x01",
        "\xa0",
        " a ",
        lead.ljust(109),
        lead.ljust(110),
        lead.ljust(108) + "😀",
        lead.upper(),
    ]
    return [
        {
            "parse_id": parse_id,
            **page(rng),
            "redirect": rng.choice([None, "", "T", "T"]),
            "parser_type": rng.choice(
                [
                    "Article",
                    "Disambiguation",
                    "Disambiguation",
                    "Unknown",
                    "Help",
                    "File",
                ]
            ),
            "blocks": randomly_null(
                rng,
                [
                    randomly_null(
                        rng, {"paragraph": text, "links": generate_raw_links()}
                    )
                    for text in rng.sample(texts, parse_id % 4)
                ],
            ),
            "categories": generate_raw_links(),
            "external_links": generate_raw_links(),
            "highlights": randomly_null(rng, [None, "a"][: parse_id % 3]),
        }
        for parse_id in range(300)
    ]


def article(article_id, lang, name, targets=(), **overrides):
    """Build a wiki_articles row with one paragraph that links to the given targets."""
    return {
        "article_id": article_id,
        "lang": lang,
        "title": name,
        "wiki_title": name.replace(" ", "_"),
        "ns": 0,
        "page_type": "Article",
        "redirect": None,
        "paragraphs": ["x"],
        "links": [
            [{"anchor": "x", "id": target, "start": 0, "end": 1} for target in targets]
        ],
        "categories": [],
        "external_links": [],
        "highlights": [],
        **overrides,
    }


def wiki_articles(rng):
    titles = sorted({random_title(rng) for _ in range(70)}) + [
        "Blue Lake",
        "blue lake",
        "BLUE LAKE",
        "old old",
        " ".join(SAMPLE_WORDS),
    ]
    wiki_titles = [title.replace(" ", "_") for title in titles]
    urls = [
        None,
        "mailto:a",
        "//",
        "HTTPS://u:p@WWW.A.example:80/x",
        "http://a.example?q=//b",
        "//www.www.b.example#c",
    ]

    def generate_link(target):
        return randomly_null(
            rng,
            {
                "anchor": rng.choice([None, "", "b", "a"]),
                "id": target,
                "start": 0,
                "end": 0,
            },
        )

    def generate_paragraph(link_count):
        text = " ".join(rng.choices(SAMPLE_WORDS + [f"w{i}" for i in range(60)], k=4))
        links = []
        for _ in range(link_count):
            anchor = rng.choice([*titles[-9:], "", "?"])
            target = rng.choice(
                [
                    wiki_titles[0],
                    rng.choice([None, "", "Gone", "BLUE_lake"]),
                    *rng.choices(wiki_titles, k=3),
                ]
            )
            start = (
                len(text) + 1
                if rng.random() < 0.9
                else rng.choice([-1, 0, 2**31 - 200])
            )
            links.append(
                randomly_null(
                    rng,
                    {
                        "anchor": randomly_null(rng, anchor),
                        "id": target,
                        "start": start,
                        "end": start + len(anchor),
                    },
                )
            )
            text += f" {anchor}, {rng.choice(titles).upper()}"
        return rng.choice([text] * 8 + [None, " \n", "It may refer to"]), randomly_null(
            rng, links
        )

    def generate_categories():
        return [
            generate_link(rng.choice(["", "C0", f"C{rng.randrange(30)}"]))
            for _ in range(rng.choice([0, 1, 2, 4]))
        ]

    rows = []
    for _ in range(260):
        blocks = [
            generate_paragraph(rng.choice([0, 1, 1, 2, 3, 4] * 5 + [60]))
            for _ in range(rng.choice([0, 1, 1, 2, 4]))
        ]
        overrides = {
            "ns": rng.choice([0] * 9 + [4]),
            "page_type": rng.choice(
                ["Article"] * 6
                + ["Disambiguation", "Disambiguation", "Redirect", "a/b =%"]
            ),
            "redirect": randomly_null(rng, rng.choice([*wiki_titles, "Gone"]), 0.75),
            "paragraphs": randomly_null(rng, [text for text, _ in blocks]),
            "links": randomly_null(rng, [links for _, links in blocks]),
            "categories": randomly_null(rng, generate_categories()),
            "external_links": randomly_null(
                rng, [generate_link(url) for url in rng.choices(urls, k=2)]
            ),
            "highlights": randomly_null(
                rng, rng.choices([None, "", 'a "b"', *titles[:3]], k=rng.randrange(3))
            ),
        }
        rows.append(
            article(len(rows), rng.choice(LANGS[:5]), rng.choice(titles), **overrides)
        )
    for i in range(25):
        parents = [
            generate_link(f"C{i + 1}"),
            *(generate_categories() if i > 15 else []),
        ]
        rows.append(
            article(
                len(rows),
                "en",
                f"C{i}",
                ns=14,
                page_type="Category",
                categories=parents,
            )
        )
    for i in range(20):
        rows.append(
            article(
                len(rows), "it", f"R{i}", page_type="Redirect", redirect=f"R{i + 1}"
            )
        )
        rows.append(
            article(
                len(rows),
                "it",
                f"L{i}",
                page_type="Redirect",
                redirect=f"L{(i + 1) % 7}",
            )
        )
        rows.append(article(len(rows), "it", f"P{i}", [f"P{i + 1}", f"P{i - i % 3}"]))
        rows.append(
            article(
                len(rows),
                "it",
                f"S{i}",
                [f"T{target}" for target in range(i % 4, 7 + i % 5)],
            )
        )
    return [
        *rows,
        article(len(rows), "xx", "Alone", wiki_title="alone", paragraphs=[], links=[]),
    ]


def generate_tables():
    rng = random.Random(7)
    tables = {
        generator.__name__: generator(rng)
        for generator in (
            dump_files,
            dump_records,
            wiki_pages,
            page_revisions,
            parsed_pages,
        )
    }
    keywords = [*DEFAULT_VOCABULARY.keywords, ("it", "redirect", "#WEITERLEITUNG")]
    return {
        **tables,
        "wiki_articles": wiki_articles(rng),
        "article_topics": [
            {"article_id": article_id, "topic": rng.choice(["music", "film"])}
            for article_id in range(0, 260, 2)
        ],
        "namespace_labels": [
            {"ns": ns, "ns_label": label}
            for ns, label in DEFAULT_VOCABULARY.namespace_labels
        ],
        "markup_keywords": [
            dict(zip(["lang", "kind", "keyword"], entry)) for entry in keywords
        ],
    }


def write_data_folder(data_dir, **rows):
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
