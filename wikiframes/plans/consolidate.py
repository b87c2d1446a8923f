"""Consolidate overlapping, unevenly sized and corrupt dump files into one deduplicated dump per language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wikiframes.operators.pages import page_fields
from wikiframes.operators.relational import first_per_group, with_position
from wikiframes.sources.dump import Dump
from wikiframes.sources.files import draft_beside, check_path_not_exists
from wikiframes.sources.workspace import frees_work_tables, materialize

_HEADER = "<mediawiki>"
_FOOTER = "</mediawiki>"
_PAGE_KEYS = ["lang", "page_id"]
_PARTITION_KEYS = ["lang", "part_no"]


@frees_work_tables
def consolidate(
    dump: Dump, output_path: str, quarantine_path: str, pages_per_part: int = 1000
) -> DataFrame:
    """Write deduplicated pages, sorted by id, to bzip2 dumps under ``lang=<code>/part_no=<n>`` and read them back.

    Each page's last record, ordered by file name and position in the file, is copied verbatim. Records that are
    invalid or have no id are quarantined with a ``reason``. Both outputs are published only if the record counts
    reconcile. Returns ``(lang, page_id, part_no, page_xml)``.
    """
    spark = dump.spark
    for path in (output_path, quarantine_path):
        check_path_not_exists(spark, path)
    records = page_fields(dump.placed_records(), "keep", with_id=True).selectExpr(
        *_PAGE_KEYS,
        "file_name",
        "place AS place_in_file",
        "page_xml",
        "coalesce(error, if(page_id IS NULL, 'bad_id', NULL)) AS reason",
    )
    records = materialize(records)
    valid_records = records.filter("reason IS NULL")
    ranked_pages = with_position(
        valid_records.groupBy(*_PAGE_KEYS).count(), "lang", "page_id"
    )
    page_partitions = ranked_pages.selectExpr(
        *_PAGE_KEYS, f"int(position DIV {pages_per_part}) AS part_no"
    )
    deduplicated = first_per_group(
        valid_records, _PAGE_KEYS, "file_name DESC, place_in_file DESC"
    ).join(page_partitions, _PAGE_KEYS)

    with draft_beside(spark, output_path) as staged_output, draft_beside(
        spark, quarantine_path
    ) as staged_quarantine:
        _write_parts(
            deduplicated,
            page_partitions.select(*_PARTITION_KEYS).distinct(),
            staged_output.path,
        )
        invalid_records = records.filter("reason IS NOT NULL").select(
            "file_name", "lang", "page_xml", "reason"
        )
        invalid_records.write.parquet(staged_quarantine.path)
        written_count = Dump(spark, staged_output.path, lang=None).records().count()
        superseded_count = ranked_pages.agg(F.sum(col("count") - 1)).first()[0] or 0
        quarantined_count = (
            spark.read.schema(invalid_records.schema)
            .parquet(staged_quarantine.path)
            .count()
        )
        if written_count + superseded_count + quarantined_count != records.count():
            raise RuntimeError(
                f"{written_count} kept, {superseded_count} superseded and {quarantined_count} quarantined do not add up"
            )
        staged_quarantine.move(
            staged_quarantine.path, staged_quarantine.qualified(quarantine_path)
        )
        staged_output.move(staged_output.path, staged_output.qualified(output_path))

    written_pages = page_fields(
        Dump(spark, output_path, lang=None).placed_records(), with_id=True
    )
    return written_pages.selectExpr(
        *_PAGE_KEYS,
        "int(regexp_extract(path, '/part_no=([0-9]+)/[^/]*$')) AS part_no",
        "page_xml",
    )


def _write_parts(pages: DataFrame, partitions: DataFrame, path: str) -> None:
    root_tags = partitions.selectExpr(
        *_PARTITION_KEYS,
        f"stack(2, 0, '{_HEADER}', 2, '{_FOOTER}') AS (section, page_xml)",
        "0L AS page_id",
    )
    lines = pages.selectExpr(
        *_PARTITION_KEYS, "1 AS section", "page_xml", "page_id"
    ).unionByName(root_tags)
    sorted_lines = lines.repartition(*_PARTITION_KEYS).sortWithinPartitions(
        *_PARTITION_KEYS, "section", "page_id"
    )
    sorted_lines.select(*_PARTITION_KEYS, "page_xml").write.partitionBy(
        *_PARTITION_KEYS
    ).text(path, compression="bzip2")
