"""Article table maintenance: format conversion, page type correction and small-file compaction."""

import posixpath
import re
from collections import Counter, defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from wikiframes.operators.classify import correct_types
from wikiframes.sources.articles import read_table, write_partitioned_table
from wikiframes.sources.files import draft_beside, check_path_not_exists
from wikiframes.sources.store import Store, Table, get_source_files
from wikiframes.sources.tables import create_local_dataframe

TARGET_FILE_BYTES = 128 << 20

# Matches the UUID shared by the names of all files from a single Spark write.
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|$")


def json_to_parquet(
    spark: SparkSession,
    json_path: str,
    parquet_path: str,
    schema: StructType,
    partition_column: str,
) -> DataFrame:
    """Copy a JSON Lines table to Parquet with the same partitions, publishing it only if their row counts match."""
    check_path_not_exists(spark, parquet_path)
    source = read_table(spark, json_path, schema, "json")
    with draft_beside(spark, parquet_path) as staging_dir:
        _validate_row_counts(
            source,
            write_partitioned_table(
                source, f"{staging_dir.path}/table", partition_column
            ),
            partition_column,
        )
        staging_dir.move(
            f"{staging_dir.path}/table", staging_dir.qualified(parquet_path)
        )
    return read_table(spark, parquet_path, schema)


def reclassify(store: Store, table: Table) -> None:
    """Apply the redirect and disambiguation type corrections to a table partitioned by type.

    Only the Article and Disambiguation partitions are read, and only files with a corrected row are rewritten.
    """
    (type_column,) = table.folders

    def apply_corrections(df: DataFrame) -> DataFrame:
        corrected = correct_types(df.withColumnRenamed(type_column, "page_type"))
        return corrected.withColumnRenamed("page_type", type_column)

    existing_rows = store.read_with_file(table).withColumn(
        "_stored_type", col(type_column)
    )
    candidates = existing_rows.filter("_stored_type IN ('Article', 'Disambiguation')")
    affected_files = get_source_files(
        apply_corrections(candidates).filter(f"{type_column} != _stored_type")
    )
    if affected_files:
        with store.change() as transaction:
            transaction.replace_files(
                table,
                affected_files,
                apply_corrections(store.read(table, affected_files)),
            )


def compact(store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into files of up to ``target_bytes``. Large files are not rewritten."""
    groups = _plan_compaction_groups(store.file_sizes(table), target_bytes)
    if not groups:
        return
    group_assignments = [
        (file, group_id) for group_id, group in enumerate(groups) for file in group
    ]
    files = [file for file, _ in group_assignments]
    source = store.read_with_file(table, files)
    grouped = source.join(
        create_local_dataframe(
            store.spark, group_assignments, "_file string, _group_no int"
        ),
        "_file",
    )
    with store.change() as transaction:
        transaction.replace_files(
            table, files, grouped.repartitionById(len(groups), "_group_no")
        )
        _validate_row_counts(source, transaction.inserted(table), *table.folders)


def fold(store: Store, table: Table, min_growth: float = 0.5) -> None:
    """Compact a merge-on-read table by replacing all appended rows with its current state.

    Does nothing until the other writes total at least ``min_growth`` times the size of the largest write. This
    keeps the compaction cost proportional to the amount of data appended.
    """
    file_sizes = store.file_sizes(table)
    bytes_per_write = Counter()
    for file, size in file_sizes.items():
        bytes_per_write[_WRITE_ID_PATTERN.search(posixpath.basename(file))[0]] += size
    if len(bytes_per_write) > 1 and bytes_per_write.total() >= (1 + min_growth) * max(
        bytes_per_write.values()
    ):
        with store.change() as transaction:
            transaction.replace_files(table, list(file_sizes), store.read(table))


def file_counts(store: Store, table: Table) -> DataFrame:
    """Count the data ``files`` in each partition of a table partitioned by a single string column."""
    (partition_column,) = table.folders
    counts = defaultdict(int)
    for file in store.file_sizes(table):
        counts[unquote(posixpath.dirname(file).rpartition("=")[2])] += 1
    return create_local_dataframe(
        store.spark, counts.items(), f"{partition_column} string, files int"
    )


def _plan_compaction_groups(
    file_sizes: dict[str, int], target_bytes: int
) -> list[list[str]]:
    """Bin-pack each partition's files into groups of two or more that total at most ``target_bytes``."""
    groups = []
    partition_dir = None
    remaining_bytes = 0
    for file in sorted(
        file_sizes, key=lambda file: (posixpath.dirname(file), file_sizes[file])
    ):
        if (
            posixpath.dirname(file) != partition_dir
            or file_sizes[file] > remaining_bytes
        ):
            partition_dir = posixpath.dirname(file)
            remaining_bytes = target_bytes
            groups.append([])
        groups[-1].append(file)
        remaining_bytes -= file_sizes[file]
    return [group for group in groups if len(group) > 1]


def _validate_row_counts(
    before: DataFrame, after: DataFrame, *partition_columns: str
) -> None:
    deltas = before.selectExpr(*partition_columns, "1 AS lost").union(
        after.selectExpr(*partition_columns, "-1 AS lost")
    )
    mismatch = (
        deltas.groupBy(*partition_columns)
        .agg(expr("sum(lost) AS lost"))
        .filter("lost != 0")
        .first()
    )
    if mismatch is not None:
        raise RuntimeError(f"row counts differ after the rewrite: {mismatch.asDict()}")
