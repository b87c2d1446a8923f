"""Atomic commits to plain Parquet directories, so an interrupted job neither loses nor duplicates rows.

A change writes its new files to a staging directory and lists the files they replace. A single rename commits
the change; its files are then moved into place. If a job stops before the rename, the tables are unchanged. If it
stops afterwards, the next access to the store completes the moves. While moves are in progress, a non-Parquet marker
in each affected directory makes other readers fail rather than miss rows. Replaced files are retained under
``_changes/done`` until the table's owner deletes them. Only one job may use a store at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.types import StructType

from wikiframes.sources.files import Draft, FileSystem, decode_path, literal_path
from wikiframes.sources.tables import create_local_dataframe

_PARALLEL_MOVES = 16
_PENDING_COMMIT_MARKER = "unfinished-change-open-the-store-to-finish-it"

# Maximum number of IDs pushed down to the Parquet reader, which skips files that cannot contain them.
_MAX_PUSHDOWN_IDS = 1000


@dataclass(frozen=True)
class Table:
    """A table in the subdirectory ``name`` of a store, or at its root, partitioned by the columns in ``folders``.

    With ``rows_per_file``, files are clustered by the first column, an integer, and capped at that many rows, which
    bounds the write amplification of replacing a row. A table with ``fold`` is append-only and merge-on-read: that
    function merges stored rows into the current state, and ``maintenance.fold`` compacts the table to that state.
    """

    name: str
    schema: str | StructType
    folders: tuple[str, ...] = ()
    rows_per_file: int | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).names


class Store:
    """A directory of tables that supports multi-table transactions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._storage = FileSystem(spark, root)
        self.root = self._storage.qualified(root)
        self._changes = f"{self.root}/_changes"

    def read(self, table: Table, files: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its files. A table that was never written is empty."""
        df = self.read_with_file(table, files).drop("_file")
        return table.fold(df).select(*table.columns) if table.fold else df

    def read_with_file(
        self, table: Table, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the unmerged rows, with each row's source file, relative to the store root, in ``_file``."""
        self._finish_committed()
        location = posixpath.join(self.root, table.name)
        if files is not None:
            paths = [f"{self.root}/{file}" for file in files]
        else:
            paths = [location] if self._storage.exists(location) else []
        if not paths:
            return create_local_dataframe(self.spark, [], table.schema).withColumn(
                "_file", lit("")
            )
        df = (
            self.spark.read.schema(table.schema)
            .option("basePath", location)
            .parquet(*map(literal_path, paths))
        )
        relative_path = substr(
            decode_path("_metadata.file_path"), lit(len(self.root) + 2)
        )
        return df.withColumn("_file", relative_path).select(*table.columns, "_file")

    def file_sizes(self, table: Table) -> dict[str, int]:
        """Return the size in bytes of each of the table's data files."""
        self._finish_committed()
        sizes = self._storage.data_files(posixpath.join(self.root, table.name))
        return {posixpath.join(table.name, file): size for file, size in sizes.items()}

    def replaced_folders(self) -> list[str]:
        """List the directories of replaced files. No table reads them, so they are safe to delete."""
        folders = [
            f"{self._changes}/done/{name}/replaced"
            for name in self._storage.names(f"{self._changes}/done")
        ]
        return [folder for folder in folders if self._storage.exists(folder)]

    def has_applied(self, name: str) -> bool:
        """Return whether a change with this name has been applied."""
        self._finish_committed()
        return self._storage.exists(f"{self._changes}/done/{name}")

    @contextmanager
    def change(self, name: str | None = None) -> Iterator["Change"]:
        """Stage writes and commit them atomically when the block exits, or discard them if it raises."""
        name = name or uuid.uuid4().hex
        if self.has_applied(name):
            raise FileExistsError(f"{self.root} already has the change {name!r}")
        staging = Draft(self.spark, self._changes)
        change = Change(self, f"{staging.path}/added")
        try:
            staging.make_folder(f"{staging.path}/added")
            yield change
            manifest = {
                "replaced": change.replaced,
                "added": list(staging.data_files(f"{staging.path}/added")),
            }
            staging.write_text(f"{staging.path}/moves.json", json.dumps(manifest))
            staging.move(staging.path, f"{self._changes}/committed/{name}")
        finally:
            staging.discard()
        self._finish(name)

    def _finish_committed(self) -> None:
        for name in self._storage.names(f"{self._changes}/committed"):
            self._finish(name)

    def _finish(self, name: str) -> None:
        storage = self._storage
        commit_dir = f"{self._changes}/committed/{name}"
        manifest = json.loads(storage.read_text(f"{commit_dir}/moves.json"))
        affected_dirs = {
            posixpath.dirname(file) for files in manifest.values() for file in files
        }
        markers = [
            posixpath.join(subdir, _PENDING_COMMIT_MARKER)
            for subdir in sorted(affected_dirs)
        ]

        def move_all(files: Sequence[str], source: str, destination: str) -> None:
            def move(file: str) -> None:
                if storage.exists(f"{source}/{file}"):
                    storage.move(f"{source}/{file}", f"{destination}/{file}")

            with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
                list(pool.map(move, files))

        for marker in markers:
            if not any(
                storage.exists(f"{base_dir}/{marker}")
                for base_dir in (self.root, f"{commit_dir}/replaced")
            ):
                storage.write_text(
                    f"{self.root}/{marker}",
                    f"Files are being moved in and out for the change {name}.",
                )
        move_all(manifest["replaced"], self.root, f"{commit_dir}/replaced")
        move_all(manifest["added"], f"{commit_dir}/added", self.root)
        move_all(markers, self.root, f"{commit_dir}/replaced")
        storage.move(commit_dir, f"{self._changes}/done/{name}")


class Change:
    """The staged writes of one transaction. Reads from the store return the previous state until it commits."""

    def __init__(self, store: Store, staging_dir: str):
        self._store = store
        self._folder = staging_dir
        self.replaced: list[str] = []

    def location(self, table: Table) -> str:
        """Return the staging path for a table's new files."""
        return posixpath.join(self._folder, table.name)

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        if table.rows_per_file:
            bucketed_df = df.selectExpr(
                *table.columns,
                f"{table.columns[0]} DIV {table.rows_per_file} AS _range",
            )
            df = bucketed_df.hint("rebalance", "_range").sortWithinPartitions(
                *table.folders, table.columns[0]
            )
        writer = (
            df.select(*table.columns)
            .write.mode("append")
            .option("maxRecordsPerFile", table.rows_per_file or 0)
        )
        writer.partitionBy(*table.folders).parquet(self.location(table))

    def inserted(self, table: Table) -> DataFrame:
        """Read the rows staged for a table so far, so they can be validated before the commit."""
        return self._store.spark.read.schema(table.schema).parquet(
            literal_path(self.location(table))
        )

    def replace_files(self, table: Table, files: Sequence[str], df: DataFrame) -> None:
        """Replace the given files of a table with the rows in ``df``."""
        self.insert(table, df)
        self.replaced.extend(files)

    def replace_rows(
        self, table: Table, keys: DataFrame, df: DataFrame, among: str = "true"
    ) -> None:
        """Delete the stored rows that match a row of ``keys``, and insert ``df``.

        Only files containing a match are rewritten. Finding them scans only the key columns, and skips files
        that cannot satisfy the SQL predicate ``among``, which must be true for every matching row.
        """
        key = f"struct({', '.join(keys.columns)}) AS _key"
        delete_keys = keys.selectExpr(key)
        existing = self._store.read_with_file(table).filter(among)
        files = get_source_files(
            existing.selectExpr("_file", key).join(delete_keys, "_key", "semi")
        )
        retained = (
            self._store.read(table, files)
            .selectExpr("*", key)
            .join(delete_keys, "_key", "anti")
            .drop("_key")
        )
        merged = retained.unionByName(df.select(*table.columns))
        self.replace_files(
            table,
            files,
            merged if table.rows_per_file else merged.hint("rebalance", *table.folders),
        )


def build_id_filter(df: DataFrame, column: str) -> str:
    """Build a SQL ``IN`` predicate from an integer column, or ``true`` if there are too many IDs to push down."""
    ids = [str(value) for (value,) in df.select(column).take(_MAX_PUSHDOWN_IDS + 1)]
    return (
        "true"
        if len(ids) > _MAX_PUSHDOWN_IDS
        else f"{column} IN ({', '.join(ids or ['NULL'])})"
    )


def get_source_files(df: DataFrame) -> list[str]:
    """Collect the source files of ``Store.read_with_file`` rows. The result is bounded by Spark's own file listing."""
    return [file for (file,) in df.select("_file").distinct().collect()]
