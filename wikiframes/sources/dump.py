"""Read XML dumps as one row per page record.

Spark's XML reader uses one task per file. The text reader can split plain and bzip2 files, so dumps are
read as text delimited by the start tag. Delimiting on the start tag preserves the end tag, which shows
whether a record was closed. Dumps escape ``<`` in page text, so a page is only fragmented by another tag
with the same prefix, such as ``<pagelang>``. These fragments are reassembled.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    substring,
    substring_index,
    when,
)

from wikiframes.functions.text import SPACE_CLASS
from wikiframes.operators.relational import summarize
from wikiframes.sources.files import FileSystem, decode_path, literal_path
from wikiframes.sources.tables import count_splits, repartition_if_needed

Result = TypeVar("Result")

# The separator omits the last letter of "<page". A fragment that begins a record then starts with that
# letter, which distinguishes it from a file header that starts with whitespace.
_SEPARATOR = "<pag"
_RECORD_START = rf"e(?:>|{SPACE_CLASS})"
_END_TAG = "</page>"
_TEXT_OPTIONS = {"lineSep": _SEPARATOR, "recursiveFileLookup": True}
_RECORD_COLUMNS = ["file_name", "lang", "page_xml", "closed"]

# Errors containing this text may be caused by a fragmented page that a quick scan did not reassemble.
UNCLOSED_RECORD = "unclosed record"

# Spark skips files whose names start with "_" or "." and fails on ":". Such characters are stored percent-encoded.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[_.]|:|%(?=5F|2E|3A|25)")
_NAME_ESCAPES = {"%5F": "_", "%2E": ".", "%3A": ":", "%25": "%"}

# Files often keep their original modification time, and by default a stream skips those older than a week.
MAX_FILE_AGE = "36500d"

# Gzip files are not splittable. Above this size, their records are repartitioned before further processing.
LARGE_GZIP_BYTES = 32 << 20
# With this many splits per core, skew between splits averages out without repartitioning.
BALANCED_WAVES = 4


@dataclass(frozen=True)
class Dump:
    """A dump file, or a directory of plain, gzip and bzip2 dump files.

    ``lang`` is the language of all files. With ``lang=None`` the directory has one ``lang=<code>`` partition
    per language. Records have the columns ``(file_name, lang, page_xml, closed)``.

    Reassembling fragmented pages requires a second scan. ``quick`` mode skips it and fails on such pages.
    """

    spark: SparkSession
    path: str
    lang: str | None = "en"
    quick: bool = False

    def quickly(self, job: Callable[["Dump"], Result]) -> Result:
        """Run a job with the quick scan, retrying with the full scan if a page may have been fragmented.

        The job must leave no partial output when it fails. Standard MediaWiki dumps do not need the retry.
        """
        try:
            return job(replace(self, quick=True))
        except (PySparkException, Py4JJavaError, ValueError) as error:
            if UNCLOSED_RECORD not in str(error):
                raise
        return job(replace(self, quick=False))

    def files(self) -> list[str]:
        """Return the dump's file paths, sorted by file name."""
        paths = [unquote(uri) for uri in self._text().inputFiles()]
        return sorted(paths, key=lambda path: (file_name_of(path), path))

    def records(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read records from the given files, or from all files by default."""
        return self.placed_records(files).select(*_RECORD_COLUMNS)

    def placed_records(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read records with their file ``path`` and ``place``, a sort key for their position in the file."""
        return self._placed(self._pieces(self._text(files)))

    def balanced_records(
        self,
        files: Sequence[str] | None = None,
        large_gzip_bytes: int = LARGE_GZIP_BYTES,
    ) -> DataFrame:
        """Read records with partitions balanced for conversion, which costs far more than the scan.

        Large dumps of splittable files are not shuffled. Large gzip files are repartitioned, as are
        small dumps, whose few splits can be skewed by differing compression ratios.
        """
        text_df = self._text(files)
        is_large_gzip = col("_metadata.file_name").endswith(".gz") & (
            col("_metadata.file_size") > large_gzip_bytes
        )
        if count_splits(text_df.filter(is_large_gzip)) == 0:
            return repartition_if_needed(
                self.records_of(self._pieces(text_df)), BALANCED_WAVES, like=text_df
            )
        other_records, large_gzip_records = (
            self.records_of(self._pieces(text_df.filter(condition)))
            for condition in (~is_large_gzip, is_large_gzip)
        )
        return other_records.union(large_gzip_records.hint("rebalance"))

    def first_records(self, num_records: int) -> DataFrame:
        """Return the first ``num_records`` records by file name and position in the file.

        Files are counted one at a time by a task that scans the splits in order and stops at the limit.
        A trial run on a large dump therefore reads only its beginning, and only the counts are collected.
        """

        def read_head(dump: Dump, file: str, limit: int) -> DataFrame:
            records = dump.placed_records([file])
            return (
                (records.coalesce(1) if dump.quick else records.orderBy("place"))
                .limit(limit)
                .select(*_RECORD_COLUMNS)
            )

        def select_records(dump: Dump) -> DataFrame:
            fully_read_files, num_remaining = [], num_records
            for file in dump.files():
                # Read one extra record to check that the last requested record is complete.
                num_found = read_head(dump, file, num_remaining + 1).count()
                if num_found >= num_remaining:
                    last_file_records = read_head(
                        dump, file, num_remaining
                    ).repartition(self.spark.sparkContext.defaultParallelism)
                    return (
                        last_file_records.union(dump.records(fully_read_files))
                        if fully_read_files
                        else last_file_records
                    )
                fully_read_files.append(file)
                num_remaining -= num_found
            return dump.balanced_records()

        return self.quickly(select_records)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream text fragments from files arriving in the directory. Pass each micro-batch to ``records_of``."""
        reader = self.spark.readStream.options(**_TEXT_OPTIONS, maxFileAge=MAX_FILE_AGE)
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return self._pieces(reader.text(self.path))

    def records_of(self, fragments: DataFrame) -> DataFrame:
        """Build records from text fragments, which must cover whole files."""
        return self._placed(fragments).select(*_RECORD_COLUMNS)

    def _text(self, files: Sequence[str] | None = None) -> DataFrame:
        paths = self.path if files is None else [literal_path(path) for path in files]
        return self.spark.read.options(**_TEXT_OPTIONS).text(paths)

    def _pieces(self, text_df: DataFrame) -> DataFrame:
        file_name = decode_path("_metadata.file_name")
        for escape, character in _NAME_ESCAPES.items():
            file_name = F.replace(file_name, lit(escape), lit(character))
        return text_df.select(
            file_name.alias("file_name"),
            (_lang_from_path() if self.lang is None else lit(self.lang)).alias("lang"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            "value",
        )

    def _placed(self, fragments: DataFrame) -> DataFrame:
        fragments = fragments.withColumn("row", monotonically_increasing_id())
        value = col("value")
        is_record_start = substring(value, 1, 2).rlike(_RECORD_START)
        has_end_tag = value.contains(_END_TAG)
        if self.quick:
            unmatched_end_error = raise_error(
                concat(lit(f"the end of an {UNCLOSED_RECORD} stands apart in "), "path")
            )
            records = fragments.filter(
                when(is_record_start, True).when(has_end_tag, unmatched_end_error)
            )
        else:
            records = fragments.filter(is_record_start & has_end_tag).unionByName(
                _reassemble_split_records(fragments, is_record_start, has_end_tag)
            )
        complete_xml = concat(
            lit(_SEPARATOR), substring_index(value, _END_TAG, 1), lit(_END_TAG)
        )
        return records.select(
            "file_name",
            "lang",
            when(has_end_tag, complete_xml)
            .otherwise(concat(lit(_SEPARATOR), value))
            .alias("page_xml"),
            has_end_tag.alias("closed"),
            "path",
            struct("split", "row").alias("place"),
        )


def _reassemble_split_records(
    fragments: DataFrame, is_record_start: Column, has_end_tag: Column
) -> DataFrame:
    """Concatenate each unclosed start fragment with the continuation fragments that follow it.

    Only these few fragments are shuffled. Complete records are just counted, to determine adjacency across splits.
    """
    file_cols = ["file_name", "lang", "path"]
    window_prefix = "OVER (PARTITION BY path ORDER BY"
    incomplete_fragment = when(
        ~(is_record_start & has_end_tag),
        struct("row", is_record_start.alias("starts"), "value"),
    )
    splits = summarize(
        fragments.withColumn("loose", incomplete_fragment),
        [*file_cols, "split"],
        first="min(row)",
        size="count(*)",
        loose="collect_list(loose)",
    )
    splits_with_offset = splits.selectExpr(
        "*", f"sum(size) {window_prefix} split) - size - first AS shift"
    )
    fragment_runs = splits_with_offset.selectExpr(
        *file_cols, "split", "shift", "inline(loose)"
    ).selectExpr(
        "*",
        f"row + shift - row_number() {window_prefix} split, row) AS run",
        f"count_if(starts) {window_prefix} split, row) AS record",
    )
    parts_expr = "sort_array(collect_list(struct(split, row, starts, value)))"
    records = summarize(
        fragment_runs, [*file_cols, "run", "record"], parts=parts_expr
    ).filter("parts[0].starts")
    value_expr = f"array_join(parts.value, '{_SEPARATOR}') AS value"
    return records.selectExpr(
        *file_cols, "parts[0].split AS split", "parts[0].row AS row", value_expr
    )


def file_name_of(path: str) -> str:
    """Return the unescaped file name of ``path``, as it appears in the ``file_name`` column."""
    return re.sub(
        "|".join(_NAME_ESCAPES),
        lambda match: _NAME_ESCAPES[match[0]],
        path.rpartition("/")[2],
    )


def _lang_from_path() -> Column:
    path_col = "_metadata.file_path"
    lang_code = decode_path(
        f"substring_index(substring_index({path_col}, '/lang=', -1), '/', 1)"
    )
    missing_lang_error = expr(
        f"raise_error(concat({path_col}, ' is not in a lang=<code> folder'))"
    )
    return when(col(path_col).contains("/lang="), lang_code).otherwise(
        missing_lang_error
    )


def read_dump(spark: SparkSession, path: str, lang: str | None = "en") -> DataFrame:
    """Read a dump as one row per page record; see ``Dump``."""
    return Dump(spark, path, lang).records()


def export_dump_files(files: DataFrame, output_dir: str) -> Dump:
    """Write ``(lang, file_name, file_bytes)`` rows, unchanged, to ``output_dir/lang=<code>/<file_name>``.

    Executors write each file under a temporary name and rename it when complete, so task retries are safe.
    """
    storage = FileSystem(files.sparkSession, output_dir)
    storage.make_folder(output_dir)
    uri = re.sub("^s3[an]:", "s3:", quote(storage.qualified(output_dir), safe="/:@"))

    def write_partition(rows: Iterator[Row]) -> None:
        import uuid

        from pyarrow import fs

        target_fs, root = fs.FileSystem.from_uri(uri)
        for lang, name, content in rows:
            if "/" in lang + name:
                raise ValueError(
                    f"cannot store {name!r} of language {lang!r} as a readable dump file"
                )
            lang_dir = f"{root}/lang={lang}"
            temp_path = f"{lang_dir}/.{uuid.uuid4().hex}"
            target_fs.create_dir(lang_dir)
            with target_fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            escaped_name = _UNSAFE_NAME_PATTERN.sub(
                lambda match: f"%{ord(match[0]):X}", name
            )
            target_fs.move(temp_path, f"{lang_dir}/{escaped_name}")

    files.select("lang", "file_name", "file_bytes").foreachPartition(write_partition)
    return Dump(files.sparkSession, output_dir, lang=None)
