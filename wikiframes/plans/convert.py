"""Convert dumps into article tables: scan, validate, filter, extract, classify and write in a single pass."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import permutations
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    inline,
    isnotnull,
    lit,
    nvl2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from wikiframes.operators.pages import (
    INVALID_PAGE,
    fail_on_invalid,
    has_type,
    page_fields,
)
from wikiframes.operators.records import EVENT_LEVELS, to_articles
from wikiframes.schema import ARTICLE
from wikiframes.sources.articles import check_format, read_table, write_articles
from wikiframes.sources.dump import Dump
from wikiframes.sources.files import draft_beside, is_within, check_path_not_exists
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

TRIAL_RECORDS = 1000
_REJECTED_TYPE = "rejected-record"
_EVENT_TYPE = "page-event"
_SIDE_OUTPUT_SCHEMA = StructType([ARTICLE["title"], ARTICLE["redirect"]])


class InvalidPageError(ValueError):
    """Raised when a strict conversion finds a record that is malformed XML or lacks an integer namespace."""


class ConversionCounts(NamedTuple):
    """Counts of records read, invalid and written (the rest were filtered by type), and of each ``EVENT_LEVELS`` event."""

    records: int
    invalid: int
    articles: int
    broken_markup: int
    to_redirect: int
    to_disambiguation: int


@dataclass(frozen=True)
class Conversion:
    """A configured conversion of page records into articles.

    ``types`` lists the namespace labels to keep, or is empty for all. ``on_error`` is ``fail`` or ``skip``
    and applies only without a quarantine path. ``carry`` lists record columns to pass through to each article.
    """

    output_format: str = "parquet"
    types: Sequence[str] = ()
    on_error: str = "fail"
    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    carry: Sequence[str] = ()

    def __post_init__(self) -> None:
        check_format(self.output_format)
        if self.on_error not in ("fail", "skip"):
            raise ValueError(
                f"unknown error policy {self.on_error!r}: use fail or skip"
            )

    def publish(
        self,
        records: DataFrame,
        output_path: str,
        quarantine_path: str | None = None,
        event_log_path: str | None = None,
    ) -> ConversionCounts:
        """Convert records into a new table and publish it atomically. Fails if any output path already exists."""
        spark = records.sparkSession
        paths = [output_path, quarantine_path, event_log_path]
        for path in filter(None, paths):
            check_path_not_exists(spark, path)
        if any(
            is_within(spark, child, parent)
            for child, parent in permutations(filter(None, paths), 2)
        ):
            raise ValueError(
                "the quarantine and the event log must lie outside the article table and each other"
            )
        with ExitStack() as stack:
            staging_dirs = [
                path and stack.enter_context(draft_beside(spark, path))
                for path in paths
            ]
            counts = self.write(
                records,
                *(
                    staging_dir.path if staging_dir else None
                    for staging_dir in staging_dirs
                ),
            )
            for path, staging_dir in reversed(list(zip(paths, staging_dirs))):
                if staging_dir:
                    staging_dir.move(staging_dir.path, staging_dir.qualified(path))
        return counts

    def write(
        self,
        records: DataFrame,
        articles_path: str,
        quarantine_path: str | None = None,
        event_log_path: str | None = None,
    ) -> ConversionCounts:
        """Convert records in a single scan, writing to directories that the caller publishes.

        The quarantine holds each invalid record's columns and its ``reason``. The event log holds one row per page
        and event. A Spark write has only one output, and a dump is too large to decompress twice or to cache, so
        these side outputs are written to reserved ``type`` partitions, with their fields as JSON in ``title`` and any
        XML in ``redirect``. Those partitions are then moved out of the table, at a cost that depends only on their size.
        """
        parsed = page_fields(records, "keep")
        if self.on_error == "fail" and quarantine_path is None:
            parsed = fail_on_invalid(parsed)
        is_invalid = col("error").isNotNull()
        matches_type = has_type(self.types, self.vocabulary)
        record_metrics = Observation()
        event_metrics = Observation()
        parsed = parsed.observe(
            record_metrics,
            count("*").alias("records"),
            count_if(is_invalid).alias("invalid"),
            count_if(~is_invalid & matches_type).alias("articles"),
        )
        metadata_columns = [name for name in records.columns if name != "page_xml"]
        quarantine_payload = struct(*metadata_columns, col("error").alias("reason"))
        pages = parsed.filter(
            is_invalid | matches_type if quarantine_path else ~is_invalid & matches_type
        )
        pages = pages.withColumn(
            "_passenger",
            when(
                is_invalid,
                _build_side_output(_REJECTED_TYPE, quarantine_payload, col("page_xml")),
            ),
        )

        source_columns = [
            name for name in metadata_columns if name not in ("lang", "closed")
        ]
        articles = to_articles(
            pages, self.vocabulary, [*source_columns, "_passenger"], with_events=True
        )
        articles = articles.observe(
            event_metrics, *[count_if(event).alias(event) for event in EVENT_LEVELS]
        )
        event_payload = struct(
            *source_columns, "lang", "title", "event", "level", "type"
        )
        if event_log_path:
            articles = _with_event_rows(articles)
            event_output = when(
                isnotnull("event"),
                _build_side_output(_EVENT_TYPE, event_payload, lit("")),
            )
            articles = articles.withColumn(
                "_passenger", coalesce("_passenger", event_output)
            )
        column_overrides = {
            name: nvl2("_passenger", f"_passenger.{name}", name)
            for name in ("type", *_SIDE_OUTPUT_SCHEMA.names)
        }
        with _translate_invalid_page_errors():
            output = articles.withColumns(column_overrides).select(
                *self.carry, *ARTICLE.names
            )
            write_articles(output, articles_path, self.output_format)

        spark = records.sparkSession
        if quarantine_path:
            with self._taken_out(
                spark,
                articles_path,
                _REJECTED_TYPE,
                _infer_data_type(pages, quarantine_payload),
            ) as invalid_records:
                invalid_records.select(*records.columns, "reason").write.parquet(
                    quarantine_path
                )
        if event_log_path:
            with self._taken_out(
                spark,
                articles_path,
                _EVENT_TYPE,
                _infer_data_type(articles, event_payload),
            ) as events:
                events.drop("page_xml").write.parquet(event_log_path)
        counts = ConversionCounts(**record_metrics.get, **event_metrics.get)
        log.log(
            logging.WARNING if counts.broken_markup else logging.INFO,
            "converted %s",
            counts._asdict(),
        )
        return counts

    @contextmanager
    def _taken_out(
        self,
        spark: SparkSession,
        articles_path: str,
        row_type: str,
        payload_schema: DataType,
    ) -> Iterator[DataFrame]:
        """Move a side-output partition out of the table and yield its parsed payload fields and ``page_xml``."""
        with draft_beside(spark, articles_path) as staging_dir:
            staging_dir.make_folder(f"{articles_path}/type={row_type}")
            staging_dir.move(
                f"{articles_path}/type={row_type}", f"{staging_dir.path}/rows"
            )
            side_output = read_table(
                spark,
                f"{staging_dir.path}/rows",
                _SIDE_OUTPUT_SCHEMA,
                self.output_format,
            )
            payload = from_json("title", payload_schema, {"mode": "FAILFAST"})
            yield side_output.select(
                inline(array(payload)), col("redirect").alias("page_xml")
            )


def _build_side_output(row_type: str, payload: Column, xml: Column) -> Column:
    return struct(
        lit(row_type).alias("type"),
        to_json(payload).alias("title"),
        xml.alias("redirect"),
    )


def _infer_data_type(df: DataFrame, column: Column) -> DataType:
    return df.select(column).schema[0].dataType


def _with_event_rows(articles: DataFrame) -> DataFrame:
    """Explode each article into one row with a null ``event`` and ``level``, plus one row per event it triggered."""
    event_exprs = [
        f"if({name}, struct('{name}' AS event, '{EVENT_LEVELS[name]}' AS level), NULL)"
        for name in EVENT_LEVELS
    ]
    return articles.selectExpr(
        "*",
        f"inline(concat(array(NULL), array_compact(array({', '.join(event_exprs)}))))",
    )


@contextmanager
def _translate_invalid_page_errors() -> Iterator[None]:
    """Re-raise a task failure from ``fail_on_invalid`` as an ``InvalidPageError`` with only the validation message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            f"{INVALID_PAGE}: .*?(?= SQLSTATE|$)", str(error), re.MULTILINE
        )
        if match is None:
            raise
        raise InvalidPageError(match[0]) from error


def convert_dump(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    output_format: str = "parquet",
    lang: str | None = "en",
    types: Sequence[str] = (),
    sample: int | None = None,
    on_error: str = "fail",
    quarantine_path: str | None = None,
    event_log_path: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> ConversionCounts:
    """Convert a dump file or directory into an article table partitioned by page type.

    ``lang`` selects the markup keywords; ``None`` infers each file's language from its ``lang=<code>``
    directory. ``sample`` limits the run to the first N records, counted before validation and the type filter.
    An invalid page raises ``InvalidPageError`` and leaves no output, unless ``on_error`` is ``skip`` or a
    ``quarantine_path`` is given to hold such records. Pages with broken markup or a corrected type are
    counted, and logged to a table at ``event_log_path`` if one is given.
    """
    conversion = Conversion(output_format, types, on_error, vocabulary)
    check_path_not_exists(spark, output_path)

    def convert(dump: Dump) -> ConversionCounts:
        records = (
            dump.balanced_records() if sample is None else dump.first_records(sample)
        )
        return conversion.publish(records, output_path, quarantine_path, event_log_path)

    return Dump(spark, input_path, lang).quickly(convert)
