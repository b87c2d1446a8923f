"""Jobs that scan and convert the data directory's dumps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wikiframes.operators import census, pages
from wikiframes.plans import cli
from wikiframes.plans.accounting import convert_records
from wikiframes.plans.concurrent import map_concurrently
from wikiframes.plans.consolidate import consolidate
from wikiframes.plans.convert import TRIAL_RECORDS, Conversion, convert_dump
from wikiframes.plans.editions import convert_editions
from wikiframes.plans.resume import convert_unfinished, file_report
from wikiframes.queries.reports import report_metrics
from wikiframes.sources.articles import read_articles
from wikiframes.sources.dump import Dump, export_dump_files
from wikiframes.sources.store import Store
from wikiframes.sources.tables import load, load_vocabulary, create_local_dataframe
from wikiframes.sources.workspace import new_temp_path

SUMMARY_COLUMNS = ["lang", "title", "wikiTitle", "integerNamespace", "redirect", "type"]


def dump_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw XML of every page record in the plain, gzip and bzip2 dumps, and whether it has a closing tag."""
    return (
        _export_dump(spark, sf_dir).records().select("file_name", "page_xml", "closed")
    )


def dump_file_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each dump file's compression and valid and invalid record counts, to find files to download again."""
    files = load(spark, sf_dir, "dump_files").select("lang", "file_name")
    return census.file_health(files, _export_dump(spark, sf_dir).records())


def consolidate_dump_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each page's last valid record to new bzip2 dumps of 1,000 pages each and read them back."""
    output_dir = new_temp_path(spark, "consolidated")
    return consolidate(
        _export_dump(spark, sf_dir), f"{output_dir}/dump", f"{output_dir}/quarantine"
    )


def page_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title, namespace and markup of every valid record."""
    return (
        _load_distinct_records(spark, sf_dir)
        .transform(pages.page_fields, "skip")
        .transform(pages.with_wiki_title)
        .transform(
            pages.with_namespace_label, load_vocabulary(spark, sf_dir, keywords=False)
        )
        .select("record_id", "title", "wiki_title", "ns", "ns_label", "text")
    )


def dump_revision_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every revision in the valid records, with its id, timestamp and editor."""
    return pages.revision_rows(_load_distinct_records(spark, sf_dir))


def namespace_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report page counts and markup size per language and namespace, to help choose what to convert."""
    valid_pages = pages.page_fields(_export_dump(spark, sf_dir).records(), "skip")
    return census.namespace_statistics(
        valid_pages, load_vocabulary(spark, sf_dir, keywords=False)
    )


def convert_dump_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert all dumps to a Parquet article table, parsing each in its own language."""
    return _convert_and_read(spark, sf_dir)


def convert_dump_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert all dumps to a JSON Lines article table."""
    return _convert_and_read(spark, sf_dir, output_format="json")


def convert_dump_selected_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert selected namespaces. ``Redirect`` (not a namespace label) and ``template`` (wrong case) match nothing."""
    types = ["Article", "Category", "Gadget", "Redirect", "template"]
    return _convert_and_read(spark, sf_dir, types=types).select(*SUMMARY_COLUMNS)


def convert_dump_with_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the main-namespace pages among the first 1,000 records, as a smoke test for a large run."""
    return _convert_and_read(
        spark, sf_dir, types=["Article"], sample=TRIAL_RECORDS
    ).select(*SUMMARY_COLUMNS)


def conversion_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages a conversion logged for broken markup or a corrected type, and report the counts as metrics."""
    output_dir = new_temp_path(spark, "logged")
    counts = convert_dump(
        spark,
        _export_dump(spark, sf_dir).path,
        f"{output_dir}/articles",
        lang=None,
        quarantine_path=f"{output_dir}/quarantine",
        event_log_path=f"{output_dir}/events",
        vocabulary=load_vocabulary(spark, sf_dir),
    )
    report_metrics("conversion", counts._asdict())
    event_schema = "file_name string, lang string, title string, event string, level string, type string"
    return spark.read.schema(event_schema).parquet(f"{output_dir}/events")


def convert_dump_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each language atomically in strict mode and return the outcomes."""
    conversion = Conversion(
        types=["Article"], vocabulary=load_vocabulary(spark, sf_dir)
    )
    return convert_editions(
        spark,
        _export_dump(spark, sf_dir).path,
        new_temp_path(spark, "editions"),
        conversion,
    ).drop("cause")


def convert_dump_entry_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three valid and four invalid CLI invocations and report the outcome of each."""
    vocabulary = load_vocabulary(spark, sf_dir)
    output_dir = new_temp_path(spark, "calls")
    input_args = ["--inputPath", _export_dump(spark, sf_dir).path]

    def build_output_args(name: str) -> list[str]:
        return ["--outputPath", f"{output_dir}/{name}"]

    def run_cli(call: tuple[str, list[str]]) -> DataFrame:
        name = call[0]
        args = [*call[1], "--onError", "skip"]
        if cli.main(args, spark, vocabulary) != 0:
            return create_local_dataframe(
                spark, [(name, False)], "call_name string, wrote boolean"
            )
        options = cli.parse_options(args)
        return read_articles(spark, options.output_path, options.output_format).select(
            lit(name).alias("call_name"),
            lit(True).alias("wrote"),
            lit(options.output_format).alias("output_format"),
            lit(options.lang).alias("lang"),
            expr("count(*) AS articles"),
            expr("count(redirect) AS redirects"),
        )

    valid_calls = {
        "defaults": [*input_args, *build_output_args("defaults")],
        "json_de": [
            *input_args,
            *build_output_args("json"),
            "--outputFormat",
            "json",
            "--lang",
            "de",
            "--types",
            "Article,Category",
        ],
        "trial": [*input_args, *build_output_args("trial"), "--test"],
    }
    invalid_calls = {
        "existing_output": valid_calls["defaults"],
        "no_input": build_output_args("no_input"),
        "no_output": input_args,
        "csv": [*input_args, *build_output_args("csv"), "--outputFormat", "csv"],
    }
    results = [
        *map_concurrently(spark, run_cli, valid_calls.items()),
        *map(run_cli, invalid_calls.items()),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def convert_dump_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-file counts after a conversion is stopped halfway, resumed and then rerun."""
    dump = _export_dump(spark, sf_dir)
    vocabulary = load_vocabulary(spark, sf_dir)
    store_dir = new_temp_path(spark, "resumed")
    for stop_after in (1, None, None):
        convert_unfinished(
            dump, Store(spark, store_dir), vocabulary, steps=2, stop_after=stop_after
        )
    return file_report(Store(spark, store_dir))


def convert_records_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's conversion outcome: its article, or the reason it was quarantined."""
    records = load(spark, sf_dir, "dump_records")
    output_dir = new_temp_path(spark, "records")
    outcomes = convert_records(
        records,
        f"{output_dir}/articles",
        f"{output_dir}/quarantine",
        load_vocabulary(spark, sf_dir),
    )
    return outcomes.select("record_id", "status", *SUMMARY_COLUMNS)


def _export_dump(spark: SparkSession, sf_dir: str) -> Dump:
    return export_dump_files(
        load(spark, sf_dir, "dump_files"), new_temp_path(spark, "dump")
    )


def _load_distinct_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        load(spark, sf_dir, "dump_records").select("record_id", "page_xml").distinct()
    )


def _convert_and_read(
    spark: SparkSession, sf_dir: str, output_format: str = "parquet", **options
) -> DataFrame:
    output_dir = new_temp_path(spark, "conversion")
    convert_dump(
        spark,
        _export_dump(spark, sf_dir).path,
        f"{output_dir}/articles",
        output_format=output_format,
        lang=None,
        quarantine_path=f"{output_dir}/quarantine",
        vocabulary=load_vocabulary(spark, sf_dir),
        **options,
    )
    return read_articles(spark, f"{output_dir}/articles", output_format)
