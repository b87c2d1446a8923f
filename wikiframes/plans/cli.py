"""Command-line interface for the conversion job, run with ``python -m wikiframes`` or ``spark-submit``."""

import argparse
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wikiframes.plans.convert import TRIAL_RECORDS, convert_dump
from wikiframes.sources.articles import FORMATS
from wikiframes.sources.dump import Dump
from wikiframes.sources.files import literal_path
from wikiframes.vocabulary import DEFAULT_VOCABULARY, FALLBACK_LANG, Vocabulary


def parse_options(argv: Sequence[str]) -> argparse.Namespace:
    """Parse the command-line options. Prints usage and raises ``SystemExit`` on invalid arguments."""
    parser = argparse.ArgumentParser(
        "wikiframes", description="Convert MediaWiki XML dumps into an article table."
    )
    add_arg = parser.add_argument
    add_arg(
        "--inputPath",
        dest="input_path",
        required=True,
        help="a dump file, or a folder of them",
    )
    add_arg(
        "--outputPath",
        dest="output_path",
        required=True,
        help="where to create the table; must not exist",
    )
    add_arg(
        "--outputFormat",
        dest="output_format",
        choices=FORMATS,
        default="parquet",
        help="default: parquet",
    )
    add_arg(
        "--lang",
        default="en",
        help="the language whose markup keywords apply; default: en",
    )
    add_arg(
        "--langFolders",
        dest="lang",
        action="store_const",
        const=None,
        help="take it from lang=<code> folders",
    )
    add_arg(
        "--types",
        type=_parse_labels,
        default=[],
        help="comma-separated namespace labels to keep; default: all",
    )
    add_arg(
        "--test",
        dest="sample",
        action="store_const",
        const=TRIAL_RECORDS,
        help="stop after %(const)s records",
    )
    add_arg(
        "--onError",
        dest="on_error",
        choices=("fail", "skip"),
        default="fail",
        help="for invalid pages",
    )
    add_arg(
        "--quarantinePath",
        dest="quarantine_path",
        help="set invalid pages aside here and go on",
    )
    add_arg(
        "--eventLogPath",
        dest="event_log_path",
        help="list pages with broken markup or a corrected type here",
    )
    add_arg(
        "--keywordsPath",
        dest="keywords_path",
        help="a CSV file with the header lang,kind,keyword",
    )
    return parser.parse_args(argv)


def tell(message: str) -> None:
    """Print a user-facing message to stderr."""
    print(f"wikiframes: {message}", file=sys.stderr)


def main(
    argv: Sequence[str],
    spark: SparkSession | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    warn: Callable[[str], None] = tell,
) -> int:
    """Run a conversion and return the exit code: 0 on success, 1 for a failed or rejected run, 2 for a usage error."""
    try:
        options = vars(parse_options(argv))
    except SystemExit as exc:
        return exc.code
    spark = spark or SparkSession.builder.appName("wikiframes").getOrCreate()
    try:
        if keywords_path := options.pop("keywords_path"):
            keywords = spark.read.csv(
                literal_path(keywords_path), header=True, escape='"'
            ).dropna()
            vocabulary = replace(
                vocabulary, keywords=Vocabulary.from_tables(keywords=keywords).keywords
            )
        supported_langs = {lang for lang, _, _ in vocabulary.keywords}
        for lang in sorted(
            _list_languages(Dump(spark, options["input_path"], options["lang"]))
            - supported_langs
        ):
            warn(
                f"warning: no keywords for language {lang}, using those of {FALLBACK_LANG}; see --keywordsPath"
            )
        counts = convert_dump(spark, **options, vocabulary=vocabulary)
    except (FileExistsError, ValueError, AnalysisException) as exc:
        tell(str(exc))
        return 1
    tell(
        f"{counts.articles} articles from {counts.records} records, {counts.invalid} invalid, "
        f"{counts.broken_markup} with broken markup, {counts.to_redirect + counts.to_disambiguation} retyped"
    )
    return 0


def _list_languages(dump: Dump) -> set[str]:
    if dump.lang is not None:
        return {dump.lang}
    return {
        code
        for path in dump.files()
        for code in re.findall("/lang=([^/]*)(?=/)", path)[-1:]
    }


def _parse_labels(listed: str) -> list[str]:
    return [label for label in listed.split(",") if label]
