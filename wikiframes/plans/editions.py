"""Convert each language edition independently, so that one invalid dump does not block the others."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wikiframes.operators.relational import summarize
from wikiframes.plans.concurrent import map_concurrently
from wikiframes.plans.convert import Conversion, InvalidPageError
from wikiframes.sources.dump import Dump
from wikiframes.sources.files import FileSystem
from wikiframes.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


def convert_editions(
    spark: SparkSession, input_path: str, output_path: str, conversion: Conversion
) -> DataFrame:
    """Convert ``input_path/lang=<code>`` into ``output_path/edition=<code>`` for every language.

    Returns ``(lang, outcome, articles, redirects, cause)``, with the counts read back from the output.
    """
    dir_names = FileSystem(spark, input_path).names(input_path)
    languages = [
        name.removeprefix("lang=") for name in dir_names if name.startswith("lang=")
    ]
    FileSystem(spark, output_path).make_folder(output_path)

    def convert_edition(lang: str) -> tuple[str, str, str | None]:
        edition_dump = Dump(spark, f"{input_path}/lang={lang}", lang)
        try:
            edition_dump.quickly(
                lambda dump: conversion.publish(
                    dump.balanced_records(), f"{output_path}/edition={lang}"
                )
            )
        except InvalidPageError as error:
            log.error("edition %s was not converted: %s", lang, error)
            return lang, "failed", str(error)
        return lang, "written", None

    outcomes = create_local_dataframe(
        spark,
        map_concurrently(spark, convert_edition, languages),
        "lang string, outcome string, cause string",
    )
    output = (
        spark.read.format(conversion.output_format)
        .schema("edition string, redirect string")
        .load(output_path)
    )
    articles = output.withColumnRenamed("edition", "lang")
    counts = summarize(
        articles, ["lang"], articles="count(*)", redirects="count(redirect)"
    )
    return (
        outcomes.join(counts, "lang", "left")
        .fillna(0)
        .select("lang", "outcome", "articles", "redirects", "cause")
    )
