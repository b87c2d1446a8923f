"""Convert page records keyed by ``record_id`` and reconcile input and output counts."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from wikiframes.plans.convert import Conversion
from wikiframes.schema import ARTICLE
from wikiframes.sources.articles import read_table
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

ARTICLE_WITH_RECORD_ID = StructType([StructField("record_id", LongType()), *ARTICLE])


def convert_records(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Deduplicate ``(record_id, lang, page_xml)`` rows by id and write each to the article or quarantine table.

    Returns the union of both written tables, with a ``status`` of ``converted`` or the quarantine reason.
    Raises ``RuntimeError`` if their combined row count differs from that of the deduplicated input.
    """
    spark = records.sparkSession
    deduplicated = records.dropDuplicates(["record_id"])
    Conversion(vocabulary=vocabulary, carry=["record_id"]).publish(
        deduplicated, output_path, quarantine_path
    )

    converted = read_table(spark, output_path, ARTICLE_WITH_RECORD_ID).selectExpr(
        "*", "'converted' AS status"
    )
    quarantined = spark.read.schema(
        "record_id bigint, lang string, reason string"
    ).parquet(quarantine_path)
    result = converted.unionByName(
        quarantined.withColumnRenamed("reason", "status"), allowMissingColumns=True
    )
    input_count = deduplicated.count()
    output_count = result.count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} records were received, but {output_count} were converted or quarantined"
        )
    return result
