"""Checkpointed dump conversion that can be interrupted at any point and resumed."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from wikiframes.operators.relational import summarize
from wikiframes.plans.convert import Conversion
from wikiframes.schema import ARTICLE
from wikiframes.sources.dump import Dump, file_name_of
from wikiframes.sources.store import Store, Table
from wikiframes.sources.tables import create_local_dataframe
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

ARTICLES = Table(
    "articles",
    StructType([StructField("file_name", StringType()), *ARTICLE]),
    ("type",),
)
QUARANTINE = Table(
    "quarantine",
    "file_name string, lang string, page_xml string, closed boolean, reason string",
)
FINISHED = Table("finished", "path string, file_name string")


def convert_unfinished(
    dump: Dump,
    store: Store,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    steps: int = 20,
    stop_after: int | None = None,
) -> int:
    """Convert the dump files not yet marked as finished in the store, and return the number converted.

    The full dump is split into about ``steps`` batches, and this run processes at most ``stop_after`` of them.
    A batch's articles, invalid records and list of finished files are committed in one transaction, so an
    interruption loses at most one batch of work and never leaves a file partially converted.
    """
    files = dump.files()
    finished_paths = {path for (path,) in store.read(FINISHED).select("path").collect()}
    pending_paths = [path for path in files if path not in finished_paths]
    batch_size = max(1, math.ceil(len(files) / steps))
    batches = [
        pending_paths[start : start + batch_size]
        for start in range(0, len(pending_paths), batch_size)
    ][:stop_after]
    conversion = Conversion(vocabulary=vocabulary, carry=["file_name"])

    def convert_batch(batch: list[str], dump: Dump) -> None:
        with store.change() as transaction:
            conversion.write(
                dump.balanced_records(batch),
                transaction.location(ARTICLES),
                transaction.location(QUARANTINE),
            )
            checkpoint_rows = [(path, file_name_of(path)) for path in batch]
            transaction.insert(
                FINISHED,
                create_local_dataframe(
                    store.spark, checkpoint_rows, FINISHED.schema
                ).coalesce(1),
            )

    for batch in batches:
        dump.quickly(partial(convert_batch, batch))
    return sum(map(len, batches))


def file_report(store: Store) -> DataFrame:
    """Count the stored ``articles``, ``redirects`` and ``invalid_pages`` for each finished file."""
    combined = (
        store.read(FINISHED)
        .select("file_name")
        .unionByName(
            store.read(ARTICLES).select("file_name", "type", "redirect"),
            allowMissingColumns=True,
        )
        .unionByName(
            store.read(QUARANTINE).select("file_name", "reason"),
            allowMissingColumns=True,
        )
    )
    return summarize(
        combined,
        ["file_name"],
        articles="count(type)",
        redirects="count(redirect)",
        invalid_pages="count(reason)",
    )
