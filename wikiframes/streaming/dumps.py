"""Streaming conversion of dump files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wikiframes.plans.convert import Conversion
from wikiframes.plans.resume import QUARANTINE
from wikiframes.schema import ARTICLE
from wikiframes.sources.dump import BALANCED_WAVES, Dump
from wikiframes.sources.store import Change, Store, Table
from wikiframes.sources.tables import repartition_if_needed
from wikiframes.streaming.sink import write_batches
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

ARTICLES = Table("articles", ARTICLE, ("type",))


def start_dump_conversion(
    dump: Dump,
    store: Store,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    every: str | None = None,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the pages of each new file to ``ARTICLES``, and its invalid records to ``QUARANTINE``."""
    conversion = Conversion(vocabulary=vocabulary)

    def convert_batch(change: Change, batch_df: DataFrame) -> None:
        records = repartition_if_needed(
            dump.records_of(batch_df), BALANCED_WAVES, like=batch_df
        )
        conversion.write(
            records, change.location(ARTICLES), change.location(QUARANTINE)
        )

    return write_batches(dump.stream(max_bytes_per_batch), store, convert_batch, every)
