"""Temporary tables in the cluster's shared checkpoint directory.

Writing a table truncates the lineage in a way that survives executor loss. Unlike a plain checkpoint, it also
gives the optimizer accurate size statistics, so Spark broadcasts only data that is known to be small.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from wikiframes.sources.files import Draft

_temp_tables: ContextVar[list[Draft] | None] = ContextVar(
    "work tables of the running job", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wikiframes-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared checkpoint directory."""
    return Draft(spark, get_checkpoint_dir(spark), purpose).path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table and read it back, so it is computed only once."""
    return WorkTable().save(df)


def frees_work_tables(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to delete its temporary tables on exit, except those its result reads."""

    @wraps(job)
    def wrapper(*args, **options) -> DataFrame:
        parent_tables = _temp_tables.get()
        created_tables = []
        referenced_dirs = set()
        token = _temp_tables.set(created_tables)
        try:
            result = job(*args, **options)
            referenced_dirs = {file.split("/")[-2] for file in result.inputFiles()}
            return result
        finally:
            _temp_tables.reset(token)
            for temp_table in created_tables:
                if temp_table.path.rpartition("/")[2] not in referenced_dirs:
                    temp_table.discard()
                elif parent_tables is not None:
                    parent_tables.append(temp_table)

    return wrapper


class WorkTable:
    """A temporary table that holds a job's latest intermediate result.

    Each save deletes the previous result, and exiting a ``with`` block deletes the last. The table is read back
    in ``read_session`` if one is given, because a micro-batch's own session lacks adaptive query execution.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        read_session: SparkSession | None = None,
        options: dict[str, str] | None = None,
    ):
        self._reader = read_session
        self._options = options or {}
        self.metrics: dict[str, Any] = {}
        self._draft: Draft | None = None

    def save(self, df: DataFrame, **metrics: str) -> DataFrame:
        """Write ``df`` and read it back. The SQL aggregates in ``metrics`` are observed during the write."""
        spark = df.sparkSession
        temp_table = Draft(spark, get_checkpoint_dir(spark), "step")
        if (created_tables := _temp_tables.get()) is not None:
            created_tables.append(temp_table)
        observation = Observation()
        if metrics:
            df = df.observe(
                observation,
                *[expr(f"{sql} AS {name}") for name, sql in metrics.items()],
            )
        df.write.options(**self._options).parquet(temp_table.path)
        self.metrics = observation.get if metrics else {}
        self.free()
        self._draft = temp_table
        return (self._reader or spark).read.schema(df.schema).parquet(temp_table.path)

    def free(self) -> None:
        """Delete the most recently saved table."""
        if self._draft is not None:
            self._draft.discard()

    def __enter__(self) -> "WorkTable":
        return self

    def __exit__(self, *_: object) -> None:
        self.free()
