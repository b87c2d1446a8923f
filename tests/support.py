"""Helpers for loading test tables, inspecting query plans and comparing results."""

import json
import math
from collections import defaultdict
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.naive.markup import Wiki
from wikiframes.sources.tables import SCHEMAS, create_local_dataframe


@cache
def table(folder, name):
    """Read a Parquet table from a data folder as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load_wiki(folder):
    labels = {row["ns"]: row["ns_label"] for row in table(folder, "namespace_labels")}
    return Wiki(
        labels,
        [
            (row["lang"], row["kind"], row["keyword"])
            for row in table(folder, "markup_keywords")
        ],
    )


def collect_rows(df: DataFrame):
    return df.toArrow().to_pylist()


def read_last_report(capsys):
    return json.loads(capsys.readouterr().err.splitlines()[-1])


def get_executed_plan(df: DataFrame):
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_by_operator(df: DataFrame, exchange_metric="shuffleRecordsWritten"):
    """Execute the DataFrame and return each physical operator's output row count, grouped by operator name."""
    df.collect()
    counts = defaultdict(list)
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        metric = node.metrics().get(
            exchange_metric if name == "Exchange" else "numOutputRows"
        )
        if metric.isDefined():
            counts[name].append(metric.get().value())
    return counts


def measure_shuffle_bytes(df: DataFrame):
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""
    return sum(count_rows_by_operator(df, "dataSize")["Exchange"])


def assert_rows(df: DataFrame, expected, tolerance=1e-9):
    """Assert that the DataFrame matches the expected dicts, ignoring row order and extra keys in the dicts."""
    sorted_results = [
        sorted(
            ([_normalize_value(row[name]) for name in df.columns] for row in rows),
            key=_sort_key,
        )
        for rows in (collect_rows(df), expected)
    ]
    for actual_row, expected_row in zip(*sorted_results):
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{df.columns}\n{actual_row}\n!=\n{expected_row}"
    assert len(sorted_results[0]) == len(sorted_results[1])


def _normalize_value(value):
    return int(value.timestamp()) if isinstance(value, datetime) else value


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(sorted(non_float_values, key=lambda value: isinstance(value, list)))


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-15)
    return a == b


def create_table_df(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_local_dataframe(
        spark, [[row[column] for column in schema.names] for row in rows], schema
    )


def data_files(folder: Path):
    """Return the contents of all non-hidden files under a folder, keyed by relative path."""
    paths = [path.relative_to(folder) for path in folder.rglob("*") if path.is_file()]
    return {
        str(path): (folder / path).read_bytes()
        for path in paths
        if not any(part[0] in "._" for part in path.parts)
    }
