"""Check each job that has reference SQL against the result of running that SQL in DuckDB."""

import duckdb
import pytest

from tests.support import assert_rows
from wikiframes.queries import (
    analysis,
    markup,
    network,
    sql_statements,
    streams,
    upkeep,
)
from wikiframes.sources.tables import SCHEMAS

STATEMENTS = sql_statements()
JOBS = {
    name: job
    for module in (analysis, markup, network, streams, upkeep)
    for name, job in vars(module).items()
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(STATEMENTS[name]).to_arrow_table()
    result = JOBS[name](spark, folder)
    assert result.columns == expected.column_names
    assert_rows(result, expected.to_pylist())
