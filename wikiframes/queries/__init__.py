"""Predefined jobs that run against a wiki data directory.

Each takes ``(spark, sf_dir)``, where ``sf_dir`` holds the tables of ``wikiframes.sources.tables``, and returns
a DataFrame. Jobs write any output to a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query, and the tests compare the two.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def sql_statements() -> dict[str, str]:
    """Return the available SQL statements by job name, expanding ``${part}`` from ``sql/parts/<part>.sql``."""

    def render_sql(path) -> str:
        template = path.read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: render_sql(_SQL_DIR / "parts" / f"{match[1]}.sql").rstrip(),
            template,
        )

    return {
        path.name.removesuffix(".sql"): render_sql(path)
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    }
