"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that run a job create an output directory under ``spark.checkpoint.dir`` and return the data
written there. To use custom paths, call the job in ``plans`` or ``streaming`` directly.

The ``sql`` directory holds reference DuckDB SQL, which the tests use to verify the query results.
"""

from __future__ import annotations

from importlib.resources import files


def get_expected_sql(name: str) -> str:
    """Return a query's reference SQL, which reads from views named after the input tables."""
    return prepend_shared_ctes(_read_sql_file(name))


def prepend_shared_ctes(select_sql: str) -> str:
    """Build a complete statement from a ``SELECT`` that uses the CTEs in ``sql/_terms.sql``."""
    return f"{_read_sql_file('_terms')}\nSELECT * FROM (\n{select_sql})"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / "sql" / f"{name}.sql").read_text("utf-8")
