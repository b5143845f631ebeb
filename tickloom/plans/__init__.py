"""Named queries: functions that take a session and an input folder and compose readers, jobs and analytics.

Queries are evaluated as of ``AS_OF``. Those that persist data write it to a new folder under
``spark.checkpoint.dir`` and return what they read back from it. To load a persistent warehouse,
call the functions in ``tickloom.jobs`` and ``tickloom.streaming``, or use the command line.

The ``sql`` folder holds equivalent queries in plain DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

AS_OF = datetime(2024, 7, 1, 6, tzinfo=UTC)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by function name."""
    modules = [
        import_module(module.name) for module in iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query_name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the input tables, or None if it has no SQL equivalent."""
    sql_file = files(__name__) / "sql" / f"{query_name}.sql"
    return prepend_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_shared_ctes(statement: str) -> str:
    """Prefix a DuckDB statement with the shared CTEs that the queries in ``sql`` depend on."""
    return f"{(files(__name__) / 'sql' / 'shared_relations.sql').read_text()}SELECT * FROM (\n{statement})"
