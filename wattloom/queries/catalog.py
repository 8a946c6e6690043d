"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from wattloom.queries import (
    generation,
    learning,
    models,
    profiles,
    readings,
    realism,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (text, readings, profiles, models, learning, generation, realism, streams)

# A ``${name}`` placeholder expands to the common table expressions in ``sql/shared/name.sql``.
_SQL_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_queries() -> dict[str, Query]:
    """Return the topic modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL for each query whose result can be reproduced exactly.

    The statements read the data directory's tables as views. They share no code with the library
    and favour readability over speed, so that they serve as an independent check.
    """
    sql_dir = files("wattloom.queries") / "sql"

    def render_sql(file: Traversable) -> str:
        return _SQL_PLACEHOLDER_PATTERN.sub(
            lambda match: render_sql(sql_dir / "shared" / f"{match[1]}.sql"),
            file.read_text().rstrip(),
        )

    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return {file.name.removesuffix(".sql"): render_sql(file) for file in sql_files}
