"""Discover queries and their DuckDB SQL equivalents by name."""

import importlib
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingestion",
    "exploration",
    "features",
    "training",
    "serving",
    "evaluation",
    "explanation",
    "runs",
    "monitoring",
    "streams",
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in the topic modules, by name."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__package__}.{topic}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            parameters = list(inspect.signature(function).parameters)
            if is_public and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
