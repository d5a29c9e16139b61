"""Look up and run the built-in queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyweave.queries import (
    files,
    friend_lists,
    friends,
    network,
    people,
    prices,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (files, people, prices, text, friend_lists, friends, network, streams)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query_fn: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(
        sys.modules[query_fn.__module__], f"{query_fn.__name__.upper()}_SQL", None
    )


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return all_queries()[name](spark, tables)
