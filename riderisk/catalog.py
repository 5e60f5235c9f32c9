"""Discovery of the named queries in ``riderisk.queries``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

import riderisk.queries


@dataclass(frozen=True)
class NamedQuery:
    """A query function, its description and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    statement: str | None


def discover_named_queries() -> dict[str, NamedQuery]:
    """Find the query modules' public functions that return a DataFrame, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        riderisk.queries.__path__, "riderisk.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_local_public
                and inspect.signature(function).return_annotation is DataFrame
            ):
                statement = getattr(module, f"{name.upper()}_SQL", None)
                queries[name] = NamedQuery(
                    function, function.__doc__.splitlines()[0], statement
                )
    return queries
