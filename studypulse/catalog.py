"""Discover the library's queries so that the CLI can list and run them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "incremental",
    "models",
    "plans",
    "publishing",
    "quality",
    "sources",
    "streaming",
)


def find_queries() -> dict[str, Query]:
    """Return all query functions by name. A query's first two parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for package in (
        importlib.import_module(f"studypulse.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
