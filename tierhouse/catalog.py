"""Catalog of named queries that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("plans", "analytics", "monitoring", "models", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Collect the public DataFrame-returning functions of each package's ``queries`` module."""
    modules = (
        importlib.import_module(f"tierhouse.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }
