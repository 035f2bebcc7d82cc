"""Registry of named queries: the public functions of each ``queries`` module, called as ``query(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "validation",
    "curated",
    "kpis",
    "risk",
    "quality",
    "governance",
    "operations",
    "riders",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    modules = (import_module(f"spokehouse.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
