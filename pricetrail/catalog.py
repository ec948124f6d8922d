"""Registry of named queries: the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "plans.models",
    "plans.discovery",
    "plans.quality",
    "plans.dashboard",
    "plans.operations",
    "plans.history",
    "plans.insights",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"pricetrail.{package}.queries") for package in PACKAGES]
    return {
        name: getattr(module, name)
        for module in modules
        for name in _get_exported_names(module)
    }


def _get_exported_names(module: ModuleType) -> list[str]:
    functions = inspect.getmembers(module, inspect.isfunction)
    defined_names = [
        name for name, function in functions if function.__module__ == module.__name__
    ]
    return getattr(
        module, "__all__", [name for name in defined_names if not name.startswith("_")]
    )
