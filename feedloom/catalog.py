"""Discover the built-in queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "operators",
    "sources",
    "reports",
    "quality",
    "plans",
    "streaming",
    "learning",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(package: str) -> dict[str, Query]:
    module = import_module(f"feedloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
