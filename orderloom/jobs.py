"""Batch job discovery. Jobs are the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "marts",
    "catalog",
    "legacy",
    "storefront",
    "audits",
    "reports",
    "network",
    "learning",
)


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs by name. Each takes a SparkSession and a source directory and returns a DataFrame."""
    modules = (import_module(f"orderloom.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
