"""Registry of the reports that run on a directory of Parquet tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("forum", "plans", "reviews", "causal", "classify")


def get_package_reports(package: str) -> dict[str, Report]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"tetralens.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_reports() -> dict[str, Report]:
    """Return the reports from all packages, keyed by name."""
    return {
        name: report
        for package in PACKAGES
        for name, report in get_package_reports(package).items()
    }
