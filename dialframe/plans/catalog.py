"""Discovery of predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dialframe import plans


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in this package with the signature ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
