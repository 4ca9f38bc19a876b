"""Discovery of the standard queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook import queries


def standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in this package that take exactly `(spark, data_dir)`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
