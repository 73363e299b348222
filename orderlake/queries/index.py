"""Query discovery for the CLI and the tests."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from orderlake import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and _is_query(function):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
