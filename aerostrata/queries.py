"""Discovery of built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FLIGHT_PACKAGES = (
    "analytics",
    "jobs",
    "learning",
    "network",
    "plans",
    "quality",
    "streaming",
)


def find_queries() -> dict[str, Query]:
    """Return the flight queries sorted by name, excluding ``read_*`` functions."""
    packages = (
        importlib.import_module(f"{__package__}.{name}") for name in _FLIGHT_PACKAGES
    )
    modules = (
        info
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    queries = {
        name: function
        for module in (importlib.import_module(info.name) for info in modules)
        for name, function in inspect.getmembers(module, _is_query)
    }
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
