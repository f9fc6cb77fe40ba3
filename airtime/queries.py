"""Registry of named queries that run against a data folder.

Every ``run_<name>(spark, data_dir)`` function in the job packages is a query. Queries that write
tables use a new scratch folder, so they can run on any dataset without modifying it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtime import models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries, keyed by function name without the ``run_`` prefix."""
    queries = {}
    for package in (plans, streaming, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    name.startswith("run_")
                    and "data_dir" in inspect.signature(function).parameters
                ):
                    queries[name.removeprefix("run_")] = function
    return queries
