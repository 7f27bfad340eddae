"""Predefined reports over a directory containing the tables in `tallyhawk.schemas.TABLES`.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that run a job write its outputs
to a scratch directory. Each module has a matching `<module>_sql` with DuckDB reference queries for the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of this package's modules."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not module_info.name.endswith("_sql")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
