"""Predefined queries over a data folder.

Every query is a function of ``(spark, folder)`` that reads full tables through ``Catalog`` and returns a DataFrame.
Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written rows.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the query is a DuckDB reference
implementation, written for clarity rather than scale. The tests compare each query against its reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
