"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query runs the library on the input tables with default settings. Queries that write use a new scratch
directory (see `realyield.session.new_scratch_path`) and return what they wrote; the input is never modified.

Most queries have a ``.sql`` file of the same name with an unoptimized reference implementation in DuckDB SQL.
The tests compare the two results; see `realyield.queries.definitions`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, ordered by topic."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, packages)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
