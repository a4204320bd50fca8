"""Query entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write tables also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. ``half_year`` binds queries that depend on a date range or run time to fixed
values. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for those values, which
the tests use as an independent reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "ingest",
    "models",
    "audits",
    "reports",
    "estimates",
    "checks",
    "streams",
    "toolkit",
)


def queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in :data:`QUERY_MODULES`, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
