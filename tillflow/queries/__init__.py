"""Jobs and reports exposed as functions of a Spark session and a folder of input tables.

The input folder is never modified. Queries that write use a temporary warehouse under
``spark.checkpoint.dir`` and return the resulting data, so each is a dry run of the underlying
job. The CLI runs the same jobs against persistent tables.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "loading",
    "streams",
    "maintenance",
    "modelling",
    "checks",
    "reports",
    "predictions",
)


def catalogue() -> dict[str, Query]:
    """Return all queries by name: the public functions defined in the :data:`AREAS` modules."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
