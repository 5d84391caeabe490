"""Retail business rules as scalar Spark SQL expressions.

Each function takes column names or SQL expression strings and returns a SQL expression string for
``selectExpr``, ``where`` or :func:`to_columns`. User input and data values are never interpolated
into an expression; they are passed to the query plan as literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for APIs that do not accept SQL, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def all_not_null(*columns: str) -> str:
    """Return a predicate that is true if none of the columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"


def nulls_last(*columns: str) -> list[str]:
    """Return ascending sort keys that order nulls last."""
    return [key for column in columns for key in (f"{column} IS NULL", column)]
