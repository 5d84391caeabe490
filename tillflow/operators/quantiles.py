"""Exact percentiles, computed without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.running import with_running_aggregates

# Log-scale buckets with a relative width of about 1/64, so any 64-bit range has few buckets.
_LOG_BUCKET = (
    "CAST(signum(value) * floor(64 * log1p(abs(CAST(value AS double)))) AS int)"
)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percentiles: Mapping[str, int],
    *sum_cols: str,
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one column per entry in ``percentiles``.

    Each is the value at position ceil(n * percent / 100) in ascending order. The result also has
    ``row_count``, which is n, and the total of each column in ``sum_cols``. Duplicate values are
    aggregated before the first shuffle. Keys and values must not be null.
    """
    sum_exprs = [f"sum({column}) AS {column}" for column in sum_cols]
    histogram = df.groupBy(*keys, *to_columns(f"{value_expr} AS value")).agg(
        *to_columns("count(*) AS times", *sum_exprs)
    )
    cumulative = with_running_aggregates(
        histogram,
        keys,
        _LOG_BUCKET,
        "value",
        sums={"reached": "times"},
        totals={"n": "times"},
    )
    percentile_exprs = [
        f"min(if(reached * 100 >= n * {percent:d}, value, NULL)) AS {name}"
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        *to_columns("sum(times) AS row_count", *percentile_exprs, *sum_exprs)
    )
