"""Running aggregates and row numbers over window partitions too large for one task.

A plain window function sends all rows of a key to one task. Here the sort order is split into
consecutive buckets: each bucket is scanned independently, then combined with the aggregate of the
preceding buckets, taken from a summary with one row per bucket.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.session import materialize

CHUNK_COLUMN = "_chunk"

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
_ROW_BITS = 33

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: str,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running ``sums`` and ``maxima``, and per-key ``totals``, as named columns.

    ``bucket`` must be non-decreasing along ``order``, such as the date of a timestamp or the chunk
    from :func:`with_range_chunks`. Keys and buckets must not be null.
    """
    totals = totals or {}
    running_aggs = {name: ("sum", value) for name, value in (sums or {}).items()}
    running_aggs |= {name: ("max", value) for name, value in (maxima or {}).items()}
    total_aggs = {name: ("sum", value) for name, value in totals.items()}

    bucket_keys = [*keys, "_bucket"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    frame = "ROWS UNBOUNDED PRECEDING" if include_current else preceding_frame
    bucket_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY {order} {frame}"

    bucketed = df.selectExpr("*", f"{bucket} AS _bucket")
    summary = bucketed.groupBy(*bucket_keys).agg(
        *to_columns(
            *(
                f"{fn}({value}) AS {name}"
                for name, (fn, value) in (running_aggs | total_aggs).items()
            )
        )
    )
    carry_over = summary.selectExpr(
        *bucket_keys,
        *(
            f"{fn}({name}) OVER ({partition_clause} ORDER BY _bucket {preceding_frame}) AS _carried_{name}"
            for name, (fn, _) in running_aggs.items()
        ),
        *(f"sum({name}) OVER ({partition_clause}) AS {name}" for name in totals),
    )
    within_bucket = bucketed.selectExpr(
        "*",
        *(
            f"{fn}({value}) OVER ({bucket_window}) AS _local_{name}"
            for name, (fn, value) in running_aggs.items()
        ),
    )
    return within_bucket.join(carry_over, bucket_keys).selectExpr(
        *df.columns,
        *(
            f"{_MERGE_TEMPLATES[fn].format(f'_carried_{name}', f'_local_{name}')} AS {name}"
            for name, (fn, _) in running_aggs.items()
        ),
        *totals,
    )


def with_range_chunks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add :data:`CHUNK_COLUMN`, which splits the ascending ``order`` into ranges of similar size.

    Range boundaries come from sampling, so the result is materialised to keep them stable.
    """
    partitioned = df.repartitionByRange(*to_columns(*order))
    return materialize(
        partitioned.selectExpr("*", f"spark_partition_id() AS {CHUNK_COLUMN}")
    )


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number in ascending ``order``, using one distributed sort."""
    sorted_df = materialize(
        df.orderBy(*to_columns(*order)).selectExpr(
            "*", "monotonically_increasing_id() AS _slot"
        )
    )
    partition_id = f"CAST(shiftright(_slot, {_ROW_BITS}) AS int)"
    # Collects only one count per partition of the sort.
    sizes = dict(sorted_df.groupBy(*to_columns(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{offset_expr} + _slot % {2**_ROW_BITS} AS {output_col}"
    )
