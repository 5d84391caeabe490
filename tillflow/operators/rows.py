"""Select rows within groups without shuffling an entire group to one task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` (ascending, nulls first).

    The remaining columns break ties. This is an aggregation, so each task reduces a key to one row
    before the shuffle. ``aggregates`` adds per-group measures, such as ``count(*) AS n``.
    """
    value_cols = [column for column in df.columns if column not in keys]
    # Sort keys come first in the struct; columns used as sort keys are not added again.
    fields = [
        key if key in value_cols else f"{key} AS _key_{i}"
        for i, key in enumerate(order)
    ]
    fields += [column for column in value_cols if column not in order]
    first_expr = f"min(struct({', '.join(fields)})) AS _first"
    grouped = df.groupBy(*keys).agg(*to_columns(first_expr, *aggregates))
    agg_cols = grouped.columns[len(keys) + 1 :]
    return grouped.selectExpr(
        *keys, *(f"_first.{column}" for column in value_cols), *agg_cols
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    For limits up to 1000, Spark applies the limit in each task before the shuffle.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit:d}"
    )


def with_column_once(df: DataFrame, expression: str, output_col: str) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Spark inlines a projected expression into every filter on its result. It cannot do that
    with the output of a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {output_col}")


def repartition_by_group(
    df: DataFrame,
    group_expr: str,
    partition_counts: Mapping[str, int],
    hash_expr: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Give each group its own partitions, and distribute its rows among them by ``hash_expr``.

    ``group_expr`` must evaluate to a string. No partition holds two groups, so a write produces
    exactly these files. Every group must be in ``partition_counts``; the mapping is broadcast, and
    has no more entries than there are partitions. With ``order``, each partition receives its rows
    in sorted runs, one per upstream task that sends it rows.
    """
    offsets = accumulate(partition_counts.values(), initial=0)
    ranges = [
        {"_group": key, "_first": offset, "_tasks": partition_counts[key]}
        for key, offset in zip(partition_counts, offsets)
    ]
    schema = "array<struct<_group: string, _first: int, _tasks: int>>"
    ranges_df = df.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ranges)), schema))
    )
    joined = df.selectExpr("*", f"{hash_expr} AS _spread").join(
        F.broadcast(ranges_df), F.expr(f"{group_expr} <=> _group"), "left"
    )
    presorted = joined.sortWithinPartitions(*order) if order else joined
    partition_id = F.expr("_first + int(pmod(_spread, _tasks))")
    return presorted.repartitionById(
        sum(partition_counts.values()) or 1, partition_id
    ).select(*df.columns)
