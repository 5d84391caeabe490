"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join, semi_join
from tillflow.operators.running import with_running_aggregates


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    *value_cols: str,
) -> DataFrame:
    """Add ``event_time_col`` and ``value_cols`` from each row's latest event, or nulls if none.

    Ties on timestamp are broken by the greatest values. To avoid a range join, rows and events are
    unioned into one timeline per key, which is scanned in daily buckets. Keys and timestamps must
    not be null.
    """
    event_struct = f"struct({', '.join((event_time_col, *value_cols))})"
    matching_events = semi_join(events, df.select(*keys).distinct(), *keys).selectExpr(
        *keys, f"{event_time_col} AS {time_col}", f"{event_struct} AS _event"
    )
    timeline = (
        matching_events.unionByName(
            df.select(*keys, time_col), allowMissingColumns=True
        )
        .groupBy(*keys, time_col)
        .agg(*to_columns("max(_event) AS _event"))
    )
    latest = with_running_aggregates(
        timeline, keys, f"to_date({time_col})", time_col, maxima={"_latest": "_event"}
    )
    return lookup_join(
        df, latest.selectExpr(*keys, time_col, "_latest.*"), *keys, time_col
    )
