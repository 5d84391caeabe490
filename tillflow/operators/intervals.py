"""Half-open time intervals, [start, end), on ``invoice_timestamp``."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns, all_not_null
from tillflow.functions.parsing import INTERVAL_BOUND_PATTERN, read_bound
from tillflow.operators.running import with_running_aggregates
from tillflow.operators.selections import ConditionSelection
from tillflow.session import materialize

_MICROS_PER_DAY = 86_400 * 10**6


def as_utc(timestamp: datetime) -> datetime:
    """Set the time zone to UTC without converting. Spark treats naive datetimes as local time."""
    return timestamp.replace(tzinfo=UTC)


def parse_time(text: str) -> datetime:
    """Parse a scheduler timestamp or a plain date. Any time zone is dropped, not converted."""
    match = re.fullmatch(INTERVAL_BOUND_PATTERN, text) or re.fullmatch(
        INTERVAL_BOUND_PATTERN, f"{text} 00:00:00"
    )
    if match is None:
        raise ValueError(f"expected a time such as 2025-12-01 00:00:00, got {text!r}")
    return as_utc(datetime.fromisoformat(match[1]))


@dataclass(frozen=True)
class Interval:
    """Selects rows in one interval, with predicate pushdown. Null timestamps count as outside."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, start: str, end: str) -> "Interval":
        return cls(parse_time(start), parse_time(end))

    def inside(self, df: DataFrame) -> DataFrame:
        return self._matching().inside(df)

    def outside(self, df: DataFrame) -> DataFrame:
        return self._matching().outside(df)

    def _matching(self) -> ConditionSelection:
        timestamp = F.col("invoice_timestamp")
        return ConditionSelection(
            (timestamp >= as_utc(self.start)) & (timestamp < as_utc(self.end))
        )


def _merged(intervals: DataFrame) -> DataFrame:
    """Return non-overlapping intervals that cover the same time as the valid input intervals.

    Each interval is trimmed to the part after the latest end of those that start before it.
    """
    valid = intervals.filter("interval_start < interval_end")
    with_max_end = with_running_aggregates(
        valid.groupBy("interval_start").agg(
            *to_columns("max(interval_end) AS interval_end")
        ),
        [],
        "to_date(interval_start)",
        "interval_start",
        maxima={"reached": "interval_end"},
        include_current=False,
    )
    trimmed = with_max_end.selectExpr(
        "greatest(interval_start, reached) AS interval_start", "interval_end"
    )
    return trimmed.filter("interval_start < interval_end")


def _join_covering_intervals(
    df: DataFrame, intervals: DataFrame, how: str
) -> DataFrame:
    """Join rows to the intervals that contain their timestamp.

    Each interval is exploded into one row per day it spans, which makes this an equi-join. As the
    intervals do not overlap, the exploded row count is at most the number of days plus intervals.
    """
    intervals_by_day = intervals.selectExpr(
        "*",
        "explode(sequence(to_date(interval_start), to_date(interval_end))) AS interval_day",
    )
    join_condition = F.expr(
        "to_date(invoice_timestamp) = interval_day"
        " AND invoice_timestamp >= interval_start AND invoice_timestamp < interval_end"
    )
    return df.join(intervals_by_day, join_condition, how)


@dataclass(frozen=True)
class AnyInterval:
    """Selects rows in any interval of a table of ``interval_start`` and ``interval_end``."""

    intervals: DataFrame

    @classmethod
    def of(cls, intervals: DataFrame) -> "AnyInterval":
        """Build a selection from intervals that may be overlapping, duplicated or invalid."""
        return cls(materialize(_merged(intervals)))

    def inside(self, df: DataFrame) -> DataFrame:
        return _join_covering_intervals(df, self.intervals, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return _join_covering_intervals(df, self.intervals, "left_anti")


def parse_requested_intervals(requests: DataFrame) -> DataFrame:
    """Parse the interval of each reload request; unparseable bounds become null."""
    return requests.selectExpr(
        "request_id",
        f"{read_bound('target_start')} AS interval_start",
        f"{read_bound('target_end')} AS interval_end",
    )


def count_in_intervals(intervals: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``interval_count``, the number of rows in each interval; null if a bound is null.

    A single cumulative count runs over the row timestamps and all interval bounds. An interval's
    count is the cumulative count before its end minus that before its start, regardless of length
    or overlap. The count is partitioned by day. The single-partition window that accumulates across
    days sees only one row per day and per bound, regardless of the input size.
    """
    timestamp_counts = (
        df.filter(all_not_null("invoice_timestamp"))
        .groupBy(*to_columns("unix_micros(invoice_timestamp) AS moment"))
        .agg(*to_columns("count(*) AS found"))
    )
    # Keep the full interval row on each bound to avoid joining back later.
    bounds = intervals.selectExpr(
        "struct(*) AS request",
        "posexplode(array(interval_start, interval_end)) AS (is_end, bound)",
    ).selectExpr(
        "request", "is_end", "coalesce(unix_micros(bound), 0) AS moment", "0L AS found"
    )
    intraday_window = "PARTITION BY day ORDER BY moment, found ROWS UNBOUNDED PRECEDING"
    prior_days_window = "ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        timestamp_counts.unionByName(bounds, allowMissingColumns=True)
        .selectExpr("*", f"moment DIV {_MICROS_PER_DAY} AS day")
        .selectExpr("*", f"sum(found) OVER ({intraday_window}) AS so_far")
        .groupBy("day", "request", "is_end")
        .agg(
            *to_columns(
                "sum(found) AS found", "max(so_far) AS so_far", "count(*) AS copies"
            )
        )
        .selectExpr(
            "*",
            f"so_far + coalesce(sum(found) OVER ({prior_days_window}), 0) AS before",
        )
        .filter("found = 0")
        .groupBy("request")
        .agg(
            *to_columns(
                "max(copies) AS copies", "sum(if(is_end = 1, before, -before)) AS total"
            )
        )
        .selectExpr(
            "inline(array_repeat(request, int(copies)))",
            f"""if({all_not_null("request.interval_start", "request.interval_end")},
                   greatest(total, 0), NULL) AS interval_count""",
        )
    )
