"""Delete time intervals from the warehouse tables and reload them from the invoice file.

Tables are written in a fixed order: details, headers, raw. Details are looked up through their
headers, so a run interrupted at any point can be rerun to finish the remaining work.

Scans are pruned to the partitions listed in the invoice index, which is kept up to date.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.functions.events import IS_LINE, IS_MARKER, SHIFT_YEARS
from tillflow.jobs.publish import publish_messages
from tillflow.operators.intervals import (
    AnyInterval,
    Interval,
    as_utc,
    count_in_intervals,
    parse_requested_intervals,
)
from tillflow.operators.joins import filter_new_keys, semi_join
from tillflow.operators.selections import UnionSelection, Selection, KeySelection
from tillflow.plans.events import (
    build_event_log,
    deduplicate_by_file_order,
    build_line_events,
    build_raw_rows,
)
from tillflow.plans.orders import build_order_details, build_order_headers
from tillflow.schemas import RAW_EVENTS
from tillflow.session import run_concurrently, materialize
from tillflow.sources.topics import Topic
from tillflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RELOAD_RUN_ID = "reload_001"

_HOUR = timedelta(hours=1)


def delete_interval(warehouse: Warehouse, interval: Interval) -> None:
    """Delete the interval's raw rows and headers, along with all details of those headers."""
    headers = interval.inside(warehouse.order_info.read(near=interval))
    invoice_keys = headers.select("invoice_no").distinct()
    target = warehouse.announced()
    warehouse.index.make_current()
    periods = warehouse.index.periods_of(invoice_keys)
    _prepare_and_commit(
        warehouse,
        lambda: target.order_detail.prepare_merge(
            None, KeySelection(invoice_keys), periods
        ),
        lambda: target.order_info.prepare_merge(None, interval, near=interval),
        lambda: target.raw_events.prepare_merge(None, interval, near=interval),
    )


def _prepare_and_commit(
    warehouse: Warehouse, *prepare_steps: Callable[[], Callable | None]
) -> None:
    """Run the prepare steps concurrently, then call the commit functions they return in order."""
    for commit in filter(None, run_concurrently(warehouse.spark, *prepare_steps)):
        commit()


def count_rows_in_interval(warehouse: Warehouse, interval: Interval) -> int:
    return interval.inside(warehouse.raw_events.read(near=interval)).count()


def reload_interval(
    lines: DataFrame,
    warehouse: Warehouse,
    interval: Interval,
    run_id: str = RELOAD_RUN_ID,
    shift_years: int = SHIFT_YEARS,
) -> int:
    """Overwrite an interval from the invoice lines and return its new raw row count."""
    events = materialize(interval.inside(build_line_events(lines, shift_years)))
    _overwrite_intervals(events, warehouse, interval, run_id, near=interval)
    row_count = count_rows_in_interval(warehouse, interval)
    logger.info("%d raw rows from %s to %s", row_count, interval.start, interval.end)
    return row_count


def backfill_hours(
    lines: DataFrame,
    warehouse: Warehouse,
    topic: Topic,
    first_hour: datetime,
    last_hour: datetime,
    run_id: str = RELOAD_RUN_ID,
    shift_years: int = SHIFT_YEARS,
) -> DataFrame:
    """Backfill ``first_hour`` through ``last_hour`` inclusive and return per-hour counts.

    A single pass is equivalent to running the hourly job for each hour: the hour is cleared,
    published with its own markers, and loaded with the event ids not stored by an earlier hour.
    """
    first_hour = as_utc(first_hour)
    last_hour = as_utc(last_hour)
    if (
        last_hour < first_hour
        or first_hour.timestamp() % 3600
        or last_hour.timestamp() % 3600
    ):
        raise ValueError("the first and last hour must be whole hours, in that order")
    interval = Interval(first_hour, last_hour + _HOUR)
    hour_expr = "date_trunc('hour', invoice_timestamp) AS interval_start"

    events = materialize(
        interval.inside(build_line_events(lines, shift_years)).selectExpr(
            "*", hour_expr
        )
    )
    run_keys = ("interval_start",)
    event_log, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_messages(build_event_log(events, separately=run_keys), topic),
        lambda: _overwrite_intervals(
            events, warehouse, interval, run_id, near=interval, separately=run_keys
        ),
    )

    hours = warehouse.spark.range(
        int(interval.start.timestamp()), int(interval.end.timestamp()), 3600
    )
    stored_rows = interval.inside(warehouse.raw_events.read(near=interval))
    combined = (
        hours.selectExpr("timestamp_seconds(id) AS interval_start")
        .unionByName(
            event_log.select("interval_start", "tag"), allowMissingColumns=True
        )
        .unionByName(
            stored_rows.selectExpr(hour_expr, "true AS stored"),
            allowMissingColumns=True,
        )
    )
    return combined.groupBy("interval_start").agg(
        *to_columns(
            f"count_if({IS_LINE}) AS lines_published",
            f"count_if({IS_MARKER}) AS markers_published",
            "count(stored) AS interval_count",
        )
    )


def reload_requested_intervals(
    lines: DataFrame,
    warehouse: Warehouse,
    requests: DataFrame,
    run_id: str = RELOAD_RUN_ID,
    shift_years: int = SHIFT_YEARS,
) -> None:
    """Reload the union of all valid requested intervals, loading overlaps only once.

    If the warehouse has no order tables, only the raw table is reloaded.
    """
    intervals = AnyInterval.of(parse_requested_intervals(requests))
    events = materialize(intervals.inside(build_line_events(lines, shift_years)))
    _overwrite_intervals(
        events, warehouse, intervals, run_id, with_orders=warehouse.order_info.exists()
    )


def backfill_requests(
    lines: DataFrame,
    warehouse: Warehouse,
    requests: DataFrame,
    run_id: str = RELOAD_RUN_ID,
    shift_years: int = SHIFT_YEARS,
) -> DataFrame:
    """Run :func:`reload_requested_intervals`; return before/after raw row counts per request."""
    intervals = parse_requested_intervals(requests)

    def count_raw_rows(alias: str) -> DataFrame:
        return count_in_intervals(intervals, warehouse.raw_events.read()).selectExpr(
            "request_id",
            "coalesce(interval_start < interval_end, false) AS valid",
            f"if(interval_start < interval_end, interval_count, NULL) AS {alias}",
        )

    counts_before = materialize(count_raw_rows("rows_before"))
    reload_requested_intervals(lines, warehouse, requests, run_id, shift_years)
    return counts_before.join(count_raw_rows("rows_after").drop("valid"), "request_id")


def _overwrite_intervals(
    events: DataFrame,
    warehouse: Warehouse,
    intervals: Selection,
    run_id: str,
    near: Interval | None = None,
    with_orders: bool = True,
    separately: tuple[str, ...] = (),
) -> None:
    """Replace the rows stored in ``intervals`` with ``events``, rewriting each table once."""
    stale_keys = intervals.inside(warehouse.order_info.read(near)).select("invoice_no")
    incoming_rows = deduplicate_by_file_order(
        build_raw_rows(events, run_id), separately
    ).select(*RAW_EVENTS)
    target = warehouse.announced()
    warehouse.index.make_current()
    periods = warehouse.index.periods_of(build_raw_rows(events), stale_keys)
    retained_rows = intervals.outside(warehouse.raw_events.read(periods))
    new_rows = materialize(filter_new_keys(incoming_rows, retained_rows, "event_id"))

    prepare_steps = [lambda: target.raw_events.prepare_merge(new_rows, intervals, near)]
    if with_orders:
        # An invoice can extend beyond the reloaded intervals, so rebuild it from all of its rows.
        incoming_keys = events.select("invoice_no").distinct()
        invoice_rows = materialize(
            semi_join(retained_rows.unionByName(new_rows), incoming_keys, "invoice_no")
        )
        rebuilt_keys = invoice_rows.select("invoice_no").distinct()
        detail_args = build_order_details(invoice_rows), KeySelection(
            stale_keys.union(rebuilt_keys).distinct()
        )
        header_args = build_order_headers(invoice_rows), UnionSelection(
            intervals, KeySelection(rebuilt_keys)
        )
        prepare_steps[:0] = (
            lambda: target.order_detail.prepare_merge(*detail_args, periods),
            lambda: target.order_info.prepare_merge(*header_args, periods),
        )
    _prepare_and_commit(
        warehouse, lambda: warehouse.index.add(new_rows), *prepare_steps
    )
