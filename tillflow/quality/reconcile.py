"""Reconciliation checks between tables that should be consistent."""

from functools import reduce

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, nulls_last, all_not_null
from tillflow.functions.events import SHIFT_YEARS
from tillflow.operators.joins import semi_join
from tillflow.operators.rows import first_per_key
from tillflow.plans.events import (
    FILE_ORDER,
    deduplicate_by_file_order,
    build_line_events,
)


def compare_file_with_raw(
    lines: DataFrame, raw: DataFrame, shift_years: int = SHIFT_YEARS
) -> DataFrame:
    """Count events per day that exist on only one side, differ in quantity or price, or match."""
    compared_values = "struct(quantity, unit_price)"
    events = build_line_events(lines, shift_years).filter(all_not_null("event_id"))
    file_events = deduplicate_by_file_order(
        events.select(
            "event_id", "invoice_timestamp", "quantity", "unit_price", *FILE_ORDER
        )
    ).selectExpr(
        "event_id",
        "to_date(invoice_timestamp) AS order_date",
        f"{compared_values} AS in_file",
    )

    sort_keys = ("ingested_at", "invoice_date", "quantity", "unit_price")
    dated_rows = raw.filter(all_not_null("invoice_date")).select("event_id", *sort_keys)
    raw_events = first_per_key(
        dated_rows, ["event_id"], nulls_last(*sort_keys)
    ).selectExpr(
        "event_id", "invoice_date AS order_date", f"{compared_values} AS in_raw"
    )

    daily_diff = (
        file_events.join(raw_events, ["event_id", "order_date"], "full")
        .groupBy("order_date")
        .agg(
            *to_columns(
                "count_if(in_raw IS NULL) AS only_in_file",
                "count_if(in_file IS NULL) AS only_in_raw",
                "count_if(in_file <> in_raw) AS changed",
                "count_if(in_file = in_raw) AS same",
            )
        )
    )
    needs_reload = (
        "only_in_file + changed + same > 0 AND only_in_file + only_in_raw + changed > 0"
    )
    return daily_diff.selectExpr("*", f"{needs_reload} AS needs_reload")


def reload_requests(daily_diff: DataFrame) -> DataFrame:
    """Merge consecutive days flagged by :func:`compare_file_with_raw` into reload requests.

    Bounds use the same format as manually entered requests, so they can be backfilled directly.
    """
    # These unpartitioned windows see only one row per day.
    range_key = "date_sub(order_date, row_number() OVER (ORDER BY order_date)) AS run"
    date_ranges = (
        daily_diff.filter("needs_reload")
        .selectExpr("*", range_key)
        .groupBy("run")
        .agg(
            *to_columns(
                "min(order_date) AS first_day",
                "max(order_date) AS last_day",
                "sum(only_in_file) AS events_to_add",
                "sum(only_in_raw) AS events_to_remove",
                "sum(changed) AS events_to_change",
            )
        )
    )
    return date_ranges.selectExpr(
        "CAST(row_number() OVER (ORDER BY first_day) AS bigint) AS request_id",
        "date_format(first_day, 'yyyy-MM-dd HH:mm:ss') AS target_start",
        "date_format(date_add(last_day, 1), 'yyyy-MM-dd HH:mm:ss') AS target_end",
        "events_to_add",
        "events_to_remove",
        "events_to_change",
    )


def compare_orders_with_raw(
    headers: DataFrame, details: DataFrame, raw: DataFrame
) -> DataFrame:
    """Find assembled invoices that do not have exactly one header and one detail per raw event."""
    assembled_invoices = (
        headers.select("invoice_no").union(details.select("invoice_no")).distinct()
    )
    raw_rows = semi_join(raw, assembled_invoices, "invoice_no")
    keys_by_source = (
        headers.selectExpr(
            "invoice_no", "CAST(NULL AS string) AS event_id", "'header' AS place"
        )
        .union(details.selectExpr("invoice_no", "event_id", "'detail'"))
        .union(raw_rows.selectExpr("invoice_no", "event_id", "'raw'"))
    )
    events = keys_by_source.groupBy("invoice_no", "event_id").agg(
        *to_columns(
            "count_if(place = 'header') AS headers",
            "count_if(place = 'detail') AS details",
            "bool_or(place = 'raw') AS in_raw",
        )
    )
    invoices = events.groupBy("invoice_no").agg(
        *to_columns(
            "sum(headers) AS header_rows",
            "sum(details) AS detail_rows",
            "sum(greatest(details - 1, 0)) AS repeated_details",
            "count_if(in_raw AND details = 0) AS missing_details",
            "count_if(NOT in_raw AND details > 0) AS unknown_details",
        )
    )
    return invoices.filter(
        "header_rows <> 1 OR detail_rows = 0"
        " OR repeated_details + missing_details + unknown_details > 0"
    )


def diff_marts_by_day(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Count outdated and missing rows for each ``order_date`` where two mart versions differ."""
    combined = stored.selectExpr("*", "-1 AS side").unionByName(
        current.selectExpr("*", "1 AS side")
    )
    unmatched = (
        combined.groupBy(*stored.columns)
        .agg(*to_columns("sum(side) AS side"))
        .filter("side <> 0")
    )
    return unmatched.groupBy("order_date").agg(
        *to_columns(
            "count_if(side < 0) AS outdated_rows", "count_if(side > 0) AS missing_rows"
        )
    )


def count_rows_per_invoice(**tables: DataFrame) -> DataFrame:
    """Count rows per ``invoice_no`` found in any of the tables, with one count column per table."""
    sources = (
        df.selectExpr("invoice_no", f"{index} AS source")
        for index, df in enumerate(tables.values())
    )
    count_exprs = (
        f"count_if(source = {index}) AS {name}" for index, name in enumerate(tables)
    )
    return (
        reduce(DataFrame.union, sources)
        .groupBy("invoice_no")
        .agg(*to_columns(*count_exprs))
    )
