"""Delete, reload and repair queries that run on copies of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions import to_columns
from tillflow.functions.measures import AMOUNT_CENTS, cents_to_decimal
from tillflow.jobs import load, reload, repair, restate
from tillflow.operators.intervals import (
    Interval,
    count_in_intervals,
    parse_time,
    parse_requested_intervals,
)
from tillflow.operators.rows import repartition_by_group
from tillflow.quality.reconcile import count_rows_per_invoice
from tillflow.queries.workspace import (
    STORED_TABLES,
    copy_warehouse,
    create_empty_topic,
    create_empty_warehouse,
    lines_near,
)
from tillflow.session import run_concurrently, materialize, limit_split_size
from tillflow.sources.dataset import read_table
from tillflow.sources.warehouse import Warehouse

START = "2025-12-01 00:00:00"
END = "2025-12-02 00:00:00"

# Approximate number of rows per file written by a load.
_LOADED_FILE_ROWS = 100_000


def _run_reload(spark: SparkSession, folder: str, start: str, end: str) -> Warehouse:
    interval = Interval.parse(start, end)
    warehouse, lines_df = run_concurrently(
        spark,
        lambda: copy_warehouse(spark, folder),
        lambda: lines_near(spark, folder, interval),
    )
    reload.reload_interval(lines_df, warehouse, interval)
    return warehouse


def delete_interval(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Delete an interval from the raw and order tables.

    Return the deleted and remaining row counts per table and invoice.
    """
    warehouse = copy_warehouse(spark, folder)
    reload.delete_interval(warehouse, Interval.parse(start, end))
    counts_df = count_rows_per_invoice(
        **{f"{name}_before": read_table(spark, folder, name) for name in STORED_TABLES},
        **{
            f"{name}_after": warehouse.stored_tables()[name].read()
            for name in STORED_TABLES
        },
    )
    stack_args = ", ".join(
        f"'{name}', {name}_before, {name}_after" for name in STORED_TABLES
    )
    return (
        counts_df.selectExpr(
            "invoice_no", f"stack(3, {stack_args}) AS (table_name, before, rows_left)"
        )
        .filter("before > 0")
        .selectExpr(
            "table_name",
            "invoice_no",
            "before - rows_left AS rows_deleted",
            "rows_left",
        )
    )


def reload_interval(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Reload an interval from the invoice file and return the full raw table."""
    raw_df = _run_reload(spark, folder, start, end).raw_events.read()
    return raw_df.select(
        "event_id",
        "event_type",
        "invoice_no",
        "stock_code",
        "category",
        "quantity",
        "unit_price",
        "customer_id",
        "invoice_timestamp",
        "load_run_id",
    )


def reload_interval_orders(
    spark: SparkSession, folder: str, start: str = START, end: str = END
) -> DataFrame:
    """Reload an interval from the invoice file and count header and detail rows per invoice."""
    warehouse = _run_reload(spark, folder, start, end)
    headers_df = warehouse.order_info.read().selectExpr(
        "invoice_no", "true AS is_header", "invoice_timestamp"
    )
    details_df = warehouse.order_detail.read().selectExpr(
        "invoice_no", "false AS is_header"
    )
    return (
        headers_df.unionByName(details_df, allowMissingColumns=True)
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                "count_if(is_header) AS header_rows",
                "count_if(NOT is_header) AS detail_rows",
                "min(invoice_timestamp) AS invoice_timestamp",
            )
        )
    )


def backfill_hourly_intervals(
    spark: SparkSession,
    folder: str,
    first_hour: str = START,
    last_hour: str = "2025-12-01 23:00:00",
) -> DataFrame:
    """Backfill a day of hourly intervals into empty tables and return a per-hour report."""
    return reload.backfill_hours(
        read_table(spark, folder, "invoice_lines"),
        create_empty_warehouse(spark),
        create_empty_topic(spark),
        parse_time(first_hour),
        parse_time(last_hour),
    )


def backfill_requested_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Run all reload requests in one batch and count raw rows per request before and after."""
    warehouse = create_empty_warehouse(spark)
    warehouse.raw_events.replace(
        read_table(spark, folder, "raw_events"), in_time_order=True
    )
    lines_df = read_table(spark, folder, "invoice_lines")
    return reload.backfill_requests(
        lines_df, warehouse, read_table(spark, folder, "reload_requests")
    )


def repair_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the order tables from the raw table and return each invoice's state and changes."""
    warehouse = create_empty_warehouse(spark)
    warehouse.import_orders(
        *(read_table(spark, folder, name) for name in STORED_TABLES[1:])
    )
    changes_df = repair.repair_orders(
        read_table(spark, folder, "raw_events"), warehouse
    )
    header_fields = ("event_type", "invoice_timestamp", "customer_id", "country")
    headers_df = (
        warehouse.order_info.read()
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                *(f"min({field}) AS {field}" for field in header_fields),
                "count(*) AS header_rows",
            )
        )
    )
    details_df = (
        warehouse.order_detail.read()
        .groupBy("invoice_no")
        .agg(*to_columns("count(*) AS detail_rows", f"sum({AMOUNT_CENTS}) AS cents"))
    )
    return (
        changes_df.join(headers_df, "invoice_no", "left")
        .join(details_df, "invoice_no", "left")
        .fillna(0, ["header_rows", "detail_rows", "cents"])
        .selectExpr(
            *("invoice_no", *header_fields, "header_rows", "detail_rows"),
            f"{cents_to_decimal('cents')} AS amount",
            *("details_added", "details_set_aside"),
        )
    )


def interval_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored raw rows in each requested interval."""
    intervals_df = parse_requested_intervals(
        read_table(spark, folder, "reload_requests")
    )
    return count_in_intervals(intervals_df, read_table(spark, folder, "raw_events"))


def dedup_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw table deduplicated by event ID; return the retained rows with copy counts."""
    raw_df = read_table(spark, folder, "raw_events")
    return load.deduplicate(raw_df, create_empty_warehouse(spark))
