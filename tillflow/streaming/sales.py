"""Streaming sales metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import to_columns
from tillflow.functions.events import ARRIVAL_ORDER_COLUMNS, IDENTITY_COLUMNS, IS_LINE
from tillflow.functions.measures import (
    CANCEL_CENTS,
    AMOUNT_CENTS,
    IS_CANCEL,
    IS_ORDER,
    ORDER_CENTS,
    cents_to_decimal,
)
from tillflow.operators.joins import filter_new_keys, semi_join
from tillflow.operators.rows import first_per_key
from tillflow.plans.events import (
    deduplicate_by_arrival,
    decode_message_events,
    build_raw_rows,
)
from tillflow.plans.filters import filter_orders, filter_orders_and_cancels
from tillflow.plans.marts import daily_orders, sum_of_daily_orders
from tillflow.schemas import (
    MART_DAILY_ORDERS,
    MONEY_TYPE,
    PRICE_TYPE,
    RAW_EVENTS,
    Schema,
    subset,
)
from tillflow.session import cached
from tillflow.sources.invoice_index import IndexedLog
from tillflow.sources.messages import decode
from tillflow.sources.tables import BatchLog, Table
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.runner import (
    start_stream,
    start_aggregation_stream,
    guard_against_rewrite,
)

HOURLY_SALES: Schema = {
    "hour_start": "timestamp",
    "country": "string",
    "order_cnt": "bigint",
    "cancel_cnt": "bigint",
    "order_sales_amount": MONEY_TYPE,
    "cancel_sales_amount": MONEY_TYPE,
}

PEAK_WINDOWS: Schema = {
    "order_date": "date",
    "window_start": "timestamp",
    "line_count": "bigint",
    "sales_amount": MONEY_TYPE,
}

ENRICHED_LINES: Schema = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "invoice_no": "string",
    "stock_code": "string",
    "customer_id": "string",
    "known_customer": "boolean",
    "total_order_count": "bigint",
    "is_repeat": "boolean",
    "known_product": "boolean",
    "latest_unit_price": PRICE_TYPE,
}

_COUNTED_LINES = subset(
    RAW_EVENTS, "event_id", "event_type", "invoice_date", "quantity", "unit_price"
)


def maintain_daily_mart(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily mart from the topic, keeping the first line per event ID.

    Batches must arrive in offset order. Each batch adds its new lines to the running totals
    (one row per day) logged by the previous batch.
    """
    line_log = IndexedLog(
        warehouse.batch_log("mart_daily_orders_lines", _COUNTED_LINES)
    )
    totals_log = warehouse.batch_log("mart_daily_orders_totals", MART_DAILY_ORDERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_by_arrival(batch_df), fill=True) as lines_df:
            history_df = line_log.related_to(lines_df, before=batch_id)
            new_lines_df = line_log.write(
                filter_new_keys(lines_df, history_df, "event_id"), batch_id, lines_df
            )
        batch_totals_df = daily_orders(new_lines_df)
        totals_log.write(
            sum_of_daily_orders(
                totals_log.of(batch_id - 1).unionByName(batch_totals_df)
            ),
            batch_id,
        )
        updated_totals_df = semi_join(
            totals_log.of(batch_id), batch_totals_df, "order_date"
        )
        warehouse.mart_daily_orders.upsert(updated_totals_df, "order_date")

    required_columns = _COUNTED_LINES | dict.fromkeys(
        ("tag", *IDENTITY_COLUMNS, *ARRIVAL_ORDER_COLUMNS)
    )
    events_df = build_raw_rows(decode_message_events(messages)).select(
        *required_columns
    )
    return start_stream(
        events_df, process_batch, warehouse.progress_folder("daily_mart"), every
    )


def hourly_sales(warehouse: Warehouse) -> Table:
    return warehouse.table("hourly_sales", HOURLY_SALES)


def maintain_hourly_sales(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain order and cancellation totals per hour and country with a stateful aggregation."""
    hourly_df = (
        filter_orders_and_cancels(raw, "invoice_timestamp")
        .groupBy(
            *to_columns("date_trunc('hour', invoice_timestamp) AS hour_start"),
            "country",
        )
        .agg(
            *to_columns(
                f"count_if({IS_ORDER}) AS order_cnt",
                f"count_if({IS_CANCEL}) AS cancel_cnt",
                f"{cents_to_decimal(f'sum({ORDER_CENTS})')} AS order_sales_amount",
                f"{cents_to_decimal(f'sum({CANCEL_CENTS})')} AS cancel_sales_amount",
            )
        )
    )

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        hourly_sales(warehouse).upsert(changed_df, "hour_start", "country")

    checkpoint_dir = warehouse.progress_folder("hourly_sales")
    guarded_handler = guard_against_rewrite(
        warehouse.raw_events, checkpoint_dir, process_batch
    )
    return start_aggregation_stream(
        hourly_df, guarded_handler, checkpoint_dir, every, "update"
    )


def peak_windows(warehouse: Warehouse) -> Table:
    return warehouse.table("peak_windows", PEAK_WINDOWS)


def maintain_peak_windows(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each day's busiest 60-minute window, using a 15-minute slide.

    The state holds one row per 15-minute tumbling window. Only these pre-aggregated rows are
    expanded into their four overlapping sliding windows.
    """
    quarter_hours_df = (
        filter_orders(raw, "invoice_timestamp")
        .groupBy(*to_columns("window(invoice_timestamp, '15 minutes')"))
        .agg(*to_columns("count(*) AS lines", f"sum({AMOUNT_CENTS}) AS cents"))
        .selectExpr("window.start AS quarter", "lines", "cents")
    )

    def process_batch(all_quarter_hours_df: DataFrame, batch_id: int) -> None:
        windows_df = (
            all_quarter_hours_df.groupBy(
                *to_columns("window(quarter, '60 minutes', '15 minutes')")
            )
            .agg(
                *to_columns(
                    "sum(lines) AS line_count",
                    f"{cents_to_decimal('sum(cents)')} AS sales_amount",
                )
            )
            .selectExpr(
                "to_date(window.start) AS order_date",
                "window.start AS window_start",
                "line_count",
                "sales_amount",
            )
        )
        peaks_df = first_per_key(
            windows_df, ["order_date"], ["-line_count", "window_start"]
        )
        peak_windows(warehouse).replace(peaks_df)

    checkpoint_dir = warehouse.progress_folder("peak_windows")
    guarded_handler = guard_against_rewrite(
        warehouse.raw_events, checkpoint_dir, process_batch
    )
    return start_aggregation_stream(
        quarter_hours_df, guarded_handler, checkpoint_dir, every, "complete"
    )


def enriched_lines(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log("enriched_lines", ENRICHED_LINES)


def enrich_lines(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Enrich each line with customer and product dimension attributes and append it to the log.

    The joins are planned per batch, so Spark can use the current dimension sizes and split
    partitions skewed by a hot customer or product key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers_df = warehouse.dim_customer.read().selectExpr(
            "customer_id",
            "true AS known_customer",
            "total_order_count",
            "total_order_count >= 2 AS is_repeat",
        )
        products_df = warehouse.dim_product.read().selectExpr(
            "stock_code", "true AS known_product", "latest_unit_price"
        )
        joined_df = batch_df.join(customers_df, "customer_id", "left").join(
            products_df, "stock_code", "left"
        )
        flag_columns = ["known_customer", "is_repeat", "known_product"]
        enriched_lines(warehouse).write(joined_df.fillna(False, flag_columns), batch_id)

    key_columns = ("invoice_no", "stock_code", "customer_id")
    lines_df = (
        decode(messages, "tag", *key_columns)
        .filter(IS_LINE)
        .select(*ARRIVAL_ORDER_COLUMNS, *key_columns)
    )
    return start_stream(
        lines_df, process_batch, warehouse.progress_folder("enriched_lines"), every
    )
