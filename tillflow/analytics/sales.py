"""Sales metrics by time period and country.

Unpartitioned windows in this module run over calendar days or hours of the week, so their size
does not grow with the input row count.
"""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.functions.measures import (
    CANCEL_CENTS,
    AMOUNT_CENTS,
    IS_ORDER,
    NET_CENTS,
    ORDER_CENTS,
    cents_to_decimal,
)
from tillflow.operators.joins import lookup_join
from tillflow.plans.filters import filter_orders, filter_orders_and_cancels

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def peak_hours(raw: DataFrame) -> DataFrame:
    """Aggregate lines, invoices and sales for all 168 hours of the week, ranked by invoice count."""
    hour_of_week_expr = (
        "weekday(invoice_timestamp) * 24 + hour(invoice_timestamp) AS slot"
    )
    hourly_sales = (
        filter_orders(raw, "invoice_timestamp")
        .groupBy(*to_columns(hour_of_week_expr))
        .agg(
            *to_columns(
                "count(*) AS lines",
                "count(DISTINCT invoice_no) AS invoices",
                f"sum({AMOUNT_CENTS}) AS cents",
            )
        )
    )
    all_hours = raw.sparkSession.range(0, 7 * 24, 1, 1).selectExpr(
        "CAST(id AS int) AS slot"
    )
    return all_hours.join(hourly_sales, "slot", "left").selectExpr(
        "CAST(slot DIV 24 + 1 AS int) AS weekday",
        "slot % 24 AS hour_of_day",
        "coalesce(lines, 0) AS line_count",
        "coalesce(invoices, 0) AS invoice_count",
        f"{cents_to_decimal('coalesce(cents, 0)')} AS sales_amount",
        "rank() OVER (ORDER BY coalesce(invoices, 0) DESC) AS peak_rank",
    )


def rollup(raw: DataFrame) -> DataFrame:
    """Aggregate invoices, buyers and sales by month and country, with subtotals and grand total."""
    # Pre-aggregate to invoices: the cube expands its input per grouping set and distinct count.
    invoices = (
        filter_orders_and_cancels(raw, "invoice_date")
        .groupBy(
            *to_columns(
                "trunc(invoice_date, 'month') AS order_month",
                "country",
                f"if({IS_ORDER}, invoice_no, NULL) AS order_invoice",
                f"if({IS_ORDER}, customer_id, NULL) AS buyer",
            )
        )
        .agg(
            *to_columns(
                f"sum({ORDER_CENTS}) AS ordered", f"sum({CANCEL_CENTS}) AS cancelled"
            )
        )
    )
    sales_cube = invoices.cube("order_month", "country").agg(
        *to_columns(
            "CAST(grouping_id() AS int) AS level",
            "count(DISTINCT order_invoice) AS order_invoices",
            "count(DISTINCT buyer) AS buyers",
            "sum(ordered) AS ordered",
            "sum(cancelled) AS cancelled",
        )
    )
    return sales_cube.selectExpr(
        "array('month_country', 'month', 'country', 'total')[level] AS group_level",
        "order_month",
        "country",
        "order_invoices",
        "buyers",
        f"{cents_to_decimal('ordered')} AS order_sales_amount",
        f"{cents_to_decimal('cancelled')} AS cancel_sales_amount",
        f"{cents_to_decimal('ordered - cancelled')} AS total_sales_amount",
    )


def daily_trend(raw: DataFrame) -> DataFrame:
    """Compute daily net sales with a 7-day average, week-over-week change and month-to-date sum."""
    daily_sales = (
        filter_orders_and_cancels(raw, "invoice_date")
        .groupBy("invoice_date")
        .agg(*to_columns(f"sum({NET_CENTS}) AS cents"))
    )
    # Explode each date over the gap that follows it to fill missing dates with zero sales.
    end_date_expr = "coalesce(date_sub(lead(invoice_date) OVER (ORDER BY invoice_date), 1), invoice_date)"
    gap_filled = (
        daily_sales.selectExpr("*", f"{end_date_expr} AS until")
        .selectExpr("*", "explode(sequence(invoice_date, until)) AS order_date")
        .selectExpr("order_date", "if(order_date = invoice_date, cents, 0) AS cents")
    )
    month_window = "PARTITION BY trunc(order_date, 'month') ORDER BY order_date"
    return gap_filled.selectExpr(
        "order_date",
        f"{cents_to_decimal('cents')} AS net_amount",
        "avg(cents) OVER (ORDER BY order_date ROWS 6 PRECEDING) / 100 AS avg_7d",
        f"{cents_to_decimal('cents - lag(cents, 7) OVER (ORDER BY order_date)')} AS week_change",
        f"{cents_to_decimal(f'sum(cents) OVER ({month_window})')} AS month_to_date",
    )


def sales_by_buyer_type(raw: DataFrame) -> DataFrame:
    """Aggregate daily order sales by buyer type: guest, new (first order date) or returning."""
    invoices = (
        filter_orders(raw, "invoice_date")
        .groupBy("customer_id", "invoice_date", "invoice_no")
        .agg(*to_columns(f"sum({AMOUNT_CENTS}) AS cents"))
    )
    first_order_dates = (
        filter_orders(raw, "invoice_date", "customer_id")
        .groupBy("customer_id")
        .agg(*to_columns("min(invoice_date) AS first_day"))
    )
    buyer_type_expr = """CASE
        WHEN customer_id IS NULL THEN 'guest' WHEN invoice_date = first_day THEN 'new'
        ELSE 'returning'
    END AS buyer_type"""
    return (
        lookup_join(invoices, first_order_dates, "customer_id", how="left")
        .groupBy(*to_columns("invoice_date AS order_date", buyer_type_expr))
        .agg(
            *to_columns(
                "count(DISTINCT customer_id) AS customers",
                "count(DISTINCT invoice_no) AS invoices",
                f"{cents_to_decimal('sum(cents)')} AS sales_amount",
            )
        )
    )


def order_value_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of invoice value using a mergeable sketch."""
    invoices = (
        filter_orders(raw, "invoice_no", "invoice_date")
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                "trunc(min(invoice_date), 'month') AS order_month",
                f"sum({AMOUNT_CENTS}) AS cents",
            )
        )
    )
    monthly_quantiles = invoices.groupBy("order_month").agg(
        *to_columns(
            "count(*) AS invoices",
            f"percentile_approx(cents, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS cents",
        )
    )
    quantile_names = ("p50", "p90", "p99")
    quantile_exprs = (
        f"{cents_to_decimal(f'cents[{index}]')} AS {name}"
        for index, name in enumerate(quantile_names)
    )
    return monthly_quantiles.selectExpr("order_month", "invoices", *quantile_exprs)
