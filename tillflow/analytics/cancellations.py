"""Match cancellations to orders. Cancellation records do not reference the original order."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.functions.measures import IS_CANCEL, ABS_QUANTITY, seconds_between
from tillflow.operators.asof import join_as_of
from tillflow.operators.joins import anti_join, lookup_join, semi_join
from tillflow.operators.running import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_running_aggregates,
)
from tillflow.plans.filters import (
    filter_cancels,
    filter_orders,
    filter_orders_and_cancels,
)
from tillflow.session import materialize

CUSTOMER_PRODUCT_KEYS = ("customer_id", "stock_code")
REQUIRED_COLUMNS = ("invoice_no", *CUSTOMER_PRODUCT_KEYS, "invoice_timestamp")


def match_cancellations(raw: DataFrame) -> DataFrame:
    """As-of join each cancellation to the latest order for the same customer and product."""
    cancellations = materialize(
        filter_cancels(raw, *REQUIRED_COLUMNS)
        .groupBy(*to_columns("invoice_no AS cancel_invoice_no"), *CUSTOMER_PRODUCT_KEYS)
        .agg(*to_columns("min(invoice_timestamp) AS cancelled_at"))
    )
    orders = filter_orders(raw, *REQUIRED_COLUMNS).selectExpr(
        *CUSTOMER_PRODUCT_KEYS,
        "invoice_timestamp AS ordered_at",
        "invoice_no AS order_invoice_no",
    )
    matched = join_as_of(
        cancellations,
        orders,
        CUSTOMER_PRODUCT_KEYS,
        "cancelled_at",
        "ordered_at",
        "order_invoice_no",
    )
    return matched.selectExpr(
        *cancellations.columns,
        "order_invoice_no",
        "ordered_at",
        f"{seconds_between('ordered_at', 'cancelled_at')} AS seconds_to_cancel",
    )


def net_quantities(raw: DataFrame) -> DataFrame:
    """Compute each order's net units after allocating cancellations in FIFO order.

    Uses running sums instead of simulating a queue. For each customer and product, the number of
    unmatched cancelled units is the maximum excess of cumulative cancellations over cumulative
    orders. The remaining cancelled units are deducted from the oldest orders first.
    """
    lines = filter_orders_and_cancels(raw, *REQUIRED_COLUMNS, "quantity")
    entries = lines.groupBy(
        *CUSTOMER_PRODUCT_KEYS, "invoice_no", *to_columns(f"{IS_CANCEL} AS is_cancel")
    ).agg(
        *to_columns(
            "min(invoice_timestamp) AS entered_at", f"sum({ABS_QUANTITY}) AS units"
        )
    )
    cancelled_keys = lines.filter(IS_CANCEL).select(*CUSTOMER_PRODUCT_KEYS).distinct()
    sort_columns = ("entered_at", "is_cancel", "invoice_no")
    running_totals = with_running_aggregates(
        with_range_chunks(
            semi_join(entries, cancelled_keys, *CUSTOMER_PRODUCT_KEYS),
            [*CUSTOMER_PRODUCT_KEYS, *sort_columns],
        ),
        CUSTOMER_PRODUCT_KEYS,
        CHUNK_COLUMN,
        ", ".join(sort_columns),
        sums={
            "ordered": "if(is_cancel, 0, units)",
            "cancelled": "if(is_cancel, units, 0)",
        },
    )
    effective_cancels = running_totals.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
        *to_columns(
            "max(cancelled) - greatest(max(cancelled - ordered), 0) AS effective"
        )
    )
    output_columns = (*CUSTOMER_PRODUCT_KEYS, "invoice_no", "units AS ordered_units")
    cancelled_units_expr = (
        "least(units, greatest(effective - (ordered - units), 0)) AS cancelled_units"
    )
    orders = lookup_join(
        running_totals.filter("NOT is_cancel"),
        effective_cancels,
        *CUSTOMER_PRODUCT_KEYS,
    )
    adjusted_orders = orders.selectExpr(*output_columns, cancelled_units_expr)
    unaffected_orders = anti_join(
        entries, cancelled_keys, *CUSTOMER_PRODUCT_KEYS
    ).selectExpr(*output_columns, "0L")
    return adjusted_orders.union(unaffected_orders).selectExpr(
        "*", "ordered_units - cancelled_units AS net_units"
    )
