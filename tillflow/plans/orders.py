"""Headers and details of completed invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns, nulls_last, all_not_null
from tillflow.functions.events import ARRIVAL_SORT_KEY, IS_MARKER
from tillflow.functions.measures import AMOUNT_CENTS, cents_to_decimal
from tillflow.operators.rows import first_per_key
from tillflow.plans.events import deduplicate_by_ingest_order
from tillflow.schemas import ORDER_DETAIL, ORDER_INFO


def find_completed_invoices(messages: DataFrame) -> DataFrame:
    """Return invoices with a completion marker, and the arrival key of their ``last_marker``."""
    markers = messages.filter(f"{IS_MARKER} AND {all_not_null('invoice_no')}")
    return markers.groupBy("invoice_no").agg(
        *to_columns(f"max({ARRIVAL_SORT_KEY}) AS last_marker")
    )


def get_invoice_lines(raw: DataFrame, invoice_no: str) -> DataFrame:
    """Return one invoice's raw rows. The number is pushed down to the source as a literal value."""
    return raw.filter(F.col("invoice_no") == invoice_no)


def build_order_headers(raw: DataFrame) -> DataFrame:
    """Build one header per invoice from its first line and its first non-null event type."""
    sort_keys = "invoice_timestamp, event_id"
    headers = (
        raw.filter(all_not_null("invoice_no"))
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                f"min(if(event_type IS NULL, NULL, struct({sort_keys}, event_type))) AS typed",
                f"min(struct({sort_keys}, invoice_date, invoice_time, customer_id, country)) AS head",
            )
        )
    )
    return headers.selectExpr("invoice_no", "typed.event_type", "head.*").select(
        *ORDER_INFO
    )


def build_order_details(raw: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Build one detail row per invoice and event id, with the timestamp it is stored under.

    If event ids are known to be unique, pass ``may_repeat=False`` to avoid a shuffle.
    """
    lines = raw.filter(all_not_null("invoice_no"))
    if may_repeat:
        projected = lines.select(*ORDER_DETAIL, "invoice_timestamp", "ingested_at")
        lines = deduplicate_by_ingest_order(projected, "invoice_no", "event_id")
    return lines.select(*ORDER_DETAIL, "invoice_timestamp")


def compute_invoice_totals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Compute line count, units and amount for each invoice with a header, after deduplication."""
    fields = ("invoice_timestamp", "event_type", "customer_id", "country")
    unique_headers = first_per_key(
        headers.select("invoice_no", *fields), ["invoice_no"], nulls_last(*fields)
    )
    unique_lines = first_per_key(
        details.select("invoice_no", "event_id", "quantity", "unit_price"),
        ["invoice_no", "event_id"],
        nulls_last("quantity", "unit_price"),
    )
    totals = unique_lines.groupBy("invoice_no").agg(
        *to_columns(
            "count(*) AS lines",
            "sum(quantity) AS units",
            f"sum({AMOUNT_CENTS}) AS cents",
        )
    )
    return unique_headers.join(totals, "invoice_no", "left").selectExpr(
        "invoice_no",
        "event_type",
        "invoice_timestamp",
        "customer_id",
        "country",
        "coalesce(lines, 0) AS line_count",
        "coalesce(units, 0) AS units",
        f"{cents_to_decimal('coalesce(cents, 0)')} AS amount",
    )
