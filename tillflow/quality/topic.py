"""Data quality checks for archived messages from the event topic."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, all_not_null
from tillflow.functions.events import ARRIVAL_SORT_KEY, IS_LINE, IS_MARKER
from tillflow.functions.measures import AMOUNT_CENTS, cents_to_decimal, seconds_between
from tillflow.operators.joins import lookup_join
from tillflow.operators.quantiles import exact_percentiles
from tillflow.plans.events import decode_message_events, build_raw_rows
from tillflow.session import materialize
from tillflow.sources.messages import decode


def check_partition_health(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and missing or incorrect message keys per partition.

    Order assembly assumes that all messages of an invoice are in the same partition.
    ``split_invoices`` counts a partition's invoices that also have messages in another partition.
    """
    wrong_key = "msg_key <> CAST(invoice_no AS binary)"
    per_invoice = (
        decode(messages, "invoice_no")
        .groupBy("msg_partition", "invoice_no")
        .agg(
            *to_columns(
                "count(*) AS messages",
                "min(msg_offset) AS first_offset",
                "max(msg_offset) AS last_offset",
                "count_if(msg_key IS NULL) AS without_key",
                f"count_if({wrong_key}) AS wrong_key",
            )
        )
    )
    # After aggregation, each invoice has at most one row per topic partition.
    is_split = "invoice_no IS NOT NULL AND count(*) OVER (PARTITION BY invoice_no) > 1"
    return (
        per_invoice.selectExpr("*", f"{is_split} AS is_split")
        .groupBy("msg_partition")
        .agg(
            *to_columns(
                "sum(messages) AS message_count",
                "min(first_offset) AS first_offset",
                "max(last_offset) AS last_offset",
                "max(last_offset) - min(first_offset) + 1 - sum(messages) AS missing_offsets",
                "sum(without_key) AS without_key",
                "sum(wrong_key) AS wrong_key",
                "count(invoice_no) AS invoices",
                "count_if(is_split) AS split_invoices",
            )
        )
    )


def compute_completion_lag(messages: DataFrame) -> DataFrame:
    """Compute daily counts of opened invoices and percentiles of their completion lag.

    Lag is the number of seconds from the arrival of an invoice's first line to the first marker
    after it. Percentiles are exact and include only invoices that have such a marker.
    """
    arrivals = materialize(
        decode(messages, "tag", "invoice_no")
        .filter(all_not_null("tag", "invoice_no"))
        .selectExpr(
            "invoice_no",
            "tag",
            f"struct({ARRIVAL_SORT_KEY} AS place, msg_time) AS arrival",
        )
    )
    first_arrivals = (
        arrivals.filter(IS_LINE)
        .groupBy("invoice_no")
        .agg(*to_columns("min(arrival) AS opening"))
    )
    lag_seconds = seconds_between("min(opening).msg_time", "min(arrival).msg_time")
    lags = (
        lookup_join(arrivals.filter(IS_MARKER), first_arrivals, "invoice_no")
        .filter("arrival > opening")
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                "to_date(min(opening).msg_time) AS opened_on", f"{lag_seconds} AS wait"
            )
        )
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    daily_counts = first_arrivals.groupBy(
        *to_columns("to_date(opening.msg_time) AS opened_on")
    ).count()
    lag_stats = exact_percentiles(lags, ["opened_on"], "wait", percentiles)
    return daily_counts.join(lag_stats, "opened_on", "left").selectExpr(
        "opened_on",
        "count AS invoices",
        "coalesce(row_count, 0) AS completed",
        *percentiles,
    )


def detect_ignored_corrections(messages: DataFrame) -> DataFrame:
    """Find events resent with a different quantity or price, which the raw table ignores.

    Only the first line to arrive is stored. Returns one row per event whose last line differs
    from its first.
    """
    version = f"struct({ARRIVAL_SORT_KEY} AS place, quantity, unit_price, {AMOUNT_CENTS} AS cents)"
    events = (
        build_raw_rows(decode_message_events(messages))
        .filter(IS_LINE)
        .groupBy("event_id")
        .agg(
            *to_columns(
                "count(*) AS times_sent",
                f"min({version}) AS kept",
                f"max({version}) AS last",
            )
        )
    )
    is_unchanged = (
        "kept.quantity <=> last.quantity AND kept.unit_price <=> last.unit_price"
    )
    return events.filter(f"NOT ({is_unchanged})").selectExpr(
        "event_id",
        "times_sent",
        "kept.quantity AS stored_quantity",
        "last.quantity AS resent_quantity",
        "kept.unit_price AS stored_price",
        "last.unit_price AS resent_price",
        f"{cents_to_decimal('last.cents - kept.cents')} AS amount_change",
    )
