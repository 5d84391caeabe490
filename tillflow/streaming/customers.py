"""Streaming customer tables. Rows may arrive out of order; late data corrects earlier results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import to_columns
from tillflow.functions.measures import IS_CANCEL, NET_CENTS, cents_to_decimal
from tillflow.operators.asof import join_as_of
from tillflow.operators.intervals import Interval
from tillflow.operators.joins import semi_join
from tillflow.operators.rows import top_n_per_key
from tillflow.operators.selections import KeySelection
from tillflow.plans.filters import (
    filter_cancels,
    filter_orders,
    filter_orders_and_cancels,
)
from tillflow.schemas import MONEY_TYPE, RAW_EVENTS, Schema, subset
from tillflow.session import cached
from tillflow.sources.tables import Table
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.runner import start_stream, guard_against_rewrite

SESSION_GAP_MINUTES = 30
QUICK_CANCEL_HOURS = 24

SESSIONS: Schema = {
    "customer_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "line_count": "bigint",
    "cancel_cnt": "bigint",
    "net_amount": MONEY_TYPE,
}

QUICK_CANCELLATIONS: Schema = {
    "cancel_invoice_no": "string",
    "customer_id": "string",
    "stock_code": "string",
    "cancelled_at": "timestamp",
    "ordered_at": "timestamp",
    "order_invoice_no": "string",
}

FIRST_ORDERS: Schema = {
    "customer_id": "string",
    "first_invoice_no": "string",
    "first_order_at": "timestamp",
    "second_invoice_no": "string",
    "became_repeat_at": "timestamp",
}

_ACTIVITY = subset(
    RAW_EVENTS,
    "event_type",
    "invoice_no",
    "customer_id",
    "stock_code",
    "invoice_timestamp",
)

_CHANGED_SESSIONS: Schema = {**SESSIONS, "starts": "array<timestamp>"}

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"

_SESSION_AGG_EXPRS = (
    "min(session_start) AS session_start",
    "max(session_end) AS session_end",
    "sum(line_count) AS line_count",
    "sum(cancel_cnt) AS cancel_cnt",
    "sum(net_amount) AS net_amount",
)

# A slot is as long as the session gap, so a customer's rows in one slot always share a session.
_SLOT_EXPR = f"floor(unix_seconds(session_start) / {SESSION_GAP_MINUTES * 60}) AS slot"


def sessions(warehouse: Warehouse) -> Table:
    return warehouse.table("customer_sessions", SESSIONS, dated_by="session_start")


def maintain_sessions(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's activity using a 30-minute inactivity gap.

    Rows are pre-aggregated into 30-minute slots, so even the busiest customer has at most 48 rows
    per day to merge. ``session_window`` would send all of that customer's rows to one task and,
    without a watermark, would have to re-emit every session in every batch.

    The sessions table serves as the state. Each batch logs its changed sessions before updating
    the table, so a retry reapplies the same changes instead of double-counting rows.
    """
    table = sessions(warehouse)
    change_log = warehouse.batch_log("customer_session_changes", _CHANGED_SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not change_log.has(batch_id):
            with cached(_aggregate_by_slot(batch_df).select(*SESSIONS)) as slots_df:
                change_log.write(
                    _merge_sessions(
                        _find_candidate_sessions(table.read(), slots_df), slots_df
                    ),
                    batch_id,
                )
        changed_df = change_log.of(batch_id)
        min_time, max_time = _get_time_bounds(
            changed_df, "session_start", "session_end"
        )
        if min_time is not None:
            replaced_keys_df = changed_df.selectExpr(
                "customer_id", "explode(starts) AS session_start"
            )
            table.merge(
                changed_df, KeySelection(replaced_keys_df), Interval(min_time, max_time)
            )

    events_df = filter_orders_and_cancels(
        raw, "customer_id", "invoice_timestamp"
    ).selectExpr(
        "customer_id",
        "invoice_timestamp",
        f"{IS_CANCEL} AS is_cancel",
        f"{NET_CENTS} AS cents",
    )
    checkpoint_dir = warehouse.progress_folder("customer_sessions")
    guarded_handler = guard_against_rewrite(
        warehouse.raw_events, checkpoint_dir, process_batch
    )
    return start_stream(events_df, guarded_handler, checkpoint_dir, every)


def _get_time_bounds(
    df: DataFrame, start_expr: str, end_expr: str
) -> list[datetime | None]:
    """Return whole-second bounds enclosing the rows' time range, or two Nones if ``df`` is empty."""
    bounds_df = df.selectExpr(
        f"unix_seconds(min({start_expr})) - 1", f"unix_seconds(max({end_expr})) + 1"
    )
    return [
        None if seconds is None else datetime.fromtimestamp(seconds, UTC)
        for seconds in bounds_df.first()
    ]


def _find_candidate_sessions(sessions_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return stored sessions that may merge with the new slots, pushing down the time filter."""
    min_time, max_time = _get_time_bounds(
        slots_df,
        f"session_start - {_SESSION_GAP_INTERVAL}",
        f"session_end + {_SESSION_GAP_INTERVAL}",
    )
    overlapping_df = sessions_df.filter(
        (sessions_df.session_end >= min_time) & (sessions_df.session_start <= max_time)
    )
    return semi_join(overlapping_df, slots_df, "customer_id")


def _aggregate_by_slot(events_df: DataFrame) -> DataFrame:
    renamed_df = events_df.withColumnRenamed("invoice_timestamp", "session_start")
    return renamed_df.groupBy("customer_id", *to_columns(_SLOT_EXPR)).agg(
        *to_columns(
            "min(session_start) AS session_start",
            "max(session_start) AS session_end",
            "count(*) AS line_count",
            "count_if(is_cancel) AS cancel_cnt",
            f"{cents_to_decimal('sum(cents)')} AS net_amount",
        )
    )


def _merge_sessions(sessions_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Merge new slots into the stored sessions and return the new or updated sessions.

    ``starts`` holds a session's own start time and those of the stored sessions it replaces.
    """
    intervals_df = sessions_df.selectExpr("*", "false AS is_new").union(
        slots_df.selectExpr("*", "true")
    )
    window_spec = "PARTITION BY customer_id ORDER BY session_start, is_new ROWS"
    max_previous_end_expr = f"max(session_end) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized_df = intervals_df.selectExpr(
        "*",
        f"coalesce(session_start > {max_previous_end_expr} + {_SESSION_GAP_INTERVAL}, true) AS opens",
    ).selectExpr(
        "*", f"count_if(opens) OVER ({window_spec} UNBOUNDED PRECEDING) AS session_no"
    )
    starts_expr = "array_append(collect_list(if(is_new, NULL, session_start)), min(session_start))"
    return (
        sessionized_df.groupBy("customer_id", "session_no")
        .agg(
            *to_columns(
                *_SESSION_AGG_EXPRS, "max(is_new) AS is_new", f"{starts_expr} AS starts"
            )
        )
        .filter("is_new")
    )


def quick_cancellations(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "quick_cancellations", QUICK_CANCELLATIONS, dated_by="cancelled_at"
    )


def alert_on_quick_cancellations(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of products that a customer cancelled within 24 hours of ordering them.

    A stream-stream join would pair each cancellation with every order in its 24-hour window.
    Instead, the cancellations a batch can affect are rematched to their latest order with an
    as-of join.

    Activity history is partitioned by date, and a batch reads only the partitions within a day of
    its own rows, however far apart those rows are. A retry appends duplicate activity rows, which
    does not affect the matches.
    """
    activity_table = warehouse.table(
        "customer_activity", _ACTIVITY, dated_by="invoice_timestamp"
    )
    alerts_table = quick_cancellations(warehouse)
    join_keys = ("customer_id", "stock_code")
    cancel_interval = f"INTERVAL {QUICK_CANCEL_HOURS} HOURS"

    def rematch_cancellations(new_events_df: DataFrame, periods: list[str]) -> None:
        candidates_df = semi_join(
            activity_table.read(periods),
            new_events_df.select(*join_keys).distinct(),
            *join_keys,
        )
        cancels_df = filter_cancels(candidates_df).selectExpr(
            "invoice_no AS cancel_invoice_no",
            *join_keys,
            "invoice_timestamp AS cancelled_at",
        )
        orders_df = filter_orders(candidates_df).selectExpr(
            *join_keys,
            "invoice_timestamp AS ordered_at",
            "invoice_no AS order_invoice_no",
        )
        with cached(cancels_df.distinct()) as cancels_df:
            matched_df = join_as_of(
                cancels_df,
                orders_df,
                join_keys,
                "cancelled_at",
                "ordered_at",
                "order_invoice_no",
            )
            # If a cancellation's order is in a partition that was not read, keep its stored alert.
            with cached(
                matched_df.filter(f"ordered_at >= cancelled_at - {cancel_interval}")
            ) as alerts_df:
                alerts_table.merge(
                    alerts_df,
                    KeySelection(alerts_df.select(*cancels_df.columns)),
                    periods,
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_events_df:
            adjacent_days_df = new_events_df.selectExpr(
                f"""explode(sequence(invoice_timestamp - {cancel_interval}, invoice_timestamp + {cancel_interval},
                                     INTERVAL 24 HOURS)) AS invoice_timestamp"""
            )
            periods_df = adjacent_days_df.selectExpr(
                f"{activity_table.period()} AS period"
            ).distinct()
            if periods := [row.period for row in periods_df.collect()]:
                activity_table.append(new_events_df)
                rematch_cancellations(new_events_df, periods)

    events_df = filter_orders_and_cancels(raw, *_ACTIVITY).select(*_ACTIVITY)
    return start_stream(
        events_df,
        process_batch,
        warehouse.progress_folder("quick_cancellations"),
        every,
    )


def first_orders(warehouse: Warehouse) -> Table:
    """Return the table of each customer's first two invoices; the second is null until it exists."""
    return warehouse.table("first_orders", FIRST_ORDERS)


def repeat_buyers(warehouse: Warehouse) -> DataFrame:
    return first_orders(warehouse).read().filter("second_invoice_no IS NOT NULL")


def maintain_repeat_buyers(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track when each customer became a repeat buyer.

    The only state needed is each customer's first two invoices. A discarded invoice can re-enter
    the first two only through a row with an earlier timestamp, so its old timestamp is not needed.
    """
    table = first_orders(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_get_earliest_per_invoice(batch_df), fill=True) as new_invoices_df:
            affected_customers_df = new_invoices_df.select("customer_id").distinct()
            existing_df = semi_join(table.read(), affected_customers_df, "customer_id")
            existing_invoices_df = existing_df.selectExpr(
                "customer_id",
                "stack(2, first_invoice_no, first_order_at, second_invoice_no, became_repeat_at)"
                " AS (invoice_no, invoice_timestamp)",
            ).filter("invoice_no IS NOT NULL")
            updated_df = _get_first_two_invoices(
                _get_earliest_per_invoice(
                    new_invoices_df.unionByName(existing_invoices_df)
                )
            )
            table.upsert(
                updated_df.subtract(existing_df.select(*updated_df.columns)),
                "customer_id",
            )

    columns = ("customer_id", "invoice_no", "invoice_timestamp")
    orders_df = filter_orders(raw, *columns).select(*columns)
    return start_stream(
        orders_df, process_batch, warehouse.progress_folder("repeat_buyers"), every
    )


def _get_earliest_per_invoice(df: DataFrame) -> DataFrame:
    agg_columns = to_columns("min(invoice_timestamp) AS invoice_timestamp")
    return df.groupBy("customer_id", "invoice_no").agg(*agg_columns)


def _get_first_two_invoices(invoices_df: DataFrame) -> DataFrame:
    ranked_df = top_n_per_key(
        invoices_df, ["customer_id"], "invoice_timestamp, invoice_no", 2
    )
    return ranked_df.groupBy("customer_id").agg(
        *to_columns(
            "min(if(place = 1, invoice_no, NULL)) AS first_invoice_no",
            "min(invoice_timestamp) AS first_order_at",
            "min(if(place = 2, invoice_no, NULL)) AS second_invoice_no",
            "min(if(place = 2, invoice_timestamp, NULL)) AS became_repeat_at",
        )
    )
