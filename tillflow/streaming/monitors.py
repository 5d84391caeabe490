"""Streaming queries that monitor the health of the event topic."""

import logging
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import to_columns, all_not_null
from tillflow.functions.events import (
    ARRIVAL_SORT_KEY,
    ARRIVAL_ORDER_COLUMNS,
    IDENTITY_COLUMNS,
    IS_LINE,
    IS_MARKER,
)
from tillflow.functions.parsing import read_message_time
from tillflow.operators.joins import filter_new_keys, lookup_join, semi_join
from tillflow.operators.selections import KeySelection
from tillflow.plans.events import (
    deduplicate_by_arrival,
    decode_message_events,
    build_raw_rows,
)
from tillflow.plans.orders import find_completed_invoices
from tillflow.schemas import EVENT_MESSAGES, Schema, subset
from tillflow.session import cached
from tillflow.sources.invoice_index import IndexedLog
from tillflow.sources.messages import decode
from tillflow.sources.tables import BatchLog, Table
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.runner import start_stream

logger = logging.getLogger(__name__)

_TAGS_PER_LOG_LINE = 100

TAG_COUNTS: Schema = {"tag": "string", "message_count": "bigint"}

DEAD_LETTERS: Schema = {
    **EVENT_MESSAGES,
    "reason": "string",
    "invoice_no": "string",
    "value_bytes": "bigint",
}

UNFINISHED_INVOICES: Schema = {
    "invoice_no": "string",
    "status": "string",
    "line_count": "bigint",
    "marker_count": "bigint",
    "waiting_lines": "bigint",
    "last_seen": "timestamp",
}

_COUNTED_MESSAGES: Schema = {
    **dict.fromkeys(("tag", "event_id", "invoice_no"), "string"),
    **subset(EVENT_MESSAGES, *ARRIVAL_ORDER_COLUMNS, "msg_time"),
}

_DEAD_LETTER_REASON_EXPR = f"""CASE
    WHEN NOT decoded THEN 'not_json'
    WHEN tag IS NULL THEN 'no_tag'
    WHEN {IS_MARKER} AND invoice_no IS NULL THEN 'marker_without_invoice'
    WHEN {IS_LINE} AND {read_message_time("invoice_timestamp")} IS NULL THEN 'bad_timestamp'
END"""


def tag_counts(messages: DataFrame) -> DataFrame:
    """Count decoded messages per tag. Malformed and untagged messages count under the null tag."""
    return messages.groupBy("tag").agg(*to_columns("count(*) AS message_count"))


def record_tag_counts(messages: DataFrame, batch_log: BatchLog, batch_id: int) -> int:
    """Store and log a batch's tag counts, fetching one partition at a time to the driver.

    Returns the number of completion markers.
    """
    observation = Observation()
    marker_count_expr = f"sum(if({IS_MARKER}, message_count, 0)) AS markers"
    batch_log.write(
        tag_counts(messages).observe(observation, *to_columns(marker_count_expr)),
        batch_id,
    )
    if logger.isEnabledFor(logging.INFO):
        for counts in batched(
            batch_log.of(batch_id).toLocalIterator(), _TAGS_PER_LOG_LINE
        ):
            logger.info("batch %d, messages per tag: %s", batch_id, dict(counts))
    return observation.get["markers"] or 0


def get_tag_count_log(warehouse: Warehouse, stream_name: str | None = None) -> BatchLog:
    """Return the tag count log of the named stream, or of :func:`count_tags` by default."""
    return warehouse.batch_log(
        f"{stream_name}_tag_counts" if stream_name else "tag_counts", TAG_COUNTS
    )


def count_tags(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store and log the message count per tag for each batch."""
    batch_log = get_tag_count_log(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_tag_counts(batch_df, batch_log, batch_id)

    tags_df = decode(messages, "tag").select("tag")
    return start_stream(
        tags_df, process_batch, warehouse.progress_folder("tag_counts"), every
    )


def compute_tag_totals(warehouse: Warehouse) -> DataFrame:
    counts_df = get_tag_count_log(warehouse).read()
    return counts_df.groupBy("tag").agg(
        *to_columns("sum(message_count) AS message_count")
    )


def dead_letters(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log("dead_letters", DEAD_LETTERS)


def route_dead_letters(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write invalid messages to the dead-letter log with their raw payload and failure reason.

    A message is invalid if it cannot be parsed or routed, or is a line without a valid timestamp.
    """
    invalid_df = (
        decode(messages, "tag", "invoice_no", "invoice_timestamp")
        .selectExpr(
            *EVENT_MESSAGES,
            f"{_DEAD_LETTER_REASON_EXPR} AS reason",
            "invoice_no",
            "length(msg_value) AS value_bytes",
        )
        .filter(all_not_null("reason"))
    )
    checkpoint_dir = warehouse.progress_folder("dead_letters")
    return start_stream(
        invalid_df, dead_letters(warehouse).write, checkpoint_dir, every
    )


def unfinished_invoices(warehouse: Warehouse) -> Table:
    return warehouse.table("unfinished_invoices", UNFINISHED_INVOICES)


def track_unfinished_invoices(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track invoices with no completion marker, no lines, or lines arriving after the last marker.

    Batches must arrive in offset order.
    """
    message_log = IndexedLog(
        warehouse.batch_log("unfinished_invoices_messages", _COUNTED_MESSAGES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, fill=True):
            history_df = message_log.related_to(batch_df, before=batch_id)
            new_lines_df = filter_new_keys(
                deduplicate_by_arrival(batch_df), history_df.filter(IS_LINE), "event_id"
            )
            new_messages_df = message_log.write(
                new_lines_df.unionByName(batch_df.filter(IS_MARKER)), batch_id, batch_df
            )
        affected_invoices_df = (
            new_messages_df.filter(all_not_null("invoice_no"))
            .select("invoice_no")
            .distinct()
        )
        unfinished_df = _find_unfinished_invoices(
            semi_join(
                history_df.union(new_messages_df), affected_invoices_df, "invoice_no"
            )
        )
        unfinished_invoices(warehouse).merge(
            unfinished_df, KeySelection(affected_invoices_df)
        )

    events_df = build_raw_rows(decode_message_events(messages)).select(
        *_COUNTED_MESSAGES | dict.fromkeys(IDENTITY_COLUMNS)
    )
    return start_stream(
        events_df,
        process_batch,
        warehouse.progress_folder("unfinished_invoices"),
        every,
    )


def _find_unfinished_invoices(messages: DataFrame) -> DataFrame:
    is_pending_line = (
        f"{IS_LINE} AND (last_marker IS NULL OR {ARRIVAL_SORT_KEY} > last_marker)"
    )
    invoices_df = (
        lookup_join(
            messages, find_completed_invoices(messages), "invoice_no", how="left"
        )
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                f"count_if({IS_LINE}) AS line_count",
                f"count_if({IS_MARKER}) AS marker_count",
                f"count_if({is_pending_line}) AS waiting_lines",
                "max(msg_time) AS last_seen",
            )
        )
    )
    status_expr = """CASE
        WHEN marker_count = 0 THEN 'no_marker' WHEN line_count = 0 THEN 'no_lines' ELSE 'late_lines'
    END AS status"""
    return invoices_df.filter("waiting_lines > 0 OR line_count = 0").selectExpr(
        "*", status_expr
    )
