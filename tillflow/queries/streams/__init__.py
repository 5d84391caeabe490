"""Queries that run each streaming job until it has processed all available input."""

import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions import to_columns, all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.plans.events import deduplicate_by_ingest_order
from tillflow.quality.reconcile import count_rows_per_invoice
from tillflow.queries.workspace import (
    copy_warehouse,
    create_empty_warehouse,
    replay_topic,
)
from tillflow.session import create_scratch_folder
from tillflow.sources import csv_files
from tillflow.sources.dataset import read_table, stream_table
from tillflow.sources.messages import decode
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import csv_folder, customers, monitors, sales
from tillflow.streaming.archive import TopicArchive

# Constraints on a shop's own raw table: unique event IDs and no nulls in these columns.
_REQUIRED_COLUMNS = ("event_type", "invoice_timestamp", "invoice_date")
_RAW_CONSTRAINTS = {"event_id": "PRIMARY KEY"} | dict.fromkeys(
    _REQUIRED_COLUMNS, "NOT NULL"
)


def _run_ordered_replay(spark: SparkSession, folder: str, job, **options) -> Warehouse:
    """Run a job that requires messages in arrival order."""
    warehouse = create_empty_warehouse(spark)
    for messages_df in replay_topic(spark, folder):
        job(messages_df, warehouse, **options).awaitTermination()
    return warehouse


def _run_table_stream(
    spark: SparkSession, folder: str, table_name: str, job
) -> Warehouse:
    """Run an order-independent job by streaming directly from the table."""
    warehouse = create_empty_warehouse(spark)
    job(stream_table(spark, folder, table_name), warehouse).awaitTermination()
    return warehouse


def stream_archive_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic by day and return each message with SHA-256 hashes of its key and value."""
    archive = TopicArchive(spark, create_scratch_folder(spark, "archive"))
    messages_df = stream_table(spark, folder, "event_messages")
    archive.follow(
        messages_df, create_scratch_folder(spark, "progress")
    ).awaitTermination()
    return archive.read().selectExpr(
        *("msg_partition", "msg_offset", "msg_time", "archive_date"),
        "sha2(msg_key, 256) AS key_sha256",
        "sha2(msg_value, 256) AS value_sha256",
        "CAST(length(msg_value) AS bigint) AS value_bytes",
    )


def stream_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per tag, grouping unparseable and untagged messages under null."""
    return monitors.compute_tag_totals(
        _run_table_stream(spark, folder, "event_messages", monitors.count_tags)
    )


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages that failed parsing, routing or date validation, with the failure reason."""
    warehouse = _run_table_stream(
        spark, folder, "event_messages", monitors.route_dead_letters
    )
    dead_letters_df = monitors.dead_letters(warehouse).read()
    return dead_letters_df.select(
        "msg_partition", "msg_offset", "reason", "invoice_no", "value_bytes"
    )


def stream_unfinished_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices that await a completion marker, have orphaned lines or have no lines."""
    warehouse = _run_ordered_replay(spark, folder, monitors.track_unfinished_invoices)
    return monitors.unfinished_invoices(warehouse).read()


def stream_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the daily mart directly from the topic and return it."""
    return _run_ordered_replay(
        spark, folder, sales.maintain_daily_mart
    ).mart_daily_orders.read()


def stream_csv_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack archived CSV files to a landing folder, ingest them and return a per-file summary."""
    warehouse = create_empty_warehouse(spark)
    landing_folder = create_scratch_folder(spark, "landing")
    csv_files.unpack_archive(read_table(spark, folder, "csv_records"), landing_folder)
    lines_df = csv_files.stream_unpacked_lines(spark, landing_folder)
    csv_folder.ingest_files(lines_df, warehouse).awaitTermination()
    return csv_folder.summarize_ingested_files(warehouse)


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order and cancellation totals per hour and country, including all late data."""
    warehouse = _run_table_stream(
        spark, folder, "raw_events", sales.maintain_hourly_sales
    )
    return sales.hourly_sales(warehouse).read()


def stream_peak_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak 60-minute order window."""
    warehouse = _run_table_stream(
        spark, folder, "raw_events", sales.maintain_peak_windows
    )
    return sales.peak_windows(warehouse).read()


def stream_customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's shopping sessions, including open sessions."""
    warehouse = _run_table_stream(
        spark, folder, "raw_events", customers.maintain_sessions
    )
    return customers.sessions(warehouse).read()


def stream_quick_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that a customer cancelled within a day of ordering."""
    warehouse = _run_table_stream(
        spark, folder, "raw_events", customers.alert_on_quick_cancellations
    )
    return customers.quick_cancellations(warehouse).read()


def stream_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repeat buyer's first two invoices and the timestamp of the second."""
    warehouse = _run_table_stream(
        spark, folder, "raw_events", customers.maintain_repeat_buyers
    )
    return customers.repeat_buyers(warehouse)
