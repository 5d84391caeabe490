"""Queries that read, publish and load invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions import to_columns, all_not_null
from tillflow.jobs.end_to_end import run_all
from tillflow.jobs.load import load_file
from tillflow.jobs.publish import publish
from tillflow.operators.intervals import Interval, parse_time
from tillflow.operators.joins import semi_join
from tillflow.plans.events import parse_lines
from tillflow.plans.filters import filter_ingested_before, filter_ingested_since
from tillflow.plans.orders import find_completed_invoices
from tillflow.queries.workspace import (
    create_empty_topic,
    create_empty_warehouse,
    lines_near,
)
from tillflow.schemas import MESSAGE_FIELDS, ORDER_DETAIL
from tillflow.session import create_scratch_folder
from tillflow.sources import csv_files
from tillflow.sources.dataset import read_table
from tillflow.sources.invoice_buckets import InvoiceBuckets
from tillflow.sources.messages import decode

# An invoice number that would match every row if it were interpolated into SQL unescaped.
_SQL_INJECTION_INVOICE_NO = "x' OR '1'='1"


def read_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived CSV files into typed records, skipping headers and malformed lines."""
    return parse_lines(
        csv_files.extract_records(read_table(spark, folder, "csv_records"))
    )


def publish_invoice_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the entire invoice file and return its lines and markers in publish order."""
    event_log = publish(
        read_table(spark, folder, "invoice_lines"), create_empty_topic(spark)
    )
    fields = (name for name in MESSAGE_FIELDS if name not in ("tag", "invoice_no"))
    messages = event_log.select("message_no", "tag", "invoice_no", *fields)
    return messages.drop("target_date", "target_time")


def publish_interval_events(
    spark: SparkSession,
    folder: str,
    start: str = "2025-12-01T00:00:00+09:00",
    end: str = "2025-12-02T00:00:00+09:00",
) -> DataFrame:
    """Publish the lines of one scheduled interval and return the messages in publish order."""
    lines = lines_near(
        spark, folder, Interval.parse(start, end) if start and end else None
    )
    event_log = publish(lines, create_empty_topic(spark), start, end)
    return event_log.select(
        "message_no", "tag", "invoice_no", "event_id", "target_date", "target_time"
    )


def decode_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each archived message, even if malformed, to a typed row for inspection and replay."""
    messages = decode(read_table(spark, folder, "event_messages"))
    return messages.select("msg_partition", "msg_offset", "decoded", *MESSAGE_FIELDS)


def completed_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows of every invoice that has a completion marker."""
    messages = decode(read_table(spark, folder, "event_messages"), "tag", "invoice_no")
    completed_invoices = find_completed_invoices(messages)
    raw_rows = semi_join(
        read_table(spark, folder, "raw_events"), completed_invoices, "invoice_no"
    )
    return raw_rows.select(*ORDER_DETAIL, "invoice_timestamp")


def read_invoice_lines(
    spark: SparkSession, folder: str, cutoff: str = "2025-12-01 00:00:00"
) -> DataFrame:
    """Write the raw rows bucketed by invoice, then look up the lines of sample invoices.

    The samples are the invoices with the most rows, the longest ingest span and the latest ingest.
    """
    raw = read_table(spark, folder, "raw_events")
    table = InvoiceBuckets.open(spark, create_scratch_folder(spark, "invoices"))
    table.replace(filter_ingested_before(raw, parse_time(cutoff)))
    table.append(filter_ingested_since(raw, parse_time(cutoff)))
    ingested_micros = "unix_micros(ingested_at)"
    last_ingested = f"max({ingested_micros})"
    measures = {
        "size": "count(*)",
        "span": f"{last_ingested} - min({ingested_micros})",
        "last": last_ingested,
    }
    invoice_numbers = (
        raw.filter(all_not_null("invoice_no"))
        .groupBy("invoice_no")
        .agg(
            *to_columns(*(f"{measure} AS {name}" for name, measure in measures.items()))
        )
        .selectExpr(
            *(f"min_by(invoice_no, struct(-{name}, invoice_no))" for name in measures)
        )
    )
    return table.lines_of(*invoice_numbers.first(), _SQL_INJECTION_INVOICE_NO)


def load_invoice_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the entire invoice file into the raw and order tables, and return the raw table."""
    warehouse = create_empty_warehouse(spark)
    load_file(read_table(spark, folder, "invoice_lines"), warehouse)
    return warehouse.raw_events.read()


def csv_to_marts_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the CSV files through the topic, stream, dimensions and marts; return the daily mart."""
    warehouse = create_empty_warehouse(spark)
    lines = csv_files.invoice_lines(read_table(spark, folder, "csv_records"))
    run_all(lines, create_empty_topic(spark), warehouse)
    return warehouse.mart_daily_orders.read()
