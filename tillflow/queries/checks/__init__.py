"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.quarantine import quarantine_lines
from tillflow.quality import lines, raw, reconcile, topic
from tillflow.queries.workspace import create_empty_warehouse
from tillflow.sources.dataset import read_table


def quarantine_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid invoice lines to a quarantine table and return them with failure reasons."""
    warehouse = create_empty_warehouse(spark)
    return quarantine_lines(
        read_table(spark, folder, "invoice_lines"), warehouse
    ).select(
        "line_no",
        "reasons",
        "dropped",
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
    )


def event_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the units and amount lost to deduplication when an invoice repeats a product."""
    return lines.find_event_id_collisions(read_table(spark, folder, "invoice_lines"))


def reconcile_file_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the invoice file with the raw table by day and flag the days that need a reload."""
    return reconcile.compare_file_with_raw(
        read_table(spark, folder, "invoice_lines"),
        read_table(spark, folder, "raw_events"),
    )


def plan_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fewest reload requests needed to sync the raw table with the invoice file."""
    return reconcile.reload_requests(reconcile_file_with_raw(spark, folder))


def reconcile_orders_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Find assembled invoices whose headers, details and raw rows are inconsistent."""
    tables = ("order_info", "order_detail", "raw_events")
    return reconcile.compare_orders_with_raw(
        *(read_table(spark, folder, name) for name in tables)
    )


def check_raw_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each raw table constraint per load run."""
    return raw.count_constraint_violations(read_table(spark, folder, "raw_events"))


def find_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of hours with no raw rows, with the row count from a week earlier."""
    return raw.detect_load_gaps(read_table(spark, folder, "raw_events"))


def ingest_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily ingest lag and the number of rows that missed the nightly refresh."""
    return raw.compute_ingest_lag(read_table(spark, folder, "raw_events"))


def invoice_header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose lines disagree on event type, timestamp, customer or country."""
    return raw.find_header_conflicts(read_table(spark, folder, "raw_events"))


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines priced at least 10x or at most 0.1x their product's median."""
    return raw.find_price_outliers(read_table(spark, folder, "raw_events"))


def check_topic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report offset gaps, missing or incorrect keys, and split invoices per topic partition."""
    return topic.check_partition_health(read_table(spark, folder, "event_messages"))


def order_completion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily lag between an invoice's first line and its completion marker."""
    return topic.compute_completion_lag(read_table(spark, folder, "event_messages"))


def find_ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find events resent with a different quantity or price, which deduplication discards."""
    return topic.detect_ignored_corrections(read_table(spark, folder, "event_messages"))
