"""Readers for a read-only folder of input tables, each stored at ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.session import configure

TABLES = {
    "invoice_lines": schemas.INVOICE_LINES,
    "csv_records": schemas.CSV_RECORDS,
    "event_messages": schemas.EVENT_MESSAGES,
    "raw_events": schemas.RAW_EVENTS,
    "order_info": schemas.ORDER_INFO,
    "order_detail": schemas.ORDER_DETAIL,
    "reload_requests": schemas.RELOAD_REQUESTS,
}

# Streams process a larger backlog in micro-batches of this size.
MAX_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    reader = configure(spark).read.schema(schemas.to_ddl(TABLES[name]))
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with no ordering guarantee."""
    reader = configure(spark).readStream.schema(schemas.to_ddl(TABLES[name]))
    reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
