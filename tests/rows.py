"""Builders for small test DataFrames and rows. All data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import EVENT_MESSAGES, INVOICE_LINES, RAW_EVENTS, Schema, to_ddl

NOON = datetime(2025, 12, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def make_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. Missing columns are null and timestamps are UTC."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[t]) for n, t in schema.items())
    )


def make_raw_row(
    invoice_no, stock_code, time: datetime | None = NOON, **overrides
) -> dict:
    row = {
        "event_id": f"{invoice_no}-{stock_code}",
        "event_type": "cancel" if (invoice_no or "").startswith("C") else "order",
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "category": "ETC",
        "quantity": 1,
        "unit_price": "1.00",
        "customer_id": "7",
        "invoice_timestamp": time,
        "invoice_date": time and time.date(),
        "invoice_time": time and time.strftime("%H:%M:%S"),
        "ingested_at": time or NOON,
        "load_run_id": "test",
        "tag": "in_process",
    } | overrides
    return row | {"unit_price": row["unit_price"] and Decimal(row["unit_price"])}


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, RAW_EVENTS, rows)


def make_invoice_lines_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    """Build invoice lines from (invoice_no, stock_code, invoice_date[, overrides dict]) tuples."""
    rows = [
        {
            "line_no": line_no,
            "invoice_no": invoice_no,
            "stock_code": stock_code,
            "invoice_date": invoice_date,
        }
        | {"quantity": "1", "unit_price": "1.00"}
        | (overrides[0] if overrides else {})
        for line_no, (invoice_no, stock_code, invoice_date, *overrides) in enumerate(
            lines
        )
    ]
    return make_df(spark, INVOICE_LINES, rows)


def line(invoice_no, stock_code, time="2025-12-01T12:00:00", **overrides) -> dict:
    return {
        "tag": "in_process",
        "event_id": f"{invoice_no}-{stock_code}",
        "event_type": "order",
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "quantity": 1,
        "unit_price": 1.0,
        "invoice_timestamp": time,
    } | overrides


def make_completion_marker(invoice_no) -> dict:
    return {"tag": "complete", "invoice_no": invoice_no}


def make_messages_df(
    spark: SparkSession, values: list, first_offset: int = 0
) -> DataFrame:
    """Build messages for a single topic partition from dict, bytes or None payloads."""
    rows = [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_time": NOON,
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
        }
        for offset, value in enumerate(values, start=first_offset)
    ]
    return make_df(spark, EVENT_MESSAGES, rows)
