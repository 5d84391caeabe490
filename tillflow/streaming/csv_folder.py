"""Ingest invoice CSV files exactly once as they arrive, with audit counts covering every line."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import to_columns
from tillflow.plans.events import parse_lines
from tillflow.schemas import LINE_FIELDS, PRICE_TYPE, Schema
from tillflow.session import cached, run_concurrently
from tillflow.sources.csv_files import split_lines
from tillflow.sources.tables import BatchLog
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.runner import start_stream

FILE_RECORDS: Schema = {
    "file_name": "string",
    **dict.fromkeys(LINE_FIELDS, "string"),
    "quantity": "int",
    "invoice_date": "timestamp",
    "unit_price": PRICE_TYPE,
}

REJECTED_LINES: Schema = {"file_name": "string", "kind": "string", "csv_text": "string"}

# Maps each audit count column to the kind of line it counts.
_LINE_KIND_BY_COUNT_COLUMN = {
    "header_lines": "header",
    "blank_lines": "blank",
    "dated_records": "record",
    "undated_records": "undated",
    "malformed_lines": "malformed",
}

_LINE_COUNTS: Schema = {
    "file_name": "string",
    **dict.fromkeys(_LINE_KIND_BY_COUNT_COLUMN, "bigint"),
}


def file_records(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log("file_records", FILE_RECORDS)


def get_rejected_lines_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log("file_rejected_lines", REJECTED_LINES)


def _get_line_counts_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log("file_line_counts", _LINE_COUNTS)


def ingest_files(
    text_lines_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append dated records, quarantine malformed and undated lines, and count lines by kind."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts_df = batch_df.groupBy("file_name").agg(
                *to_columns(
                    *(
                        f"count_if(kind = '{kind}') AS {name}"
                        for name, kind in _LINE_KIND_BY_COUNT_COLUMN.items()
                    )
                )
            )
            records_df = batch_df.filter("kind = 'record'")
            rejected_df = batch_df.filter("kind IN ('malformed', 'undated')")
            run_concurrently(
                warehouse.spark,
                lambda: _get_line_counts_log(warehouse).write(counts_df, batch_id),
                lambda: file_records(warehouse).write(records_df, batch_id),
                lambda: get_rejected_lines_log(warehouse).write(rejected_df, batch_id),
            )

    parsed_df = parse_lines(split_lines(text_lines_df)).selectExpr(
        *FILE_RECORDS,
        "if(kind = 'record' AND invoice_date IS NULL, 'undated', kind) AS kind",
        "if(invoice_date IS NULL, csv_text, NULL) AS csv_text",
    )
    return start_stream(
        parsed_df,
        process_batch,
        warehouse.progress_folder("csv_folder"),
        trigger_interval,
    )


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return line counts by kind, the invoice count and the time range for each ingested file."""
    counts_df = (
        _get_line_counts_log(warehouse)
        .read()
        .groupBy("file_name")
        .agg(
            *to_columns(
                *(f"sum({name}) AS {name}" for name in _LINE_KIND_BY_COUNT_COLUMN)
            )
        )
    )
    invoice_stats_df = (
        file_records(warehouse)
        .read()
        .groupBy("file_name")
        .agg(
            *to_columns(
                "count(DISTINCT invoice_no) AS invoices",
                "min(invoice_date) AS first_at",
                "max(invoice_date) AS last_at",
            )
        )
    )
    return counts_df.join(invoice_stats_df, "file_name", "left").selectExpr(
        "file_name",
        f"{' + '.join(_LINE_KIND_BY_COUNT_COLUMN)} AS line_count",
        *_LINE_KIND_BY_COUNT_COLUMN,
        "coalesce(invoices, 0) AS invoices",
        "first_at",
        "last_at",
    )
