"""Test that streaming output is independent of micro-batch boundaries and idempotent on replay."""

import logging
import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.rows import NOON, make_arrow_table, make_raw_row
from tillflow.jobs.load import load_file
from tillflow.jobs.publish import publish
from tillflow.queries import sql
from tillflow.schemas import RAW_EVENTS, to_ddl
from tillflow.sources import csv_files
from tillflow.sources.dataset import TABLES, read_table
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import csv_folder, customers

NUM_BATCHES = 3


def drop_last_batch_commit(warehouse: Warehouse) -> None:
    """Simulate a crash after the last batch's writes but before its checkpoint commit."""
    for commits_dir in Path(warehouse.root).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / f"{last_batch_id}",
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ):
            path.unlink()


def split_into_batches(dataset_dir: str, table_name: str) -> list[pa.Table]:
    """Batch messages by consecutive offset range, and raw rows randomly so most arrive late."""
    table = pq.read_table(f"{dataset_dir}/{table_name}.parquet")
    if table_name == "event_messages":
        table = table.sort_by(
            [("msg_offset", "ascending"), ("msg_partition", "ascending")]
        )
    else:
        table = table.take(random.Random(3).sample(range(len(table)), len(table)))
    batch_size = len(table) // NUM_BATCHES + 1
    return [table.slice(index * batch_size, batch_size) for index in range(NUM_BATCHES)]


def collect_columns(table, *columns):
    return [
        row[0] if len(row) == 1 else row
        for row in collect_sorted_rows(table.read().select(*columns))
    ]


def corrupt_files(directory: Path) -> None:
    """Corrupt every Parquet file under a directory so that any scan opening one fails."""
    for path in directory.rglob("*.parquet"):
        path.write_text("not a table")


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(to_ddl(RAW_EVENTS)).parquet(str(source_dir))

    def ingest_and_get_sessions(*minutes):
        rows = [
            make_raw_row("1", "a", NOON + timedelta(minutes=minute))
            for minute in minutes
        ]
        pq.write_table(
            make_arrow_table(RAW_EVENTS, rows), source_dir / f"{minutes[0]}.parquet"
        )
        customers.maintain_sessions(stream_df, warehouse).awaitTermination()
        sessions = collect_columns(
            customers.sessions(warehouse), "session_start", "line_count"
        )
        return [
            ((start - NOON) / timedelta(minutes=1), line_count)
            for start, line_count in sessions
        ]

    assert ingest_and_get_sessions(5, 65, 95, 126) == [(5, 1), (65, 2), (126, 1)]
    assert ingest_and_get_sessions(35, 1) == [(1, 5), (126, 1)]


def test_late_events_update_quick_cancellations_without_scanning_other_partitions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "day")
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(to_ddl(RAW_EVENTS)).parquet(str(source_dir))

    def ingest_batch(**hours):
        rows = [
            make_raw_row(invoice, "a", NOON + timedelta(hours=hour))
            for invoice, hour in hours.items()
        ]
        pq.write_table(
            make_arrow_table(RAW_EVENTS, rows), source_dir / f"{min(hours)}.parquet"
        )
        customers.alert_on_quick_cancellations(stream_df, warehouse).awaitTermination()

    ingest_batch(A=0, C1=20, M=240, C2=241, Y=470, C3=480, C4=504)
    backups = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/*/period=2025-12-11/*.parquet")
    }
    assert len(backups) == 2
    for path in backups:
        # Corrupt the partition between the late events so that scanning it would fail.
        path.write_bytes(b"junk")
    # B's partition is adjacent to C1's, but not to the one holding C1's matching order.
    ingest_batch(B=48, Z=480)
    for path, content in backups.items():
        path.write_bytes(content)
    alerts_table = customers.quick_cancellations(warehouse)
    actual = collect_columns(alerts_table, "cancel_invoice_no", "order_invoice_no")
    assert actual == [("C1", "A"), ("C2", "M"), ("C3", "Z"), ("C4", "Z")]


def test_landing_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    header = f"\ufeff{csv_files.HEADER}\r\n"
    # Synthetic files: one with every line kind, and a header-only one with an old mtime.
    mixed_lines = (
        "1,a,,2,4/1/2011 8:11,1.5,,\r\n\r\n2,a,,2,never,1.5,,\r\ntoo,short\r\n"
    )
    for name, text in {
        "first.csv": header + mixed_lines,
        "second +50%.csv": header,
    }.items():
        (landing_dir / name).write_text(text)
        if name.startswith("second"):
            os.utime(landing_dir / name, (10**9, 10**9))
        lines_df = csv_files.stream_text_lines(spark, str(landing_dir))
        csv_folder.ingest_files(lines_df, warehouse).awaitTermination()
        drop_last_batch_commit(warehouse)
    timestamp = datetime(2011, 4, 1, 8, 11)
    assert collect_sorted_rows(csv_folder.summarize_ingested_files(warehouse)) == [
        ("first.csv", 5, 1, 1, 1, 1, 1, 1, timestamp, timestamp),
        ("second +50%.csv", 1, 1, 0, 0, 0, 0, 0, None, None),
    ]
    assert collect_columns(
        csv_folder.file_records(warehouse), "invoice_no", "quantity"
    ) == [("1", 2)]
    assert collect_columns(
        csv_folder.get_rejected_lines_log(warehouse), "file_name", "kind", "csv_text"
    ) == [
        ("first.csv", "malformed", "too,short\r"),
        ("first.csv", "undated", "2,a,,2,never,1.5,,\r"),
    ]
