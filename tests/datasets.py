"""Empty and dirty variants of the input tables, for testing queries against edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.sources.dataset import TABLES

_NON_NULLABLE_COLUMNS = {
    "raw_events": {"event_id", "ingested_at", "load_run_id", "tag"},
    "order_info": {"invoice_no"},
    "order_detail": {"event_id", "invoice_no"},
    "invoice_lines": {"line_no"},
    "csv_records": {"record_no", "file_name", "csv_text"},
    "event_messages": {"msg_offset", "msg_partition", "msg_time"},
    "reload_requests": {"request_id", "requested_at"},
}

_TABLES_ALLOWING_DUPLICATES = ("raw_events", "order_info", "order_detail")


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def write_dirty_dataset(source_dir: str, target_dir: Path) -> str:
    """Copy the tables with nulls, duplicates, hot keys, sub-second timestamps and shuffled rows."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        nullable = [
            column
            for column in table.column_names
            if column not in _NON_NULLABLE_COLUMNS[name]
        ]
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
        for row in rows:
            if name == "raw_events":
                _inject_skew(row, rng)
            row.update({column: None for column in nullable if rng.random() < 0.02})
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    return str(target_dir)


def _inject_skew(row: dict, rng: random.Random) -> None:
    """Randomly assign a hot customer and product, date or event id, and jitter the timestamp."""
    if rng.random() < 0.2:
        row.update(customer_id="hot", stock_code="")
    if rng.random() < 0.2:
        timestamp = datetime(2025, 12, 1) + timedelta(
            minutes=rng.randrange(0, 1440, 10)
        )
        row.update(invoice_timestamp=timestamp, invoice_date=timestamp.date())
    if rng.random() < 0.05:
        row["event_id"] = "hot"
    if rng.random() < 0.05 and row["invoice_timestamp"]:
        row["invoice_timestamp"] += timedelta(microseconds=rng.randrange(10**6))
