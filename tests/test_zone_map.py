"""Test that the zone map skips invoice files outside the requested interval, on synthetic data."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_arrow_table, make_df
from tillflow.jobs.publish import publish
from tillflow.jobs.reload import reload_interval
from tillflow.operators.intervals import Interval
from tillflow.schemas import INVOICE_LINES, RELOAD_REQUESTS
from tillflow.sources.csv_files import HEADER
from tillflow.sources.zone_map import InvoiceFiles

BOUNDS = ("2025-12-01 08:30:00", "2025-12-01 09:30:00")
HOUR = Interval.parse(*BOUNDS)

FILES = {
    "early [1] +5%.csv": {"before": "12/1/2010 8:29", "A": "12/1/2010 8:30"},
    "late.csv": {"B": "2010-12-01 09:29:59", "undated": "never"},
    # This file's min/max timestamp range covers HOUR, but none of its lines fall within it.
    "strays.csv": {"leap": "2/29/2008 8:45", "after": "12/1/2010 10:00"},
    "header only.csv": {},
}


def write_csv(path: Path, invoice_times: dict[str, str]) -> None:
    records = (f"{invoice},1,,1,{time},1,," for invoice, time in invoice_times.items())
    path.write_text("\n".join([HEADER, *records]))


def invoices(lines_df) -> list[str]:
    return [
        invoice for (invoice,) in collect_sorted_rows(lines_df.select("invoice_no"))
    ]


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "source").mkdir()
    for name, invoice_times in FILES.items():
        write_csv(tmp_path / "source" / name, invoice_times)
    return InvoiceFiles(spark, str(tmp_path / "source"), str(tmp_path / "zones"))


def test_zone_map_supports_any_year_shift_and_leap_days(source):
    assert "leap" in invoices(source.lines(Interval.parse("2023-02-28", "2023-03-01")))
    assert "leap" in invoices(
        source.lines(Interval.parse("2008-02-29", "2008-03-01"), 0)
    )
    assert (
        source.lines(Interval.parse("2008-02-28", "2008-02-29"), 0).inputFiles() == []
    )


def test_reload_requests_scan_only_files_matching_valid_intervals(spark, source):
    bounds = [
        ("2025-12-01 09:10:00", "2025-12-01 09:20:00"),
        ("2023-02-28 08:50:00", None),
    ]
    bounds += [("2025-12-01 08:50:00", "2025-12-01 08:40:00")]
    requests = [{"target_start": start, "target_end": end} for start, end in bounds]
    lines_df = source.requested_lines(make_df(spark, RELOAD_REQUESTS, requests))
    assert [Path(url).name for url in lines_df.inputFiles()] == ["late.csv"]


def test_only_new_and_modified_files_are_indexed(source):
    source.lines(HOUR)
    zone_map_files = set(Path(source.zones).iterdir())
    source.lines(HOUR)
    assert set(Path(source.zones).iterdir()) == zone_map_files

    write_csv(Path(source.path, "strays.csv"), {"corrected": "12/1/2010 9:00"})
    write_csv(Path(source.path, "new.csv"), {"new": "12/1/2010 9:00"})
    Path(source.path, "late.csv").unlink()
    assert invoices(source.lines(HOUR)) == ["A", "before", "corrected", "new"]
    assert source.spark.read.parquet(source.zones).count() == len(FILES) + 2


def test_skips_most_of_large_file_for_any_split_size(spark, tmp_path):
    invoice_times = {
        f"{n:04}": f"12/{1 + n // 240}/2010 {n // 10 % 24}:{n % 10}0"
        for n in range(2400)
    }
    write_csv(tmp_path / "all.csv", invoice_times)
    expected = {
        invoice
        for invoice, time in invoice_times.items()
        if time.startswith("12/5/2010 ")
    }
    session = spark.newSession()
    invoice_files = InvoiceFiles(
        session, str(tmp_path / "all.csv"), str(tmp_path / "zones")
    )
    for split_bytes in (4000, 1500, 7000):
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        actual = invoices(
            invoice_files.lines(Interval.parse("2025-12-05", "2025-12-06"))
        )
        assert expected <= set(actual) and len(actual) < len(invoice_times) / 3


def test_skips_parquet_files_outside_interval(spark, tmp_path):
    source_dir = tmp_path / "lines.parquet"
    source_dir.mkdir()
    for day in (1, 2):
        rows = [
            {"line_no": n, "invoice_date": f"12/{day}/2010 {n}:40"} for n in range(24)
        ]
        pq.write_table(
            make_arrow_table(INVOICE_LINES, rows), source_dir / f"{day}.parquet"
        )
    invoice_files = InvoiceFiles(spark, str(source_dir), str(tmp_path / "zones"))
    invoice_files.zone_map()
    # Corrupt the file, preserving its size and mtime, so that opening it would fail.
    skipped_file = source_dir / "2.parquet"
    file_stat = skipped_file.stat()
    skipped_file.write_bytes(b"x" * file_stat.st_size)
    os.utime(skipped_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    lines_df = invoice_files.lines(HOUR)
    assert collect_sorted_rows(lines_df.select("line_no")) == [(8,), (9,)]
    scan_metadata = (
        lines_df._jdf.queryExecution().executedPlan().collectLeaves().head().metadata()
    )
    assert "LessThanOrEqual(line_no,9)" in scan_metadata.apply("PushedFilters")
