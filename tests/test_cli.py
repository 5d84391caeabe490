"""End-to-end CLI tests using a synthetic invoice file small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_df
from tillflow import cli
from tillflow.schemas import DIM_PRODUCT, RELOAD_REQUESTS
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import monitors, sales

SAMPLE_CSV = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
700001,10001A, RED MUG ,6,12/1/2010 8:26,2.55,20001.0,France
700001,10001A,RED MUG,2,12/1/2010 8:26,2.55,20001.0,France
700001,10002,LAMP,2,12/1/2010 8:26,10.00,20001.0,France
C700002,10001A,RED MUG,-2,12/1/2010 9:00,2.55,20001.0,France
700003,POST,POSTAGE,1,12/1/2010 9:30,18.00,,Spain
700004,10002,,1,12/1/2010 23:59,9.00,20002.0,Spain
700005,10001B,BLUE MUG,4,12/2/2010 0:00,2.00,20001.0,Germany
C700006,D,Discount,-1,12/2/2010 10:00,5.00,20003.0,Italy
700007,10002,LAMP,1,not a date,10.00,20002.0,Spain
"""

FIRST = date(2025, 12, 1)
SECOND = date(2025, 12, 2)
FIRST_DAY = {"start": "2025-12-01 00:00:00", "end": "2025-12-02 00:00:00"}


def to_decimals(*values):
    return tuple(map(Decimal, values))


EXPECTED_TABLES = {
    "dim_customer": [
        ("20001", datetime(2025, 12, 1, 8, 26), datetime(2025, 12, 2), 2, "France"),
        (
            "20002",
            datetime(2025, 12, 1, 23, 59),
            datetime(2025, 12, 1, 23, 59),
            1,
            "Spain",
        ),
    ],
    "dim_product": [
        ("10001", "A", "RED MUG", "RED MUG", Decimal("2.55")),
        ("10002", "ETC", "LAMP", "LAMP", Decimal("10.00")),
        ("POS", "T", "POSTAGE", "POSTAGE", Decimal("18.00")),
    ],
    "mart_daily_orders": [
        (FIRST, 5, 4, 1, *to_decimals("57.20", "62.30", "5.10"), 80.0, 20.0),
        (SECOND, 2, 1, 1, *to_decimals("3.00", "8.00", "5.00"), 50.0, 50.0),
    ],
    "mart_product_sales": [
        ("", SECOND, None, -1, 0, -1, *to_decimals("0.00", "5.00"), 0.0, 0.0),
        ("10001", FIRST, "A", 4, 6, -2, *to_decimals("15.30", "5.10"), 150.0, -50.0),
        ("10001", SECOND, "A", 4, 4, 0, *to_decimals("8.00", "0.00"), 100.0, 0.0),
        ("10002", FIRST, "ETC", 3, 3, 0, *to_decimals("29.00", "0.00"), 100.0, 0.0),
        ("POS", FIRST, "T", 1, 1, 0, *to_decimals("18.00", "0.00"), 100.0, 0.0),
    ],
    "mart_customer_repeat": [(FIRST, 2, 1, 50.0), (SECOND, 1, 1, 100.0)],
}


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "invoices.csv").write_text(SAMPLE_CSV)
    return {
        "source": tmp_path / "invoices.csv",
        "topic": tmp_path / "topic",
        "warehouse": tmp_path / "warehouse",
    }


@pytest.fixture
def run(spark, paths, capsys):
    """Run a CLI command and return its stdout. Words after the command name are keys of `paths`."""

    def run_command(command: str, **options) -> str:
        subcommand, *path_keys = command.split()
        cli_options = {option: paths[option] for option in path_keys} | options
        cli.main(
            [
                subcommand,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in cli_options.items()
                ),
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


def assert_expected_tables(warehouse):
    tables = warehouse.stored_tables()
    assert {
        name: collect_sorted_rows(tables[name].read()) for name in EXPECTED_TABLES
    } == EXPECTED_TABLES
    counts = [
        tables[name].read().count()
        for name in ("raw_events", "order_info", "order_detail")
    ]
    assert counts == [7, 6, 7]


def test_run_all_is_idempotent(spark, run, paths):
    for _ in range(2):
        assert run("run-all source topic warehouse") == "7"
        assert_expected_tables(Warehouse(spark, str(paths["warehouse"])))


def test_load_delete_reload_and_refresh(spark, run, paths):
    assert run("load source warehouse") == "7"
    assert run("count warehouse", **FIRST_DAY) == "5"
    run("delete warehouse", **FIRST_DAY)
    assert run("count warehouse", **FIRST_DAY) == "0"
    assert run("reload source warehouse", **FIRST_DAY) == "5"
    assert "60.20" in run("refresh warehouse")
    assert_expected_tables(Warehouse(spark, str(paths["warehouse"])))
    assert "POSTAGE" in run("show-invoice warehouse", invoice="700003")
    assert run("quarantine source warehouse") == "1"


def test_store_by_invoice_and_compact(run, tmp_path):
    lookup_path = tmp_path / "lookup"
    run("load source warehouse")
    run("store-by-invoice warehouse", lookup=lookup_path, buckets=1)
    run("store-by-invoice warehouse", lookup=lookup_path, since="2000-01-01")
    assert (
        run("compact", lookup=lookup_path),
        run("compact warehouse", file_mib=64),
    ) == ("1", "0")
    assert (
        run("show-invoice", lookup=lookup_path, invoice="700003").count("POSTAGE") == 2
    )


def test_publish_interval_with_zone_map(run, tmp_path):
    interval = {"start": "2025-12-01 09:00:00", "end": "2025-12-01 10:00:00"}
    assert run("publish source topic", zones=tmp_path / "zones", **interval) == "4"
    assert (tmp_path / "zones").exists()


def test_publish_ingest_and_run_streaming_jobs(spark, run, paths):
    assert run("publish source topic") == "14"
    run("ingest topic warehouse", run_id="it's mine")
    run("follow-topic topic warehouse", topic_job="tag-counts")
    run("follow-raw warehouse", raw_job="peak-windows")
    warehouse = Warehouse(spark, str(paths["warehouse"]))
    assert collect_sorted_rows(
        warehouse.raw_events.read().select("load_run_id").distinct()
    ) == [("it's mine",)]
    assert collect_sorted_rows(monitors.compute_tag_totals(warehouse)) == [
        ("complete", 6),
        ("in_process", 8),
    ]
    peaks = collect_sorted_rows(sales.peak_windows(warehouse).read())
    assert peaks[0][:3] == (FIRST, datetime(2025, 12, 1, 7, 30), 2)


def test_list_queries_and_write_query_output(spark, run, data_dir, tmp_path):
    assert "peak_hours: " in run("list-queries")
    run("query", name="peak_hours", data=f"{data_dir}/sf0.001", output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 168


def test_archive_replay_repair_and_restate(spark, run, paths, tmp_path):
    archive_path = tmp_path / "archive"
    requests_path = str(tmp_path / "requests")
    request = {
        "request_id": 1,
        "target_start": FIRST_DAY["start"],
        "target_end": FIRST_DAY["end"],
    }
    make_df(spark, RELOAD_REQUESTS, [request]).write.parquet(requests_path)
    run("publish source topic")
    run("archive topic", archive=archive_path, progress=tmp_path / "progress")
    run("replay warehouse", archive=archive_path)
    assert "700001" in run("repair-orders warehouse")
    assert "inserted" in run("restate source warehouse", requests=requests_path)
    assert_expected_tables(Warehouse(spark, str(paths["warehouse"])))
