"""Test that reloads and merges are idempotent and can resume after a failure."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_invoice_lines_df, make_raw_df, make_raw_row
from tillflow.jobs import load, merge, reload, repair, restate
from tillflow.operators.intervals import Interval, parse_time
from tillflow.plans import dimensions
from tillflow.plans.filters import filter_ingested_before, filter_ingested_since
from tillflow.plans.orders import build_order_details, build_order_headers
from tillflow.quality import reconcile
from tillflow.schemas import ORDER_DETAIL, ORDER_INFO
from tillflow.session import materialize
from tillflow.sources.dataset import read_table
from tillflow.sources.tables import Table

DAY = Interval.parse("2025-12-01 00:00:00", "2025-12-02 00:00:00")
CUTOFF_TIME = parse_time("2025-12-03 00:00:00")
LATE_ARRIVAL_FIELDS = {"ingested_at": datetime(2025, 12, 4)}


@pytest.fixture
def stocked(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row("before", "1", datetime(2025, 11, 30, 23, 59)),
            make_raw_row("spans", "1", datetime(2025, 11, 30, 23, 59)),
            make_raw_row("spans", "2", datetime(2025, 12, 1)),
            make_raw_row("gone", "1"),
            make_raw_row("moved", "1", datetime(2025, 12, 2)),
            make_raw_row("undated", "1", None),
        ],
    )
    warehouse.import_tables(
        raw_df,
        build_order_headers(raw_df),
        build_order_details(raw_df).drop("invoice_timestamp"),
    )
    return warehouse


def snapshot_tables(warehouse):
    tables = {
        "raw": warehouse.raw_events.read().select("event_id"),
        "headers": warehouse.order_info.read().select("invoice_no"),
        "details": warehouse.order_detail.read().select("event_id"),
    }
    return {
        name: " ".join(value for (value,) in collect_sorted_rows(df))
        for name, df in tables.items()
    }


def inject_table_failure(patch, table_name):
    """Raise KeyboardInterrupt when the job commits a merge into the given table."""
    original_prepare_merge = Table.prepare_merge

    def raise_interrupt():
        raise KeyboardInterrupt

    def patched_prepare_merge(table, *args, **kwargs):
        commit = original_prepare_merge(table, *args, **kwargs)
        return raise_interrupt if table.name == table_name else commit

    patch.setattr(Table, "prepare_merge", patched_prepare_merge)


def test_delete_resumes_after_details_are_deleted(stocked, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_table_failure(patch, "order_info")
        reload.delete_interval(stocked, DAY)
    for _ in range(2):
        reload.delete_interval(stocked, DAY)
        assert snapshot_tables(stocked) == {
            "raw": "before-1 moved-1 spans-1 undated-1",
            "headers": "before moved spans undated",
            "details": "before-1 moved-1 spans-1 spans-2 undated-1",
        }


def test_reload_resumes_after_failure_and_is_idempotent(spark, stocked, monkeypatch):
    lines_df = make_invoice_lines_df(
        spark,
        ("spans", "3", "12/1/2010 0:00"),
        ("moved", "1", "12/1/2010 9:00"),
        ("new", "1", "12/1/2010 9:30", {"quantity": "7"}),
        ("new", "1", "12/1/2010 9:00", {"quantity": "2"}),
        ("outside", "1", "12/2/2010 0:00"),
    )
    for table_name in ("order_info", "raw_events"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            inject_table_failure(patch, table_name)
            reload.reload_interval(lines_df, stocked, DAY)
    for _ in range(2):
        assert reload.reload_interval(lines_df, stocked, DAY) == 2
        event_ids = "before-1 moved-1 new-1 spans-1 spans-3 undated-1"
        invoice_numbers = "before moved new spans undated"
        assert snapshot_tables(stocked) == {
            "raw": event_ids,
            "headers": invoice_numbers,
            "details": event_ids,
        }
    assert (
        stocked.order_detail.read().filter("invoice_no = 'new'").first().quantity == 2
    )


def test_reload_clears_interval_missing_from_source(spark, stocked):
    assert reload.reload_interval(make_invoice_lines_df(spark), stocked, DAY) == 0
    assert "gone" not in " ".join(snapshot_tables(stocked).values())


def test_backfill_resolves_all_reload_requests(spark, stocked):
    lines_df = make_invoice_lines_df(
        spark,
        ("before", "1", "11/30/2010 23:59", {"quantity": "5"}),
        ("new", "1", "12/1/2010 9:00"),
        ("moved", "1", "12/2/2010 0:00"),
        ("later", "1", "12/5/2010 9:00"),
    )

    def plan_reloads():
        daily_diff_df = reconcile.compare_file_with_raw(
            lines_df, stocked.raw_events.read()
        )
        return materialize(reconcile.reload_requests(daily_diff_df))

    requests_df = plan_reloads()
    assert collect_sorted_rows(requests_df) == [
        (1, "2025-11-30 00:00:00", "2025-12-02 00:00:00", 1, 3, 1),
        (2, "2025-12-05 00:00:00", "2025-12-06 00:00:00", 1, 0, 0),
    ]
    report_df = reload.backfill_requests(lines_df, stocked, requests_df)
    assert collect_sorted_rows(report_df) == [(1, True, 4, 2), (2, True, 0, 1)]
    assert snapshot_tables(stocked)["headers"] == "before later moved new undated"
    assert plan_reloads().isEmpty()


def test_deduplicates_raw_table_in_place(spark, warehouse):
    late_duplicate = make_raw_row("1", "a", quantity=9, **LATE_ARRIVAL_FIELDS)
    undated_row = make_raw_row("2", "a", None)
    rows = [late_duplicate, make_raw_row("1", "a"), make_raw_row("1", "a"), undated_row]
    warehouse.raw_events.replace(make_raw_df(spark, rows))
    for expected_copies in (3, 1):
        deduplicated_df = load.deduplicate(warehouse.raw_events.read(), warehouse)
        assert collect_sorted_rows(deduplicated_df.select("event_id", "copies")) == [
            ("1-a", expected_copies),
            ("2-a", 1),
        ]
        assert collect_sorted_rows(warehouse.raw_events.read().select("quantity")) == [
            (1,),
            (1,),
        ]


@pytest.fixture
def history(spark):
    return make_raw_df(
        spark,
        [
            make_raw_row(
                "1", "a", customer_id="x", country="Later", description="later"
            ),
            make_raw_row("2", "b", datetime(2025, 12, 2), customer_id="y"),
            make_raw_row(
                "1",
                "a",
                datetime(2025, 12, 1),
                customer_id="x",
                country="Older",
                **LATE_ARRIVAL_FIELDS
            ),
            make_raw_row(
                "2", "b", datetime(2025, 12, 2), customer_id="y", **LATE_ARRIVAL_FIELDS
            ),
            make_raw_row(
                "3", "c", datetime(2025, 12, 3), customer_id="z", **LATE_ARRIVAL_FIELDS
            ),
            make_raw_row(
                "4",
                "a",
                datetime(2025, 11, 1),
                customer_id=None,
                description="older",
                **LATE_ARRIVAL_FIELDS
            ),
        ],
    )


@pytest.mark.parametrize(
    ("dimension_of", "rebuilt"),
    [
        (merge.IncrementalDimension.of_customers, dimensions.customer_dimension),
        (merge.IncrementalDimension.of_products, dimensions.product_dimension),
    ],
)
def test_incremental_dimension_merge_matches_full_rebuild(
    warehouse, history, dimension_of, rebuilt
):
    dimension = dimension_of(warehouse)
    dimension.rebuild(filter_ingested_before(history, CUTOFF_TIME))
    for expected_actions in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        merged_rows = collect_sorted_rows(
            dimension.merge(filter_ingested_since(history, CUTOFF_TIME))
        )
        assert [row[-1] for row in merged_rows] == expected_actions
        assert collect_sorted_rows(dimension.table.read()) == collect_sorted_rows(
            rebuilt(history)
        )


def test_repair_quarantines_orphan_rows_and_is_idempotent(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        [make_raw_row("A", "1"), make_raw_row("A", "2"), make_raw_row("open", "1")],
    )
    stale_df = make_raw_df(
        spark,
        [make_raw_row("A", "1"), make_raw_row("A", "9"), make_raw_row("lost", "1")] * 2,
    )
    warehouse.import_orders(
        stale_df.select(*ORDER_INFO), stale_df.select(*ORDER_DETAIL)
    )
    assert collect_sorted_rows(repair.repair_orders(raw_df, warehouse)) == [
        ("A", 1, 2),
        ("lost", 0, 2),
    ]
    assert collect_sorted_rows(repair.repair_orders(raw_df, warehouse)) == [("A", 0, 0)]
    assert collect_sorted_rows(warehouse.order_info.read().select("invoice_no")) == [
        ("A",)
    ]
    assert collect_sorted_rows(warehouse.order_detail.read().select("event_id")) == [
        ("A-1",),
        ("A-2",),
    ]
    quarantined_df = (
        repair.get_detail_quarantine_table(warehouse).read().select("event_id")
    )
    assert collect_sorted_rows(quarantined_df) == [("A-9",)] * 2 + [("lost-1",)] * 2
    assert repair.get_header_quarantine_table(warehouse).read().count() == 2


def test_reload_prunes_partitions_by_index_and_keeps_index_current(spark, warehouse):
    old_time = datetime(2015, 3, 1)
    pruned_time = datetime(2020, 1, 1)
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row("1", "1", old_time),
            make_raw_row("2", "1"),
            make_raw_row("far", "1", pruned_time),
        ],
    )
    warehouse.import_tables(
        raw_df, build_order_headers(raw_df), raw_df.select(*ORDER_DETAIL)
    )
    for path in Path(warehouse.root).glob("*/period=2020-01-01/*.parquet"):
        path.write_text(
            "deliberately corrupted: any scan that opened this file would fail"
        )

    lines_df = make_invoice_lines_df(
        spark, ("1", "1", "12/1/2010 8:00"), ("1", "2", "12/1/2010 8:00")
    )
    assert reload.reload_interval(lines_df, warehouse, DAY) == 1
    periods = ["2015-03-01", "2025-12-01"]
    assert collect_sorted_rows(
        warehouse.order_detail.read(periods).select("event_id")
    ) == [("1-1",), ("1-2",)]
    assert (
        warehouse.index.is_current() and warehouse.index.periods_of(lines_df) == periods
    )
    assert collect_sorted_rows(warehouse.lines_of("1").select("event_id")) == [
        ("1-1",),
        ("1-2",),
    ]
