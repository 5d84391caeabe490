"""Test that table writes modify only the targeted data and recover from interruptions."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.rows import make_raw_df, make_raw_row
from tillflow.files import Location
from tillflow.operators.intervals import Interval
from tillflow.operators.selections import ConditionSelection
from tillflow.session import (
    materialize,
    release,
    create_scratch_folder,
    run_with_cleanup,
)
from tillflow.sources.dataset import read_table
from tillflow.sources.warehouse import Warehouse

FIRST_DAY = Interval.parse("2025-12-01 00:00:00", "2025-12-02 00:00:00")


@pytest.fixture
def table(spark, warehouse):
    rows = [
        make_raw_row("early", "a", datetime(2025, 12, 1)),
        make_raw_row("late", "a", datetime(2025, 12, 1, 23)),
        make_raw_row("next", "a", datetime(2025, 12, 2)),
        make_raw_row("undated", "a", None),
    ]
    warehouse.raw_events.replace(make_raw_df(spark, rows))
    return warehouse.raw_events


def invoices(table):
    return [
        invoice for (invoice,) in collect_sorted_rows(table.read().select("invoice_no"))
    ]


def files(table, period):
    return sorted(Path(table.path, f"period={period}").glob("*.parquet"))


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.dim_product.read().dtypes == list(
        warehouse.dim_product.schema.items()
    )
    assert collect_sorted_rows(warehouse.order_detail.read()) == []


def test_delete_empties_partition_without_rewriting_others(table):
    files_before = files(table, "2025-12-02")
    table.merge(None, FIRST_DAY, near=FIRST_DAY)
    assert invoices(table) == ["next", "undated"]
    assert files(table, "2025-12-02") == files_before


def test_upsert_moves_row_between_partitions(spark, table):
    table.upsert(
        make_raw_df(spark, [make_raw_row("undated", "b"), make_raw_row("new", "b")]),
        "invoice_no",
    )
    assert invoices(table) == ["early", "late", "new", "next", "undated"]
    assert table.read().filter("invoice_timestamp IS NULL").isEmpty()


def test_merge_keeps_unmatched_rows_in_their_partitions(table):
    table.merge(None, ConditionSelection(F.col("invoice_no") == "early"))
    remaining_df = table.with_periods(["2025-12-01", "undated"]).select(
        "invoice_no", "period"
    )
    assert collect_sorted_rows(remaining_df) == [
        ("late", "2025-12-01"),
        ("undated", "undated"),
    ]


@pytest.mark.parametrize("dated_by", ["invoice_timestamp", None])
def test_replace_writes_once_and_leaves_no_stale_files(
    spark, table, tmp_path, monkeypatch, dated_by
):
    root = tmp_path / "other"
    original_parquet = DataFrameWriter.parquet
    writes = []
    target = Warehouse(spark, str(root)).table("copy", table.schema, dated_by)
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_parquet(*args))
    )
    for _ in range(3):
        target.replace(table.read())
    all_files_df = spark.read.parquet(*map(str, root.rglob("*.parquet")))
    assert len(writes) == 3 and collect_sorted_rows(
        all_files_df
    ) == collect_sorted_rows(table.read())
    target.replace(table.read().limit(0))
    assert invoices(target) == []


def test_overwrite_interrupted_between_delete_and_rename_loses_no_data(table):
    # Simulate the crash: new rows are in Spark's staging directory and the old partition is gone.
    staged_df = table.with_periods(["2025-12-01"]).filter("invoice_no <> 'early'")
    staged_df.write.partitionBy("period").parquet(f"{table.path}/.spark-staging-killed")
    shutil.rmtree(Path(table.path, "period=2025-12-01"))
    assert invoices(table) == ["late", "next", "undated"]
    assert files(table, "2025-12-01") == [], "a reader must not write"

    # The next write may use a DataFrame that reads from the staged files.
    late_df = table.read().filter("invoice_no = 'late'")
    table.replace(table.read().union(late_df.withColumn("invoice_no", F.lit("new"))))
    assert invoices(table) == ["late", "new", "next", "undated"]
    table.merge(None, ConditionSelection(F.col("invoice_no") == "late"))
    assert invoices(table) == ["new", "next", "undated"]


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = table.read().withColumn(
        "quantity", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert invoices(table) == ["early", "late", "next", "undated"]
    table.replace(make_raw_df(spark, [make_raw_row("only", "a")]))
    assert invoices(table) == ["only"]


def test_append_does_not_commit_orphaned_task_files(spark, table):
    orphaned_dir = Path(
        table.path, "_temporary/0/task_1_0001_m_000000/period=2025-12-02"
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(
        files(table, "2025-12-02")[0], orphaned_dir / "part-left-behind.parquet"
    )
    table.append(make_raw_df(spark, [make_raw_row("new", "a")]))
    assert invoices(table) == ["early", "late", "new", "next", "undated"]


def test_interval_read_prunes_partitions_and_columns_and_pushes_down_filters(table):
    df = FIRST_DAY.inside(table.read(near=FIRST_DAY)).select("quantity")
    scan_metadata = (
        df._jdf.queryExecution().executedPlan().collectLeaves().head().metadata()
    )
    assert "2025-12-01" in scan_metadata.apply("PartitionFilters")
    assert "LessThan(invoice_timestamp" in scan_metadata.apply("PushedFilters")
    assert (
        scan_metadata.apply("ReadSchema")
        == "struct<quantity:int,invoice_timestamp:timestamp>"
    )


def test_warehouse_persists_partition_grain(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "month")
    assert Warehouse(spark, str(tmp_path)).grain == "month"
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "day")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_only_intermediate_result_folders_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(1))
    path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    assert path.exists()
    release(materialized_df)
    assert not path.exists()
    with pytest.raises(ValueError):
        Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists()


def test_run_with_cleanup_keeps_only_input_and_result(spark):
    paths = {}

    def record_path(name, df):
        paths[name] = Path(df.inputFiles()[0].removeprefix("file:"))
        return df

    def inner(df):
        release(materialize(df))
        doubled_df = record_path(
            "inner step", materialize(df.selectExpr("2 * id AS id"))
        )
        return record_path("inner result", materialize(doubled_df))

    def outer(df):
        doubled_df = run_with_cleanup(inner, df)
        return record_path("result", materialize(doubled_df.selectExpr("id + 1 AS id")))

    result = run_with_cleanup(outer, record_path("input", materialize(spark.range(3))))
    assert {name for name, path in paths.items() if path.exists()} == {
        "input",
        "result",
    }
    assert sorted(row.id for row in result.collect()) == [1, 3, 5]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir.removeprefix("file:")
        in materialize(spark.range(1)).inputFiles()[0]
    )
