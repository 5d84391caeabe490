"""Test that shuffle size, broadcast size and per-task memory grow no faster than the input."""

import random
import re
from collections import Counter
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import collect_sorted_rows
from tests.rows import make_raw_df, make_raw_row
from tests.test_plans import get_query_plan
from tillflow import session
from tillflow.analytics import baskets
from tillflow.jobs import repair, restate
from tillflow.models import recommendations
from tillflow.plans.orders import build_order_details, build_order_headers
from tillflow.sources.dataset import read_table


@pytest.fixture
def raw(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "raw_events")


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the physical plan and the configured split size for every Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append(
            (plan, spark.conf.get("spark.sql.files.maxPartitionBytes"))
        )
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


def make_baskets_df(spark, basket_items):
    rows = [
        make_raw_row(str(n), str(code))
        for n, codes in enumerate(basket_items)
        for code in codes
    ]
    return make_raw_df(spark, rows)


def test_recommendations_do_not_broadcast_large_tables(raw, writes, monkeypatch):
    expected = collect_sorted_rows(recommendations.recommend(raw, date(2025, 10, 1)))
    writes.clear()
    monkeypatch.setattr(recommendations, "_BROADCAST_ROWS", 0, raising=False)
    result = recommendations.recommend(raw, date(2025, 10, 1))
    assert not any(
        "Broadcast" in plan for plan in [get_query_plan(result), *dict(writes)]
    )
    assert expected and collect_sorted_rows(result) == expected


def test_baskets_sharing_only_a_rare_product_are_pruned_before_verification(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_verified = baskets._verified
    candidate_counts = []
    basket_items = [[f"rare{n % 20}", *rng.sample(range(60), 12)] for n in range(200)]
    basket_items.append([*basket_items[0], "extra"])

    def count_and_verify(candidates, samples):
        candidate_counts.append(candidates.count())
        return original_verified(candidates, samples)

    monkeypatch.setattr(baskets, "_verified", count_and_verify)
    result = baskets.similar_invoices(make_baskets_df(spark, basket_items))
    assert collect_sorted_rows(result.drop("similarity")) == [("0", "200", 13)]
    assert candidate_counts[0] < 10


def test_fpgrowth_runs_only_on_baskets_that_may_contain_a_large_itemset(
    spark, monkeypatch
):
    basket_items = (
        ["abcde"] * 6 + ["abcx"] * 4 + ["abx", "fgh", "ij"] * 20 + ["fgh" + "ij"] * 2
    )
    original_fit = baskets.FPGrowth.fit
    transaction_counts = []

    def count_and_fit(estimator, transactions):
        transaction_counts.append(transactions.count())
        return original_fit(estimator, transactions)

    monkeypatch.setattr(baskets.FPGrowth, "fit", count_and_fit)
    itemsets = baskets.frequent_itemsets(make_baskets_df(spark, basket_items)).collect()
    counts = Counter(
        s for codes in basket_items for n in range(2, 6) for s in combinations(codes, n)
    )
    expected = sorted((codes, count) for codes, count in counts.items() if count >= 5)
    assert sorted((tuple(row.codes), row.baskets) for row in itemsets) == expected
    assert transaction_counts == [6]


def all_writes_use_small_splits(writes) -> bool:
    split_sizes = {size for plan, size in writes if "SortAggregate" in plan}
    return split_sizes == {str(session.MAX_SPLIT_BYTES)}


def test_limit_split_size_preserves_smaller_setting(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    with session.limit_split_size(new_session):
        assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def test_repair_shuffles_only_required_columns_of_other_invoices(
    spark, warehouse, writes
):
    early_ingest = {"ingested_at": datetime(2025, 11, 1)}
    existing_df = make_raw_df(spark, [make_raw_row("1", "a"), make_raw_row("1", "b")])
    warehouse.import_orders(
        build_order_headers(existing_df),
        build_order_details(existing_df).drop("invoice_timestamp"),
    )
    # Event 1-b was first ingested under an unassembled invoice, event 2-c under an assembled one.
    rows = [
        make_raw_row("2", "b", event_id="1-b", **early_ingest),
        make_raw_row("2", "c"),
    ]
    rows.append(make_raw_row("1", "c", event_id="2-c", **early_ingest))
    changes_df = repair.repair_orders(
        existing_df.union(make_raw_df(spark, rows)), warehouse
    )
    assert collect_sorted_rows(changes_df) == [("1", 1, 1)]
    assert collect_sorted_rows(warehouse.order_detail.read().select("event_id")) == [
        ("1-a",),
        ("2-c",),
    ]
    assert collect_sorted_rows(
        repair.get_detail_quarantine_table(warehouse).read().select("event_id")
    ) == [("1-b",)]
    assert not any(re.search(r"min\(struct\(.*load_run_id", plan) for plan, _ in writes)
