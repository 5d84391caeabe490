"""Test the physical plan properties that scalability depends on."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tillflow.analytics import baskets, cancellations, customers, products
from tillflow.operators.joins import filter_new_keys
from tillflow.plans import dimensions, events
from tillflow.sources.dataset import read_table
from tillflow.sources.messages import decode


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_table(spark, folder, "raw_events")


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize(
    "build",
    [
        dimensions.customer_dimension,
        dimensions.product_dimension,
        products.latest_prices,
        lambda raw_df: events.deduplicate_by_ingest_order(raw_df, "event_id"),
    ],
)
def test_first_and_latest_row_selection_uses_partial_aggregation(raw, build):
    plan = get_query_plan(build(raw))
    assert "Window" not in plan
    assert re.search(r"partial_(min|max)\(", plan)


def test_first_orders_per_customer_are_limited_before_shuffle(raw):
    assert re.search(
        r"row_number\(\), 2, Partial",
        get_query_plan(customers.cumulative_repeat_rate(raw)),
    )


@pytest.mark.parametrize(
    "build",
    [
        cancellations.match_cancellations,
        cancellations.net_quantities,
        baskets.pair_affinity,
    ],
)
def test_plan_has_no_single_partition_exchange(raw, build):
    assert "SinglePartition" not in get_query_plan(build(raw))


@pytest.mark.parametrize(
    ("threshold", "first_step"), [("10m", "Broadcast"), ("-1", "Aggregate")]
)
def test_existing_keys_are_filtered_or_aggregated_before_shuffle(
    spark, folder, threshold, first_step
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    new_df, existing_df = (
        read_table(session, folder, name) for name in ("order_detail", "raw_events")
    )
    plan = (
        filter_new_keys(new_df, existing_df, "event_id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    nodes = plan.splitlines()
    scan_index = next(index for index, node in enumerate(nodes) if "raw_events" in node)
    nodes_above_scan = [
        node for node in nodes[:scan_index] if not re.search("Filter|Project", node)
    ]
    assert first_step in nodes_above_scan[-1]


def test_filter_does_not_reparse_messages_or_dates(spark, folder):
    lines_df = decode(read_table(spark, folder, "event_messages")).filter(
        "tag <> 'complete'"
    )
    assert get_query_plan(lines_df).count("from_json(") == 1
    events_df = events.build_line_events(read_table(spark, folder, "invoice_lines"))
    assert (
        get_query_plan(events_df.filter("year(invoice_timestamp) = 2025")).count(
            "M/d/yyyy"
        )
        == 1
    )
