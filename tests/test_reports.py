"""Test reports on small synthetic datasets with hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_arrow_table, make_raw_row
from tillflow.queries import reports
from tillflow.schemas import RAW_EVENTS


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, rows):
        pq.write_table(
            make_arrow_table(RAW_EVENTS, rows), tmp_path / "raw_events.parquet"
        )
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_report


def day(offset: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(offset)


def test_rfm_scores_count_strictly_lower_ranked_customers(report):
    rows = [
        make_raw_row("1", "a", day(0), customer_id="w", unit_price="5.00"),
        make_raw_row("2", "a", day(4), customer_id="x", unit_price="5.00"),
        make_raw_row("3", "a", day(4), customer_id="y", quantity=-7),
        make_raw_row("4", "a", day(1), customer_id="z"),
        make_raw_row("5", "a", day(9), customer_id="z"),
        make_raw_row("C6", "a", day(30), customer_id="w"),
    ]
    # With four customers, ranking above 0, 1, 2 or 3 others gives a score of 1, 2, 3 or 4.
    assert report(reports.customer_rfm_scores, rows) == [
        ("w", 9, 1, Decimal(5), 1, 1, 2),
        ("x", 5, 1, Decimal(5), 2, 1, 2),
        ("y", 5, 1, Decimal(7), 2, 1, 4),
        ("z", 0, 2, Decimal(2), 4, 4, 1),
    ]


def test_cohort_retention_includes_months_without_purchases(report):
    months_by_customer = {"x": (1, 3, 3), "y": (1,), "z": (2, 3)}
    rows = [
        make_raw_row(
            f"{customer}{n}", "a", datetime(2025, month, 28), customer_id=customer
        )
        for customer, purchase_months in months_by_customer.items()
        for n, month in enumerate(purchase_months)
    ]
    rows.append(make_raw_row("C1", "a", datetime(2025, 2, 1), customer_id="y"))
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert report(reports.cohort_retention, rows) == [
        (january, 0, 2, 2, 1.0),
        (january, 1, 2, 0, 0.0),
        (january, 2, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0),
        (february, 1, 1, 1, 1.0),
    ]


def test_sales_spike_must_exceed_four_standard_deviations(report):
    # Two units every other day give a mean and standard deviation of 1, so the threshold is 5.
    rows = [
        make_raw_row("1", code, day(n), quantity=2)
        for code in "ab"
        for n in range(0, 28, 2)
    ]
    rows += [
        make_raw_row("2", "a", day(28), quantity=6),
        make_raw_row("2", "b", day(28), quantity=5),
    ]
    rows += [make_raw_row("3", "rare", day(n), quantity=n**3) for n in (1, 2, 3, 28)]
    spikes = [
        row
        for row in report(reports.product_sales_spikes, rows)
        if row[1] == day(28).date()
    ]
    assert spikes == [("a", day(28).date(), 6, 1.0, 1.0, 5.0)]


def test_abc_class_thresholds_are_inclusive(report):
    sales = {"big": 80, "p": 5, "q": 5, "r": 5, "s": 5}
    rows = [make_raw_row("1", code, quantity=units) for code, units in sales.items()]
    assert report(reports.product_abc_classes, rows) == [
        ("big", Decimal(80), 1, 0.8, "A"),
        ("p", Decimal(5), 2, 0.85, "B"),
        ("q", Decimal(5), 3, 0.9, "B"),
        ("r", Decimal(5), 4, 0.95, "B"),
        ("s", Decimal(5), 5, 1.0, "C"),
    ]


def test_price_history_spans_days_without_sales_and_breaks_ties_by_lower_price(report):
    prices_by_day = {0: ("2", "2", "9"), 5: ("2", "3"), 6: ("3", "0"), 9: ("2",)}
    rows = [
        make_raw_row("1", "a", day(n), unit_price=p)
        for n, prices in prices_by_day.items()
        for p in prices
    ]
    first, second, third = (day(n).date() for n in (0, 6, 9))
    assert report(reports.product_price_history, rows) == [
        ("a", first, second, Decimal(2), 2),
        ("a", second, third, Decimal(3), 1),
        ("a", third, None, Decimal(2), 1),
    ]
