"""Test reports that have no exact SQL equivalent against brute-force results and error bounds."""

import random
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.compare import connect_duckdb, sort_rows, collect_sorted_rows
from tests.rows import NOON, make_raw_df, make_raw_row
from tillflow.analytics import baskets, cancellations, customers, descriptions
from tillflow.queries import reports, sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def ask(folder):
    with connect_duckdb(folder) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_rolling_buyers_are_within_five_percent(spark, folder, ask):
    buyers_by_day = defaultdict(set)
    for day, customer_id in ask(
        """SELECT invoice_date, customer_id FROM raw_events
            WHERE event_type = 'order' AND invoice_date IS NOT NULL AND customer_id IS NOT NULL"""
    ):
        buyers_by_day[day].add(customer_id)
    first_day = min(buyers_by_day)
    last_day = max(buyers_by_day)
    result = collect_sorted_rows(reports.approx_rolling_buyers(spark, folder))
    expected_days = [
        first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
    ]
    assert [row[0] for row in result] == expected_days
    for day, *estimates in result:
        for window_days, estimate in zip(customers.ROLLING_WINDOW_DAYS, estimates):
            exact = len(
                set().union(
                    *(buyers_by_day[day - timedelta(lag)] for lag in range(window_days))
                )
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_rolling_buyers_drop_to_zero_during_long_gap(spark):
    rows = [
        make_raw_row("1", "a", customer_id=""),
        make_raw_row("2", "a", NOON + timedelta(40)),
    ]
    result = [
        row[1:]
        for row in collect_sorted_rows(
            customers.rolling_distinct_buyers(make_raw_df(spark, rows))
        )
    ]
    first_30_days = [(1, 1, 1)] + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 23
    assert result == first_30_days + [(0, 0, 0)] * 10 + [(1, 1, 1)]


def test_order_value_quantiles_are_within_rank_error_bound(spark, folder, ask):
    values_by_month = dict(ask(f"""
        SELECT order_month, list(value ORDER BY value) FROM (
            SELECT date_trunc('month', min(invoice_date))::DATE AS order_month, sum(amount) AS value
            FROM ({sql.statement("order_lines")})
            WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL GROUP BY invoice_no
        ) GROUP BY order_month"""))
    for month, count, *estimates in collect_sorted_rows(
        reports.approx_order_value_quantiles(spark, folder)
    ):
        sorted_values = values_by_month.pop(month)
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(sorted_values, start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )
    assert not values_by_month


def test_frequent_products_are_found_within_count_error_bound(spark, folder, ask):
    counts = dict(
        ask(
            """SELECT stock_code, count(*) FROM raw_events
                         WHERE event_type = 'order' AND stock_code IS NOT NULL GROUP BY ALL"""
        )
    )
    total = sum(counts.values())
    result = collect_sorted_rows(reports.approx_frequent_products(spark, folder))
    frequent_codes = {code for code, count in counts.items() if count >= 0.003 * total}
    assert frequent_codes <= {row[0] for row in result}
    for code, estimate, line_count in result:
        assert counts[code] >= 0.002 * total and line_count == total
        assert abs(estimate - counts[code]) <= 0.0005 * total


def test_similar_invoices_match_exact_jaccard_join(spark, folder, ask):
    expected = ask(f"""
        WITH items AS (
            SELECT *, count(*) OVER (PARTITION BY invoice_no) AS n
            FROM ({sql.statement("basket_items")}) QUALIFY n >= 8
        )
        SELECT a.invoice_no, b.invoice_no, count(*), count(*) / (a.n + b.n - count(*))
        FROM items a JOIN items b ON a.stock_code = b.stock_code AND a.invoice_no < b.invoice_no
            AND 4 * greatest(a.n, b.n) <= 5 * least(a.n, b.n)
        GROUP BY a.invoice_no, b.invoice_no, a.n, b.n
        HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))""")
    assert collect_sorted_rows(
        reports.approx_similar_invoices(spark, folder)
    ) == sorted(expected)


def test_similar_invoices_include_all_pairs_of_duplicate_baskets(spark):
    items = {invoice_no: set(range(10)) for invoice_no in "abc"} | {
        invoice_no: set(range(9)) for invoice_no in "de"
    }
    items |= {"small": set(range(7)), "far": set(range(4, 14))}
    rows = [
        make_raw_row(invoice_no, str(code))
        for invoice_no, codes in items.items()
        for code in codes
    ]
    assert collect_sorted_rows(
        baskets.similar_invoices(make_raw_df(spark, rows + rows[:5]))
    ) == [
        (a, b, len(items[a] & items[b]), len(items[a] & items[b]) / len(items[a]))
        for a, b in combinations("abcde", 2)
    ]


def test_similar_invoices_include_all_pairs_when_baskets_share_best_sellers(spark):
    rng = random.Random(2)
    items = {f"{n:03}": {*range(7), *rng.sample(range(7, 30), 3)} for n in range(150)}
    rows = [
        make_raw_row(invoice_no, str(code))
        for invoice_no, codes in items.items()
        for code in codes
    ]
    pairs_df = baskets.similar_invoices(make_raw_df(spark, rows))
    assert collect_sorted_rows(pairs_df.select("invoice_a", "invoice_b")) == [
        (a, b)
        for a, b in combinations(items, 2)
        if 5 * len(items[a] & items[b]) >= 4 * len(items[a] | items[b])
    ]


def test_anchor_rank_matches_pagerank_power_iteration(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    with connect_duckdb(folder) as connection:
        items = connection.sql(sql.statement("basket_items")).fetchall()
    invoices, codes = (sorted(set(column)) for column in zip(*items))
    incidence = np.zeros((len(invoices), len(codes)))
    for invoice, code in items:
        incidence[invoices.index(invoice), codes.index(code)] = 1
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    weighted_degrees = weights.sum(axis=0)
    transitions = np.where(
        weighted_degrees > 0, weights / np.maximum(weighted_degrees, 1), 1 / len(codes)
    )
    scores = np.full(len(codes), 1 / len(codes))
    for _ in range(300):
        scores = 0.15 / len(codes) + 0.85 * transitions @ scores

    result = collect_sorted_rows(reports.product_anchor_rank(spark, folder))
    assert [row[:2] for row in result] == list(zip(codes, (weights > 0).sum(axis=0)))
    assert [row[2] for row in result] == pytest.approx(scores, rel=1e-6)


def test_net_quantities_match_fifo_simulation(spark):
    rng = random.Random(5)
    rows = [
        make_raw_row(
            f"{rng.choice(['', 'C'])}{number:03}",
            rng.choice("aaab"),
            datetime(2025, 1, 1) + timedelta(rng.randrange(40)),
            quantity=rng.randint(-9, 9),
        )
        for number in range(300)
    ]
    queues = defaultdict(deque)
    cancelled_units = Counter()
    for row in sorted(
        rows, key=lambda row: (row["invoice_timestamp"], row["invoice_no"])
    ):
        queue, units = queues[row["stock_code"]], abs(row["quantity"])
        if row["event_type"] == "order":
            queue.extend([row["invoice_no"]] * units)
        else:
            cancelled_units.update(
                queue.popleft() for _ in range(min(units, len(queue)))
            )
    result_df = cancellations.net_quantities(make_raw_df(spark, rows))
    assert collect_sorted_rows(
        result_df.select("invoice_no", "cancelled_units")
    ) == sort_rows(
        (row["invoice_no"], cancelled_units[row["invoice_no"]])
        for row in rows
        if row["event_type"] == "order"
    )


def test_parse_descriptions_extracts_attributes(spark):
    # Synthetic description -> (name, colour, material, size, measure, unit, pack, remark).
    cases = {
        "JADE CORK SCONCE 30CM": (
            "Cork Sconce",
            "jade",
            "cork",
            None,
            30.0,
            "cm",
            None,
            None,
        ),
        "Oak  Mirror, Large\t": (
            "Oak Mirror",
            None,
            "oak",
            "large",
            None,
            None,
            None,
            None,
        ),
        'MILK JUG 8" WIDE ☕': ("Milk Jug", None, None, None, 20.32, "cm", None, None),
        "FLASK 0.5L PACK OF 12": ("Flask", None, None, None, 500.0, "ml", 12, None),
        "CAFÉ POT (MAKER'S CUT)": ("Café Pot", *[None] * 6, "maker's cut"),
        "SANDAL & STAND 달빛": ("Sandal & Stand 달빛", *[None] * 7),
        "RED": ("Red", "red", *[None] * 6),
    }
    rows = [make_raw_row("1", "a", description=text) for text in (*cases, " ", None)]
    rows.append(
        make_raw_row("1", "a", description="lost in move", unit_price=Decimal(0))
    )
    result = collect_sorted_rows(
        descriptions.parse_descriptions(make_raw_df(spark, rows))
    )
    actual = {row[1]: row[3:] for row in result}
    assert actual == {
        **{text: ("product", *attributes) for text, attributes in cases.items()},
        " ": ("blank", *[None] * 8),
        "lost in move": ("note", *[None] * 8),
    }


def test_long_description_is_parsed_without_truncation(spark):
    text = f"red lantern {'with stars ' * 1000}set of 6"
    (row,) = descriptions.parse_descriptions(
        make_raw_df(spark, [make_raw_row("1", "a", description=text)])
    ).collect()
    assert (row.kind, row.colour, row.pack_size) == ("product", "red", 6)
    assert row.product_name == f"Lantern{' With Stars' * 1000}"
