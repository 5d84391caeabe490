"""Evaluate models on holdout data and check for leakage from rows on or after the cutoff."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.compare import connect_duckdb, collect_sorted_rows
from tests.rows import make_raw_df, make_raw_row
from tillflow.models import (
    cancellation_risk,
    demand,
    recommendations,
    repeat_purchase,
    segments,
    unusual_invoices,
)
from tillflow.queries import predictions
from tillflow.sources.dataset import read_table

CUTOFF_DATE = date(2025, 10, 1)
FORECAST_CUTOFF_DATE = date(2025, 11, 3)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def ask(folder):
    def run_query(statement: str) -> pd.DataFrame:
        relation = connection.sql(statement)
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)

    with connect_duckdb(folder) as connection:
        yield run_query


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positive_count * (positive_count + 1) / 2)
        / positive_count
        / (len(labels) - positive_count)
    )


def test_repeat_purchase_beats_recency_and_base_rate_baselines(spark, folder, ask):
    result = table(predictions.predict_repeat_purchase(spark, folder))
    expected = ask(
        """
        SELECT customer_id,
               DATE '2025-10-01' - max(invoice_date) FILTER (invoice_date < '2025-10-01')
                   AS recency_days,
               bool_or(invoice_date - DATE '2025-10-01' BETWEEN 0 AND 89) AS bought
        FROM raw_events
        WHERE event_type = 'order' AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY customer_id HAVING min(invoice_date) < '2025-10-01' ORDER BY customer_id"""
    )
    assert result[expected.columns].equals(expected)
    assert result.probability.between(0, 1).all()
    baseline_auc = area_under_curve(result.bought, -result.recency_days)
    assert area_under_curve(result.bought, result.probability) > baseline_auc
    assert ((result.probability - result.bought) ** 2).mean() < 0.8 * result.bought.var(
        ddof=0
    )


def test_cancellation_risk_beats_product_rate_baseline(spark, folder, ask):
    result = table(predictions.predict_cancellations(spark, folder))
    purchases_sql = """
        WITH known AS (
            SELECT * FROM raw_events WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL
                AND stock_code IS NOT NULL AND invoice_timestamp < '{until}'
        ), purchases AS (
            SELECT invoice_no, customer_id, stock_code, min(invoice_timestamp) AS ordered_at
            FROM known WHERE event_type = 'order' GROUP BY ALL
        )
        SELECT *, EXISTS (
            SELECT 1 FROM known c WHERE event_type = 'cancel' AND c.customer_id = p.customer_id
                AND c.stock_code = p.stock_code
                AND invoice_timestamp BETWEEN ordered_at AND ordered_at + INTERVAL 30 DAY
        ) AS cancelled
        FROM purchases p WHERE ordered_at >= '{since}' ORDER BY ALL"""
    expected = ask(purchases_sql.format(since=CUTOFF_DATE, until="9999-01-01"))
    assert result[expected.columns].equals(expected)
    assert result.probability.between(0, 1).all()
    history = ask(purchases_sql.format(since="1900-01-01", until=CUTOFF_DATE))
    cancellation_rates = history.groupby("stock_code").cancelled.mean()
    baseline_auc = area_under_curve(
        result.cancelled, result.stock_code.map(cancellation_rates).fillna(0)
    )
    assert area_under_curve(result.cancelled, result.probability) > baseline_auc + 0.01


def test_forecast_beats_four_week_average_baseline(spark, folder, ask):
    result = table(predictions.forecast_product_demand(spark, folder))
    expected = ask(
        """
        SELECT stock_code, DATE '2025-11-03' + ahead AS week_start,
               coalesce(sum(quantity) FILTER (invoice_date - (DATE '2025-11-03' + ahead)
                                              BETWEEN 0 AND 6), 0)::BIGINT AS actual_units,
               coalesce(sum(quantity) FILTER (DATE '2025-11-03' - invoice_date BETWEEN 1 AND 28), 0)
                   / 4 AS baseline_units
        FROM raw_events, (VALUES (0), (7), (14), (21)) weeks(ahead)
        WHERE event_type = 'order' AND stock_code IS NOT NULL AND quantity > 0
        GROUP BY stock_code, ahead HAVING min(invoice_date) < '2025-11-03' ORDER BY ALL"""
    )
    assert result[expected.columns].equals(expected)
    assert (result.forecast_units >= 0).all()
    absolute_error = (result.forecast_units - result.actual_units).abs().sum()
    assert (
        absolute_error < 0.9 * (result.baseline_units - result.actual_units).abs().sum()
    )


def test_recommendations_beat_best_seller_baseline(spark, folder, ask):
    result = table(predictions.recommend_products(spark, folder))
    purchases = ask("""
        SELECT DISTINCT customer_id, stock_code, invoice_date < '2025-10-01' AS early
        FROM raw_events
        WHERE event_type = 'order' AND customer_id IS NOT NULL AND stock_code IS NOT NULL
          AND invoice_date IS NOT NULL""")
    history = purchases[purchases.early]
    train_items = history.groupby("customer_id").stock_code.agg(set)
    holdout_items = (
        purchases[~purchases.early].groupby("customer_id").stock_code.agg(set)
    )
    buyer_counts = history.stock_code.value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )

    hits = best_seller_hits = 0
    recommended_by_customer = dict(tuple(result.groupby("customer_id")))
    for customer_id, purchased_codes in train_items.items():
        candidates = [code for code in best_sellers if code not in purchased_codes]
        recommended = recommended_by_customer.pop(customer_id, result.iloc[:0])
        assert list(recommended.place) == list(range(1, min(10, len(candidates)) + 1))
        assert recommended.stock_code.is_unique and set(recommended.stock_code) <= set(
            candidates
        )
        assert recommended.score.is_monotonic_decreasing
        hits += len(set(recommended.stock_code) & holdout_items.get(customer_id, set()))
        best_seller_hits += len(
            set(candidates[:10]) & holdout_items.get(customer_id, set())
        )
    assert not recommended_by_customer
    assert hits > 1.2 * best_seller_hits


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, folder):
    result = table(predictions.segment_customers(spark, folder))
    points = np.log1p(result[["recency_days", "frequency", "monetary"]].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    inertias = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(60):
            labels = compute_squared_distances(labels).argmin(axis=1)
        inertias.append(compute_squared_distances(labels).min(axis=1).sum())

    labels = result.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert compute_squared_distances(labels)[
        np.arange(len(labels)), labels
    ].sum() <= 1.05 * min(inertias)


@pytest.mark.parametrize(
    ("model", "cut", "learned"),
    [
        (
            repeat_purchase.predict_repeat_purchase,
            CUTOFF_DATE,
            ["customer_id", "probability"],
        ),
        (
            demand.forecast_demand,
            FORECAST_CUTOFF_DATE,
            ["stock_code", "week_start", "forecast_units"],
        ),
        (
            recommendations.recommend,
            CUTOFF_DATE,
            ["customer_id", "place", "stock_code", "score"],
        ),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, data_dir, model, cut, learned
):
    raw_df = read_table(spark, f"{data_dir}/sf0.01", "raw_events")
    train_df = raw_df.where(raw_df.invoice_date < cut).repartition(3)
    assert collect_sorted_rows(
        model(raw_df, cut).select(learned)
    ) == collect_sorted_rows(model(train_df, cut).select(learned))


def test_cancellations_after_cutoff_do_not_leak_into_risk_scores(spark, data_dir):
    raw_df = read_table(spark, f"{data_dir}/sf0.01", "raw_events")
    filtered_df = raw_df.where(
        f"event_type = 'order' OR invoice_timestamp < '{CUTOFF_DATE}'"
    )
    full_predictions, filtered_predictions = (
        collect_sorted_rows(
            cancellation_risk.predict_cancellations(df, CUTOFF_DATE).drop("cancelled")
        )
        for df in (raw_df, filtered_df)
    )
    assert full_predictions == filtered_predictions


def test_injected_anomalies_are_flagged_with_reason(spark):
    # Synthetic invoices: 100 normal ones and three that each simulate a data entry error or abuse.
    def make_invoice_rows(invoice_no, line_count=3, quantity=2, price="4.00"):
        return [
            make_raw_row(
                invoice_no,
                f"P{line % 5}",
                quantity=quantity,
                unit_price=price,
                event_id=f"{line}",
            )
            for line in range(line_count)
        ]

    rows = [
        row
        for n in range(100)
        for row in make_invoice_rows(f"N{n}", 2 + n % 4, 1 + n % 3)
    ]
    rows += (
        make_invoice_rows("price", 1, 1, "400.00")
        + make_invoice_rows("bulk", 1, 900)
        + make_invoice_rows("long", 400, 1)
    )
    result_df = unusual_invoices.flag_unusual_invoices(make_raw_df(spark, rows))
    assert collect_sorted_rows(
        result_df.where("unusual").select("invoice_no", "reason")
    ) == [
        ("bulk", "quantity_far_above_usual"),
        ("long", "very_many_lines"),
        ("price", "price_far_from_usual"),
    ]


def test_anomaly_rate_on_dataset_is_low(spark, folder):
    result = table(predictions.flag_unusual_invoices(spark, folder))
    assert 0 < result.unusual.mean() < 0.03


def test_models_fall_back_with_insufficient_training_data(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row("1", "A", datetime(2025, 9, 30), customer_id="x"),
            make_raw_row("2", "B", datetime(2025, 9, 30), customer_id="y"),
            make_raw_row("3", "B", datetime(2025, 10, 1), customer_id="x"),
        ],
    )
    assert collect_sorted_rows(
        repeat_purchase.predict_repeat_purchase(raw_df, CUTOFF_DATE)
    ) == [
        ("x", 1, True, 0.5),
        ("y", 1, False, 0.5),
    ]
    recommendations_df = recommendations.recommend(raw_df, CUTOFF_DATE).drop("score")
    assert collect_sorted_rows(recommendations_df) == [("x", 1, "B"), ("y", 1, "A")]
    assert collect_sorted_rows(
        segments.segment_customers(raw_df).select("customer_id", "segment")
    ) == [
        ("x", 1),
        ("y", 2),
    ]
