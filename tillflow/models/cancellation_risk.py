"""Predict which ordered products will be cancelled."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillflow.analytics.cancellations import REQUIRED_COLUMNS, CUSTOMER_PRODUCT_KEYS
from tillflow.functions import to_columns
from tillflow.functions.measures import ABS_QUANTITY
from tillflow.models.logistic import fit_logistic_regression
from tillflow.operators.asof import join_as_of
from tillflow.operators.joins import anti_join, lookup_join, semi_join
from tillflow.plans.filters import filter_cancels, filter_orders
from tillflow.session import materialize

HORIZON_DAYS = 30

# Pseudo-count that smooths each product's and customer's cancellation rate toward the global rate.
PRIOR_PURCHASES = 50

FEATURES = ("stock_code_risk", "customer_id_risk", "log1p(units)", "log1p(price)")


def predict_cancellations(
    raw: DataFrame, cut: date, horizon: int = HORIZON_DAYS, training_days: int = 90
) -> DataFrame:
    """Predict the probability of cancellation within the horizon for purchases from ``cut`` on.

    A purchase is one product on a customer's invoice. The features are the historical cancellation
    rates of the product and the customer, plus the purchase's quantity and price. The model is
    trained on the last ``training_days`` of purchases whose label is known at the cutoff. Earlier
    purchases supply the historical rates for training, so a longer training window leaves less
    history. Predictions use rates computed from every purchase before the cutoff.
    """
    purchases = _label_purchases(raw, cut, horizon)
    training_end = cut - timedelta(days=horizon)
    training_start = training_end - timedelta(days=training_days)
    history_end = training_start - timedelta(days=horizon)

    def purchases_between(start: date | None, end: date | None) -> DataFrame:
        start_filter = f"ordered_at >= TIMESTAMP '{start}'" if start else "true"
        end_filter = f"ordered_at < TIMESTAMP '{end}'" if end else "true"
        return purchases.filter(f"{start_filter} AND {end_filter}")

    training_df = _with_risk_features(
        purchases_between(training_start, training_end),
        purchases_between(None, history_end),
    )
    probability = fit_logistic_regression(training_df, FEATURES, "cancelled")
    return _with_risk_features(
        purchases_between(cut, None), purchases_between(None, cut)
    ).selectExpr(
        "invoice_no",
        *CUSTOMER_PRODUCT_KEYS,
        "ordered_at",
        "cancelled",
        f"{probability} AS probability",
    )


def _label_purchases(raw: DataFrame, cut: date, horizon: int) -> DataFrame:
    """Label all purchases. To avoid leakage, those before the cutoff use only pre-cutoff rows."""
    cutoff_ts = f"TIMESTAMP '{cut}'"
    before_cutoff = f"invoice_timestamp < {cutoff_ts}"

    def point_in_time_agg(agg_func: str, expr: str) -> str:
        full_agg = f"{agg_func}({expr})"
        pre_cutoff_agg = f"{agg_func}(if({before_cutoff}, {expr}, NULL))"
        return (
            f"greatest(if(bool_or({before_cutoff}), {pre_cutoff_agg}, {full_agg}), 0)"
        )

    horizon_end = f"ordered_at + INTERVAL {horizon:d} DAYS"
    purchases = (
        filter_orders(raw, *REQUIRED_COLUMNS)
        .groupBy("invoice_no", *CUSTOMER_PRODUCT_KEYS)
        .agg(
            *to_columns(
                "min(invoice_timestamp) AS ordered_at",
                f"{point_in_time_agg('max', ABS_QUANTITY)} AS units",
                f"{point_in_time_agg('max', 'CAST(unit_price AS double)')} AS price",
            )
        )
    )
    cancellations = materialize(
        filter_cancels(raw, *REQUIRED_COLUMNS)
        .selectExpr(*CUSTOMER_PRODUCT_KEYS, "invoice_timestamp AS cancelled_at")
        .distinct()
    )
    cancelled_keys = cancellations.select(*CUSTOMER_PRODUCT_KEYS).distinct()
    candidates = semi_join(
        purchases, cancelled_keys, *CUSTOMER_PRODUCT_KEYS
    ).selectExpr(
        "*",
        f"if(ordered_at < {cutoff_ts}, least({horizon_end}, {cutoff_ts} - INTERVAL 1 MICROSECOND), {horizon_end})"
        " AS watched_until",
    )
    labeled_df = join_as_of(
        candidates,
        cancellations,
        CUSTOMER_PRODUCT_KEYS,
        "watched_until",
        "cancelled_at",
    ).selectExpr(
        *purchases.columns, "coalesce(cancelled_at >= ordered_at, false) AS cancelled"
    )
    uncancelled_df = anti_join(
        purchases, cancelled_keys, *CUSTOMER_PRODUCT_KEYS
    ).selectExpr(*purchases.columns, "false")
    return materialize(labeled_df.union(uncancelled_df))


def _with_risk_features(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Add log ratios of product and customer cancellation rates to the global rate; 0 if unseen."""
    num_purchases, num_cancelled = history.selectExpr(
        "count(*)", "count_if(cancelled)"
    ).first()
    base_rate = f"{(num_cancelled + 1) / (num_purchases + 2)!r}D"
    smoothed_rate = f"(count_if(cancelled) + {PRIOR_PURCHASES} * {base_rate}) / (count(*) + {PRIOR_PURCHASES})"
    for key in CUSTOMER_PRODUCT_KEYS:
        risks = history.groupBy(key).agg(
            *to_columns(f"ln({smoothed_rate} / {base_rate}) AS {key}_risk")
        )
        purchases = lookup_join(purchases, risks, key, how="left")
    return purchases.fillna(0.0, [f"{key}_risk" for key in CUSTOMER_PRODUCT_KEYS])
