"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.models.logistic import fit_logistic_regression
from tillflow.plans.filters import filter_orders
from tillflow.session import materialize

HORIZON_DAYS = 90

FEATURES = (
    "log1p(recency_days)",
    "log1p(days)",
    "log1p(recent_days)",
    "log1p(tenure_days)",
)


def predict_repeat_purchase(
    raw: DataFrame, cut: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each existing customer's probability of ordering within ``horizon`` days of ``cut``.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are known
    at the cutoff date. ``bought`` is the actual outcome after the cutoff.
    """
    train_cutoff = cut - timedelta(days=horizon)
    order_dates = filter_orders(raw, "customer_id", "invoice_date").select(
        "customer_id", "invoice_date"
    )
    snapshots = order_dates.distinct().selectExpr(
        "customer_id",
        "invoice_date",
        f"stack(2, false, DATE '{train_cutoff}', true, DATE '{cut}') AS (at_cut, today)",
        "datediff(today, invoice_date) AS age",
    )
    customers = materialize(
        snapshots.groupBy("customer_id", "at_cut")
        .agg(
            *to_columns(
                "min(if(age > 0, age, NULL)) AS recency_days",
                "max(age) AS tenure_days",
                "count_if(age > 0) AS days",
                f"count_if(age BETWEEN 1 AND {horizon:d}) AS recent_days",
                f"bool_or(age BETWEEN {1 - horizon:d} AND 0) AS bought",
            )
        )
        .filter("days > 0")
    )
    probability_expr = fit_logistic_regression(
        customers.filter("NOT at_cut"), FEATURES, "bought"
    )
    return customers.filter("at_cut").selectExpr(
        "customer_id", "recency_days", "bought", f"{probability_expr} AS probability"
    )
