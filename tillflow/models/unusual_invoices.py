"""Anomaly detection for order invoices."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.functions.measures import AMOUNT_CENTS, ABS_QUANTITY, cents_to_decimal
from tillflow.plans.filters import filter_orders
from tillflow.session import materialize

# Maps each reason to its signal expression. Signals are log-scaled; higher is more anomalous.
ANOMALY_SIGNALS = {
    "price_far_from_usual": "price_gap",
    "quantity_far_above_usual": "quantity_gap",
    "very_many_lines": "ln(line_count)",
    "very_high_amount": "log1p(amount)",
}

# Signals are scored as (value - median) / (p95 - median). The scale has a floor of ln(2), so one
# unit is still a factor of two when nearly all invoices have the same value.
MIN_SCALE = 0.693
ANOMALY_THRESHOLD = 2.0

_ACCURACY = 1000


def flag_unusual_invoices(raw: DataFrame) -> DataFrame:
    """Score every order invoice, and add the top-scoring ``reason`` to those flagged ``unusual``.

    Baselines are computed at two levels: each product's median price and quantity, then the spread
    of each signal across all invoices. Both use quantiles, which are robust to outliers.
    """
    lines = filter_orders(raw, "invoice_no").selectExpr(
        "invoice_no",
        "customer_id",
        "invoice_timestamp",
        "stock_code",
        f"{AMOUNT_CENTS} AS cents",
        f"ln(nullif({ABS_QUANTITY}, 0)) AS log_units",
        "if(unit_price > 0, ln(unit_price), NULL) AS log_price",
    )
    product_medians = lines.groupBy("stock_code").agg(
        *to_columns(
            f"percentile_approx(log_units, 0.5, {_ACCURACY}) AS usual_units",
            f"percentile_approx(log_price, 0.5, {_ACCURACY}) AS usual_price",
        )
    )
    invoices = materialize(
        lines.join(materialize(product_medians), "stock_code", "left")
        .groupBy("invoice_no")
        .agg(
            *to_columns(
                "min(customer_id) AS customer_id",
                "min(invoice_timestamp) AS invoice_timestamp",
                "count(*) AS line_count",
                f"{cents_to_decimal('sum(cents)')} AS amount",
                "greatest(max(abs(log_price - usual_price)), 0D) AS price_gap",
                "greatest(max(log_units - usual_units), 0D) AS quantity_gap",
            )
        )
    )
    percentiles = _compute_signal_percentiles(invoices)
    score_exprs = []
    for reason, signal in ANOMALY_SIGNALS.items():
        median, p95 = percentiles.get(reason, (0.0, 0.0))
        scale = max(p95 - median, MIN_SCALE)
        score_exprs.append(
            f"struct(({signal} - {median!r}D) / {scale!r}D AS score, '{reason}' AS reason)"
        )
    is_unusual = f"strongest.score >= {ANOMALY_THRESHOLD}"
    return invoices.selectExpr(
        "*", f"greatest({', '.join(score_exprs)}) AS strongest"
    ).selectExpr(
        "invoice_no",
        "customer_id",
        "invoice_timestamp",
        "line_count",
        "amount",
        "greatest(strongest.score, 0D) AS score",
        f"{is_unusual} AS unusual",
        f"if({is_unusual}, strongest.reason, NULL) AS reason",
    )


def _compute_signal_percentiles(invoices: DataFrame) -> dict[str, list[float]]:
    """Compute each signal's median and 95th percentile from a histogram aggregated in parallel."""
    stack_args = ", ".join(
        f"'{reason}', round({signal}, 3)" for reason, signal in ANOMALY_SIGNALS.items()
    )
    histogram = (
        invoices.selectExpr(
            f"stack({len(ANOMALY_SIGNALS)}, {stack_args}) AS (reason, sign)"
        )
        .groupBy("reason", "sign")
        .count()
    )
    percentiles = histogram.groupBy("reason").agg(
        *to_columns("percentile(sign, array(0.5, 0.95), count)")
    )
    return dict(percentiles.collect())
