"""Forecast weekly unit demand for each product."""

import logging
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join
from tillflow.plans.filters import filter_orders
from tillflow.session import materialize

logger = logging.getLogger(__name__)

WEEKS = 4
QUARTER_WEEKS = 13

# Number of earlier forecast origins used for backtesting, spaced four weeks apart.
BACKTEST_FOLDS = 3

# Three estimates of a product's weekly demand: units in the last month, and order lines in the last
# month and quarter multiplied by the typical line size, which is robust to a single bulk order.
_LEVEL_COLUMNS = ("recent_units", "steady_units", "quarter_units")

# Candidate weights: a grid in steps of 0.25, each at several scales. The forecast that minimizes
# absolute error is below the mean for a spiky series and above it during a seasonal rise. Recent
# units alone are excluded because they would just reproduce the baseline.
_CANDIDATE_BLENDS = [
    tuple(scale * share / 4 for share in shares)
    for shares in product(range(5), repeat=len(_LEVEL_COLUMNS))
    if sum(shares) == 4 and shares[0] < 4
    for scale in (0.8, 0.9, 1.0, 1.1)
]
_DEFAULT_BLEND = (0.25, 0.5, 0.25)


def forecast_demand(raw: DataFrame, cut: date) -> DataFrame:
    """Forecast four weeks from ``cut`` per previously sold product, with actuals and a baseline.

    The forecast blends three demand levels, using the weights with the lowest absolute error across
    all products in a backtest over the twelve weeks before the cutoff.
    """
    snapshots = _with_demand_levels(materialize(_build_origin_snapshots(raw, cut)))
    weights = _select_best_blend(snapshots.filter("origin < 0"))
    forecast = " + ".join(
        f"{weight!r}D * {level}" for weight, level in zip(weights, _LEVEL_COLUMNS)
    )
    current_df = snapshots.filter("origin = 0")
    weekly_df = current_df.selectExpr(
        "*", "posexplode(actuals) AS (ahead, actual_units)"
    )
    return weekly_df.selectExpr(
        "stock_code",
        f"date_add(DATE '{cut}', 7 * ahead) AS week_start",
        "actual_units",
        "baseline_units",
        f"{forecast} AS forecast_units",
    )


def _build_origin_snapshots(raw: DataFrame, cut: date) -> DataFrame:
    """Aggregate each product's history and subsequent actuals as of each forecast ``origin``."""
    week_expr = f"CAST(floor(datediff(invoice_date, DATE '{cut}') / 7) AS int) AS week"
    weekly_sales = (
        filter_orders(raw, "stock_code", "invoice_date")
        .filter("quantity > 0")
        .groupBy("stock_code", *to_columns(week_expr))
        .agg(
            *to_columns(
                "sum(quantity) AS units",
                "count(*) AS lines",
                "sum(sqrt(quantity)) AS roots",
            )
        )
    )
    origins = f"explode(sequence({-WEEKS * BACKTEST_FOLDS}, 0, {WEEKS})) AS origin"
    actuals = ", ".join(
        f"sum(if(ago = {-weeks_ahead}, units, 0))" for weeks_ahead in range(WEEKS)
    )

    def trailing_sum(column: str, weeks: int | None = None) -> str:
        in_window = f"ago BETWEEN 1 AND {weeks}" if weeks else "ago > 0"
        return f"sum(if({in_window}, {column}, 0))"

    return (
        weekly_sales.selectExpr("*", origins, "origin - week AS ago")
        .groupBy("stock_code", "origin")
        .agg(
            *to_columns(
                "max(ago) AS age",
                f"{trailing_sum('units')} AS all_units",
                f"{trailing_sum('lines')} AS all_lines",
                f"{trailing_sum('units', WEEKS)} AS month_units",
                f"{trailing_sum('lines', WEEKS)} AS month_lines",
                f"{trailing_sum('lines', QUARTER_WEEKS)} AS quarter_lines",
                f"round(pow(try_divide({trailing_sum('roots')}, {trailing_sum('lines')}), 2), 6) AS line_size",
                f"array({actuals}) AS actuals",
            )
        )
        .filter("age > 0")
    )


def _with_demand_levels(snapshots: DataFrame) -> DataFrame:
    """Add the baseline and demand levels. New products are averaged over their available weeks.

    Line size, the squared mean of the square roots of a product's quantities, is robust to bulk
    orders but biased low, so all line sizes are rescaled to match total units across products.
    """
    bias_correction = snapshots.groupBy("origin").agg(
        *to_columns(
            "round(sum(all_units) / sum(all_lines * line_size), 6) AS shortfall"
        )
    )
    corrected_size = "line_size * shortfall"
    return lookup_join(snapshots, bias_correction, "origin").selectExpr(
        "stock_code",
        "origin",
        "actuals",
        f"month_units / {WEEKS} AS baseline_units",
        f"month_units / least(age, {WEEKS}) AS recent_units",
        f"month_lines * {corrected_size} / least(age, {WEEKS}) AS steady_units",
        f"quarter_lines * {corrected_size} / least(age, {QUARTER_WEEKS}) AS quarter_units",
    )


def _select_best_blend(backtest_df: DataFrame) -> tuple[float, ...]:
    candidates = ", ".join(
        f"array({', '.join(f'{w!r}D' for w in blend)})" for blend in _CANDIDATE_BLENDS
    )
    forecast = " + ".join(
        f"blend[{index}] * {level}" for index, level in enumerate(_LEVEL_COLUMNS)
    )
    abs_error = " + ".join(
        f"abs(actuals[{weeks_ahead}] - forecast)" for weeks_ahead in range(WEEKS)
    )
    best_row = (
        backtest_df.selectExpr(
            "*", f"posexplode(array({candidates})) AS (candidate, blend)"
        )
        .selectExpr("candidate", "actuals", f"{forecast} AS forecast")
        .groupBy("candidate")
        .agg(*to_columns(f"round(sum({abs_error}), 3) AS error"))
        .orderBy("error", "candidate")
        .first()
    )
    if best_row is None:
        logger.warning(
            "no earlier weeks to rehearse on: using the blend %s", _DEFAULT_BLEND
        )
        return _DEFAULT_BLEND
    return _CANDIDATE_BLENDS[best_row.candidate]
