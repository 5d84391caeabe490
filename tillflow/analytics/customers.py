"""Customer retention and value metrics.

Per-customer windows run over distinct days or months, so partition size is bounded by the date
range even for the most active customer.
"""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.functions.measures import AMOUNT_CENTS, cents_to_decimal, percent
from tillflow.operators.quantiles import exact_percentiles
from tillflow.operators.rows import top_n_per_key
from tillflow.plans.filters import filter_orders
from tillflow.session import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
ROLLING_WINDOW_DAYS = (1, 7, 30)


def _select_purchases(raw: DataFrame) -> DataFrame:
    return filter_orders(raw, "customer_id", "invoice_no", "invoice_date")


def _max_date_subquery(df: DataFrame, column: str):
    """Return the latest date in ``column`` as a scalar subquery."""
    return df.agg(*to_columns(f"max({column})")).scalar()


def cumulative_repeat_rate(raw: DataFrame) -> DataFrame:
    """Compute the cumulative count and share of customers with two or more orders, by order date."""
    purchases = _select_purchases(raw)
    invoices = purchases.groupBy("customer_id", "invoice_no").agg(
        *to_columns("min(invoice_date) AS order_date")
    )
    first_two_orders = top_n_per_key(invoices, ["customer_id"], "order_date", 2).select(
        "order_date", "place"
    )
    daily_counts = (
        purchases.selectExpr("invoice_date AS order_date", "0 AS place")
        .union(first_two_orders)
        .groupBy("order_date")
        .agg(
            *to_columns(
                "count_if(place = 1) AS firsts", "count_if(place = 2) AS seconds"
            )
        )
    )
    # There is only one row per day, so unpartitioned windows are safe.
    running_totals = daily_counts.selectExpr(
        "order_date",
        "sum(firsts) OVER (ORDER BY order_date) AS total_customer_cnt",
        "sum(seconds) OVER (ORDER BY order_date) AS repeat_customer_cnt",
    )
    rate_expr = percent("repeat_customer_cnt", "total_customer_cnt")
    return running_totals.selectExpr("*", f"{rate_expr} AS repeat_customer_rate")


def rfm_metrics(raw: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the latest purchase date), invoice count and spend."""
    customers = materialize(
        _select_purchases(raw)
        .groupBy("customer_id")
        .agg(
            *to_columns(
                "max(invoice_date) AS last_day",
                "count(DISTINCT invoice_no) AS frequency",
                f"{cents_to_decimal(f'sum({AMOUNT_CENTS})')} AS monetary",
            )
        )
    )
    return customers.withColumn(
        "today", _max_date_subquery(customers, "last_day")
    ).selectExpr(
        "customer_id",
        "datediff(today, last_day) AS recency_days",
        "frequency",
        "monetary",
    )


def rfm_scores(raw: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value by quintile, from 1 (worst) to 5 (best).

    A score increases by one for each quintile boundary that the value strictly exceeds, so
    twelve exact percentile thresholds replace three global rankings of all customers.
    """
    customers = rfm_metrics(raw)
    measures = {
        "r_score": "CAST(-recency_days AS bigint)",
        "f_score": "frequency",
        "m_score": "CAST(monetary * 100 AS bigint)",
    }
    stack_args = ", ".join(
        f"'{score}', {measure}" for score, measure in measures.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (score, measure)"
    )
    quintiles = {f"p{percentile}": percentile for percentile in (20, 40, 60, 80)}
    thresholds = exact_percentiles(unpivoted, ["score"], "measure", quintiles).collect()
    score_increments = {
        row.score: "".join(
            f" + if({measures[row.score]} > {row[p]}L, 1, 0)" for p in quintiles
        )
        for row in thresholds
    }
    score_exprs = (
        f"1{score_increments.get(score, '')} AS {score}" for score in measures
    )
    return customers.selectExpr("*", *score_exprs)


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase month cohort."""
    customer_months = _select_purchases(raw).selectExpr(
        "customer_id", "trunc(invoice_date, 'month') AS month"
    )
    active_counts = (
        customer_months.distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    # One row per cohort and active month. Explode each to fill in the inactive months after it.
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY month)"
    month_ranges = active_counts.selectExpr(
        "*",
        f"first(count) {cohort_window} AS cohort_size",
        f"coalesce(add_months(lead(month) {cohort_window}, -1), max(month) OVER ()) AS until",
    )
    gap_filled = month_ranges.selectExpr(
        "*", "explode(sequence(month, until, INTERVAL 1 MONTH)) AS shown"
    )
    return gap_filled.selectExpr(
        "cohort_month",
        "CAST(months_between(shown, cohort_month) AS int) AS month_offset",
        "cohort_size",
        "if(shown = month, count, 0) AS active_customers",
        "if(shown = month, count, 0) / cohort_size AS retention",
    )


def repurchase_intervals(raw: DataFrame) -> DataFrame:
    """Summarize each repeat customer's purchase gaps and flag those past their longest gap."""
    purchases = _select_purchases(raw)
    previous_date_expr = (
        "lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)"
    )
    gaps = (
        purchases.select("customer_id", "invoice_date")
        .distinct()
        .selectExpr("*", f"datediff(invoice_date, {previous_date_expr}) AS gap")
    )
    customers = gaps.groupBy("customer_id").agg(
        *to_columns(
            "count(*) AS purchase_days",
            "avg(gap) AS mean_gap",
            "median(gap) AS median_gap",
            "max(gap) AS max_gap",
            "max(invoice_date) AS last_day",
        )
    )
    repeat_customers = customers.filter("purchase_days >= 2")
    return repeat_customers.withColumn(
        "today", _max_date_subquery(purchases, "invoice_date")
    ).selectExpr(
        "customer_id",
        "purchase_days",
        "mean_gap",
        "median_gap",
        "max_gap",
        "datediff(today, last_day) AS days_since_last",
        "datediff(today, last_day) > max_gap AS overdue",
    )


def rolling_distinct_buyers(raw: DataFrame) -> DataFrame:
    """Estimate distinct buyers over trailing 1, 7 and 30-day windows from daily HLL sketches."""
    # Hash the IDs first because the sketch ignores empty strings.
    daily_sketches = (
        filter_orders(raw, "customer_id", "invoice_date")
        .groupBy("invoice_date")
        .agg(
            *to_columns(
                f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_BITS}) AS sketch"
            )
        )
    )
    # One row per day. Explode each over the longest window and any gap before the next order date.
    end_date_expr = f"""least(
        greatest(date_add(invoice_date, {max(ROLLING_WINDOW_DAYS) - 1}),
                 date_sub(lead(invoice_date) OVER (ORDER BY invoice_date), 1)),
        max(invoice_date) OVER ()
    )"""
    exploded_sketches = (
        daily_sketches.selectExpr("*", f"{end_date_expr} AS reach")
        .selectExpr("*", "explode(sequence(invoice_date, reach)) AS order_date")
        .selectExpr("order_date", "datediff(order_date, invoice_date) AS age", "sketch")
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL), true))"
        f" AS buyers_{days}d"
        for days in ROLLING_WINDOW_DAYS
    )
    return exploded_sketches.groupBy("order_date").agg(*to_columns(*estimate_exprs))
