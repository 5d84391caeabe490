"""Product pricing, sales metrics and product families.

Per-product windows run over daily aggregates, so partition size is bounded by the date range.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.functions.measures import (
    AMOUNT_CENTS,
    IS_CANCEL,
    IS_ORDER,
    NET_CENTS,
    ABS_QUANTITY,
    cents_to_decimal,
)
from tillflow.operators.components import connected_components
from tillflow.operators.joins import join_null_safe, lookup_join, semi_join
from tillflow.operators.rows import first_per_key, top_n_per_key
from tillflow.operators.running import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_running_aggregates,
)
from tillflow.plans.dimensions import product_dimension
from tillflow.plans.filters import filter_orders, filter_orders_and_cancels
from tillflow.session import materialize, get_shuffle_partitions

BASELINE_DAYS = 28
MIN_SELLING_DAYS = 4
SPIKE_STDDEV_THRESHOLD = 4

# Upper bound of each ABC class, as a cumulative percentage of total sales.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

# With this many counters, the sketch error is below 0.04% of the total line count.
SKETCH_COUNTERS = 10_000

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def latest_prices(raw: DataFrame) -> DataFrame:
    """Return the latest and highest order price for each product."""
    products = (
        filter_orders(raw, "stock_code", "unit_price", "invoice_timestamp")
        .groupBy("stock_code")
        .agg(
            *to_columns(
                "max(struct(invoice_timestamp, event_id, unit_price)) AS latest",
                "max(unit_price) AS highest_price",
            )
        )
    )
    return products.selectExpr(
        "stock_code",
        "latest.unit_price AS latest_price",
        "latest.invoice_timestamp AS priced_at",
        "highest_price",
    )


def price_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily price."""
    price_counts = (
        filter_orders(raw, "stock_code", "invoice_date")
        .filter("unit_price > 0")
        .groupBy("stock_code", "invoice_date", "unit_price")
        .count()
    )
    modal_prices = first_per_key(
        price_counts, ["stock_code", "invoice_date"], ["-count", "unit_price"]
    )
    product_window = "OVER (PARTITION BY stock_code ORDER BY invoice_date)"
    price_changes = modal_prices.selectExpr(
        "stock_code",
        "invoice_date",
        "unit_price",
        f"lag(unit_price) {product_window} AS previous_price",
        f"row_number() {product_window} AS day_no",
        "count(*) OVER (PARTITION BY stock_code) AS days",
    ).filter("NOT unit_price <=> previous_price")
    return price_changes.selectExpr(
        "stock_code",
        "invoice_date AS valid_from",
        f"lead(invoice_date) {product_window} AS valid_to",
        "unit_price",
        f"coalesce(lead(day_no) {product_window}, days + 1) - day_no AS selling_days",
    )


def sales_spikes(raw: DataFrame) -> DataFrame:
    """Find days when a product's units sold have a z-score above 4 against the prior 28 days."""
    daily_units = (
        filter_orders(raw, "stock_code", "invoice_date")
        .filter("quantity > 0")
        .groupBy("stock_code", "invoice_date")
        .agg(*to_columns("sum(quantity) AS units"))
        .selectExpr("*", "CAST(units AS decimal(18,0)) * units AS square")
    )
    baseline_window = (
        "OVER (PARTITION BY stock_code ORDER BY unix_date(invoice_date)"
        f" RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    baseline_stats = daily_units.selectExpr(
        "*",
        f"count(*) {baseline_window} AS selling_days",
        f"CAST(sum(units) {baseline_window} AS decimal(18,0)) AS total",
        f"sum(square) {baseline_window} AS squares",
    ).filter(f"selling_days >= {MIN_SELLING_DAYS}")
    # Scale by the number of days so that excess and variance are integers and compare exactly.
    scaled_stats = baseline_stats.selectExpr(
        "*",
        f"{BASELINE_DAYS} * units - total AS excess",
        f"{BASELINE_DAYS} * squares - total * total AS variance",
    )
    return scaled_stats.filter(
        f"variance > 0 AND excess > 0 AND excess * excess > {SPIKE_STDDEV_THRESHOLD**2} * variance"
    ).selectExpr(
        "stock_code",
        "invoice_date AS order_date",
        "units",
        f"CAST(total AS double) / {BASELINE_DAYS} AS baseline_mean",
        f"sqrt(variance) / {BASELINE_DAYS} AS baseline_stddev",
        "CAST(excess AS double) / sqrt(variance) AS z_score",
    )


def top_by_month(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top products by net sales, with their name and previous month's rank."""
    monthly_sales = materialize(
        filter_orders_and_cancels(raw, "invoice_date", "stock_code")
        .groupBy(
            *to_columns("trunc(invoice_date, 'month') AS order_month"), "stock_code"
        )
        .agg(*to_columns(f"sum({NET_CENTS}) AS cents"))
    )
    # At most ``top_n`` rows per month. Materialize them so Spark has an accurate size estimate.
    top_products = materialize(
        top_n_per_key(monthly_sales, ["order_month"], "cents DESC, stock_code", top_n)
    )

    # Compute the previous rank only for the top products. This avoids ranking a whole month
    # and keeps the broadcast side no larger than ``top_products``.
    previous_month = monthly_sales.selectExpr(
        "add_months(order_month, 1) AS order_month",
        "stock_code",
        "struct(-cents AS rank_key, stock_code) AS standing",
    )
    top_rank_keys = semi_join(previous_month, top_products, "order_month", "stock_code")
    all_rank_keys = previous_month.selectExpr("order_month", "standing AS rival")
    previous_ranks = (
        all_rank_keys.join(F.broadcast(top_rank_keys), "order_month")
        .groupBy("order_month", "stock_code")
        .agg(*to_columns("CAST(count_if(rival <= standing) AS int) AS previous_place"))
    )
    product_names = product_dimension(semi_join(raw, top_products, "stock_code"))
    return (
        top_products.join(previous_ranks, ["order_month", "stock_code"], "left")
        .join(product_names, "stock_code", "left")
        .selectExpr(
            "order_month",
            "place",
            "stock_code",
            "product_name",
            f"{cents_to_decimal('cents')} AS net_amount",
            "previous_place",
        )
    )


def abc_classes(raw: DataFrame) -> DataFrame:
    """Rank products by sales and assign ABC classes by the share of higher-ranked products."""
    product_sales = (
        filter_orders(raw, "invoice_date", "stock_code")
        .groupBy("stock_code")
        .agg(*to_columns(f"sum({AMOUNT_CENTS}) AS cents"))
    )
    ranked = with_running_aggregates(
        with_range_chunks(product_sales, ["-cents", "stock_code"]),
        [],
        CHUNK_COLUMN,
        "cents DESC, stock_code",
        sums={"place": "1", "reached": "cents"},
        totals={"total": "cents"},
    )
    preceding_sales = "CAST(reached - cents AS decimal(20,0))"
    total_sales = "CAST(total AS decimal(20,0))"
    return ranked.selectExpr(
        "stock_code",
        f"{cents_to_decimal('cents')} AS sales_amount",
        "place",
        "try_divide(reached, total) AS cumulative_share",
        f"""CASE
            WHEN {preceding_sales} * 100 < {total_sales} * {CLASS_A_PERCENT} THEN 'A'
            WHEN {preceding_sales} * 100 < {total_sales} * {CLASS_B_PERCENT} THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def cancel_rates(raw: DataFrame) -> DataFrame:
    """Compute the ratio of cancelled to ordered units for each product variant and its category."""
    product_rates = (
        filter_orders_and_cancels(raw, "invoice_date", "stock_code")
        .groupBy("stock_code", "category")
        .agg(
            *to_columns(
                f"coalesce(sum(if({IS_ORDER}, {ABS_QUANTITY}, 0)), 0) AS ordered_units",
                f"coalesce(sum(if({IS_CANCEL}, {ABS_QUANTITY}, 0)), 0) AS cancelled_units",
            )
        )
        .selectExpr("*", "try_divide(cancelled_units, ordered_units) AS cancel_ratio")
    )
    category_rates = product_rates.groupBy("category").agg(
        *to_columns(
            "try_divide(sum(cancelled_units), sum(ordered_units)) AS category_ratio"
        )
    )
    return join_null_safe(product_rates, category_rates, ["category"], "inner")


def frequent_products(raw: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Estimate which products appear on at least ``min_share`` of all order lines.

    Each task builds a fixed-size top-k sketch, merged in two stages to limit fan-in per task.
    """
    num_counters = max(SKETCH_COUNTERS, int(10 / min_share))
    num_merge_groups = math.isqrt(get_shuffle_partitions(raw.sparkSession))
    top_k = (
        filter_orders(raw, "stock_code")
        .selectExpr(
            "stock_code", f"spark_partition_id() % {num_merge_groups} AS merger"
        )
        .groupBy("merger")
        .agg(
            *to_columns(
                f"approx_top_k_accumulate(stock_code, {num_counters}) AS part",
                "count(*) AS n",
            )
        )
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(
            *to_columns(
                f"approx_top_k_combine(part, {num_counters}) AS whole",
                "sum(n) AS total_lines",
            )
        )
        .selectExpr(
            f"approx_top_k_estimate(whole, {int(2 / min_share)}) AS leaders",
            "total_lines",
        )
    )
    estimates = top_k.selectExpr(
        "inline(leaders) AS (stock_code, line_estimate)", "total_lines"
    )
    return estimates.filter(F.col("line_estimate") >= F.col("total_lines") * min_share)


def families(raw: DataFrame) -> DataFrame:
    """Group stock codes into connected components by shared description, keyed by minimum code."""
    name_expr = f"translate(btrim(description, ' \\t'), '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}')"
    descriptions = (
        filter_orders(raw, "stock_code")
        .filter("unit_price > 0")
        .select("stock_code", "description")
    )
    product_names = materialize(
        descriptions.distinct().selectExpr(
            "stock_code", f"nullif({name_expr}, '') AS name"
        )
    )
    # Linking each code to the minimum code for its name gives the same components as all pairs.
    min_codes = (
        product_names.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(*to_columns("min(stock_code) AS hub"))
    )
    components = connected_components(
        lookup_join(product_names, min_codes, "name").select("stock_code", "hub")
    )

    family_members = (
        product_names.select("stock_code")
        .distinct()
        .join(components.toDF("stock_code", "root"), "stock_code", "left")
        .selectExpr("stock_code", "coalesce(root, stock_code) AS family_code")
    )
    non_root_counts = (
        components.groupBy("root").count().toDF("family_code", "relatives")
    )
    return lookup_join(
        family_members, non_root_counts, "family_code", how="left"
    ).selectExpr(
        "stock_code", "family_code", "coalesce(relatives, 0) + 1 AS family_size"
    )
