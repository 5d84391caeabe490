"""Reports on sales, products, customers, cancellations and baskets."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import (
    baskets,
    cancellations,
    customers,
    descriptions,
    products,
    sales,
)
from tillflow.plans import orders
from tillflow.sources.dataset import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_events")


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, units and amount per completed invoice, counting duplicates once."""
    return orders.compute_invoice_totals(
        read_table(spark, folder, "order_info"),
        read_table(spark, folder, "order_detail"),
    )


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and sales by weekday and hour, ranked by invoice count."""
    return sales.peak_hours(_raw(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by month and country, with all subtotals and the grand total."""
    return sales.rollup(_raw(spark, folder))


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return net sales per calendar day, with moving average, weekly change and month to date."""
    return sales.daily_trend(_raw(spark, folder))


def new_and_returning_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily order sales by new customers, returning customers and guests."""
    return sales.sales_by_buyer_type(_raw(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice value per month."""
    return sales.order_value_quantiles(_raw(spark, folder))


def product_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest price alongside the maximum price the dimension reports."""
    return products.latest_prices(_raw(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective periods of each product's typical price."""
    return products.price_history(_raw(spark, folder))


def product_sales_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a product's unit sales far exceeded its trailing four-week baseline."""
    return products.sales_spikes(_raw(spark, folder))


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten products by net sales, with their previous month's rank."""
    return products.top_by_month(_raw(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of order sales."""
    return products.abc_classes(_raw(spark, folder))


def product_cancel_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's unit cancellation rate alongside its category's rate."""
    return products.cancel_rates(_raw(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products on at least 0.25% of all order lines, with approximate counts."""
    return products.frequent_products(_raw(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group product codes by shared descriptions to identify renamed or relisted products."""
    return products.families(_raw(spark, folder))


def parse_product_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each product description into a cleaned name, colour, material, size and pack."""
    return descriptions.parse_descriptions(_raw(spark, folder))


def cumulative_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each day, the share of customers to date with at least two orders."""
    return customers.cumulative_repeat_rate(_raw(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(_raw(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who bought in each later month."""
    return customers.cohort_retention(_raw(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time between purchases per repeat customer and flag overdue customers."""
    return customers.repurchase_intervals(_raw(spark, folder))


def approx_rolling_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for each day."""
    return customers.rolling_distinct_buyers(_raw(spark, folder))


def match_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each cancellation to the customer's latest prior order of the same product."""
    return cancellations.match_cancellations(_raw(spark, folder))


def net_order_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net units per order, applying cancellations to the oldest orders first (FIFO)."""
    return cancellations.net_quantities(_raw(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least five baskets, with confidence and lift."""
    return baskets.pair_affinity(_raw(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets with a minimum support of 0.5% of baskets."""
    return baskets.frequent_itemsets(_raw(spark, folder))


def product_anchor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return baskets.product_pagerank(_raw(spark, folder))


def approx_similar_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoice pairs with near-identical products: duplicate submissions or standing orders."""
    return baskets.similar_invoices(_raw(spark, folder))
