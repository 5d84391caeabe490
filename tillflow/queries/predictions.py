"""Machine learning queries. Those with a cutoff return actual outcomes alongside predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import (
    cancellation_risk,
    demand,
    recommendations,
    repeat_purchase,
    segments,
    unusual_invoices,
)
from tillflow.sources.dataset import read_table

DEFAULT_CUTOFF = "2025-10-01"


def predict_repeat_purchase(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering within 90 days of the cutoff.

    The result includes the actual outcome.
    """
    raw_df = read_table(spark, folder, "raw_events")
    return repeat_purchase.predict_repeat_purchase(raw_df, date.fromisoformat(cutoff))


def predict_cancellations(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff purchase's probability of cancellation within 30 days.

    The result includes the actual outcome.
    """
    raw_df = read_table(spark, folder, "raw_events")
    return cancellation_risk.predict_cancellations(raw_df, date.fromisoformat(cutoff))


def forecast_product_demand(
    spark: SparkSession, folder: str, cutoff: str = "2025-11-03"
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks from the cutoff."""
    return demand.forecast_demand(
        read_table(spark, folder, "raw_events"), date.fromisoformat(cutoff)
    )


def recommend_products(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the cutoff."""
    raw_df = read_table(spark, folder, "raw_events")
    return recommendations.recommend(raw_df, date.fromisoformat(cutoff))


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return segments.segment_customers(read_table(spark, folder, "raw_events"))


def flag_unusual_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each order invoice and flag outliers with a reason."""
    return unusual_invoices.flag_unusual_invoices(
        read_table(spark, folder, "raw_events")
    )
