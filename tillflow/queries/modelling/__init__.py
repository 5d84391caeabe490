"""Queries that build and update dimensions and marts."""

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.functions import to_columns
from tillflow.jobs import merge
from tillflow.operators.intervals import parse_time
from tillflow.plans.filters import filter_ingested_before, filter_ingested_since
from tillflow.queries.workspace import create_empty_warehouse
from tillflow.sources.dataset import read_table
from tillflow.sources.warehouse import Warehouse

MERGE_CUTOFF = "2025-12-01 00:00:00"
NIGHTLY_RUN = "2025-12-02 00:30:00"


def _after(spark: SparkSession, folder: str, *jobs, **options) -> Warehouse:
    raw_df = read_table(spark, folder, "raw_events")
    warehouse = create_empty_warehouse(spark)
    for job in jobs:
        job(raw_df, warehouse, **options)
    return warehouse


def _merged(
    spark: SparkSession, folder: str, dimension_factory, cutoff: str
) -> DataFrame:
    raw_df = read_table(spark, folder, "raw_events")
    dimension = dimension_factory(create_empty_warehouse(spark))
    dimension.rebuild(filter_ingested_before(raw_df, parse_time(cutoff)))
    return dimension.merge(filter_ingested_since(raw_df, parse_time(cutoff)))


def merge_dim_customer(
    spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF
) -> DataFrame:
    """Build the customer dimension as of the cutoff, merge later rows and return the changes."""
    return _merged(spark, folder, merge.IncrementalDimension.of_customers, cutoff)


def merge_dim_product(
    spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF
) -> DataFrame:
    """Build the product dimension as of the cutoff, merge later rows and return the changes."""
    return _merged(spark, folder, merge.IncrementalDimension.of_products, cutoff)
