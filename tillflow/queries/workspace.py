"""Temporary warehouses and topics for queries that write data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.intervals import Interval
from tillflow.session import create_scratch_folder
from tillflow.sources.dataset import read_table
from tillflow.sources.topics import MessageFolder
from tillflow.sources.warehouse import Warehouse
from tillflow.sources.zone_map import InvoiceFiles

STORED_TABLES = ("raw_events", "order_info", "order_detail")

# Monthly partitions suit small datasets. Set this to "day" for large ones.
GRAIN_SETTING = "spark.tillflow.grain"
DEFAULT_GRAIN = "month"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark, spark.conf.get(GRAIN_SETTING, DEFAULT_GRAIN))


def copy_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse with writable copies of the folder's raw and order tables."""
    warehouse = create_empty_warehouse(spark)
    warehouse.import_tables(
        *(read_table(spark, folder, name) for name in STORED_TABLES)
    )
    return warehouse


def lines_near(
    spark: SparkSession, folder: str, interval: Interval | None
) -> DataFrame:
    """Build a zone map and read only the invoice file ranges that may overlap the interval."""
    zone_map_folder = create_scratch_folder(spark, "zones")
    return InvoiceFiles(
        spark, f"{folder}/invoice_lines.parquet", f"{zone_map_folder}/map"
    ).lines(interval)


def create_empty_topic(spark: SparkSession) -> MessageFolder:
    return MessageFolder(spark, create_scratch_folder(spark, "topic"))


def replay_topic(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Replay the folder's archived messages in arrival order, yielding a stream per delivery.

    Messages are split into two deliveries so that every run stops and resumes its stream.
    """
    return create_empty_topic(spark).replay(
        read_table(spark, folder, "event_messages"), deliveries=2
    )
