"""Warehouse tables for a single shop, stored under one root directory."""

from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.files import Location
from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join
from tillflow.plans.orders import get_invoice_lines
from tillflow.session import run_concurrently, configure, create_scratch_folder
from tillflow.sources.invoice_index import InvoiceIndex
from tillflow.sources.tables import GRAIN_FORMATS, BatchLog, Table


class Warehouse:
    """Raw events, completed orders, dimensions and marts.

    The large tables are partitioned by ``grain``, which defaults to day. The grain is persisted
    when the warehouse is created.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.grain = self._settle_grain(grain)

        self.raw_events = self.table(
            "raw_events", schemas.RAW_EVENTS, "invoice_timestamp"
        )
        self.order_info = self.table(
            "order_info", schemas.ORDER_INFO, "invoice_timestamp"
        )
        # Details have no timestamp column. They are partitioned by their invoice's timestamp so
        # that deleting an interval rewrites only a few partitions.
        self.order_detail = self.table(
            "order_detail", schemas.ORDER_DETAIL, "invoice_timestamp"
        )
        self.dim_customer = self.table("dim_customer", schemas.DIM_CUSTOMER)
        self.dim_product = self.table("dim_product", schemas.DIM_PRODUCT)
        self.mart_daily_orders = self.table(
            "mart_daily_orders", schemas.MART_DAILY_ORDERS
        )
        self.mart_product_sales = self.table(
            "mart_product_sales", schemas.MART_PRODUCT_SALES, "order_date"
        )
        self.mart_customer_repeat = self.table(
            "mart_customer_repeat", schemas.MART_CUSTOMER_REPEAT
        )
        self.mart_customer_product = self.table(
            "mart_customer_product", schemas.MART_CUSTOMER_PRODUCT
        )
        self.index = InvoiceIndex(self.raw_events, self.order_info, self.order_detail)

    @classmethod
    def temporary(cls, spark: SparkSession, grain: str) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), grain)

    def announced(self) -> "Warehouse":
        """Return a copy for writers that add their raw rows to :attr:`index` before writing."""
        warehouse = copy(self)
        for table in (self.raw_events, self.order_info, self.order_detail):
            setattr(warehouse, table.name, replace(table, announced=True))
        return warehouse

    def lines_of(self, invoice_no: str) -> DataFrame:
        """Return the raw rows of one invoice, pruning partitions if the index is current."""
        lookup_df = self.spark.range(1).select(F.lit(invoice_no).alias("invoice_no"))
        partitions = (
            self.index.periods_of(lookup_df) if self.index.is_current() else None
        )
        return get_invoice_lines(self.raw_events.read(partitions), invoice_no)

    def stored_tables(self) -> dict[str, Table]:
        """Return the warehouse's tables, keyed by name."""
        return {
            table.name: table
            for table in vars(self).values()
            if isinstance(table, Table)
        }

    def table(
        self, name: str, schema: schemas.Schema, dated_by: str | None = None
    ) -> Table:
        return Table(self.spark, self.root, name, schema, dated_by, self.grain)

    def batch_log(self, name: str, schema: schemas.Schema) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{name}", schema)

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/progress/{stream_name}"

    def zones_folder(self) -> str:
        """Return the zone map location for the invoice files reloaded into this warehouse."""
        return f"{self.root}/source_zones"

    def import_tables(
        self, raw_df: DataFrame, headers_df: DataFrame, details_df: DataFrame
    ) -> None:
        """Overwrite the raw and order tables with unmodified copies of external tables."""
        run_concurrently(
            self.spark,
            lambda: self.raw_events.replace(raw_df, in_time_order=True),
            lambda: self.import_orders(headers_df, details_df),
        )
        self.index.make_current()

    def import_orders(self, headers_df: DataFrame, details_df: DataFrame) -> None:
        timestamps_df = headers_df.groupBy("invoice_no").agg(
            *to_columns("min(invoice_timestamp) AS invoice_timestamp")
        )
        run_concurrently(
            self.spark,
            lambda: self.order_info.replace(headers_df),
            lambda: self.order_detail.replace(
                lookup_join(details_df, timestamps_df, "invoice_no", how="left")
            ),
        )

    def _settle_grain(self, requested_grain: str | None) -> str:
        grain_file = Location(self.spark, f"{self.root}/_grain")
        stored_grain = grain_file.read_text()
        if stored_grain and requested_grain and stored_grain != requested_grain:
            raise ValueError(
                f"{self.root} is partitioned by {stored_grain}, not by {requested_grain}"
            )
        grain = stored_grain or requested_grain or "day"
        if grain not in GRAIN_FORMATS:
            raise ValueError(
                f"the grain must be one of {sorted(GRAIN_FORMATS)}, got {grain!r}"
            )
        if not stored_grain:
            grain_file.write_text(grain)
        return grain
