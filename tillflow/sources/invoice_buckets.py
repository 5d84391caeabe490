"""Hash-bucketed raw rows for lookups by invoice number, requiring no date filter or index."""

import zlib
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillflow.files import Location
from tillflow.schemas import RAW_EVENTS
from tillflow.session import configure
from tillflow.sources.tables import Table

DEFAULT_BUCKETS = 64

_ROW_GROUP_ROWS = 2**18
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": _ROW_GROUP_ROWS,
}


@dataclass(frozen=True)
class InvoiceBuckets(Table):
    """A raw table partitioned by hash bucket of ``invoice_no``, with files sorted by that column.

    A lookup lists only one bucket's folder. Within it, Parquet statistics, dictionaries and Bloom
    filters prune the scan to that invoice's pages. Appends add files without modifying existing
    ones, and ``jobs.compact`` compacts them as it does for any other table.
    """

    partition: ClassVar[str] = "bucket"

    buckets: int = DEFAULT_BUCKETS

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, num_buckets: int | None = None
    ) -> "InvoiceBuckets":
        """Open the table under ``root``. The bucket count is persisted on the first write."""
        stored_buckets = int(
            Location(configure(spark), f"{root}/_buckets").read_text() or 0
        )
        if stored_buckets and num_buckets and stored_buckets != num_buckets:
            raise ValueError(f"{root} has {stored_buckets} buckets, not {num_buckets}")
        resolved_buckets = stored_buckets or num_buckets or DEFAULT_BUCKETS
        return cls(
            spark,
            root.rstrip("/"),
            "raw_by_invoice",
            RAW_EVENTS,
            buckets=resolved_buckets,
        )

    def period(self) -> str:
        """Return the SQL expression for a row's bucket.

        Rows with a null ``invoice_no`` cannot be looked up and are distributed across all buckets.
        """
        return f"string(crc32(coalesce(invoice_no, event_id, '')) % {self.buckets:d})"

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket so that Spark coalesces small buckets and splits skewed ones."""
        bucketed_df = df.selectExpr("*", f"{self.period()} AS _bucket")
        return bucketed_df.hint("rebalance", "_bucket").drop("_bucket")

    def lines_of(self, *invoice_nos: str | None) -> DataFrame:
        """Return all stored rows for these invoices. Matching is exact; null matches nothing."""
        lookup_keys = sorted(set(invoice_nos) - {None})
        bucket_ids = {
            str(zlib.crc32(invoice_no.encode()) % self.buckets)
            for invoice_no in lookup_keys
        }
        return self.read(sorted(bucket_ids)).filter(
            F.col("invoice_no").isin(lookup_keys)
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        bucket_count_file = Location(self.spark, f"{self.root}/_buckets")
        if not bucket_count_file.read_text():
            bucket_count_file.write_text(f"{self.buckets:d}")
        sorted_df = df.sortWithinPartitions(self.partition, "invoice_no")
        return super()._writer(sorted_df, mode).options(**_PARQUET_OPTIONS)
