"""Invoice files with a zone map for data skipping, so an hourly job need not parse every file.

Dates are strings in several formats, so neither CSV nor Parquet statistics can identify the files
that contain a given hour. The zone map records the hours in each file and the offset range of each
hour's lines. Storing individual hours rather than min/max timestamps prevents a single outlier
date from making a file match every hour in between.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.files import FILE_COLUMNS, list_files, readable_path
from tillflow.functions import to_columns
from tillflow.functions.events import SHIFT_YEARS, add_years
from tillflow.functions.parsing import read_file_time
from tillflow.operators.intervals import (
    AnyInterval,
    Interval,
    parse_requested_intervals,
)
from tillflow.operators.selections import Selection
from tillflow.schemas import INVOICE_LINES, to_ddl
from tillflow.session import configure
from tillflow.sources import csv_files
from tillflow.sources.tables import create_empty_df, scan, create_writer

# One row per file, so that each file is indexed atomically.
_ZONE_MAP_SCHEMA = FILE_COLUMNS | {
    "zones": "array<struct<hour: timestamp, low: bigint, high: bigint>>"
}


@dataclass(frozen=True)
class InvoiceFiles:
    """Invoice lines in a CSV file, CSV directory or ``.parquet`` table, with an optional zone map.

    ``zones`` is the zone map path. A file is indexed on the first interval query, and again if its
    size or modification time changes. Without ``zones``, no map is kept and every file is read.
    """

    spark: SparkSession
    path: str
    zones: str | None = None
    multiline: bool = False

    def __post_init__(self):
        configure(self.spark)

    def lines(
        self, interval: Interval | None = None, shift_years: int = SHIFT_YEARS
    ) -> DataFrame:
        """Read all lines, or a superset of those whose shifted timestamp is in ``interval``."""
        if interval is None or self.zones is None:
            return self._placed([self.path]).select(*INVOICE_LINES)
        start = interval.start.replace(minute=0, second=0, microsecond=0)
        return self._in_hours(Interval(start, interval.end), shift_years)

    def requested_lines(
        self, requests_df: DataFrame, shift_years: int = SHIFT_YEARS
    ) -> DataFrame:
        """Read a superset of the lines whose shifted timestamp is covered by any reload request."""
        if self.zones is None:
            return self.lines()
        valid_df = parse_requested_intervals(requests_df).filter(
            "interval_start < interval_end"
        )
        hour_aligned_df = valid_df.withColumn(
            "interval_start", F.date_trunc("hour", "interval_start")
        )
        return self._in_hours(AnyInterval.of(hour_aligned_df), shift_years)

    def _in_hours(self, hour_filter: Selection, shift_years: int) -> DataFrame:
        """Read the offset ranges of the hours whose shifted start matches ``hour_filter``."""
        shifted_hour_expr = f"{add_years('hour', shift_years)} AS invoice_timestamp"
        offset_ranges = (
            hour_filter.inside(self.zone_map().selectExpr("*", shifted_hour_expr))
            .groupBy("file_path")
            .agg(*to_columns("min(low)", "max(high)"))
            .collect()
        )
        if not offset_ranges:
            return create_empty_df(self.spark, INVOICE_LINES)
        paths, start_offsets, end_offsets = zip(*offset_ranges)
        lines_df = self._placed(list(map(readable_path, paths)))
        return lines_df.filter(
            f"high >= {min(start_offsets)} AND low <= {max(end_offsets)}"
        ).select(*INVOICE_LINES)

    def zone_map(self) -> DataFrame:
        """Index new files and return each file's unshifted hours with ``low``/``high`` offsets."""
        files_df = list_files(self.spark, self.path)
        join_keys = list(FILE_COLUMNS)
        unindexed_df = files_df.join(
            scan(self.spark, self.zones, _ZONE_MAP_SCHEMA), join_keys, "left_anti"
        )
        # Safe to collect: one path per file, which Spark's own file listing already holds.
        if paths := [readable_path(row.file_path) for row in unindexed_df.collect()]:
            hour_expr = f"date_trunc('hour', {read_file_time('invoice_date')}) AS hour"
            zones_df = (
                self._placed(paths)
                .groupBy("file_path", *to_columns(hour_expr))
                .agg(*to_columns("min(low) AS low", "max(high) AS high"))
                .groupBy("file_path")
                .agg(*to_columns("collect_list(struct(hour, low, high)) AS zones"))
            )
            create_writer(
                unindexed_df.join(zones_df, "file_path", "left"), "append"
            ).parquet(self.zones)
        current_df = scan(self.spark, self.zones, _ZONE_MAP_SCHEMA).join(
            files_df, join_keys, "left_semi"
        )
        return current_df.selectExpr("file_path", "inline(zones)")

    def _placed(self, paths: list[str]) -> DataFrame:
        """Read lines with their file path and ``low``/``high`` offsets.

        For Parquet the offset is the line number, which enables page skipping. For CSV it is the
        byte range of the line's input split, so other splits are skipped without being parsed.
        """
        if self.path.rstrip("/").endswith(".parquet"):
            lines_df = self.spark.read.schema(to_ddl(INVOICE_LINES)).parquet(*paths)
            return lines_df.selectExpr(
                "*", "_metadata.file_path", "line_no AS low", "line_no AS high"
            )
        return csv_files.read_invoice_lines(
            self.spark, paths, self.multiline
        ).selectExpr(
            "*",
            "line_no.file_path",
            "line_no.file_block_start AS low",
            "line_no.file_block_start + line_no.file_block_length AS high",
        )
