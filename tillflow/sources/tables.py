"""Parquet tables whose writes can be retried after a failure.

Existing rows are modified only through Spark's dynamic partition overwrite, which writes the new
rows once to a staging directory and renames each partition into place after all tasks succeed. A
failed write therefore leaves the table unchanged, and a successful one leaves no extra copy.

A job that modifies existing rows must be the table's only writer while it runs.
"""

import logging
import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.files import Location
from tillflow.operators.intervals import Interval
from tillflow.operators.selections import Selection, KeySelection
from tillflow.schemas import Schema, to_ddl
from tillflow.session import MAX_SPLIT_BYTES, cached

logger = logging.getLogger(__name__)

PERIOD, UNDATED = "period", "undated"
BATCH_COLUMN = "batch"

# Partition value for tables that are not partitioned by date.
SINGLE_PARTITION = "all"

# Partition value formats for each grain, as (Spark pattern, Python strftime pattern).
GRAIN_FORMATS = {"day": ("yyyy-MM-dd", "%Y-%m-%d"), "month": ("yyyy-MM", "%Y-%m")}

# Salt buckets per partition on write. Spark splits large buckets further and coalesces small ones.
_SALT_BUCKETS = 4

# Partitions to read: those in an interval plus the undated one, an explicit list, or all (None).
PartitionFilter = Interval | list[str] | None


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def scan(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partition_dirs: Iterable[str] | None = None,
) -> DataFrame:
    """Read Parquet from a path or selected partition directories. Missing paths read as empty."""
    paths = (
        [path]
        if partition_dirs is None
        else [f"{path}/{partition_dir}" for partition_dir in partition_dirs]
    )
    if paths := [
        candidate for candidate in paths if Location(spark, candidate).exists()
    ]:
        return (
            spark.read.schema(to_ddl(schema)).option("basePath", path).parquet(*paths)
        )
    return create_empty_df(spark, schema)


def create_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    options = {
        "partitionOverwriteMode": "static",
        # With a shared attempt id, a write would also commit leftover output from a killed job.
        "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # Cap the row group size, since a scan cannot split a row group however large the file is.
        "parquet.block.size": MAX_SPLIT_BYTES,
    }
    return df.write.mode(mode).options(**options)


def _build_cast_exprs(schema: Schema) -> list[str]:
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]


@dataclass(frozen=True)
class Table:
    """A table at ``<root>/<name>``, which reads as empty until it is first written.

    If ``dated_by`` names a timestamp or date column of the input, the table is partitioned by its
    day or month, and a change rewrites only the affected partitions. Set ``announced`` when
    dependents, such as an index, are told of writes in advance; :meth:`version` is then unchanged.
    """

    partition: ClassVar[str] = PERIOD

    spark: SparkSession
    root: str
    name: str
    schema: Schema
    dated_by: str | None = None
    grain: str = "day"
    announced: bool = False

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, near: PartitionFilter = None) -> DataFrame:
        """Read the table's current rows, pruning partitions outside ``near``."""
        return self.with_periods(near).drop(self.partition)

    def with_periods(self, near: PartitionFilter = None) -> DataFrame:
        """Like :meth:`read`, with the partition column. Interrupted commits read as complete."""
        df = self._scan(self.path, near if isinstance(near, list) else None)
        for staging_dir in self._interrupted_swaps():
            staged_partitions = self._periods_in(staging_dir)
            df = df.filter(~F.col(self.partition).isin(staged_partitions)).union(
                self._scan(staging_dir, staged_partitions)
            )
        return self.within(df, near)

    def within(self, df: DataFrame, near: PartitionFilter) -> DataFrame:
        """Apply the partition filter ``near`` to a DataFrame with this table's partition column."""
        if near is None or self.period() == f"'{SINGLE_PARTITION}'":
            return df
        partition_col = F.col(self.partition)
        if isinstance(near, list):
            return df.filter(partition_col.isin(near))
        first, last = (
            bound.strftime(GRAIN_FORMATS[self.grain][1])
            for bound in (near.start, near.end)
        )
        return df.filter(
            partition_col.between(first, last) | (partition_col == UNDATED)
        )

    def period(self) -> str:
        """Return the SQL expression for a row's partition value."""
        if not self.dated_by:
            return f"'{SINGLE_PARTITION}'"
        return f"coalesce(date_format({self.dated_by}, '{GRAIN_FORMATS[self.grain][0]}'), '{UNDATED}')"

    def version(self) -> str:
        """Return a token that changes before every write, unless ``announced`` is set."""
        return self._note("version").read_text()

    def generation(self) -> str:
        """Return a token that changes whenever existing rows are rewritten."""
        return self._note("generation").read_text()

    def stream(self) -> DataFrame:
        """Stream rows as they are appended. Valid only until :meth:`generation` changes."""
        Location(self.spark, self.path).make_folder()
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Salt and rebalance so that small partitions get few files and skewed ones many tasks."""
        if not self.dated_by:
            return df
        salt_expr = f"pmod(hash({next(iter(self.schema))}), {_SALT_BUCKETS}) AS _salt"
        salted_df = df.selectExpr("*", f"{self.period()} AS _period", salt_expr)
        return salted_df.hint("rebalance", "_period", "_salt").drop("_period", "_salt")

    def replace(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Overwrite the table, keeping the old rows until all new rows are written.

        Set ``in_time_order`` to skip the shuffle when the input is roughly sorted by time.
        """
        self.recover()
        self.swap_in(self._laid_out(df, in_time_order), self._periods_in(self.path))

    def append(self, df: DataFrame, in_time_order: bool = False) -> set[str]:
        """Append rows and return the partitions written."""
        self.recover()
        return self._write(self._laid_out(df, in_time_order), "append")

    def upsert(self, df: DataFrame, *keys: str) -> None:
        """Insert rows, replacing existing rows that have the same key."""
        if not self.exists():
            self.append(df)
            return
        with cached(df):
            if df.count() > 0:
                self.merge(df, KeySelection(df.select(*keys)))

    def merge(
        self,
        new_df: DataFrame | None,
        to_delete: Selection,
        near: PartitionFilter = None,
    ) -> None:
        """Delete the rows matching ``to_delete`` and insert ``new_df``. Both may read this table.

        ``near`` limits the partitions searched and must cover every row to be deleted.
        """
        self.prepare_merge(new_df, to_delete, near)()

    def prepare_merge(
        self,
        new_df: DataFrame | None,
        to_delete: Selection,
        near: PartitionFilter = None,
    ) -> Callable[[], object]:
        """Find the partitions affected by a :meth:`merge` and return a callable that writes it."""
        if not self.exists():
            return lambda: new_df is None or self.append(new_df)
        if not self.dated_by:
            return lambda: self.rewrite(self._periods_in(self.path), new_df, to_delete)
        changes_df = to_delete.inside(self.with_periods(near)).selectExpr(
            self.partition, "true AS loses"
        )
        if new_df is not None:
            changes_df = changes_df.union(new_df.selectExpr(self.period(), "false"))
        has_deletes_by_partition = dict(
            changes_df.groupBy(self.partition).agg(F.max("loses")).collect()
        )
        if any(has_deletes_by_partition.values()):
            return lambda: self.rewrite(
                sorted(has_deletes_by_partition), new_df, to_delete
            )
        return lambda: has_deletes_by_partition and self.append(new_df)

    def rewrite(
        self, partitions: list[str], new_df: DataFrame | None, to_delete: Selection
    ) -> None:
        """Run a :meth:`merge` whose deletes and inserts are known to fall within ``partitions``."""
        # Retained rows are already grouped by partition, so they need no rebalancing.
        retained_df = to_delete.outside(
            self.with_periods(partitions if self.dated_by else None)
        )
        self.swap_in(
            (
                retained_df
                if new_df is None
                else retained_df.union(self._laid_out(new_df))
            ),
            partitions,
        )

    def swap_in(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``."""
        self.recover()
        if self.exists():
            self._mark("generation")
        for partition in set(partitions) - self._write(df, "overwrite"):
            partition_dir = f"{self.path}/{self.partition}={partition}"
            files = Location(self.spark, partition_dir).matching("*")
            # An already truncated partition holds only a _SUCCESS marker and one empty data file.
            if files and not (
                len(files) == 2 and any(f.endswith("/_SUCCESS") for f in files)
            ):
                create_writer(
                    create_empty_df(self.spark, self.schema), "overwrite"
                ).parquet(partition_dir)

    def recover(self) -> None:
        """Complete any commit interrupted between partition renames. Runs before each write."""
        for staging_dir in self._interrupted_swaps():
            self._write(
                self._scan(staging_dir, self._periods_in(staging_dir)), "overwrite"
            )
            Location(self.spark, f"{staging_dir}/_PUBLISHED").write_text("")
            logger.warning(
                "completed an interrupted write; %s is no longer needed", staging_dir
            )

    def _interrupted_swaps(self) -> list[str]:
        """List staging directories that were fully written but not fully moved into place."""
        table_dir = Location(self.spark, self.path)
        written, published = (
            {
                marker.rpartition("/")[0]
                for marker in table_dir.matching(f".spark-staging-*/{name}")
            }
            for name in ("_SUCCESS", "_PUBLISHED")
        )
        return sorted(written - published)

    def _write(self, df: DataFrame, mode: str) -> set[str]:
        if not self.announced:
            self._mark("version")
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(self.partition).alias("periods")
        )
        self._writer(observed_df, mode).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        return set(observation.get["periods"])

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return create_writer(df, mode).partitionBy(self.partition)

    def _laid_out(self, df: DataFrame, in_time_order: bool = False) -> DataFrame:
        clustered_df = df if in_time_order else self.gathered(df)
        return clustered_df.selectExpr(
            *_build_cast_exprs(self.schema), f"{self.period()} AS {self.partition}"
        )

    def _scan(self, path: str, partitions: list[str] | None) -> DataFrame:
        partition_dirs = (
            None
            if partitions is None
            else [f"{self.partition}={partition}" for partition in partitions]
        )
        return scan(
            self.spark, path, self.schema | {self.partition: "string"}, partition_dirs
        )

    def _periods_in(self, path: str) -> list[str]:
        partition_dirs = Location(self.spark, path).matching(f"{self.partition}=*")
        return [partition_dir.rpartition("=")[2] for partition_dir in partition_dirs]

    def _note(self, metadata_key: str) -> Location:
        return Location(self.spark, f"{self.root}/_notes/{self.name}.{metadata_key}")

    def _mark(self, metadata_key: str) -> None:
        self._note(metadata_key).write_text(secrets.token_hex(8))


@dataclass(frozen=True)
class BatchLog:
    """Streaming output partitioned by batch id. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: Schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        typed_df = df.selectExpr(*_build_cast_exprs(self.schema))
        typed_df.write.mode("overwrite").parquet(
            f"{self.path}/{BATCH_COLUMN}={batch_id}"
        )

    def read(self, batch_ids: Iterable[int | str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        partition_dirs = (
            None
            if batch_ids is None
            else [f"{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids]
        )
        return scan(
            self.spark,
            self.path,
            self.schema | {BATCH_COLUMN: "bigint"},
            partition_dirs,
        ).drop(BATCH_COLUMN)

    def of(self, batch_id: int) -> DataFrame:
        return self.read([batch_id])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was fully written."""
        return Location(
            self.spark, f"{self.path}/{BATCH_COLUMN}={batch_id}/_SUCCESS"
        ).exists()
