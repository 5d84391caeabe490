"""Session configuration, scratch storage, and materialization, caching and concurrency helpers."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.files import Location

SPARK_SETTINGS = {
    # Invoice timestamps have no time zone. UTC avoids daylight saving gaps and overlaps.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A duplicate key within one message field must not invalidate the other fields.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small cached batch, as it would if uncached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Maximum Parquet bytes per task for jobs that sort their entire input, and the row group size of
# the stored tables. Event rows are roughly 30 times larger in memory.
MAX_SPLIT_BYTES = 8 * 2**20

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_call_paths: ContextVar[list[str]] = ContextVar("folders_of_call")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to a running session."""
    for name, value in SPARK_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(name: str) -> SparkSession:
    """Build a configured session. Master, memory and parallelism are left to spark-submit."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    return configure(builder.getOrCreate())


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps input splits at :data:`MAX_SPLIT_BYTES`.

    A row group larger than the cap is still read by a single task. By default, splits grow with
    the table up to 128 MiB, which expands to gigabytes during a sort.
    """
    config_key = "spark.sql.files.maxPartitionBytes"
    java_utils = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    if java_utils.byteStringAsBytes(spark.conf.get(config_key)) <= MAX_SPLIT_BYTES:
        return nullcontext()
    return setting(spark, config_key, MAX_SPLIT_BYTES)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = f"{_get_checkpoint_dir(spark)}/tillflow-{purpose}-{uuid.uuid4().hex}"
    Location(spark, path).make_temporary_folder()
    return path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads the result.

    The result survives executor loss and later changes to the inputs. Parquet also gives
    downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    _current_call_paths.get([]).append(path)
    rows.write.parquet(f"{path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result, which must not be read again."""
    Location(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    ).remove_temporary_folder()


def run_with_cleanup(compute: Callable[..., DataFrame], *args) -> DataFrame:
    """Call ``compute`` and delete the intermediate results that it materialized.

    ``compute`` must return a :func:`materialize` result, which is retained. Operators cannot do
    this cleanup themselves because they return lazy plans that still read their intermediates.
    Results materialized before the call or by other threads are unaffected.
    """
    scratch_paths = []
    token = _current_call_paths.set(scratch_paths)
    try:
        result_df = compute(*args)
    finally:
        _current_call_paths.reset(token)
    result_path = _materialized_paths[result_df]
    for path in scratch_paths:
        location = Location(result_df.sparkSession, path)
        if path == result_path:
            _current_call_paths.get([]).append(path)
        elif location.exists():
            location.remove_temporary_folder()
    return result_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` with :func:`materialize` and delete the files on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed.

    If ``fill`` is true, populate the cache eagerly so that joins are planned from the actual size.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
