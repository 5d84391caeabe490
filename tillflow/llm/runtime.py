"""Shared Spark utilities for the corpus operators: checkpointing, row keys and Arrow UDFs."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.files import Location
from tillflow.session import configure, materialize, create_scratch_folder

# Size of an Arrow batch sent to a Python worker, and of each slice that vectorized code processes.
BATCH_BYTES = 8 * 2**20
SLICE_BYTES = 2**19

# Identifies rows even if ids are null or duplicated. Rows with equal id and text are one document.
DOCUMENT_KEY = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: long, text_hash: long>)"
)

_SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files used to compute it."""
    conf = configure(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG)
    conf.set(_SHUFFLE_CLEANUP_CONFIG, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG, previous_value)


def let(value: str, name: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluated once even in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(text: str) -> str:
    """Escape and quote a library-defined constant as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended if it collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the ``row`` struct with the smallest hash per ``key``, regardless of input order."""
    return df.groupBy("key").agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the Python workers and limit the Arrow batch size."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        _ship_library(spark)
        _prepared_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if (
        not package_dir.is_dir()
    ):  # imported from an archive that spark-submit already distributed
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.write(source_file, source_file.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    Location(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``slice_bytes`` bytes, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in zip(boundaries, boundaries[1:]))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    slice_bytes: int | None = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF. Its first argument must be the text column."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        if slice_bytes is None:
            return func(*columns)
        slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    # Nondeterministic, so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the ``fields`` of a struct as top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
