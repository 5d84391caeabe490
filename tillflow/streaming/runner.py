"""Helpers for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.files import Location
from tillflow.session import get_shuffle_partitions
from tillflow.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], None]

# The state store holds only hourly or 15-minute aggregates, so a few partitions are enough.
STATE_PARTITIONS = 8


def guard_against_rewrite(
    source: Table, checkpoint_dir: str, handler: BatchHandler
) -> BatchHandler:
    """Wrap a batch handler so it fails if the source table was rewritten after the stream began.

    A rewrite redelivers the table's rows, which the stream would double-count.
    """
    generation_file = Location(source.spark, f"{checkpoint_dir}/source_generation")

    def guarded_handler(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            generation_file.write_text(source.generation())
        elif generation_file.read_text() != source.generation():
            raise RuntimeError(
                f"{source.path} was rewritten since the stream in {checkpoint_dir} began; "
                "start it afresh, with new tables and progress"
            )
        handler(batch_df, batch_id)

    return guarded_handler


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to and resumes from ``checkpoint_dir``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def start_aggregation_stream(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a streaming aggregation whose state grows with the time range, not the data volume.

    A query takes its number of state stores from the session's shuffle partitions at startup.
    The setting is capped temporarily, since a large cluster would otherwise commit thousands of
    empty state stores in every batch.
    """
    spark = aggregated_df.sparkSession
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(
        "spark.sql.shuffle.partitions", min(original_partitions, STATE_PARTITIONS)
    )
    try:
        return start_stream(aggregated_df, handler, checkpoint_dir, every, output_mode)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
