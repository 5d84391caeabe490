"""A durable, byte-for-byte archive of the topic that can be replayed in its place."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import EVENT_MESSAGES
from tillflow.sources.tables import BATCH_COLUMN, scan, create_writer
from tillflow.streaming.runner import start_stream

ARCHIVE_DATE_COLUMN = "archive_date"


@dataclass(frozen=True)
class TopicArchive:
    """Archived messages, partitioned by broker timestamp date and then by batch id."""

    spark: SparkSession
    path: str

    def follow(
        self,
        messages_df: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Archive a stream of messages. A retried batch overwrites its own partitions."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            archive_df = batch_df.selectExpr(
                *EVENT_MESSAGES,
                f"to_date(msg_time) AS {ARCHIVE_DATE_COLUMN}",
                f"{batch_id:d}L AS {BATCH_COLUMN}",
            )
            writer = create_writer(archive_df, "overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(ARCHIVE_DATE_COLUMN, BATCH_COLUMN).parquet(self.path)

        return start_stream(
            messages_df, process_batch, checkpoint_dir, trigger_interval
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Read messages with their ``archive_date``. If ``day`` is given, scan only its partition.

        ``MessageFolder.replay`` feeds them to the streaming jobs in arrival order.
        """
        schema = EVENT_MESSAGES | {ARCHIVE_DATE_COLUMN: "date", BATCH_COLUMN: "bigint"}
        archive_df = scan(
            self.spark,
            self.path,
            schema,
            day and [f"{ARCHIVE_DATE_COLUMN}={day.isoformat()}"],
        )
        return archive_df.select(*EVENT_MESSAGES, ARCHIVE_DATE_COLUMN)
