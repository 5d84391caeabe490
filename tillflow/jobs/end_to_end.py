"""Run the end-to-end pipeline, from invoice lines to marts."""

import logging

from pyspark.sql import DataFrame

from tillflow.functions.events import SHIFT_YEARS
from tillflow.jobs.publish import publish
from tillflow.jobs.refresh import refresh_warehouse
from tillflow.sources.topics import Topic
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.ingest import ingest

logger = logging.getLogger(__name__)


def run_all(
    lines: DataFrame, topic: Topic, warehouse: Warehouse, shift_years: int = SHIFT_YEARS
) -> int:
    """Publish the lines, stream them into the warehouse and refresh it; return the raw row count.

    A rerun republishes the lines, but ingestion deduplicates them.
    """
    publish(lines, topic, shift_years=shift_years)
    ingest(topic.stream(), warehouse).awaitTermination()
    raw = warehouse.raw_events.read()
    row_count = raw.count()
    logger.info("the raw table has %d rows", row_count)
    refresh_warehouse(raw, warehouse)
    return row_count
