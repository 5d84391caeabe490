"""Full load of the raw and order tables, and deduplication of the raw table."""

import logging

from pyspark.sql import DataFrame

from tillflow.functions.events import SHIFT_YEARS
from tillflow.plans.events import (
    DEFAULT_RUN_ID,
    deduplicate_by_file_order,
    deduplicate_by_ingest_order,
    build_line_events,
    build_raw_rows,
)
from tillflow.plans.orders import build_order_details, build_order_headers
from tillflow.schemas import RAW_EVENTS
from tillflow.session import run_concurrently, materialize
from tillflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_file(
    lines: DataFrame,
    warehouse: Warehouse,
    run_id: str = DEFAULT_RUN_ID,
    shift_years: int = SHIFT_YEARS,
) -> int:
    """Overwrite the raw and order tables from an invoice file and return the raw row count."""
    warehouse.raw_events.replace(
        deduplicate_by_file_order(
            build_raw_rows(build_line_events(lines, shift_years), run_id)
        )
    )
    raw = warehouse.raw_events.read()
    details = build_order_details(raw, may_repeat=False)
    row_count, *_ = run_concurrently(
        warehouse.spark,
        raw.count,
        lambda: warehouse.order_info.replace(build_order_headers(raw)),
        lambda: warehouse.order_detail.replace(details, in_time_order=True),
        lambda: warehouse.index.refill(with_orders=False),
    )
    warehouse.index.confirm()
    logger.info("loaded %d raw rows", row_count)
    return row_count


def deduplicate(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw table, keeping the earliest ingested row for each event id.

    ``raw`` may be read from the table being overwritten. Returns the deduplicated rows, with the
    original row count per event id in ``copies``.
    """
    deduplicated = materialize(deduplicate_by_ingest_order(raw, "event_id")).select(
        *RAW_EVENTS, "copies"
    )
    duplicate_count, _ = run_concurrently(
        warehouse.spark,
        lambda: deduplicated.selectExpr("coalesce(sum(copies - 1), 0)").first()[0],
        lambda: warehouse.raw_events.replace(deduplicated),
    )
    logger.info("removed %d repeated raw rows", duplicate_count)
    return deduplicated
