"""Rebuild the order tables from the raw table and quarantine rows with no matching raw line."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, all_not_null
from tillflow.operators.joins import anti_join, semi_join, with_bloom_flag
from tillflow.operators.selections import KeySelection
from tillflow.plans.events import deduplicate_by_ingest_order
from tillflow.plans.orders import build_order_details, build_order_headers
from tillflow.schemas import ORDER_DETAIL, ORDER_INFO, RAW_EVENTS
from tillflow.session import run_concurrently, materialize, limit_split_size
from tillflow.sources.tables import Table
from tillflow.sources.warehouse import Warehouse

# Columns needed to pick an event's earliest row when its duplicates belong to different invoices.
_DEDUP_COLUMNS = ("event_id", "event_type", "invoice_no", "ingested_at")


def get_header_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("order_info_quarantine", ORDER_INFO)


def get_detail_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("order_detail_quarantine", ORDER_DETAIL)


def repair_orders(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild each invoice in the order tables with one header and one detail per raw event.

    Orphaned headers and details are quarantined first, and each table is then replaced in a single
    step, so an interrupted run is safe to retry. Returns ``details_added`` and
    ``details_set_aside`` counts per invoice.
    """
    headers = warehouse.order_info.read()
    details = warehouse.order_detail.read()
    with limit_split_size(warehouse.spark):
        all_keys = headers.select("invoice_no").union(details.select("invoice_no"))
        invoice_keys = materialize(all_keys.distinct())
        lines = materialize(_get_deduplicated_lines(raw, invoice_keys))
        unmatched = materialize(_find_unmatched_events(details, lines))
        change_counts = (
            invoice_keys.selectExpr("invoice_no", "0 AS added", "0 AS set_aside")
            .unionByName(unmatched.drop("event_id"))
            .groupBy("invoice_no")
            .agg(
                *to_columns(
                    "sum(added) AS details_added", "sum(set_aside) AS details_set_aside"
                )
            )
        )
        orphan_keys = KeySelection(
            unmatched.filter("set_aside > 0").select("invoice_no", "event_id")
        )
        orphan_headers = anti_join(
            headers, lines.select("invoice_no").distinct(), "invoice_no"
        )
        report, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(change_counts),
            lambda: _append_to_quarantine(
                get_header_quarantine_table(warehouse), orphan_headers
            ),
            lambda: _append_to_quarantine(
                get_detail_quarantine_table(warehouse), orphan_keys.inside(details)
            ),
        )
        warehouse.order_info.replace(build_order_headers(lines))
        warehouse.order_detail.replace(build_order_details(lines, may_repeat=False))
    return report


def _get_deduplicated_lines(raw: DataFrame, invoice_keys: DataFrame) -> DataFrame:
    """Return each event's earliest ingested row, if its invoice is in ``invoice_keys``.

    Rows of other invoices matter only because they may be the earliest row of their event. They
    are shuffled with just the deduplication columns populated and dropped before the join.
    """
    select_exprs = (
        name if name in _DEDUP_COLUMNS else f"if(wanted, {name}, NULL) AS {name}"
        for name in RAW_EVENTS
        if name in (*_DEDUP_COLUMNS, *ORDER_INFO, *ORDER_DETAIL)
    )
    flagged = with_bloom_flag(raw, invoice_keys, "invoice_no", "wanted").selectExpr(
        *select_exprs, "wanted"
    )
    deduped = (
        deduplicate_by_ingest_order(flagged, "event_id")
        .filter("wanted")
        .drop("wanted", "copies", "ingested_at")
    )
    return semi_join(deduped, invoice_keys, "invoice_no")


def _find_unmatched_events(details: DataFrame, lines: DataFrame) -> DataFrame:
    """Return events found only in ``lines`` (``added``) or only in ``details`` (``set_aside``)."""
    keys = ("invoice_no", "event_id")
    return (
        details.selectExpr(*keys, "false AS is_line")
        .union(lines.selectExpr(*keys, "true"))
        .groupBy(*keys)
        .agg(
            *to_columns(
                "count_if(is_line) AS added", "count_if(NOT is_line) AS set_aside"
            )
        )
        .filter(f"added = 0 OR set_aside = 0 OR NOT ({all_not_null(*keys)})")
    )


def _append_to_quarantine(quarantine: Table, df: DataFrame) -> None:
    """Append rows idempotently: keep duplicates, but skip rows written by an earlier attempt."""
    quarantine.replace(quarantine.read().union(df.exceptAll(quarantine.read())))
