"""Transform invoice lines into events, the ordered event log to publish, and raw table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import events as rules
from tillflow.functions import to_columns, nulls_last, parsing, all_not_null
from tillflow.operators.joins import join_null_safe
from tillflow.operators.rows import first_per_key, with_column_once
from tillflow.operators.running import with_row_number, with_running_aggregates
from tillflow.schemas import LINE_FIELDS, MESSAGE_FIELDS, RAW_EVENTS
from tillflow.session import materialize
from tillflow.sources.messages import decode

# Sort order for deduplication: when lines share an event id, the first one is kept.
FILE_ORDER = ("org_invoice_timestamp", "line_no")

DEFAULT_RUN_ID = "run_001"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the string fields of invoice lines. Invalid values become null; no rows are dropped."""
    parse_exprs = {
        "quantity": parsing.read_quantity("quantity"),
        "invoice_date": "_time",
        "unit_price": parsing.read_price("unit_price"),
        "customer_id": parsing.read_customer_id("customer_id"),
    }
    with_timestamp = with_column_once(
        lines, parsing.read_file_time("invoice_date"), "_time"
    )
    return with_timestamp.selectExpr(
        *(column for column in lines.columns if column not in LINE_FIELDS),
        *(f"{parse_exprs.get(name, name)} AS {name}" for name in LINE_FIELDS),
    )


def build_line_events(
    lines: DataFrame, shift_years: int = rules.SHIFT_YEARS
) -> DataFrame:
    """Build one event per invoice line with a valid date, shifted forward by ``shift_years``."""
    dated_lines = parse_lines(lines).filter(all_not_null("invoice_date"))
    return dated_lines.selectExpr(
        "line_no",
        f"'{rules.LINE_TAG}' AS tag",
        f"{rules.natural_event_id('invoice_no', 'stock_code')} AS event_id",
        f"{rules.event_type('invoice_no')} AS event_type",
        "invoice_no",
        f"{rules.product_code('stock_code')} AS stock_code",
        f"{rules.product_category('stock_code')} AS category",
        "description",
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        "invoice_date AS org_invoice_timestamp",
        f"{rules.add_years('invoice_date', shift_years)} AS invoice_timestamp",
    )


def build_completion_markers(
    events: DataFrame, separately: tuple[str, ...] = ()
) -> DataFrame:
    """Build a marker at the last timestamp of each run of consecutive lines of one invoice.

    Lines are ordered by timestamp and then by invoice, so every invoice ends a run at each of its
    timestamps, unless it is the last invoice at one timestamp and the first at the next. Only that
    case needs a cross-row comparison, on just one row per timestamp. ``separately`` lists the
    partition columns; runs never span partitions.
    """
    time_col = "org_invoice_timestamp"
    candidates = materialize(
        events.select(*separately, time_col, "invoice_no").distinct()
    )
    per_timestamp = candidates.groupBy(*separately, time_col).agg(
        *to_columns(
            "min(invoice_no) AS opens",
            "if(count(invoice_no) = count(*), max(invoice_no), NULL) AS closes",
        )
    )
    with_previous = with_running_aggregates(
        per_timestamp,
        separately,
        f"to_date({time_col})",
        time_col,
        maxima={"previous": f"struct({time_col}, closes AS invoice_no)"},
        include_current=False,
    )
    continued = with_previous.filter(
        "previous IS NOT NULL AND previous.invoice_no <=> opens"
    )
    run_ends = join_null_safe(
        candidates,
        continued.select("previous.*"),
        [time_col, "invoice_no"],
        "left_anti",
    )
    return run_ends.selectExpr("*", f"'{rules.MARKER_TAG}' AS tag")


def build_event_log(events: DataFrame, separately: tuple[str, ...] = ()) -> DataFrame:
    """Combine line events and completion markers into messages, numbered in publish order."""
    combined = events.unionByName(
        build_completion_markers(events, separately), allowMissingColumns=True
    )
    sort_keys = [
        "org_invoice_timestamp",
        *nulls_last("invoice_no"),
        rules.IS_MARKER,
        "line_no",
    ]
    original_timestamp = rules.format_iso_timestamp("org_invoice_timestamp")
    format_exprs = {
        "original_invoice_timestamp": f"if({rules.IS_LINE}, {original_timestamp}, NULL)",
        "invoice_timestamp": rules.format_iso_timestamp("invoice_timestamp"),
        "target_date": "date_format(invoice_timestamp, 'yyyy-MM-dd')",
        "target_time": rules.format_time_of_day("invoice_timestamp"),
    }
    return with_row_number(
        combined, [*separately, *sort_keys], "message_no"
    ).selectExpr(
        "message_no",
        *(f"{format_exprs.get(name, name)} AS {name}" for name in MESSAGE_FIELDS),
        *separately,
    )


def decode_message_events(messages: DataFrame) -> DataFrame:
    """Decode messages and parse their timestamps.

    Markers and malformed messages are kept and can be identified by their tag.
    """
    timestamp_exprs = {
        "invoice_timestamp": parsing.read_message_time("invoice_timestamp"),
        "org_invoice_timestamp": parsing.read_message_time(
            "original_invoice_timestamp"
        ),
    }
    fields = [
        name
        for name in MESSAGE_FIELDS
        if name in RAW_EVENTS and name not in timestamp_exprs
    ]
    return decode(
        messages, *fields, "invoice_timestamp", "original_invoice_timestamp"
    ).selectExpr(
        "msg_offset",
        "msg_partition",
        "msg_time",
        *fields,
        *(f"{expr} AS {name}" for name, expr in timestamp_exprs.items()),
    )


def build_raw_rows(
    events: DataFrame, run_id: str = DEFAULT_RUN_ID, loaded_at: Column | None = None
) -> DataFrame:
    """Populate the remaining raw table columns: event id, date, time of day and load metadata."""
    return events.withColumns(
        {
            "event_id": F.expr(f"coalesce(event_id, {rules.fallback_event_id()})"),
            "description": F.trim("description"),
            "invoice_date": F.to_date("invoice_timestamp"),
            "invoice_time": F.expr(rules.format_time_of_day("invoice_timestamp")),
            "ingested_at": F.current_timestamp() if loaded_at is None else loaded_at,
            "load_run_id": F.lit(run_id),
        }
    )


def deduplicate_by_file_order(
    df: DataFrame, separately: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the first line per event id, ordered by the ``separately`` columns, then file order."""
    return first_per_key(df, ["event_id"], [*separately, *FILE_ORDER])


def deduplicate_by_arrival(df: DataFrame) -> DataFrame:
    """Keep the first line to arrive per event id, dropping markers and malformed messages."""
    return first_per_key(
        df.filter(rules.IS_LINE), ["event_id"], rules.ARRIVAL_ORDER_COLUMNS
    )


def deduplicate_by_ingest_order(raw: DataFrame, *keys: str) -> DataFrame:
    """Keep the earliest ingested raw row per key, with the key's row count in ``copies``."""
    return first_per_key(raw, keys, ["ingested_at"], "count(*) AS copies")
