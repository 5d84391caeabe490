"""Expressions that derive an invoice line's event type, product, event id and event time."""

from tillflow.functions.parsing import full_match

LINE_TAG = "in_process"
MARKER_TAG = "complete"

# A message with a null tag matches neither predicate.
IS_LINE = f"tag <> '{MARKER_TAG}'"
IS_MARKER = f"tag = '{MARKER_TAG}'"

# The order in which messages reach a consumer.
ARRIVAL_ORDER_COLUMNS = ("msg_offset", "msg_partition")
ARRIVAL_SORT_KEY = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)})"

# Composite key that identifies a line with no event id.
IDENTITY_COLUMNS = (
    *("invoice_no", "stock_code", "category"),
    *("customer_id", "invoice_timestamp", "event_type"),
)

# Historical invoice timestamps are shifted forward by this many calendar years for replay.
SHIFT_YEARS = 15


def event_type(invoice_no: str) -> str:
    """Return ``cancel`` for an uppercase C prefix, else ``order``. The quantity sign is ignored."""
    return f"if(startswith({invoice_no}, 'C'), 'cancel', 'order')"


def product_code(code: str) -> str:
    """Strip the category suffix (the last character) from a code, unless it is all digits."""
    return f"if({full_match(code, '[0-9]+')}, {code}, left({code}, length({code}) - 1))"


def product_category(code: str) -> str:
    """Return ``ETC`` for an all-digit code, otherwise the code's last character."""
    return f"if({full_match(code, '[0-9]+')}, 'ETC', right({code}, 1))"


def natural_event_id(invoice_no: str, code: str) -> str:
    """Concatenate the invoice number and the full product code; null if either is null."""
    return f"concat({invoice_no}, '-', {code})"


def concat_identity_columns() -> str:
    """Concatenate the identity columns with a ``||`` separator, treating nulls as empty strings."""
    formatted_columns = {
        "invoice_timestamp": "date_format(invoice_timestamp, 'yyyy-MM-dd HH:mm:ss')"
    }
    concat_args = ", ".join(
        f"coalesce({formatted_columns.get(name, name)}, '')"
        for name in IDENTITY_COLUMNS
    )
    return f"concat_ws('||', {concat_args})"


def fallback_event_id() -> str:
    """Return a SHA-256 hash of the identity columns, for lines with no event id."""
    return f"sha2({concat_identity_columns()}, 256)"


def add_years(timestamp: str, years: int) -> str:
    """Add calendar years to a timestamp. 29 February becomes the 28th in non-leap years."""
    return f"{timestamp} + make_ym_interval({years:d})"


def format_iso_timestamp(timestamp: str) -> str:
    return f"""date_format({timestamp}, "yyyy-MM-dd'T'HH:mm:ss")"""


def format_time_of_day(timestamp: str) -> str:
    return f"date_format({timestamp}, 'HH:mm:ss')"
