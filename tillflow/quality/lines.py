"""Data quality checks for the invoice file."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, parsing, all_not_null
from tillflow.functions.events import natural_event_id
from tillflow.functions.measures import AMOUNT_CENTS, cents_to_decimal
from tillflow.operators.rows import with_column_once
from tillflow.plans.events import parse_lines
from tillflow.schemas import LINE_FIELDS

# Maps each rule name to its failure condition, in the order reported in ``reasons``.
VALIDATION_RULES = {
    "bad_date": f"{parsing.read_file_time('invoice_date')} IS NULL",
    "no_invoice": "invoice_no IS NULL",
    "no_code": "stock_code IS NULL",
    "bad_quantity": f"{parsing.read_quantity('quantity')} IS NULL",
    "bad_price": f"{parsing.read_price('unit_price')} IS NULL",
    "bad_customer": (
        f"customer_id IS NOT NULL AND {parsing.read_customer_id('customer_id')} IS NULL"
    ),
}


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their ``reasons`` and whether they are ``dropped`` on publish."""
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in VALIDATION_RULES.items()
    )
    with_reasons = with_column_once(lines, f"concat_ws(',', {reason_exprs})", "reasons")
    return with_reasons.filter("reasons <> ''").selectExpr(
        "*", "startswith(reasons, 'bad_date') AS dropped"
    )


def find_event_id_collisions(lines: DataFrame) -> DataFrame:
    """For each duplicated event id, report the line kept on load and the units and amount lost."""
    event_id = natural_event_id("invoice_no", "stock_code")
    with_event_id = lines.filter(all_not_null("invoice_no", "stock_code")).selectExpr(
        f"{event_id} AS event_id", "line_no", *LINE_FIELDS
    )
    # Group exact duplicates first so that each distinct line is parsed only once.
    distinct_lines = with_event_id.groupBy("event_id", *LINE_FIELDS).agg(
        *to_columns("min(line_no) AS line_no", "count(*) AS copies")
    )
    line_totals = (
        parse_lines(distinct_lines)
        .filter(all_not_null("invoice_date"))
        .selectExpr(
            "event_id",
            "invoice_date",
            "line_no",
            "copies",
            "copies * coalesce(quantity, 0) AS units",
            f"copies * {AMOUNT_CENTS} AS cents",
        )
    )
    events = line_totals.groupBy("event_id").agg(
        *to_columns(
            "min(struct(invoice_date, line_no, copies, units, cents)) AS kept",
            "sum(copies) AS lines",
            "sum(units) AS units",
            "sum(cents) AS cents",
        )
    )
    return events.filter("lines > 1").selectExpr(
        "event_id",
        "kept.line_no AS kept_line_no",
        "lines - 1 AS dropped_lines",
        "kept.copies - 1 AS exact_repeats",
        "units - kept.units AS lost_quantity",
        f"{cents_to_decimal('cents - kept.cents')} AS lost_amount",
    )
