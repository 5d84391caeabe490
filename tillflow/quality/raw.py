"""Checks of the stored raw table on its own."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, all_not_null
from tillflow.functions.events import event_type
from tillflow.functions.measures import seconds_between
from tillflow.operators.quantiles import exact_percentiles
from tillflow.plans.filters import filter_orders
from tillflow.session import materialize

# How long after midnight the nightly refresh reads the day that has ended.
REFRESH_DELAY = "INTERVAL 30 MINUTES"

OUTLIER_FACTOR = 10

_IS_KNOWN_TYPE = "event_type IN ('order', 'cancel')"

# The rules that a row can break on its own, each with the test that it does.
RULES = {
    "bad_type": f"event_type IS NULL OR NOT {_IS_KNOWN_TYPE}",
    "type_mismatch": (
        f"{_IS_KNOWN_TYPE} AND invoice_no IS NOT NULL AND event_type <> {event_type('invoice_no')}"
    ),
    "undated": "invoice_timestamp IS NULL OR invoice_date IS NULL",
    "date_mismatch": "to_date(invoice_timestamp) <> invoice_date",
    "missing_key": "invoice_no IS NULL OR stock_code IS NULL",
    "missing_number": "quantity IS NULL OR unit_price IS NULL",
}


def count_constraint_violations(raw: DataFrame) -> DataFrame:
    """Per load run, how many rows share their id with another, and break each of :data:`RULES`."""
    counts = (f"count_if({test}) AS {name}" for name, test in RULES.items())
    runs = raw.groupBy("load_run_id").agg(*to_columns("count(*) AS row_count", *counts))
    # An id that occurs once has one run, so counting those needs no join back to the rows.
    unique = (
        raw.groupBy("event_id")
        .agg(*to_columns("count(*) AS copies", "min(load_run_id) AS load_run_id"))
        .filter("copies = 1")
        .groupBy("load_run_id")
        .agg(*to_columns("count(*) AS unique_ids"))
    )
    return runs.join(unique, "load_run_id", "left").selectExpr(
        "load_run_id",
        "row_count",
        "row_count - coalesce(unique_ids, 0) AS repeated_id",
        *RULES,
        f"repeated_id + {' + '.join(RULES)} = 0 AS passed",
    )


def detect_load_gaps(raw: DataFrame) -> DataFrame:
    """Each run of hours without rows, and how many rows the same hours had a week earlier."""
    hours = (
        raw.filter(all_not_null("invoice_timestamp"))
        .groupBy(*to_columns("date_trunc('hour', invoice_timestamp) AS hour"))
        .count()
    )
    # Every occupied hour appears twice: where it is, and as an echo seven days on.
    timeline = (
        hours.selectExpr(
            "stack(2, hour, true, 0L, hour + INTERVAL 7 DAYS, false, count)"
            " AS (hour, occupied, echo)"
        )
        .groupBy("hour")
        .agg(*to_columns("max(occupied) AS occupied", "sum(echo) AS echo"))
    )
    # These windows run over a calendar of hours, whatever the number of rows.
    stretches = (
        timeline.selectExpr(
            "*", "max(if(occupied, hour, NULL)) OVER (ORDER BY hour) AS last_seen"
        )
        .groupBy("last_seen")
        .agg(*to_columns("sum(if(occupied, 0, echo)) AS rows_week_before"))
    )
    gaps = stretches.selectExpr(
        "last_seen + INTERVAL 1 HOUR AS gap_start",
        "lead(last_seen) OVER (ORDER BY last_seen) AS gap_end",
        "rows_week_before",
    )
    return gaps.filter("gap_start < gap_end").selectExpr(
        "gap_start",
        "gap_end",
        "timestampdiff(HOUR, gap_start, gap_end) AS gap_hours",
        "rows_week_before",
    )


def compute_ingest_lag(raw: DataFrame) -> DataFrame:
    """Per day: exact percentiles of the seconds until a row was stored, and the rows too late."""
    next_refresh = (
        f"CAST(date_add(to_date(invoice_timestamp), 1) AS timestamp) + {REFRESH_DELAY}"
    )
    lags = raw.filter(all_not_null("invoice_timestamp")).selectExpr(
        "to_date(invoice_timestamp) AS order_date",
        f"{seconds_between('invoice_timestamp', 'ingested_at')} AS lag",
        f"if(ingested_at >= {next_refresh}, 1, 0) AS missed_refresh",
    )
    percents = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    days = exact_percentiles(lags, ["order_date"], "lag", percents, "missed_refresh")
    return days.select("order_date", "row_count", "missed_refresh", *percents)


def find_header_conflicts(raw: DataFrame) -> DataFrame:
    """Invoices whose lines hold more than one type, time, customer or country; null is a value."""
    fields = {
        "type_values": "event_type",
        "time_values": "invoice_timestamp",
        "customer_values": "customer_id",
        "country_values": "country",
    }
    variants = (
        raw.filter(all_not_null("invoice_no"))
        .select("invoice_no", *fields.values())
        .distinct()
    )
    counts = (
        f"count(DISTINCT struct({field})) AS {name}" for name, field in fields.items()
    )
    span = seconds_between("min(invoice_timestamp)", "max(invoice_timestamp)")
    invoices = variants.groupBy("invoice_no").agg(
        *to_columns(*counts, f"{span} AS span_seconds")
    )
    return invoices.filter(f"greatest({', '.join(fields)}) > 1")


def find_price_outliers(raw: DataFrame) -> DataFrame:
    """Order lines priced at ten times their product's exact median, or a tenth of it, or beyond."""
    priced = filter_orders(raw, "stock_code").filter("unit_price > 0")
    # Written down, the medians have a known size, and lines are shuffled only if that is large.
    medians = materialize(
        exact_percentiles(priced, ["stock_code"], "unit_price", {"median_price": 50})
    )
    direction = f"""CASE
        WHEN unit_price >= {OUTLIER_FACTOR} * median_price THEN 'high'
        WHEN unit_price * {OUTLIER_FACTOR} <= median_price THEN 'low'
    END AS direction"""
    return (
        priced.join(medians, "stock_code")
        .selectExpr("event_id", "stock_code", "unit_price", "median_price", direction)
        .filter(all_not_null("direction"))
        .groupBy("event_id", "stock_code", "unit_price", "median_price", "direction")
        .agg(*to_columns("count(*) AS stored_rows"))
    )
