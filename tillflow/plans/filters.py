"""Raw table filters shared by jobs and reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import all_not_null
from tillflow.functions.measures import IS_CANCEL, IS_ORDER
from tillflow.operators.intervals import as_utc


def filter_orders(raw: DataFrame, *required_cols: str) -> DataFrame:
    """Return order lines whose required columns are not null."""
    return raw.filter(f"{IS_ORDER} AND {all_not_null(*required_cols)}")


def filter_cancels(raw: DataFrame, *required_cols: str) -> DataFrame:
    """Return cancellation lines whose required columns are not null."""
    return raw.filter(f"{IS_CANCEL} AND {all_not_null(*required_cols)}")


def filter_orders_and_cancels(raw: DataFrame, *required_cols: str) -> DataFrame:
    """Return order and cancellation lines whose required columns are not null."""
    return raw.filter(
        f"event_type IN ('order', 'cancel') AND {all_not_null(*required_cols)}"
    )


def filter_ingested_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    return raw.filter(F.col("ingested_at") < as_utc(cutoff))


def filter_ingested_since(raw: DataFrame, cutoff: datetime) -> DataFrame:
    return raw.filter(F.col("ingested_at") >= as_utc(cutoff))


def filter_changed_dates(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows whose ``invoice_date`` appears in ``changes``.

    The distinct dates are few enough to collect. Inlining them as literals lets the scan prune
    files for other dates.
    """
    days = [
        day for (day,) in changes.select("invoice_date").distinct().collect() if day
    ]
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return df.filter(f"invoice_date IN ({date_literals})" if days else "false")
