"""Write the invalid lines of an invoice file to a quarantine table for review."""

import logging

from pyspark.sql import DataFrame

from tillflow.quality.lines import find_invalid_lines
from tillflow.schemas import QUARANTINED_LINES
from tillflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table, log the line count per reason, and return its rows.

    ``line_no`` keeps its source type: either a number, or a file and a position within it.
    """
    invalid_lines = find_invalid_lines(lines)
    schema = QUARANTINED_LINES | {"line_no": dict(lines.dtypes)["line_no"]}
    table = warehouse.table("quarantined_lines", schema)
    table.replace(invalid_lines)
    quarantined = table.read()
    reason_counts = (
        quarantined.selectExpr("explode(split(reasons, ',')) AS reason")
        .groupBy("reason")
        .count()
    )
    logger.info("quarantined lines per reason: %s", dict(reason_counts.collect()))
    return quarantined
