"""Secondary index from invoice numbers and event ids to table partitions and streaming batches.

Keys are designed so that those from one batch sort close together, which keeps lookup cost
independent of the size of the history. There are four key types, identified by prefix:

``i``  an invoice number, or the part of an event id before the first dash (usually the same value)
``t``  a fallback id prefixed with its source timestamp, since a hash alone has no locality
``h``  the fallback id alone, to match rows that carry the id without the fields it was derived from
``o``  any other id, including a fallback id carried without its source fields
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillflow.files import Location
from tillflow.functions.events import (
    IDENTITY_COLUMNS,
    fallback_event_id,
    concat_identity_columns,
)
from tillflow.sources.key_index import KeyIndex
from tillflow.sources.tables import PERIOD, BatchLog, Table

# Extracted from the hash input, so equal ids always get equal keys regardless of field values.
_ID_TIMESTAMP_EXPR = (
    f"substring_index(substring_index({concat_identity_columns()}, '||', -2), '||', 1)"
)

_TIMESTAMP_KEY_EXPR = f"concat('t', {_ID_TIMESTAMP_EXPR}, left(event_id, 16))"
_HASH_KEY_EXPR = "concat('h', left(event_id, 16))"
_OTHER_KEY_EXPR = "concat('o', event_id)"


def build_index_entries(rows: DataFrame, partition_expr: str) -> DataFrame:
    """Return the (``key``, ``part``) index entries for the given rows."""
    return _extract_keys(
        rows,
        (_TIMESTAMP_KEY_EXPR, _HASH_KEY_EXPR),
        (_OTHER_KEY_EXPR,),
        f"string({partition_expr}) AS part",
    )


def sought_keys(rows: DataFrame) -> DataFrame:
    """Return the lookup keys for indexed rows that share an invoice or event id with ``rows``."""
    return _extract_keys(
        rows, (_TIMESTAMP_KEY_EXPR, _OTHER_KEY_EXPR), (_OTHER_KEY_EXPR, _HASH_KEY_EXPR)
    )


def _extract_keys(
    rows: DataFrame,
    fallback_id_exprs: Sequence[str],
    other_id_exprs: Sequence[str],
    *extra_exprs: str,
) -> DataFrame:
    key_exprs = (
        ["array(concat('i', invoice_no))"] if "invoice_no" in rows.columns else []
    )
    if "event_id" in rows.columns:
        has_identity_columns = set(IDENTITY_COLUMNS) <= set(rows.columns)
        key_exprs.append(f"""CASE
            WHEN contains(event_id, '-') THEN array(concat('i', substring_index(event_id, '-', 1)))
            WHEN {f"event_id = {fallback_event_id()}" if has_identity_columns else "false"}
                THEN array({", ".join(fallback_id_exprs)})
            ELSE array({", ".join(other_id_exprs)})
        END""")
    keys_df = rows.selectExpr(
        f"explode(concat({', '.join(key_exprs)})) AS key", *extra_exprs
    )
    return keys_df.filter("key IS NOT NULL")


class InvoiceIndex:
    """Maps invoices and event ids to the raw and order table partitions that may contain them.

    The index stays current, even if a writer fails partway, as long as writers :meth:`add` their
    raw rows first and then write with ``announced=True``. Headers and details are partitioned by
    the timestamps of their raw rows. Any other write makes the index stale until it is rebuilt.
    """

    def __init__(self, raw: Table, headers: Table, details: Table):
        self._raw, self._orders = raw, (headers, details)
        self._index = KeyIndex(raw.spark, f"{raw.root}/invoice_index")
        self._covered = Location(raw.spark, f"{self._index.path}/_covers")

    def is_current(self) -> bool:
        return self._covered.read_text() == self._versions()

    def make_current(self) -> None:
        """Rebuild the index if it is stale, using a single scan of the tables' key columns."""
        if self.is_current():
            return
        if any(table.exists() for table in (self._raw, *self._orders)):
            self.refill(with_orders=True)
        self.confirm()

    def refill(self, with_orders: bool) -> None:
        """Reindex the raw table. Set ``with_orders`` unless the order tables derive from it."""
        self._covered.write_text("")
        table_dfs = [self._raw.with_periods()]
        if with_orders:
            table_dfs += [
                table.with_periods().drop("event_id") for table in self._orders
            ]
        self._index.replace(
            reduce(
                DataFrame.union,
                (build_index_entries(rows, PERIOD) for rows in table_dfs),
            )
        )

    def confirm(self) -> None:
        """Mark the index as up to date with the current table versions."""
        self._covered.write_text(self._versions())

    def periods_of(self, *rows: DataFrame) -> list[str]:
        return self._index.parts_with(reduce(DataFrame.union, map(sought_keys, rows)))

    def add(self, raw: DataFrame) -> None:
        self._index.add(build_index_entries(raw, self._raw.period()))

    def _versions(self) -> str:
        """Join the table versions. Never empty, so externally written tables don't look indexed."""
        return ",".join(table.version() for table in (self._raw, *self._orders))


@dataclass(frozen=True)
class IndexedLog:
    """A batch log indexed by event id and invoice, so a micro-batch reads only related batches."""

    log: BatchLog

    @property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.log.spark, f"{self.log.path}_index")

    def write(self, rows: DataFrame, batch_id: int, source_df: DataFrame) -> DataFrame:
        """Write a batch and return it as stored. Indexes ``source_df``, the source of ``rows``."""
        self.log.write(rows, batch_id)
        self._index.add(build_index_entries(source_df, f"{batch_id:d}"))
        return self.log.of(batch_id)

    def related_to(self, rows: DataFrame, before: int) -> DataFrame:
        """Read the earlier batches that may share an event id or invoice with ``rows``."""
        batch_ids = self._index.parts_with(sought_keys(rows))
        return self.log.read(
            [batch_id for batch_id in batch_ids if int(batch_id) < before]
        )
