"""Incrementally update the dimensions and the daily mart from newly ingested rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillflow.operators.joins import semi_join
from tillflow.plans import dimensions, marts
from tillflow.plans.filters import (
    filter_changed_dates,
    filter_orders_and_cancels,
    filter_ingested_since,
)
from tillflow.schemas import Schema
from tillflow.session import materialize
from tillflow.sources.tables import Table
from tillflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IncrementalDimension:
    """A dimension table and the pre-aggregated facts it is derived from.

    A dimension row does not record which invoices it has counted, or when its first country or
    description was seen. The facts table does, so a merge never rescans historical raw rows.
    """

    table: Table
    facts: Table
    key: str
    summarise: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_customers(cls, warehouse: Warehouse) -> "IncrementalDimension":
        return cls(
            warehouse.dim_customer,
            _get_facts_table(
                warehouse, warehouse.dim_customer, dimensions.CUSTOMER_FACTS_SCHEMA
            ),
            "customer_id",
            lambda raw: dimensions.aggregate_customer_facts(
                dimensions.extract_customer_facts(raw)
            ),
            dimensions.customers_from_facts,
        )

    @classmethod
    def of_products(cls, warehouse: Warehouse) -> "IncrementalDimension":
        return cls(
            warehouse.dim_product,
            _get_facts_table(
                warehouse, warehouse.dim_product, dimensions.PRODUCT_FACTS_SCHEMA
            ),
            "stock_code",
            lambda raw: dimensions.aggregate_product_facts(
                dimensions.extract_product_facts(raw)
            ),
            dimensions.products_from_facts,
        )

    def rebuild(self, raw: DataFrame) -> None:
        """Rebuild the facts and dimension tables from scratch."""
        self.facts.replace(self.summarise(raw))
        self.table.replace(self.derive(self.facts.read()))

    def merge(self, new_rows: DataFrame) -> DataFrame:
        """Merge new raw rows and return the dimension with the ``action`` taken on each row."""
        if self.table.exists() and not self.facts.exists():
            raise ValueError(
                f"{self.table.name} has no stored facts; rebuild it before merging"
            )
        new_facts = materialize(self.summarise(new_rows))
        existing_facts = semi_join(
            self.facts.read(), new_facts.select(self.key).distinct(), self.key
        )
        value_columns = ", ".join(
            column for column in self.table.schema if column != self.key
        )
        existing_rows = self.table.read().selectExpr(
            self.key, f"struct({value_columns}) AS stored"
        )
        changes = materialize(
            self.derive(existing_facts.unionByName(new_facts))
            .join(existing_rows, self.key, "left")
            .filter(f"NOT stored <=> struct({value_columns})")
            .selectExpr(
                *self.table.schema,
                "if(stored IS NULL, 'inserted', 'updated') AS action",
            )
        )
        self.facts.append(new_facts)
        self.table.upsert(changes.drop("action"), self.key)
        return (
            self.table.read()
            .join(changes.select(self.key, "action"), self.key, "left")
            .fillna({"action": "unchanged"})
        )


def _get_facts_table(warehouse: Warehouse, dimension: Table, schema: Schema) -> Table:
    return warehouse.table(f"{dimension.name}_facts", schema)


def merge_late_rows(raw: DataFrame, warehouse: Warehouse, since: datetime) -> DataFrame:
    """Recompute the daily mart for days with rows ingested at or after ``since``.

    Returns one row per affected day, with its old and new event count and net sales amount.
    """
    mart = warehouse.mart_daily_orders
    late_rows = filter_orders_and_cancels(
        filter_ingested_since(raw, since), "invoice_date"
    )
    previous_totals = mart.read().selectExpr(
        "order_date",
        "total_event_cnt AS old_event_cnt",
        "total_sales_amount AS old_sales_amount",
    )
    restated = materialize(
        marts.daily_orders(filter_changed_dates(raw, late_rows)).join(
            previous_totals, "order_date", "left"
        )
    )
    mart.upsert(restated, "order_date")
    return restated.selectExpr(
        "order_date",
        "if(old_event_cnt IS NULL, 'inserted', 'updated') AS action",
        "old_event_cnt",
        "total_event_cnt",
        "old_sales_amount",
        "total_sales_amount",
    )
