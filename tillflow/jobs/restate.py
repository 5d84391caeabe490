"""Propagate raw table changes to the stored dimensions and marts as row-level merges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.operators.selections import KeySelection
from tillflow.plans.summary import summarized
from tillflow.session import run_concurrently, materialize
from tillflow.sources.tables import Table
from tillflow.sources.warehouse import Warehouse

_KEY_COLUMN_TYPES = {
    "customer_id": "string",
    "stock_code": "string",
    "order_date": "date",
}


def restate(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update both dimensions, then the three marts, to match a full rebuild; return a change log.

    Unchanged tables and unchanged partitions of the product mart are not rewritten.
    Changes are detected by diffing against the stored rows, so an interrupted run is safe to retry.
    """
    customers = warehouse.dim_customer
    products = warehouse.dim_product
    sales_mart = warehouse.mart_product_sales
    repeat_mart = warehouse.mart_customer_repeat
    with summarized(raw) as summary:
        changes = run_concurrently(
            warehouse.spark,
            lambda: _apply_changes(customers, summary.dim_customer()),
            lambda: _apply_changes(products, summary.dim_product()),
        )
        changes += run_concurrently(
            warehouse.spark,
            lambda: _apply_changes(
                warehouse.mart_daily_orders, summary.mart_daily_orders()
            ),
            lambda: _apply_changes(
                sales_mart, summary.mart_product_sales(products.read())
            ),
            lambda: _apply_changes(
                repeat_mart, summary.mart_customer_repeat(customers.read())
            ),
        )
    return reduce(DataFrame.union, changes)


def _apply_changes(table: Table, rebuilt_df: DataFrame) -> DataFrame:
    key_cols = [name for name in _KEY_COLUMN_TYPES if name in table.schema]
    value_cols = [name for name in table.schema if name not in key_cols]

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        cast_exprs = ", ".join(
            f"CAST({col} AS {table.schema[col]}) AS {col}" for col in value_cols
        )
        aliased_keys = (f"{key} AS {alias}_{key}" for key in key_cols)
        return df.selectExpr(*aliased_keys, f"struct({cast_exprs}) AS {alias}")

    # Filter to changed rows first, because the aggregate has to sort before and after its shuffle.
    join_condition = F.expr(
        " AND ".join(f"old_{key} <=> new_{key}" for key in key_cols)
    )
    diff_df = materialize(
        prepare_join_side(table.read(), "old")
        .join(prepare_join_side(rebuilt_df, "new"), join_condition, "full")
        .filter("NOT old <=> new")
        .groupBy(
            *to_columns(
                *(f"coalesce(old_{key}, new_{key}) AS {key}" for key in key_cols)
            )
        )
        .agg(*to_columns("max(old) AS old", "max(new) AS new"))
    )
    if not diff_df.isEmpty():
        upserts = diff_df.filter("new IS NOT NULL").select(*key_cols, "new.*")
        table.merge(upserts, KeySelection(diff_df.select(*key_cols)))
    changed_col_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_cols
    )
    return diff_df.selectExpr(
        f"'{table.name}' AS table_name",
        *(
            key if key in key_cols else f"CAST(NULL AS {dtype}) AS {key}"
            for key, dtype in _KEY_COLUMN_TYPES.items()
        ),
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                ELSE 'updated' END AS action""",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_col_exprs})) AS changed_columns",
    )
