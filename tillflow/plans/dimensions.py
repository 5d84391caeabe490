"""Customer and product dimensions.

Each dimension is built from intermediate facts that are aggregated with only ``min`` and ``max``.
Incremental merges are therefore idempotent and give the same result as a full rebuild.
"""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, all_not_null
from tillflow.plans.filters import filter_orders
from tillflow.schemas import PRICE_TYPE, Schema

_OBSERVATION_TYPE = (
    "struct<invoice_timestamp: timestamp, event_id: string, value: string>"
)

CUSTOMER_FACTS_SCHEMA: Schema = {
    "customer_id": "string",
    "invoice_no": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "country": _OBSERVATION_TYPE,
}

PRODUCT_FACTS_SCHEMA: Schema = {
    "stock_code": "string",
    "category": _OBSERVATION_TYPE,
    "description": _OBSERVATION_TYPE,
    "highest_price": PRICE_TYPE,
}

_CUSTOMER_AGGREGATES = (
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
    "min(country) AS country",
)


def observation_expr(column: str) -> str:
    """Wrap a column in a struct with its sort key, so ``min`` picks the first non-null value."""
    return f"if({column} IS NULL, NULL, struct(invoice_timestamp, event_id, {column} AS value))"


def extract_customer_facts(raw: DataFrame) -> DataFrame:
    """Select the customer attributes of each order line."""
    return filter_orders(raw, "customer_id").selectExpr(
        "customer_id",
        "invoice_no",
        "invoice_timestamp AS first_at",
        "invoice_timestamp AS last_at",
        f"{observation_expr('country')} AS country",
    )


def aggregate_customer_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per customer and invoice."""
    return facts.groupBy("customer_id", "invoice_no").agg(
        *to_columns(*_CUSTOMER_AGGREGATES)
    )


def customers_from_facts(facts: DataFrame) -> DataFrame:
    customers = (
        aggregate_customer_facts(facts)
        .groupBy("customer_id")
        .agg(
            *to_columns(*_CUSTOMER_AGGREGATES, "count(invoice_no) AS total_order_count")
        )
    )
    return customers.selectExpr(
        "customer_id",
        "first_at AS first_purchase_at",
        "last_at AS last_purchase_at",
        "total_order_count",
        "country.value AS country",
    )


def customer_dimension(raw: DataFrame) -> DataFrame:
    """Return first and last purchase, order count and first known country per ordering customer."""
    return customers_from_facts(extract_customer_facts(raw))


def extract_product_facts(raw: DataFrame) -> DataFrame:
    """Select the product attributes of each order line."""
    return filter_orders(raw, "stock_code").selectExpr(
        "stock_code",
        f"{observation_expr('category')} AS category",
        f"{observation_expr('description')} AS description",
        "unit_price AS highest_price",
    )


def aggregate_product_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per product."""
    return facts.groupBy("stock_code").agg(
        *to_columns(
            "min(category) AS category",
            "min(description) AS description",
            "max(highest_price) AS highest_price",
        )
    )


def products_from_facts(facts: DataFrame) -> DataFrame:
    return aggregate_product_facts(facts).selectExpr(
        "stock_code",
        "category.value AS category",
        "description.value AS description",
        "description.value AS product_name",
        "highest_price AS latest_unit_price",
    )


def product_dimension(raw: DataFrame) -> DataFrame:
    """Return the price and the first known category and description of each ordered product.

    Despite its name, ``latest_unit_price`` is the maximum price; dashboards rely on this.
    """
    return products_from_facts(extract_product_facts(raw))


def customer_dimension_by_max(raw: DataFrame) -> DataFrame:
    """Build the customer dimension using ``max(country)`` instead of the first known country."""
    invoices = (
        filter_orders(raw, "customer_id")
        .groupBy("customer_id", "invoice_no", "country")
        .agg(
            *to_columns(
                "min(invoice_timestamp) AS first_at",
                "max(invoice_timestamp) AS last_at",
            )
        )
    )
    return invoices.groupBy("customer_id").agg(
        *to_columns(
            "min(first_at) AS first_purchase_at",
            "max(last_at) AS last_purchase_at",
            "count(DISTINCT invoice_no) AS total_order_count",
            "max(country) AS country",
        )
    )


def product_dimension_by_max(raw: DataFrame) -> DataFrame:
    """Build the product dimension from all event types using ``max``, with a null product name."""
    # max() on strings needs a sort aggregate, so reduce the input with a hash aggregate first.
    variants = (
        raw.filter(all_not_null("stock_code"))
        .groupBy("stock_code", "category", "description")
        .agg(*to_columns("max(unit_price) AS unit_price"))
    )
    return variants.groupBy("stock_code").agg(
        *to_columns(
            "max(category) AS category",
            "max(description) AS description",
            "CAST(NULL AS string) AS product_name",
            "max(unit_price) AS latest_unit_price",
        )
    )
