"""Schemas for all input and stored tables. The library never uses schema inference."""

Schema = dict[str, str]

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(18,2)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def subset(schema: Schema, *names: str) -> Schema:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


# The eight fields of an invoice line, in CSV column order.
LINE_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

INVOICE_LINES: Schema = {"line_no": "bigint", **dict.fromkeys(LINE_FIELDS, "string")}

CSV_RECORDS: Schema = {
    "record_no": "bigint",
    "file_name": "string",
    "csv_text": "string",
}

EVENT_MESSAGES: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "msg_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

# The fields of a message's JSON payload. A completion marker has only tag and invoice_no.
MESSAGE_FIELDS: Schema = {
    "tag": "string",
    "event_id": "string",
    "event_type": "string",
    "invoice_no": "string",
    "stock_code": "string",
    "category": "string",
    "description": "string",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "customer_id": "string",
    "country": "string",
    "original_invoice_timestamp": "string",
    "invoice_timestamp": "string",
    "target_date": "string",
    "target_time": "string",
}

RELOAD_REQUESTS: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "target_start": "string",
    "target_end": "string",
}

RAW_EVENTS: Schema = {
    "event_id": "string",
    "event_type": "string",
    "invoice_no": "string",
    "stock_code": "string",
    "category": "string",
    "description": "string",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "customer_id": "string",
    "country": "string",
    "invoice_timestamp": "timestamp",
    "invoice_date": "date",
    "invoice_time": "string",
    "org_invoice_timestamp": "timestamp",
    "ingested_at": "timestamp",
    "load_run_id": "string",
    "tag": "string",
}

ORDER_INFO = subset(
    RAW_EVENTS,
    "invoice_no",
    "event_type",
    "invoice_timestamp",
    "invoice_date",
    "invoice_time",
    "customer_id",
    "country",
)

ORDER_DETAIL = subset(
    RAW_EVENTS,
    "event_id",
    "event_type",
    "invoice_no",
    "stock_code",
    "category",
    "description",
    "quantity",
    "unit_price",
)

DIM_CUSTOMER: Schema = {
    "customer_id": "string",
    "first_purchase_at": "timestamp",
    "last_purchase_at": "timestamp",
    "total_order_count": "bigint",
    "country": "string",
}

DIM_PRODUCT: Schema = {
    "stock_code": "string",
    "category": "string",
    "description": "string",
    "product_name": "string",
    "latest_unit_price": PRICE_TYPE,
}

MART_DAILY_ORDERS: Schema = {
    "order_date": "date",
    "total_event_cnt": "bigint",
    "order_cnt": "bigint",
    "cancel_cnt": "bigint",
    "total_sales_amount": MONEY_TYPE,
    "order_sales_amount": MONEY_TYPE,
    "cancel_sales_amount": MONEY_TYPE,
    "order_rate": "double",
    "cancel_rate": "double",
}

MART_PRODUCT_SALES: Schema = {
    "stock_code": "string",
    "order_date": "date",
    "category": "string",
    "total_event_cnt": "bigint",
    "order_cnt": "bigint",
    "cancel_cnt": "bigint",
    "order_sales_amount": MONEY_TYPE,
    "cancel_sales_amount": MONEY_TYPE,
    "order_rate": "double",
    "cancel_rate": "double",
}

MART_CUSTOMER_REPEAT: Schema = {
    "order_date": "date",
    "total_customer_cnt": "bigint",
    "repeat_customer_cnt": "bigint",
    "repeat_customer_rate": "double",
}

MART_CUSTOMER_PRODUCT: Schema = {
    "customer_id": "string",
    "stock_code": "string",
    "order_count": "bigint",
    "is_repeat": "boolean",
    "first_purchase_at": "timestamp",
    "last_purchase_at": "timestamp",
}

QUARANTINED_LINES: Schema = {**INVOICE_LINES, "reasons": "string", "dropped": "boolean"}
