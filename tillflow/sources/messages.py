"""The wire format of the event topic: a UTF-8 JSON value keyed by invoice number."""

import secrets

from pyspark.sql import DataFrame

from tillflow.functions.events import IS_MARKER
from tillflow.operators.rows import with_column_once
from tillflow.schemas import MESSAGE_FIELDS, Schema, to_ddl, subset
from tillflow.session import configure

_METADATA_EXPR = "struct('invoice_csv' AS source, 'v1' AS version) AS metadata"

# Numeric fields are parsed as variants, so a type mismatch nulls only that field and quoted numbers
# can be distinguished from JSON numbers. These are the variant types that each field accepts.
_NUMERIC_TYPE_PATTERNS = {"quantity": "BIGINT", "unit_price": "BIGINT|DECIMAL|DOUBLE"}

# Randomized so that a payload cannot forge the sentinel and close the envelope early.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_SINGLE_OBJECT_EXPR = f"""if(
    _envelope._corrupt_record IS NULL AND size(_envelope.{_SENTINEL_FIELD}) = 2
        AND get(_envelope.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD},
    get(_envelope.{_SENTINEL_FIELD}, 0),
    NULL
)"""


def encode(event_log_df: DataFrame) -> DataFrame:
    """Serialize an event log into ``message_no``, ``msg_key`` and ``msg_value``.

    Line events write missing fields as null; markers contain only their tag and invoice number.
    """
    json_options = "map('ignoreNullFields', 'false')"
    marker_json = f"to_json(struct(tag, invoice_no), {json_options})"
    line_json = f"to_json(struct({', '.join(MESSAGE_FIELDS)}, {_METADATA_EXPR}), {json_options})"
    return event_log_df.selectExpr(
        "message_no",
        "CAST(invoice_no AS binary) AS msg_key",
        f"CAST(if({IS_MARKER}, {marker_json}, {line_json}) AS binary) AS msg_value",
    )


def decode(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Add the typed payload fields and ``decoded``, true if the value is exactly one JSON object.

    Pass ``fields`` to parse only the fields that are needed.
    """
    configure(messages_df.sparkSession)
    schema = subset(MESSAGE_FIELDS, *fields) or MESSAGE_FIELDS
    parsed_df = with_column_once(messages_df, _envelope(schema), "_envelope")
    field_exprs = (
        f"{_build_field_expr(name, data_type)} AS {name}"
        for name, data_type in schema.items()
    )
    return parsed_df.selectExpr(
        *messages_df.columns, f"{_SINGLE_OBJECT_EXPR} AS _value"
    ).selectExpr(*messages_df.columns, "_value IS NOT NULL AS decoded", *field_exprs)


def _build_field_expr(name: str, data_type: str) -> str:
    value_expr = f"_value.{name}"
    if name not in _NUMERIC_TYPE_PATTERNS:
        return value_expr
    has_valid_type = (
        f"schema_of_variant({value_expr}) RLIKE '^({_NUMERIC_TYPE_PATTERNS[name]})'"
    )
    return (
        f"if({has_valid_type}, try_variant_get({value_expr}, '$', '{data_type}'), NULL)"
    )


def _envelope(schema: Schema) -> str:
    """Build an expression that parses the value inside a JSON array, followed by a sentinel.

    ``from_json`` stops after the first value and ignores trailing content. Inside the envelope,
    anything but exactly one object either fails to parse or moves the sentinel out of second place.
    """
    lenient_schema = {
        name: "variant" if name in _NUMERIC_TYPE_PATTERNS else data_type
        for name, data_type in schema.items()
    }
    return f"""from_json(
        concat('{{"{_SENTINEL_FIELD}":[', try_validate_utf8(CAST(msg_value AS string)),
               ',{{"{_SENTINEL_FIELD}":true}}]}}'),
        '{_SENTINEL_FIELD} array<struct<{to_ddl(lenient_schema)}, {_SENTINEL_FIELD} boolean>>, _corrupt_record string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', '_corrupt_record')
    )"""
