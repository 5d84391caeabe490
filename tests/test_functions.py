"""Edge-case tests for scalar expressions. Inputs are synthetic and often deliberately malformed."""

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_df, make_raw_df, make_raw_row
from tillflow.functions import events, measures, parsing

NEW_YEAR = datetime(2011, 1, 2, 3, 4)

CASES = {
    parsing.read_quantity: {
        "6": 6,
        "-7.0": -7,
        "007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "6.5", "6.00", " 6", "6\n", "+6", "1e2", "٦", "", None]
        ),
    },
    parsing.read_price: {
        "2.555": Decimal("2.56"),
        "-2.555": Decimal("-2.56"),
        "0.001": Decimal("0.00"),
        "3": Decimal("3.00"),
        "1." + "4" * 60: Decimal("1.44"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 60, ".5", "5.", "2,55", "£3", "1e2", "NaN", None]
        ),
    },
    parsing.read_customer_id: {
        "20001.0": "20001",
        "0017": "17",
        "000": "0",
        "9" * 30: "9" * 30,
        **dict.fromkeys(["-1", "20001.5", "guest", "", None]),
    },
    parsing.read_file_time: {
        "1/2/2011 3:04": NEW_YEAR,
        "01/02/2011 03:04:05": NEW_YEAR.replace(second=5),
        "2011-01-02 03:04:00": NEW_YEAR,
        "2/29/2008 0:00": datetime(2008, 2, 29),
        **dict.fromkeys(
            ["31/12/2010 9:15", "2/29/2011 9:15", "1/2/2011 24:00", "1/2/2011 3:60"]
        ),
        **dict.fromkeys(
            ["1/2/2011", "1/2/11 3:04", "1/2/2011 3:04 ", "2011-01-02T03:04:00"]
        ),
        **dict.fromkeys(
            ["2011-02-30 00:00:00", "2011-01-02 23:59:60", "1/2/2011 3:04:60", None]
        ),
    },
    parsing.read_message_time: {
        "2011-01-02T03:04:00": NEW_YEAR,
        **dict.fromkeys(
            ["2011-01-02 03:04:00", "2011-01-02T03:04:00Z", "2011-01-02T24:00:00", ""]
        ),
    },
    parsing.read_bound: {
        **dict.fromkeys(["2011-01-02 03:04:00", "2011-01-02T03:04:00Z"], NEW_YEAR),
        **dict.fromkeys(
            ["2011-01-02T03:04:00+09:00", "2011-01-02 03:04:00-05:00"], NEW_YEAR
        ),
        **dict.fromkeys(["tomorrow", "2011-01-02", "2011-13-02 03:04:00", None]),
    },
    events.event_type: {"C1": "cancel", "c1": "order", "1C": "order", None: "order"},
    events.product_code: {
        "10002": "10002",
        "15056BL": "15056B",
        "M": "",
        "1😀": "1",
        None: None,
    },
    events.product_category: {
        "10002": "ETC",
        "10001a": "a",
        "12\n": "\n",
        "1😀": "😀",
        None: None,
    },
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_scalar_expression_edge_cases(spark, rule):
    input_df = make_df(
        spark, {"text": "string"}, [{"text": text} for text in CASES[rule]]
    )
    assert (
        dict(collect_sorted_rows(input_df.selectExpr("text", rule("text"))))
        == CASES[rule]
    )


def evaluate(spark, *expressions):
    return collect_sorted_rows(spark.range(1).selectExpr(*expressions))[0]


def test_add_years_to_leap_day_preserves_time_of_day(spark):
    shifted_expr = events.add_years("TIMESTAMP '2012-02-29 08:26:00'", 15)
    assert evaluate(spark, shifted_expr) == (datetime(2027, 2, 28, 8, 26),)


def test_fallback_event_id_hashes_null_fields_as_empty_strings(spark):
    rows = [
        make_raw_row("700001", None, datetime(2025, 12, 1, 8, 26)),
        make_raw_row(None, "5", None),
    ]
    hash_inputs = [
        "700001||||ETC||7||2025-12-01 08:26:00||order",
        "||5||ETC||7||||order",
    ]
    actual = collect_sorted_rows(
        make_raw_df(spark, rows).selectExpr(events.fallback_event_id())
    )
    assert actual == sorted(
        (hashlib.sha256(text.encode()).hexdigest(),) for text in hash_inputs
    )


def test_percentages_use_double_precision(spark):
    operands = [(23, 160), (6, 4), (-2, 4), (1, 0), (1, -1)]
    percent_exprs = (
        measures.percent(f"{part}L", f"{total}L") for part, total in operands
    )
    assert evaluate(spark, *percent_exprs) == (14.37, 150.0, -50.0, 0.0, 0.0)


def test_amounts_are_absolute_and_never_null(spark):
    rows = [
        make_raw_row("1", "a", quantity=-3, unit_price="2.00"),
        make_raw_row("2", "a", quantity=None),
        make_raw_row("3", "a", unit_price=None),
        make_raw_row("4", "a", quantity=-(2**31), unit_price="1000.01"),
    ]
    amounts_df = make_raw_df(spark, rows).selectExpr(
        "invoice_no", measures.cents_to_decimal(measures.AMOUNT_CENTS)
    )
    assert [amount for _, amount in collect_sorted_rows(amounts_df)] == [
        6,
        0,
        0,
        Decimal("1000.01") * 2**31,
    ]


def test_durations_are_rounded_down(spark):
    start = "TIMESTAMP '2025-01-01 00:00:00.9'"
    end = "TIMESTAMP '2025-01-01 00:00:02.1'"
    forward_expr = measures.seconds_between(start, end)
    backward_expr = measures.seconds_between(end, start)
    assert evaluate(spark, forward_expr, backward_expr) == (1, -2)
