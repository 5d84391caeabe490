"""Expressions for amounts, rates and durations.

Amounts are summed as integer cents, which is exact and much cheaper than summing high-precision
decimals, and are converted to decimal only in the final result.
"""

from tillflow.schemas import MONEY_TYPE

IS_ORDER = "event_type = 'order'"
IS_CANCEL = "event_type = 'cancel'"

# A line's amount is never negative, and is zero if its quantity or price is null.
AMOUNT_CENTS = "coalesce(abs(quantity * CAST(unit_price * 100 AS bigint)), 0)"
ORDER_CENTS = f"if({IS_ORDER}, {AMOUNT_CENTS}, 0)"
CANCEL_CENTS = f"if({IS_CANCEL}, {AMOUNT_CENTS}, 0)"
NET_CENTS = f"if({IS_ORDER}, 1, -1) * {AMOUNT_CENTS}"

ABS_QUANTITY = "abs(CAST(quantity AS bigint))"


def cents_to_decimal(cents: str) -> str:
    return f"CAST(({cents}) * 0.01 AS {MONEY_TYPE})"


def percent(part: str, total: str) -> str:
    """Compute a percentage in doubles, rounded to two decimals; zero unless ``total`` > 0."""
    return f"if({total} > 0, round({part} / {total} * 100, 2), 0D)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return f"({micros} - pmod({micros}, 1000000)) DIV 1000000"
