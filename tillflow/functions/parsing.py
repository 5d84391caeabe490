"""Strict parsers for string fields. Values that do not fully match the format become null.

A plain cast would trim whitespace and accept exponents, signs or partial dates, so each parser
first validates the value against the exact format that the source systems write.
"""

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_US_TIMESTAMP_PATTERN = (
    "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?"
)

# A date and time, with an optional UTC offset that is dropped rather than converted.
INTERVAL_BOUND_PATTERN = (
    f"({_DATE_PATTERN}[ T]{_TIME_PATTERN})(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
)


def full_match(text: str, pattern: str) -> str:
    """Return a predicate that is true if the entire string matches the regular expression."""
    return rf"{text} RLIKE r'^{pattern}\z'"


def _extract_first_group(text: str, pattern: str) -> str:
    return rf"regexp_extract({text}, r'^{pattern}\z', 1)"


def read_quantity(text: str) -> str:
    """Parse a 32-bit integer, allowing the trailing ``.0`` that spreadsheets add."""
    digits = _extract_first_group(text, r"(-?[0-9]+)(?:\.0)?")
    return f"try_cast({digits} AS int)"


def read_price(text: str) -> str:
    """Parse a decimal and round it to cents, with ties rounded away from zero."""
    number = _extract_first_group(text, r"(-?[0-9]+(?:\.[0-9]+)?)")
    return f"try_cast({number} AS decimal(10,2))"


def read_customer_id(text: str) -> str:
    """Normalize an integer id of any length, as a string: ``104126.0`` becomes ``104126``."""
    digits = _extract_first_group(text, r"0*([0-9]+)(?:\.0)?")
    return f"nullif({digits}, '')"


def read_file_time(text: str) -> str:
    """Parse an invoice file timestamp: ``M/d/yyyy H:mm[:ss]`` or ``yyyy-MM-dd HH:mm:ss``."""
    return f"""CASE
        WHEN {full_match(text, _US_TIMESTAMP_PATTERN)} THEN try_to_timestamp({text}, 'M/d/yyyy H:mm[:ss]')
        WHEN {full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")} THEN try_cast({text} AS timestamp)
    END"""


def read_message_time(text: str) -> str:
    """Parse a message timestamp in ``yyyy-MM-ddTHH:mm:ss`` format."""
    return f"if({full_match(text, f'{_DATE_PATTERN}T{_TIME_PATTERN}')}, try_cast({text} AS timestamp), NULL)"


def read_bound(text: str) -> str:
    """Parse a reload interval bound, dropping any UTC offset."""
    return (
        f"try_cast({_extract_first_group(text, INTERVAL_BOUND_PATTERN)} AS timestamp)"
    )
