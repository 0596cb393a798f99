"""Strict parsers for string columns. Malformed input returns null instead of raising an error.

Spark's built-in casts are too lenient for this data: they trim spaces and accept ``nan``, ``+1`` or ``2017-2``.
Each parser therefore validates the exact format first.
"""

from railtide.functions import Sql
from railtide.network import MISSING_TEXT

INTEGER_PATTERN = r"-?\d{1,9}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.\d+)?"
DAY_PATTERN = r"(?!0000)\d{8}"
SERVICE_TIME_PATTERN = r"\d{1,2}:[0-5]\d:[0-5]\d"
# Reject the first three hours of year 1, whose service day would precede the minimum date.
BOARD_TIME_PATTERN = (
    r"(?!01/01/0001 0[0-2])\d\d/\d\d/(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d"
)


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_integer(text: Sql) -> Sql:
    """Parse one to nine digits with an optional minus sign as an int."""
    return f"if({full_match(text, INTEGER_PATTERN)}, int({text}), NULL)"


def parse_decimal(text: Sql) -> Sql:
    """Parse an integer with an optional fractional part as a double."""
    return f"if({full_match(text, DECIMAL_PATTERN)}, double({text}), NULL)"


def parse_day(text: Sql) -> Sql:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"if({full_match(text, DAY_PATTERN)}, try_cast({iso_date} AS DATE), NULL)"


def parse_service_time(text: Sql) -> Sql:
    """Parse ``H:mm:ss`` or ``HH:mm:ss`` as seconds since midnight. Hours may exceed 23."""
    hours = f"substring_index({text}, ':', 1)"
    minutes = f"substr({text}, -5, 2)"
    seconds = f"substr({text}, -2, 2)"
    total_seconds = f"int({hours}) * 3600 + int({minutes}) * 60 + int({seconds})"
    return f"if({full_match(text, SERVICE_TIME_PATTERN)}, {total_seconds}, NULL)"


def parse_board_time(text: Sql) -> Sql:
    """Parse a valid ``dd/MM/yyyy HH:mm`` string as a ``timestamp_ntz``."""
    return f"if({full_match(text, BOARD_TIME_PATTERN)}, {parse_validated_board_time(text)}, NULL)"


def parse_validated_board_time(text: Sql) -> Sql:
    """Parse like ``parse_board_time``, assuming the format has already been validated."""
    year, month, day, hour, minute = (
        f"int(substr({text}, {start}, {width}))"
        for start, width in ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2))
    )
    return f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0)"


def null_if_unknown(text: Sql) -> Sql:
    """Replace the upstream missing-value sentinel with null."""
    return f"if({text} = '{MISSING_TEXT}', NULL, {text})"


def null_if_empty(text: Sql) -> Sql:
    """Replace an empty string with null."""
    return f"if({text} = '', NULL, {text})"
