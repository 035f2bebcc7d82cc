"""Strict parsers for raw string columns. Surrounding spaces are ignored, and invalid input returns null.

A plain cast is too permissive: it accepts ``NaN`` and ``1e3`` as numbers and ``2025`` as a date.
Each parser therefore validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# In Java regexes, \d matches only ASCII digits. Out-of-range days and hours are rejected by the cast.
_NUMBER_PATTERN = r"[+-]?\d{1,18}(?:\.\d+)?"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:{_OFFSET_PATTERN})?"
_TIMESTAMP_NTZ_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _when_matches(column: str, pattern: str, value_expr: str) -> Column:
    return expr(rf"CASE WHEN {column} RLIKE r'\A *{pattern} *\z' THEN {value_expr} END")


def number(column: str) -> Column:
    """Parse a plain decimal number with up to 18 integer digits as a double."""
    return _when_matches(column, _NUMBER_PATTERN, f"try_cast({column} AS double)")


def parse_rounded_number(column: str, scale: int) -> Column:
    """Parse a number as a double, rounding it as a decimal first so floating-point error cannot affect ties."""
    return _when_matches(
        column,
        _NUMBER_PATTERN,
        f"double(try_cast({column} AS decimal({19 + scale}, {scale})))",
    )


def whole_number(column: str) -> Column:
    """Parse a number and round it to an integer, with ties away from zero."""
    return _when_matches(
        column, _NUMBER_PATTERN, f"bigint(try_cast({column} AS decimal(19, 0)))"
    )


def date(column: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _when_matches(column, _DATE_PATTERN, f"try_cast({column} AS date)")


def clock_time(column: str) -> Column:
    """Parse a timestamp as ``timestamp_ntz``, ignoring any trailing Z or UTC offset."""
    return _when_matches(
        column,
        _TIMESTAMP_PATTERN,
        f"try_cast(left(trim({column}), {_TIMESTAMP_NTZ_LENGTH}) AS timestamp_ntz)",
    )


def parse_zoned_timestamp(column: str, default_zone: str) -> Column:
    """Parse a timestamp as ``timestamp_ltz``, using ``default_zone`` if it has no Z or UTC offset."""
    zone_suffix = (
        f"if(length(trim({column})) = {_TIMESTAMP_NTZ_LENGTH}, '{default_zone}', '')"
    )
    return _when_matches(
        column,
        _TIMESTAMP_PATTERN,
        f"try_cast(trim({column}) || {zone_suffix} AS timestamp_ltz)",
    )


def boolean(column: str) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 as a boolean, ignoring case."""
    return _when_matches(column, "[A-Za-z01]+", f"try_cast({column} AS boolean)")


def point(column: str) -> Column:
    """Parse ``latitude,longitude`` into a struct of ``lat`` and ``lon``. Return null if either is out of range."""
    lat, lon = (
        f"try_cast(substring_index({column}, ',', {index}) AS double)"
        for index in (1, -1)
    )
    # Validate the ranges in the regex so that each coordinate is cast only once.
    lat_pattern = r"(?:[0-8]?\d(?:\.\d+)?|90(?:\.0+)?)"
    lon_pattern = r"(?:(?:1[0-7]\d|\d\d?)(?:\.\d+)?|180(?:\.0+)?)"
    prefix = r"[+-]?(?!\d{19})0*"
    return _when_matches(
        column,
        f"{prefix}{lat_pattern} *, *{prefix}{lon_pattern}",
        f"struct({lat} AS lat, {lon} AS lon)",
    )
