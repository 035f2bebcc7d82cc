"""Date and time helpers that are independent of the session time zone.

Ride times are wall-clock times (``timestamp_ntz``) and load times are instants (``timestamp``). Most Spark
conversions between the two, or to epoch seconds, depend on the session time zone; these helpers do not.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, sequence

SECONDS_PER_DAY = 24 * 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def epoch_seconds(dt: datetime) -> int:
    return int(as_utc(dt).replace(tzinfo=timezone.utc).timestamp())


def instant(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal."""
    return expr(f"TIMESTAMP_LTZ '{as_utc(dt)}Z'")


def clock(dt: datetime) -> Column:
    """Return ``dt`` in UTC as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt)}'")


def date_literal(dt: datetime) -> str:
    """Return the UTC date of ``dt`` as a SQL literal, for use in a rule."""
    return f"DATE '{as_utc(dt).date()}'"


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` values."""
    return expr(f"bigint({end} - {start})")


def ntz_to_epoch_seconds(column: str) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch."""
    return seconds_between(_EPOCH, column)


def truncate_to_hour(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of the hour."""
    return expr(
        f"{column} - make_dt_interval(0, 0, minute({column}), extract(SECOND FROM {column}))"
    )


def month_start(column: str) -> Column:
    """Return the first day of the month for a date or ``timestamp_ntz``."""
    return expr(f"trunc(date({column}), 'month')")


def to_utc_ntz(column: str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({column}), {_EPOCH})")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a ``timestamp``."""
    return to_utc_ntz(column).cast("date")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date))
