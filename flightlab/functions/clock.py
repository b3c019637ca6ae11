"""Column expressions for local times, stored as ``hhmm`` strings with midnight as ``2400``.

``clock_number`` and ``clock_time`` parse the string; the other functions take the parsed integer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day boundaries as hhmm integers. Start times are inclusive; MIDNIGHT ends the day.
AFTERNOON_START = 1200
NIGHT_START = 1700
MIDNIGHT = 2400

_CLOCK_NUMBER_PATTERN = r"^ *[0-9]{1,4} *\z"
_CLOCK_TIME_PATTERN = r"^ *(?:(?:[01]?[0-9]|2[0-3])?[0-5][0-9]|[0-9]|2400) *\z"


def clock_number_sql(column: str) -> str:
    """Return ``clock_number`` as a SQL string, for expressions persisted with a model."""
    return f"CASE WHEN `{column}` RLIKE r'{_CLOCK_NUMBER_PATTERN}' THEN CAST(`{column}` AS INT) END"


def clock_number(column: str) -> Column:
    """Parse one to four digits, optionally space-padded, as an integer; otherwise return null.

    ``'0930'`` parses to 930. The value is not validated as a time: ``'1275'`` parses to 1275.
    """
    return F.expr(clock_number_sql(column))


def clock_time(column: str) -> Column:
    """Parse like ``clock_number``, but also return null above 2400 or for minutes above 59."""
    raw_time = F.col(column)
    return F.when(raw_time.rlike(_CLOCK_TIME_PATTERN), raw_time.cast("int"))


def clock_hour(time: Column) -> Column:
    """Extract the hour, from 0 to 24."""
    return (time / 100).cast("int")


def clock_seconds(time: Column) -> Column:
    """Convert the time to seconds since midnight; 2400 maps to 86,400."""
    return clock_hour(time) * 3600 + time % 100 * 60


def clock_digits(time: Column) -> Column:
    """Format the time as a zero-padded four-character string."""
    return F.lpad(time.cast("string"), 4, "0")


def clock_digit_array(time: Column) -> Column:
    """Split ``clock_digits`` into an array of four single-character strings."""
    return F.split(clock_digits(time), "")


def clock_text(time: Column) -> Column:
    """Format the time as ``HH:MM``."""
    return F.overlay(clock_digits(time), F.lit(":"), 3, 0)


def time_of_day_sql(column: str) -> str:
    """Return ``time_of_day`` as a SQL string."""
    return (
        f"CASE WHEN `{column}` < {AFTERNOON_START} THEN 'morning'"
        f" WHEN `{column}` < {NIGHT_START} THEN 'afternoon'"
        f" WHEN `{column}` IS NOT NULL THEN 'night' END"
    )


def time_of_day(column: str) -> Column:
    """Classify the ``hhmm`` integer in ``column`` as ``morning``, ``afternoon`` or ``night``."""
    return F.expr(time_of_day_sql(column))


def hour_bucket_sql(column: str) -> str:
    """Return ``hour_bucket`` as a SQL string."""
    return f"CASE WHEN `{column}` <= {MIDNIGHT} THEN floor((`{column}` - 59) / 100) + 1 END"


def hour_bucket(column: str) -> Column:
    """Map the ``hhmm`` integer in ``column`` to the hour bucket (0 to 24) used by the models.

    Buckets start at minute 59, so 858 is in bucket 8 and 859 in bucket 9. Returns null above 2400.
    """
    return F.expr(hour_bucket_sql(column)).cast("int")
