"""Timestamp functions. All use ``timestamp_ntz``, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_ISO_LAYOUT = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(column: str, time_format: str | None = None) -> Column:
    """Strictly parse the named string column as ``dd/MM/yyyy HH:mm`` or ``yyyy-MM-dd HH:mm:ss``; null if invalid.

    ``time_format`` overrides these formats with a Spark datetime pattern.
    """
    if time_format is not None:
        utc_timestamp = F.try_to_timestamp(
            F.concat(column, F.lit(" Z")), F.lit(f"{time_format} X")
        )
        return from_epoch_seconds(F.unix_seconds(utc_timestamp))

    def substr(start: int, length: int) -> str:
        return f"string(substr(binary(`{column}`), {start}, {length}))"

    # Parsing is the most expensive step of most scans. Reordering day-first strings to ISO format by byte offset and
    # letting the cast validate the digits takes less than half the time of a datetime pattern or a regex.
    return F.expr(f"""try_cast(CASE
            WHEN octet_length(`{column}`) = 16 AND {substr(3, 1)} = '/' AND {substr(6, 1)} = '/' AND {substr(11, 1)} = ' '
                AND {substr(7, 4)} != '0000'
                THEN concat({substr(7, 4)}, '-', {substr(4, 2)}, '-', {substr(1, 2)}, {substr(11, 6)}, ':00')
            WHEN `{column}` RLIKE r'{_ISO_LAYOUT}' THEN `{column}`
        END AS timestamp_ntz)""")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, ignoring daylight saving time."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age on a date, or null before birth. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date: ColumnOrName) -> Column:
        return F.year(date) * 10000 + F.month(date) * 100 + F.day(date)

    difference = to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)
    return F.when(difference >= 0, F.floor(difference / 10000).cast("int"))
