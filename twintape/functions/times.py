"""Times as zone-less UTC timestamps, and the session clock.

Session day D runs from the session hour on D up to, but not including, that hour on D+1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twintape.functions.columns import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LAST_MS_OF_9999 = 253_402_300_799_999
# Written exactly like 2023-01-31T16:00:00.000Z, in any year or in one from 1970 on.
_ISO_PATTERN = r"^(?:{years})-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ\z"
_ANY_YEAR_PATTERN = r"(?!0000)\d{4}"
_VALID_YEAR_PATTERN = r"19[7-9]\d|[2-9]\d{3}"


def hours(count: int) -> Column:
    """An interval of whole hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def minutes(count: int) -> Column:
    """An interval of whole minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def from_epoch_ms(milliseconds: ColumnOrName) -> Column:
    """The time that many milliseconds after the epoch; null outside the years 1970 to 9999."""
    milliseconds = as_column(milliseconds)
    valid = F.when(milliseconds.between(0, _LAST_MS_OF_9999), milliseconds)
    return F.timestamp_add("MILLISECOND", valid, F.expr(_EPOCH))


def epoch_ms(ts: ColumnOrName) -> Column:
    """Milliseconds since the epoch. `unix_millis` would read the time in the session's zone."""
    return F.call_function(
        "div", as_column(ts) - F.expr(_EPOCH), F.expr("INTERVAL '0.001' SECOND")
    )


def parse_iso_time(text: ColumnOrName, any_year: bool = False) -> Column:
    """Read a real instant written exactly like 2023-01-31T16:00:00.000Z, by default from 1970 on; else null."""
    text = as_column(text)
    pattern = _ISO_PATTERN.format(
        years=_ANY_YEAR_PATTERN if any_year else _VALID_YEAR_PATTERN
    )
    return F.when(text.rlike(pattern), text).try_cast("timestamp_ntz")


def format_iso_time(ts: ColumnOrName) -> Column:
    """Write a time as `parse_iso_time` reads it. `date_format` would take it through the session's zone."""
    seconds = F.translate(F.left(as_column(ts).cast("string"), F.lit(19)), " ", "T")
    return F.format_string("%s.%03dZ", seconds, F.pmod(epoch_ms(ts), F.lit(1000)))


def date_of(ts: ColumnOrName) -> Column:
    """The UTC date of a time."""
    return as_column(ts).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """The time at which a UTC date begins."""
    return as_column(day).cast("timestamp_ntz")


def floor_time(ts: ColumnOrName, width_minutes: int) -> Column:
    """The start of the slot that holds `ts`, on a grid that begins at the epoch."""
    return F.window(ts, f"{width_minutes} minutes")["start"]


def session_day(ts: ColumnOrName, session_hour: int) -> Column:
    """The session day that holds a time."""
    return date_of(as_column(ts) - hours(session_hour))


def normalise_session_timestamp(ts: ColumnOrName, session_hour: int) -> Column:
    """Relabel a daily bar stamped in the session hour as hour 0 of that date; other hours stay."""
    ts = as_column(ts)
    return F.when(F.hour(ts) == session_hour, ts - hours(session_hour)).otherwise(ts)


def month_label(day: ColumnOrName) -> Column:
    """The calendar month of a date, written like 2023-01."""
    return F.substring(as_column(day).cast("string"), 1, 7)
