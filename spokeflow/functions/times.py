"""Date and timestamp parsing for trip data.

Docks record local wall-clock time, which these functions preserve: UTC offsets are ignored, results
do not depend on the session time zone, and unparseable strings return null instead of raising.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.names import ColumnOrName, as_column

_ISO_SECOND = r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_PATTERN = rf"^{_ISO_SECOND}(?:\.\d{{1,6}})?(?=(?:Z|[+-]\d\d:\d\d)?\z)"
_SLASH_PATTERN = (
    r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) ((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)\z"
)

# Length of the yyyy-MM-dd prefix that identifies each calendar period.
_PERIOD_WIDTHS = {"year": 4, "month": 7, "day": 10}


def parse_iso_date_prefix(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix, ignoring leading spaces; null if invalid."""
    prefix = F.substring(F.ltrim(text), 1, 10)
    # The cast alone also accepts "2019", "2019-1-5" and signed years. These checks restrict it to
    # the full format, and are much cheaper per row than a regex.
    is_full_date = (
        (prefix >= "0001")
        & (F.substring(prefix, 5, 1) == "-")
        & (F.substring(prefix, 8, 1) == "-")
        & F.substring(prefix, 10, 1).between("0", "9")
    )
    return F.when(is_full_date, prefix.try_cast("date"))


def measurement_year(text: ColumnOrName = "starttime") -> Column:
    """Return a trip's reporting year: the calendar year of its recorded start date."""
    return F.year(parse_iso_date_prefix(text))


def parse_iso_timestamp_prefix(text: ColumnOrName) -> Column:
    """Parse the trimmed text's ``yyyy-MM-dd HH:mm:ss`` prefix (``T`` allowed); null if invalid."""
    prefix = F.substring(F.ltrim(text), 1, 19)
    return F.when(prefix.rlike(f"^{_ISO_SECOND}"), prefix.try_cast("timestamp_ntz"))


def parse_us_timestamp(text: ColumnOrName) -> Column:
    """Parse a string that fully matches ``month/day/yyyy hour:mm``, with optional seconds."""
    trimmed = F.trim(text)
    reordered = F.regexp_replace(trimmed, _SLASH_PATTERN, "$3-$1-$2 $4")
    return F.when(trimmed.rlike(_SLASH_PATTERN), reordered.try_cast("timestamp_ntz"))


def parse_timestamp_strict(text: ColumnOrName) -> Column:
    """Parse a string that fully matches the ISO format or the :func:`parse_us_timestamp` format."""
    iso_match = F.regexp_substr(F.trim(text), F.lit(_ISO_PATTERN))
    return F.coalesce(iso_match.try_cast("timestamp_ntz"), parse_us_timestamp(text))


def parse_timestamp_lenient(text: ColumnOrName) -> Column:
    """Parse a timestamp to second precision.

    Tries :func:`parse_iso_timestamp_prefix`, then falls back to :func:`parse_us_timestamp`.
    """
    return F.coalesce(parse_iso_timestamp_prefix(text), parse_us_timestamp(text))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, discarding any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("bigint")


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the second, avoiding ``date_trunc``'s time zone conversion."""
    time_of_day = F.make_dt_interval(
        F.lit(0), F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )
    return truncate_to_day(timestamp) + time_of_day


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return truncate_to_day(timestamp) + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def format_period(date: ColumnOrName, period: str) -> Column:
    """Format a date by period as ``2019``, ``2019-03`` or ``2019-03-07``; ``undated`` if null."""
    if period not in _PERIOD_WIDTHS:
        raise ValueError(
            f"period must be one of {list(_PERIOD_WIDTHS)}, not {period!r}"
        )
    label = F.substring(as_column(date).cast("string"), 1, _PERIOD_WIDTHS[period])
    return F.coalesce(label, F.lit("undated"))
