"""Access-log time parsing that does not depend on session settings.

An access-log time looks like ``10/Oct/2011:23:55:36 -0700``: day, English
month abbreviation, year, clock time and the server's own UTC offset.  The
instant it names is fixed by the text alone, so it is computed with integer
arithmetic on fixed-width fields instead of Spark's datetime parser, whose
result type and error behaviour follow the session's time-zone,
timestamp-type and ANSI settings.  Invalid calendar dates (``31/Feb``) and
other forms give NULL.  All of it compiles into generated code.

The time text is used by several sub-expressions, so pass a column
reference.  Reports keyed by time do not filter on the parsed value (Catalyst
would push such a filter into the scan and expand the extraction there
once per use); they group first and drop groups without valid times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecraft.functions.regex import full_match

# The twelve English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# dd/Mon/yyyy:HH:MM:SS followed by a +hhmm or -hhmm offset; fixed width.
APACHE_TIME_SHAPE = (r"[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}"
                     r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}")

# ISO date written as YYYY-MM-DD.
ISO_DATE_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

_SECONDS_PER_DAY = 86400


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def civil_days(year: Column, month: Column, day: Column) -> Column:
    """Days from 1970-01-01 to a proleptic Gregorian date, as a long.

    Years are counted from March so that the leap day falls at the end of
    the year: with ``y`` the March-based year and ``mp`` the month counted
    from March, the day number is ``365y + y/4 - y/100 + y/400 +
    (153mp + 2)/5 + day - 1`` (floor divisions), less 719468, the day
    number of 1970-01-01.
    """
    y = year - F.when(month <= 2, 1).otherwise(0)
    mp = F.when(month > 2, month - 3).otherwise(month + 9)
    return (y * 365 + F.floor(y / 4) - F.floor(y / 100) + F.floor(y / 400)
            + F.floor((mp * 153 + 2) / 5) + day - 1 - 719468).cast("long")


def days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def valid_date(year: Column, month: Column, day: Column) -> Column:
    return ((month >= 1) & (month <= 12) & (day >= 1)
            & (day <= days_in_month(year, month)))


def apache_epoch_seconds(time_text: Column) -> Column:
    """Epoch seconds (UTC) of an access-log time, or NULL."""
    t = time_text
    day = _part(t, 1, 2)
    month = ((F.instr(F.lit("".join(MONTHS)), F.substring(t, 4, 3)) + 2) / 3).cast("int")
    year = _part(t, 8, 4)
    hour, minute, second = _part(t, 13, 2), _part(t, 16, 2), _part(t, 19, 2)
    sign = F.when(F.substring(t, 22, 1) == "-", -1).otherwise(1)
    off_h, off_m = _part(t, 23, 2), _part(t, 25, 2)
    valid = (full_match(t, APACHE_TIME_SHAPE)
             & valid_date(year, month, day)
             & (hour <= 23) & (minute <= 59) & (second <= 59)
             & (off_h <= 18) & (off_m <= 59))
    local = (civil_days(year, month, day) * _SECONDS_PER_DAY
             + hour * 3600 + minute * 60 + second)
    return F.when(valid, (local - sign * (off_h * 3600 + off_m * 60)).cast("long"))


def apache_timestamp(time_text: Column) -> Column:
    """The instant named by an access-log time, as a TIMESTAMP, or NULL."""
    return F.timestamp_seconds(apache_epoch_seconds(time_text))


def utc_day_number(epoch_seconds: Column) -> Column:
    """Whole days since 1970-01-01 of an epoch-seconds value, as a long."""
    return F.floor(epoch_seconds / _SECONDS_PER_DAY)


def utc_date_of_seconds(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(utc_day_number(epoch_seconds).cast("int"))


def truncate_seconds(epoch_seconds: Column, unit: int) -> Column:
    """TIMESTAMP of ``epoch_seconds`` cut down to a whole multiple of
    ``unit`` seconds (60 for minutes, 3600 for hours), in UTC."""
    return F.timestamp_seconds(F.floor(epoch_seconds / unit) * unit)


def iso_date(text: Column) -> Column:
    """DATE from ``YYYY-MM-DD`` text, NULL for other forms or invalid dates.
    Dates carry no time zone, so the result is the same in every session."""
    return F.when(full_match(text, ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
