"""Date expressions: last-update parsing, file-name dates and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
# Slash family: M/d/yyyy H:mm, M/d/yy H:mm and M/d/yyyy. A two-digit year must
# carry a time of day.
_SLASH = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/(?:[0-9]{{4}}|[0-9]{{2}}(?= ))(?: {_TIME})?\z"
# Dash family: yyyy-MM-dd'T'HH:mm:ss, yyyy-MM-dd HH:mm:ss and yyyy-MM-dd HH:mm.
_DASH = rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}(?:T{_TIME}:[0-5][0-9]| {_TIME}(?::[0-5][0-9])?)\z"


def parse_report_date(text: Column) -> Column:
    """The calendar date written in a last-update text, or NULL.

    Accepted formats: M/d/yyyy H:mm, M/d/yy H:mm (20yy), M/d/yyyy,
    yyyy-MM-dd'T'HH:mm:ss, yyyy-MM-dd HH:mm:ss and yyyy-MM-dd HH:mm, matching the
    whole text. The time of day is checked and then dropped; no zone shift applies.
    Impossible dates such as 2/30/2020 and any surrounding white space give NULL.
    """
    day = F.substring_index(text, " ", 1)
    year = F.right(F.concat(F.lit("20"), F.substring_index(day, "/", -1)), F.lit(4))
    slash = F.concat(year, F.lit("-"), F.replace(F.substring_index(day, "/", 2), F.lit("/"), F.lit("-")))
    # Each text is matched once or twice, whatever its format; every row of a feed passes here.
    ymd = F.when(text.rlike(_DASH), F.substring_index(day, "T", 1)).when(text.rlike(_SLASH), slash)
    return ymd.try_cast("date")


def file_date(name: Column, suffix: str = ".csv", strict: bool = True) -> Column:
    """The date named by a daily file name ``MM-DD-YYYY.csv``.

    With ``strict`` a malformed name fails the job instead of giving NULL.
    """
    daily = name.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}" + suffix.replace(".", r"\.") + "$")
    parsed = F.when(daily, F.concat(F.substring(name, 7, 4), F.lit("-"), F.substring(name, 1, 5))).try_cast("date")
    if not strict:
        return parsed
    error = F.raise_error(F.concat(F.lit("not a daily file name: "), F.coalesce(name, F.lit("NULL"))))
    return F.coalesce(parsed, error.cast("date"))


def file_name_for(day: Column, suffix: str = ".csv") -> Column:
    """The daily file name ``MM-DD-YYYY.csv`` of a date."""
    return F.concat(F.date_format(day, "MM-dd-yyyy"), F.lit(suffix))


def padded_month_name(d: Column) -> Column:
    """English month name, right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def padded_day_name(d: Column) -> Column:
    """English weekday name, right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(d)


def iso_week_monday(d: Column) -> Column:
    """The Monday that starts the ISO week of ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_year(d: Column) -> Column:
    """The ISO week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(iso_week_monday(d), 3))


def date_key(d: Column) -> Column:
    """Integer date id ``yyyyMMdd``: distinct per date, stable, and ordered like the dates."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
