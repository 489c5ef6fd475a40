"""Time columns: post dates, display strings and archive folder months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A post date looks like 'Wed Jun 06 20:19:24 +0000 2018'.  Spark formats the
# weekday ('EEE') but will not parse it, so the first four characters are cut
# off and the rest is read with this pattern; the weekday is never checked.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# Long English display form, e.g. 'June 06 2018, 08:19:24 PM'.
DISPLAY_PATTERN = "MMMM dd yyyy, hh:mm:ss a"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_time(created_at="created_at") -> Column:
    """The post date as a UTC timestamp; null for junk or impossible dates."""
    return F.try_to_timestamp(F.substr(_c(created_at), F.lit(5)), F.lit(CREATED_AT_PATTERN))


def display_time(ts) -> Column:
    """A timestamp rendered in the session zone (UTC) as the long English form."""
    return F.date_format(_c(ts), DISPLAY_PATTERN)


def month_start(ts) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(F.to_date(_c(ts)), "month")


def folder_year(member="member") -> Column:
    """Year of the archive folder a line was stored in (characters 1-4 of the member)."""
    return F.substring(_c(member), 1, 4).try_cast("int")


def folder_month(member="member") -> Column:
    """Month of the archive folder (characters 6-7 of the member), not the post's date."""
    return F.substring(_c(member), 6, 2).try_cast("int")


def folder_date(member="member") -> Column:
    """Date of the archive folder (characters 1-10 of the member, 'YYYY/MM/DD')."""
    return F.try_to_date(F.substring(_c(member), 1, 10), "yyyy/MM/dd")


def utc_instant(value) -> Column:
    """A literal time; a ``datetime`` without a zone is read as UTC, wherever the driver runs."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
