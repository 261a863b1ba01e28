"""Column -> Column date and time helpers.

All parsing is tolerant: text that does not fit the format gives null instead
of failing the job (ANSI mode would otherwise raise).  Timestamps parsed from
wall-clock text are returned as ``timestamp_ntz`` so no time zone shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwise.functions.util import as_col

# English month abbreviations in calendar order (as used in 'MMM-yy' labels).
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday names, Monday first (ISO numbering 1..7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def parse_wallclock(col: Column | str, fmt: str) -> Column:
    """Timestamp without time zone from text in ``fmt``; null when unreadable.

    The text is read straight into a zone-free timestamp, so the session's
    time zone (and its daylight-saving gaps) never shifts the wall clock; the
    tolerant parse only decides whether the text is readable.
    """
    c = as_col(col)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_date(col: Column | str, fmt: str) -> Column:
    """Date from text in ``fmt``; null when unreadable."""
    return F.try_to_date(as_col(col), fmt)


def parse_month_year(col: Column | str, pivot: int = 69) -> Column:
    """First day of the month of a 'Jan-96' style label.

    Two-digit years at or above ``pivot`` are 19xx, below it 20xx (Spark's own
    'yy' pattern would read 96 as 2096).
    """
    c = as_col(col)
    pattern = r"^\s*([A-Za-z]{3})-([0-9]{2})\s*$"
    abbr = F.initcap(F.regexp_extract(c, pattern, 1))
    yy = F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 2).cast("int"))
    month = F.element_at(F.create_map(*[x for i, m in enumerate(MONTH_ABBR) for x in (F.lit(m), F.lit(i + 1))]), abbr)
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    return F.when(month.isNotNull() & yy.isNotNull(), F.make_date(year, month, F.lit(1)))


def period_start(col: Column | str, period: str) -> Column:
    """First day of the calendar week (Monday), month, quarter or year of a date."""
    unit = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}[period]
    return F.trunc(as_col(col).cast("date"), unit)


def decade_label(year: Column | str, suffix: str = "s") -> Column:
    """'1990s' style label from a year number."""
    y = as_col(year).cast("bigint")
    return F.concat((F.floor(y / 10) * 10).cast("bigint").cast("string"), F.lit(suffix))


def iso_weekday(col: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(as_col(col)) + 5) % 7 + 1).cast("int")


def month_abbr(month_num: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), as_col(month_num).cast("int"))
