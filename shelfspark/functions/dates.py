"""Date parsing, display formats and reporting periods.

Upload spreadsheets carry dates as free text. Only unambiguous layouts are
accepted: ISO ``yyyy-MM-dd`` (optionally followed by a time) and the Brazilian
day-first ``dd/MM/yyyy``. Anything else, including impossible dates such as
31/02 and spreadsheet serial numbers, becomes NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, strip

ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
BR_DATE_RE = r"^\d{2}/\d{2}/\d{4}$"


def _try_date(c: Column, fmt: str) -> Column:
    # try_to_date returns NULL instead of failing on impossible dates.
    return F.try_to_date(c, fmt)


def iso_date(c: str | Column) -> Column:
    """Strict ISO ``yyyy-MM-dd`` text to a date; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_RE), _try_date(c, "yyyy-MM-dd"))


def upload_date(c: str | Column) -> Column:
    """Spreadsheet date cell to a date: ISO date, ISO date-time or day-first."""
    s = strip(col(c))
    return (
        F.when(s.rlike(ISO_DATE_RE), _try_date(s, "yyyy-MM-dd"))
        .when(s.rlike(ISO_DATETIME_RE), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(s.rlike(BR_DATE_RE), _try_date(s, "dd/MM/yyyy"))
    )


def format_date_br(c: str | Column) -> Column:
    """Date as ``dd/MM/yyyy``; NULL as ''."""
    return F.coalesce(F.date_format(col(c), "dd/MM/yyyy"), F.lit(""))


def format_text_date_br(c: str | Column) -> Column:
    """Date text (ISO or day-first) as ``dd/MM/yyyy``; text that is not a date
    passes through unchanged; NULL as ''."""
    c = col(c)
    s = strip(c)
    parsed = F.when(s.rlike(ISO_DATE_RE), _try_date(s, "yyyy-MM-dd")).when(s.rlike(BR_DATE_RE), _try_date(s, "dd/MM/yyyy"))
    return F.coalesce(F.date_format(parsed, "dd/MM/yyyy"), c, F.lit(""))


def format_text_datetime_br(c: str | Column) -> Column:
    """Date-time text (ISO with time, ISO date, or day-first with time) as
    ``dd/MM/yyyy HH:mm``; a plain date gets no time; other text passes through."""
    c = col(c)
    s = strip(c)
    ts = F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(s, F.lit("dd/MM/yyyy HH:mm:ss")),
        F.try_to_timestamp(s, F.lit("dd/MM/yyyy HH:mm")),
    )
    date_only = F.when(s.rlike(ISO_DATE_RE), _try_date(s, "yyyy-MM-dd"))
    return F.coalesce(
        F.date_format(ts, "dd/MM/yyyy HH:mm"), F.date_format(date_only, "dd/MM/yyyy"), c, F.lit("")
    )


def format_datetime_br(c: str | Column) -> Column:
    """Timestamp as ``dd/MM/yyyy HH:mm`` (seconds dropped); NULL as ''."""
    return F.coalesce(F.date_format(col(c), "dd/MM/yyyy HH:mm"), F.lit(""))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def trailing_year_start(as_of: str | dt.date) -> dt.datetime:
    """Start of the trailing twelve-month window: midnight one year before as_of."""
    d = as_date(as_of)
    try:
        start = d.replace(year=d.year - 1)
    except ValueError:  # 29 February
        start = d.replace(year=d.year - 1, day=28)
    return dt.datetime.combine(start, dt.time())


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def ts_lit(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (built from text, so neither the Python
    process's nor the session's time zone can shift it)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(c: str | Column, date_from: dt.date | None, date_to: dt.date | None) -> Column:
    """Inclusive day range on a timestamp: ``>= from 00:00`` and ``< to + 1 day``.

    Both bounds stay on the bare column so Parquet can skip row groups.
    """
    c = col(c)
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (c >= ts_lit(dt.datetime.combine(date_from, dt.time())))
    if date_to is not None:
        cond = cond & (c < ts_lit(dt.datetime.combine(date_to + dt.timedelta(days=1), dt.time())))
    return cond


# Display labels of the calendar series and the audit views.
PERIOD_LABELS = {"month": "MM/yyyy", "day": "dd/MM", "second": "dd/MM/yyyy HH:mm:ss"}


def period_label(c: str | Column, style: str) -> Column:
    """``month`` as MM/yyyy, ``day`` as dd/MM, ``second`` as dd/MM/yyyy HH:mm:ss.
    Sort on the date itself, not on the label."""
    return F.date_format(col(c), PERIOD_LABELS[style])


def filter_period(
    c: str | Column,
    period: str,
    as_of: str | dt.date | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> Column:
    """Reporting periods as range predicates on the bare column (so they reach
    the Parquet scan): ``days`` is the inclusive day range ``date_from`` to
    ``date_to``; ``month`` the calendar month of ``as_of``; ``trailing_year``
    everything from one year before ``as_of`` on, with no upper bound."""
    if period == "days":
        return day_range(c, date_from, date_to)
    d = as_date(as_of)
    if period == "month":
        first = d.replace(day=1)
        return day_range(c, first, add_months(first, 1) - dt.timedelta(days=1))
    if period == "trailing_year":
        return col(c) >= ts_lit(trailing_year_start(d))
    raise ValueError(f"unknown period {period!r}")
