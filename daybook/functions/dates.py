"""Business-date column functions.

A business date travels as a text label next to each sample, usually
day-first (``dd/mm/yyyy``). These helpers parse and classify such labels,
derive the business date of an instant, and step over weekdays. All of them
return Spark ``Column`` expressions, so they run inside whole-stage codegen.

The calendar is Monday to Friday, UTC, with no holidays.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label text must look like 1-2 digit day, 1-2 digit month and a 4-digit year.
DATE_LABEL_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Epoch milliseconds of 0001-01-01T00:00Z and 10000-01-01T00:00Z: a valid
# sample time lies in years 1 to 9999.
MIN_VALID_MS = -62135596800000
MAX_VALID_MS_EXCLUSIVE = 253402300800000

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000

# A Monday used as the origin of weekday arithmetic.
_MONDAY = _dt.date(1970, 1, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(label) -> Column:
    """Date of a strict ``d/m/yyyy`` label, else null (no spaces, real dates)."""
    s = _col(label)
    return F.when(s.rlike(DATE_LABEL_SHAPE), F.try_to_date(s, "d/M/yyyy"))


def parse_month_first(label) -> Column:
    """Date of a strict ``m/d/yyyy`` label, else null."""
    s = _col(label)
    return F.when(s.rlike(DATE_LABEL_SHAPE), F.try_to_date(s, "M/d/yyyy"))


def date_format_class(label) -> Column:
    """``ddmm_ambiguous``, ``ddmm``, ``mmdd`` or ``invalid`` for a raw label."""
    dd = parse_day_first(label)
    mm = parse_month_first(label)
    return (
        F.when(dd.isNotNull() & mm.isNotNull(), F.lit("ddmm_ambiguous"))
        .when(dd.isNotNull(), F.lit("ddmm"))
        .when(mm.isNotNull(), F.lit("mmdd"))
        .otherwise(F.lit("invalid"))
    )


def classified_date(label) -> Column:
    """The date a raw label stands for: day-first unless only month-first parses."""
    return F.coalesce(parse_day_first(label), parse_month_first(label))


def valid_epoch_ms(ms) -> Column:
    """True when an epoch-millisecond value falls in years 1 to 9999."""
    m = _col(ms)
    return (m >= F.lit(MIN_VALID_MS)) & (m < F.lit(MAX_VALID_MS_EXCLUSIVE))


def date_start_ms(date_col) -> Column:
    """Epoch milliseconds of a date's UTC midnight."""
    return F.unix_date(_col(date_col)).cast("long") * F.lit(MS_PER_DAY)


def business_date(ts, cutoff_hour: int = 6) -> Column:
    """Business date of an instant.

    A weekday at or after the cutoff hour is its own business date. Otherwise
    step back from the instant's date: Saturday 1 day, Sunday 2, Monday 3 and
    Tuesday to Friday 1.
    """
    t = _col(ts)
    d = F.to_date(t)
    dow = F.weekday(d)  # Monday = 0 ... Sunday = 6
    back = (
        F.when(dow == 5, 1).when(dow == 6, 2).when(dow == 0, 3).otherwise(1)
    )
    return F.when((dow < 5) & (F.hour(t) >= cutoff_hour), d).otherwise(
        F.date_sub(d, back)
    )


def _days_from_monday(d) -> Column:
    return F.datediff(_col(d), F.lit(_MONDAY))


def _from_weekday_position(q: Column) -> Column:
    weeks = F.floor(q / 5)
    return F.date_add(
        F.lit(_MONDAY), (weeks * 7 + (q - weeks * 5)).cast("int")
    )


def weekday_position(d) -> Column:
    """Ordinal of a date in the weekday sequence; weekends share Friday's + 1."""
    o = _days_from_monday(d)
    weeks = F.floor(o / 7)
    return weeks * 5 + F.least(o - weeks * 7, F.lit(5))


def subtract_weekdays(d, n) -> Column:
    """Step back ``n`` weekdays; ``n <= 0`` returns the date unchanged."""
    nn = _col(n) if not isinstance(n, int) else F.lit(n)
    o = _days_from_monday(d)
    weeks = F.floor(o / 7)
    q = weeks * 5 + F.least(o - weeks * 7, F.lit(5)) - nn
    return F.when(nn <= 0, _col(d)).otherwise(_from_weekday_position(q))


def add_weekdays(d, n) -> Column:
    """The ``n``-th weekday strictly after a date (``n >= 1``)."""
    nn = _col(n) if not isinstance(n, int) else F.lit(n)
    o = _days_from_monday(d)
    weeks = F.floor(o / 7)
    q = weeks * 5 + F.least(o - weeks * 7, F.lit(4)) + nn
    return _from_weekday_position(q)


def manufactured_timestamp(biz_date, submission_ms, staleness_days: int = 365) -> Column:
    """Map a submission time into its business day: midnight + (t - midnight) / N.

    Stateless and monotone in submission time, so later resubmissions of a
    date land later within the same day. ``N <= 0`` means 365.
    """
    n = staleness_days if staleness_days > 0 else 365
    mid_us = F.unix_date(_col(biz_date)).cast("long") * F.lit(US_PER_DAY)
    sub_us = _col(submission_ms).cast("long") * F.lit(1000)
    return F.timestamp_micros(mid_us + F.floor((sub_us - mid_us) / F.lit(n)).cast("long"))


def weekday_spine(end_date, offset_days) -> Column:
    """Array of weekdays in ``[end - offset, end]`` (calendar-day offset)."""
    e = _col(end_date)
    start = F.date_sub(e, offset_days)
    days = F.sequence(start, e)
    return F.filter(days, lambda x: F.weekday(x) < 5)
