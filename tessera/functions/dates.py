"""Date and time rules shared by the period, tag and event-time jobs.

Three parsing strictness levels exist, each used where its report asks for it:

* ``strict_date`` -- exactly ``yyyy-MM-dd`` naming a real day.
* ``loose_date`` -- ``yyyy-M-d`` (one or two digit month and day) naming a
  real day, optionally followed by a space and a time of day that is ignored.
* ``strict_timestamp`` -- exactly ``yyyy-MM-dd HH:mm:ss`` naming a real
  instant, read as UTC.

Impossible or malformed values become NULL; nothing throws.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOOSE_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
STRICT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def strict_date(text: Column) -> Column:
    """DATE when the text is exactly ``yyyy-MM-dd`` and a real day, else NULL."""
    return F.when(text.rlike(STRICT_DATE), text.try_cast("date"))


def loose_date(text: Column) -> Column:
    """DATE for ``yyyy-M-d`` with an optional trailing time, else NULL."""
    y = F.regexp_extract(text, LOOSE_DATE, 1)
    m = F.regexp_extract(text, LOOSE_DATE, 2)
    d = F.regexp_extract(text, LOOSE_DATE, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(LOOSE_DATE), iso.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """TIMESTAMP (UTC session) for exact ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return F.when(
        text.rlike(STRICT_TIMESTAMP), F.try_to_timestamp(text, F.lit(TIMESTAMP_PATTERN))
    )


def shift_month_aligned(day: Column, months: int | Column) -> Column:
    """Shift by whole months keeping month ends on month ends.

    A last day of month maps to the last day of the target month; any other
    day moves by ``months`` with the day clamped to the target month's length.
    """
    n = months if isinstance(months, Column) else F.lit(months)
    return F.when(day == F.last_day(day), F.last_day(F.add_months(day, n))).otherwise(
        F.add_months(day, n)
    )


def add_months_py(day: dt.date, months: int) -> dt.date:
    """Python twin of Spark's ``add_months``: shift and clamp to month length.

    Used only to turn parameters (an as-of day and offsets) into literal
    filter values that Spark can push into the file scan.
    """
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
