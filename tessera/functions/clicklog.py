"""Column rules for raw click-log lines.

A line is ``<epoch ms> <province> <city> <user id> <ad id>``, separated by
single spaces; fields after the fifth are ignored. Every rule here is a
built-in Catalyst expression, so parsing runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of fields a click needs.
CLICK_FIELDS = 5

# A timestamp holds 2**63 microseconds each way; the margin leaves room for windows.
LATEST_MS = 9_200_000_000_000_000

# The shape of a click line: a signed integer, two space-free text fields (may
# be empty), two signed integers, then a space (the rest ignored) or the end.
CLICK_SHAPE = r"^[+-]?[0-9]+ [^ ]* [^ ]* [+-]?[0-9]+ [+-]?[0-9]+(?: |\z)"


def line_fields(line: Column) -> Column:
    """Split at every single space, keeping at most the five fields plus the rest.

    The limit keeps long trailing text in one element instead of splitting it
    all; an empty line gives one empty field.
    """
    return F.split(line, " ", CLICK_FIELDS + 1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when the line is shorter."""
    return F.get(fields, i)


def has_click_shape(line: Column) -> Column:
    """True when the line has the click shape; NULL for a NULL line.

    One regular expression over the raw line replaces a check per field;
    only the 64-bit range of the three numbers is left to check.
    """
    return line.rlike(CLICK_SHAPE)


def reject_reason(line: Column, fields: Column, valid: Column) -> Column:
    """Why a message is not a click: 'null', 'too_short', 'bad_number' or NULL.

    ``valid`` is the full click rule; the split is only looked at again for
    the few lines that fail it.
    """
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(valid, F.lit(None).cast("string"))
        .when(F.size(fields) < CLICK_FIELDS, F.lit("too_short"))
        .otherwise(F.lit("bad_number"))
    )


def representable_ms(epoch_ms: Column) -> Column:
    """Epoch milliseconds limited to what a timestamp can hold.

    A log line may carry any 64-bit time, for instance nanoseconds written where
    milliseconds belong. Such a click counts at the first or last time possible
    (about 290,000 years from now) instead of ending the job.
    """
    return F.greatest(F.least(epoch_ms, F.lit(LATEST_MS)), F.lit(-LATEST_MS))


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(representable_ms(epoch_ms) / F.lit(86_400_000)).cast("int"))


def utc_day_text(epoch_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_day(epoch_ms), "yyyy-MM-dd")
