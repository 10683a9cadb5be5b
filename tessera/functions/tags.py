"""The three tag rules, as column expressions and as SQL functions.

* ``if_null(x)`` -- 2 when x is NULL, ``''`` or exactly ``'null'``; else 1.
  Case-sensitive and untrimmed: ``'NULL'``, ``' '`` and ``'0'`` give 1.
* ``if_in_months(d, k)`` -- with ``B = add_months(as_of, k)``: for k < 0, 1 when
  ``B < d <= as_of``; for k > 0, 1 when ``as_of < d < B``; else 2. NULL when d
  is missing, is not a date (see ``dates.loose_date``), or k = 0.
* ``if_in_months_o(d, k)`` -- 1 when ``if_in_months`` is 1, else 0.

``register_tag_functions`` installs them as SQL functions whose bodies are
plain SQL expressions, so tag queries call them with no Python in the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import LOOSE_DATE, as_date, loose_date


def if_null(value: Column) -> Column:
    """Validity code: 2 for NULL, '' or 'null', else 1."""
    text = value.cast("string")
    return (
        F.when(text.isNull() | (text == F.lit("")) | (text == F.lit("null")), F.lit(2))
        .otherwise(F.lit(1))
        .cast("int")
    )


def _in_window(day: Column, months: int, as_of: dt.date) -> Column:
    today = F.lit(as_of)
    bound = F.add_months(today, F.lit(months))
    if months < 0:
        return (day > bound) & (day <= today)
    return (day > today) & (day < bound)


def if_in_months(value: Column, months: int, as_of: str | dt.date) -> Column:
    """Month-window tag 1 / 2 / NULL of a date text relative to ``as_of``."""
    if months == 0:
        return F.lit(None).cast("int")
    day = loose_date(value.cast("string"))
    inside = _in_window(day, months, as_date(as_of))
    return F.when(day.isNull(), F.lit(None)).when(inside, F.lit(1)).otherwise(F.lit(2)).cast("int")


def if_in_months_o(value: Column, months: int, as_of: str | dt.date) -> Column:
    """Month-window flag: 1 inside the window, 0 otherwise (missing dates too)."""
    return F.when(if_in_months(value, months, as_of) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def tag_function_sql(as_of: str | dt.date) -> list[str]:
    """SQL that defines the three tag functions with ``as_of`` as their today."""
    today = f"DATE'{as_date(as_of).isoformat()}'"
    pattern = LOOSE_DATE.replace("\\", "\\\\")
    day = (
        "try_cast(concat_ws('-', regexp_extract(d, '{p}', 1), lpad(regexp_extract(d, '{p}', 2), 2, '0'), "
        "lpad(regexp_extract(d, '{p}', 3), 2, '0')) AS DATE)"
    ).format(p=pattern)
    parsed = f"CASE WHEN d RLIKE '{pattern}' THEN {day} END"
    in_months = (
        "CASE WHEN k = 0 OR pd IS NULL THEN CAST(NULL AS INT) "
        f"WHEN k < 0 AND pd > add_months({today}, k) AND pd <= {today} THEN 1 "
        f"WHEN k > 0 AND pd > {today} AND pd < add_months({today}, k) THEN 1 "
        "ELSE 2 END"
    )
    in_months_body = in_months.replace("pd", f"({parsed})")
    return [
        "CREATE OR REPLACE TEMPORARY FUNCTION if_null(x STRING) RETURNS INT "
        "RETURN CASE WHEN x IS NULL OR x = '' OR x = 'null' THEN 2 ELSE 1 END",
        "CREATE OR REPLACE TEMPORARY FUNCTION if_in_months(d STRING, k INT) RETURNS INT "
        f"RETURN {in_months_body}",
        "CREATE OR REPLACE TEMPORARY FUNCTION if_in_months_o(d STRING, k INT) RETURNS INT "
        f"RETURN CASE WHEN ({in_months_body}) = 1 THEN 1 ELSE 0 END",
    ]


def register_tag_functions(spark: SparkSession, as_of: str | dt.date) -> None:
    """Make ``if_null``, ``if_in_months`` and ``if_in_months_o`` callable from SQL."""
    for statement in tag_function_sql(as_of):
        spark.sql(statement)
