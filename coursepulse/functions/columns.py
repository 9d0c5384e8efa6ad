"""Small column expressions.  Each returns a Column and stays inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of DECIMAL(12,2) minutes are DECIMAL(22,2); results keep that type.
MINUTES_TOTAL = "decimal(22,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_day(c: str | Column) -> Column:
    """Calendar day of a date or timestamp (time of day dropped)."""
    return F.to_date(_col(c))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def week_monday(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def round2(c: str | Column) -> Column:
    """Round half up to two places (decimals round half up in Spark)."""
    return F.round(_col(c), 2)


def minutes_total(c: str | Column) -> Column:
    """A minutes sum rounded half up and typed DECIMAL(22,2)."""
    return F.round(_col(c), 2).cast(MINUTES_TOTAL)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def clean_code(c: str | Column) -> Column:
    """Upper-case a code without the white space around it; empty or NULL becomes NULL."""
    v = F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)
