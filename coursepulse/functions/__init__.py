"""Column expressions shared by the jobs; all are Spark built-ins."""

from coursepulse.functions.columns import (
    MINUTES_TOTAL,
    as_day,
    clean_code,
    minutes_total,
    month_start,
    ratio,
    round2,
    week_monday,
)

__all__ = [
    "MINUTES_TOTAL",
    "as_day",
    "clean_code",
    "minutes_total",
    "month_start",
    "ratio",
    "round2",
    "week_monday",
]
