"""Reusable DataFrame transforms.  They take column names, not domain tables."""

from coursepulse.operators.asof import add_last_event
from coursepulse.operators.buckets import bucket_expr, bucket_labels, bucketize
from coursepulse.operators.funnel import funnel_counts, milestone_flags, stages_to_rows
from coursepulse.operators.intervals import (
    derive_periods,
    explode_days,
    flag_in_period,
    in_period_flag,
    merge_intervals,
    period_envelope,
)
from coursepulse.operators.membership import conversion_window, flag_membership
from coursepulse.operators.usage import per_member_usage
from coursepulse.operators.windows import sum_in_window

__all__ = [
    "add_last_event",
    "bucket_expr",
    "bucket_labels",
    "bucketize",
    "conversion_window",
    "derive_periods",
    "explode_days",
    "flag_in_period",
    "flag_membership",
    "funnel_counts",
    "in_period_flag",
    "merge_intervals",
    "milestone_flags",
    "per_member_usage",
    "period_envelope",
    "stages_to_rows",
    "sum_in_window",
]
