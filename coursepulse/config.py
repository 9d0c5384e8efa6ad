"""Constants shared by the analyses, and the recommended session settings."""

from __future__ import annotations

import datetime as _dt

# Analysis cutoff: activity after this day is outside the snapshot.
DEFAULT_AS_OF = _dt.date(2022, 10, 31)

# First day of the analysis span used by day-by-day reports.
DEFAULT_SPAN_START = _dt.date(2022, 1, 1)

# Subscription plan codes and their length in calendar months.
PLAN_MONTHS = {0: 1, 1: 3, 2: 12}

# Exam categories and certificate types.
EXAM_COURSE = 2
EXAM_TRACK_FINAL = 3
CERT_COURSE = 1
CERT_TRACK = 2

# Settings a cluster session should carry for these jobs.  Adaptive execution
# re-plans joins from measured stage sizes (turning small sides into broadcasts
# only after measuring them), coalesces small shuffle partitions and splits
# skewed ones, which matters for the heavy shared accounts in viewing data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
