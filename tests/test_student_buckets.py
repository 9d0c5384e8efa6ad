"""Analyses over bucketed tables: same rows, no shuffle."""

import tempfile

from coursepulse.plans.student_buckets import store_viewing_and_periods
from coursepulse.plans.subscriptions import daily_watch_time, subscription_periods
from coursepulse.sources import Tables
from snapshots import data_dir


def test_watch_time_from_buckets_needs_no_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    viewing, periods = store_viewing_and_periods(t.student_learning, t.student_purchases, path, "bucket_test", buckets=4)
    found = daily_watch_time(viewing, periods)
    wanted = daily_watch_time(t.student_learning, subscription_periods(t.student_purchases))
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = daily_watch_time(viewing, periods)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan, plan
