"""The end-to-end run and the typed load write each table once, and reruns replace them."""

import tempfile

from pyspark.sql import functions as F

from coursepulse.catalog import CORE, JOBS
from coursepulse.config import DEFAULT_AS_OF
from coursepulse.plans.batch import ANALYSES, learner_analytics_batch
from coursepulse.plans.quality import clean_table, load_learning_tables, rejected_rows, typed_rows
from coursepulse.plans.subscriptions import daily_watch_time, subscription_periods
from coursepulse.plans.watch_buckets import paid_watch_buckets, pre_conversion_watch_buckets
from coursepulse.sources import Tables, result_dir
from coursepulse.sources.batches import published
from snapshots import data_dir


def test_batch_writes_each_analysis(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = dict(learner_analytics_batch(Tables(spark, base), out).collect())
    assert list(counts) == list(ANALYSES)
    for name in ANALYSES:
        assert counts[name] == CORE[name](spark, base).count(), name


def test_reruns_replace_outputs(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    for name in ("learner_analytics_batch", "load_learning_tables"):
        assert sorted(JOBS[name](spark, base).collect()) == sorted(JOBS[name](spark, base).collect())
    schema = CORE["subscription_periods"](spark, base).schema
    periods = published(spark, result_dir(spark, "learner_analytics_batch", base) + "/subscription_periods", schema)
    assert periods.count() == CORE["subscription_periods"](spark, base).count()
    out = result_dir(spark, "load_learning_tables", base)
    clean, rejected = clean_table(t, out, "student_learning"), rejected_rows(t, out, "student_learning")
    assert clean.count() + rejected.count() == t.student_learning.count()
    assert clean.columns == t.student_learning.columns


def test_load_applies_declared_types(spark):
    # Made-up viewing records with minutes as text, one of them no number, and a column of their own.
    raw = spark.createDataFrame(
        [(1, 10, "2022-01-01", "12.5", "x"), (1, 10, "2022-01-02", "a lot", "y"), (2, None, None, "1", "z")],
        "student_id long, course_id long, date_watched string, minutes_watched string, device string",
    )
    rows = typed_rows(raw, "student_learning")
    types = dict(rows.dtypes)
    assert (types["date_watched"], types["minutes_watched"], types["device"]) == ("date", "decimal(12,2)", "string")
    got = {r.device: (r.load_status, r.reject_reason, r.rejected_row) for r in rows.collect()}
    assert got["x"] == ("clean", None, None)
    assert got["y"][:2] == ("rejected", "minutes_watched is no decimal(12,2)") and "a lot" in got["y"][2]
    assert got["z"][:2] == ("rejected", "null course_id, null date_watched")


def test_country_codes_lose_all_white_space_around_them(spark):
    from coursepulse.functions import clean_code

    codes = spark.createDataFrame([("\tus\n",), ("  de ",), ("\r\n",), (None,), ("g b",)], "c string")
    assert [r[0] for r in codes.select(clean_code(F.col("c"))).collect()] == ["US", "DE", None, None, "G B"]


def test_buckets_from_daily_totals(spark):
    t = Tables(spark, data_dir("odd"))
    periods = subscription_periods(t.student_purchases)
    watched = daily_watch_time(t.student_learning, periods)
    before = [pre_conversion_watch_buckets(t.student_info, t.student_purchases, *rest) for rest in ((t.student_learning,), (watched, DEFAULT_AS_OF, True))]
    paid = [paid_watch_buckets(t.student_info, periods, *rest) for rest in ((t.student_learning,), (watched, DEFAULT_AS_OF, True))]
    for whole, daily in (before, paid):
        assert sorted(map(str, whole.collect())) == sorted(map(str, daily.collect()))
