"""Predictive jobs: renewal and exam-pass scoring, learner segments and
course recommendations, trained with Spark's DataFrame ML library.

Every feature is built with joins and aggregations on the executors, and
only from rows dated on or before the moment being predicted.  Each job saves
its fitted model and a small metrics table under a fresh folder in the
session's shared checkpoint folder, so a scheduled run leaves both behind.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import PLAN_MONTHS
from coursepulse.operators import derive_periods
from coursepulse.sources import Tables, work_dir

log = logging.getLogger(__name__)

RENEWAL_LAST_END = dt.date(2022, 9, 30)
RENEWAL_TRAIN_BEFORE = dt.date(2022, 8, 1)
RENEWAL_WINDOW_DAYS = 30

EXAM_TRAIN_BEFORE = dt.date(2022, 9, 1)

SEGMENTS = 5

RECO_TRAIN_LAST = dt.date(2022, 9, 30)
RECO_HOLDOUT_LAST = dt.date(2022, 10, 31)
RECO_VALIDATION_FIRST = dt.date(2022, 9, 1)
RECO_TOP = 10
# Blocks in which ids are numbered.
ID_BLOCKS = 1000
# Students and their ratings are dealt to the model's tasks in blocks of about this size.
RATINGS_PER_BLOCK = 5_000_000
# Scores a task holds in memory when it rates all courses for some students.
SCORES_AT_ONCE = 2_000_000

SEED = 7


def _save_metrics(spark: SparkSession, folder: str, metrics: dict[str, float]) -> None:
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode("errorifexists").parquet(
        f"{folder}/metrics"
    )
    log.info("metrics %s", metrics)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once, for the several passes that fitting and scoring make."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _auc(scored: DataFrame, label: str) -> float:
    if scored.select(label).distinct().count() < 2:
        return float("nan")
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(scored)


def _classifier(features: list[str], label: str) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01),
        ]
    )


# Renewal ------------------------------------------------------------------------------------


def renewal_rows(purchases: DataFrame, last_end=RENEWAL_LAST_END, window_days: int = RENEWAL_WINDOW_DAYS) -> DataFrame:
    """Distinct purchases whose period has a known end on or before
    ``last_end``, with ``renewed`` = 1 when the buyer's next purchase after
    this one starts no later than ``window_days`` after the end."""
    distinct = purchases.dropDuplicates(["purchase_id"])
    periods = derive_periods(distinct, "date_purchased", "purchase_type", PLAN_MONTHS, end_override="date_refunded")
    # The earliest purchase day strictly after each purchase day of the student.
    days = distinct.select("student_id", "date_purchased").distinct()
    following = days.withColumn(
        "next_purchase", F.lead("date_purchased").over(Window.partitionBy("student_id").orderBy("date_purchased"))
    )
    # Other purchases of the student made on or before this one's day.
    so_far = Window.partitionBy("student_id").orderBy("date_purchased").rangeBetween(Window.unboundedPreceding, 0)
    periods = periods.withColumn("earlier_purchases", F.count(F.lit(1)).over(so_far) - 1)
    rows = periods.where(F.col("date_end").isNotNull() & (F.col("date_end") <= F.lit(last_end))).join(
        following, ["student_id", "date_purchased"], "left"
    )
    renewed = F.col("next_purchase").isNotNull() & (F.col("next_purchase") <= F.date_add("date_end", window_days))
    return rows.select(
        "purchase_id", "student_id", "purchase_type", "date_purchased", "date_refunded", "date_start", "date_end",
        "earlier_purchases", renewed.cast("int").alias("renewed"),
    )


def renewal_features(rows: DataFrame, learning: DataFrame, engagement: DataFrame) -> DataFrame:
    """Point-in-time features of each period, from rows dated up to its end."""
    watch = learning.where(F.col("date_watched").isNotNull()).groupBy("student_id", F.col("date_watched").alias("day")).agg(
        F.sum("minutes_watched").cast("double").alias("minutes")
    )
    engaged = engagement.where(F.col("date_engaged").isNotNull()).select(
        "student_id", F.col("date_engaged").alias("day")
    ).distinct()
    keys = rows.select("purchase_id", "student_id", "date_start", "date_end")
    in_period = F.col("day").between(F.col("date_start"), F.col("date_end"))
    last_month = F.col("day").between(F.date_sub("date_end", 29), F.col("date_end"))
    watched = keys.join(watch, "student_id").where(F.col("day") <= F.col("date_end")).groupBy("purchase_id").agg(
        F.sum(F.when(in_period, F.col("minutes"))).alias("period_minutes"),
        F.sum(F.when(last_month, F.col("minutes"))).alias("last_month_minutes"),
        F.count(F.when(in_period, 1)).alias("period_watch_days"),
        F.sum("minutes").alias("minutes_to_date"),
    )
    active = keys.join(engaged, "student_id").where(F.col("day") <= F.col("date_end")).groupBy("purchase_id").agg(
        F.count(F.when(in_period, 1)).alias("period_engaged_days"),
        F.count(F.when(last_month, 1)).alias("last_month_engaged_days"),
    )
    out = rows.join(watched, "purchase_id", "left").join(active, "purchase_id", "left")
    zero = ["period_minutes", "last_month_minutes", "period_watch_days", "minutes_to_date",
            "period_engaged_days", "last_month_engaged_days"]
    out = out.fillna(0, subset=zero)
    plan = F.coalesce(F.col("purchase_type"), F.lit(-1))
    return out.select(
        "*",
        (plan == 0).cast("double").alias("plan_monthly"),
        (plan == 1).cast("double").alias("plan_quarterly"),
        (plan == 2).cast("double").alias("plan_annual"),
        F.col("date_refunded").isNotNull().cast("double").alias("was_refunded"),
        F.datediff("date_end", "date_start").cast("double").alias("period_days"),
        F.log1p(F.greatest(F.col("period_minutes"), F.lit(0.0))).alias("log_period_minutes"),
        F.log1p(F.greatest(F.col("last_month_minutes"), F.lit(0.0))).alias("log_last_month_minutes"),
        F.log1p(F.greatest(F.col("minutes_to_date"), F.lit(0.0))).alias("log_minutes_to_date"),
    )


RENEWAL_FEATURES = [
    "plan_monthly", "plan_quarterly", "plan_annual", "was_refunded", "period_days",
    "log_period_minutes", "log_last_month_minutes", "log_minutes_to_date",
    "period_watch_days", "period_engaged_days", "last_month_engaged_days", "earlier_purchases",
]


def renewal_prediction(
    purchases: DataFrame, learning: DataFrame, engagement: DataFrame, model_dir: str,
    train_before=RENEWAL_TRAIN_BEFORE, last_end=RENEWAL_LAST_END,
) -> DataFrame:
    """Renewal probability of every ended period; the model is fit on
    periods ending before ``train_before`` and saved under ``model_dir``
    with the held-out ROC AUC of later periods."""
    spark = purchases.sparkSession
    rows = renewal_rows(purchases, last_end)
    data = renewal_features(rows, learning, engagement).withColumn("label", F.col("renewed").cast("double"))
    data = _written(data, f"{model_dir}/features")
    model = _classifier(RENEWAL_FEATURES, "label").fit(data.where(F.col("date_end") < F.lit(train_before)))
    model.write().save(f"{model_dir}/model")
    scored = model.transform(data)
    held_out = scored.where(F.col("date_end") >= F.lit(train_before))
    _save_metrics(spark, model_dir, {"held_out_auc": _auc(held_out, "label"), "held_out_rows": held_out.count()})
    return scored.select(
        "purchase_id", "student_id", "renewed",
        vector_to_array("probability")[1].alias("renewal_probability"),
    )


# Exam pass --------------------------------------------------------------------------------------


EXAM_FEATURES = [
    "log_minutes_before", "log_course_minutes_before", "watch_days_before",
    "earlier_attempts", "earlier_passes_this_exam", "earlier_passes_any", "category_course", "category_track",
]


def exam_pass_features(attempts: DataFrame, exams: DataFrame, learning: DataFrame) -> DataFrame:
    """Each distinct dated attempt with what the student had watched before
    its day and how their earlier attempts went."""
    dated = attempts.dropDuplicates(["exam_attempt_id"]).where(F.col("date_exam_completed").isNotNull())
    rows = dated.join(exams.select("exam_id", "exam_category", F.col("course_id").alias("exam_course")), "exam_id", "left")
    watch = learning.where(F.col("date_watched").isNotNull()).groupBy(
        "student_id", "course_id", F.col("date_watched").alias("day")
    ).agg(F.sum("minutes_watched").cast("double").alias("minutes"))
    keys = rows.select("exam_attempt_id", "student_id", "exam_course", "date_exam_completed")
    before = keys.join(watch, "student_id").where(F.col("day") < F.col("date_exam_completed")).groupBy("exam_attempt_id").agg(
        F.sum("minutes").alias("minutes_before"),
        F.sum(F.when(F.col("course_id") == F.col("exam_course"), F.col("minutes"))).alias("course_minutes_before"),
        F.count_distinct("day").alias("watch_days_before"),
    )
    order_exam = Window.partitionBy("student_id", "exam_id").orderBy("date_exam_completed", "exam_attempt_id")
    order_all = Window.partitionBy("student_id").orderBy("date_exam_completed", "exam_attempt_id")
    passed = (F.col("exam_passed") == 1).cast("int")
    history = rows.select(
        "*",
        (F.row_number().over(order_exam) - 1).alias("earlier_attempts"),
        F.coalesce(F.sum(passed).over(order_exam.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "earlier_passes_this_exam"
        ),
        F.coalesce(F.sum(passed).over(order_all.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "earlier_passes_any"
        ),
    )
    out = history.join(before, "exam_attempt_id", "left").fillna(
        0, subset=["minutes_before", "course_minutes_before", "watch_days_before"]
    )
    return out.select(
        "*",
        F.log1p(F.greatest(F.col("minutes_before"), F.lit(0.0))).alias("log_minutes_before"),
        F.log1p(F.greatest(F.col("course_minutes_before"), F.lit(0.0))).alias("log_course_minutes_before"),
        F.coalesce((F.col("exam_category") == 2).cast("double"), F.lit(0.0)).alias("category_course"),
        F.coalesce((F.col("exam_category") == 3).cast("double"), F.lit(0.0)).alias("category_track"),
    )


def exam_pass_prediction(
    attempts: DataFrame, exams: DataFrame, learning: DataFrame, model_dir: str, train_before=EXAM_TRAIN_BEFORE
) -> DataFrame:
    """Pass probability of every dated attempt with a known outcome; fit on
    attempts before ``train_before``, held-out AUC saved with the model."""
    spark = attempts.sparkSession
    data = exam_pass_features(attempts, exams, learning).where(F.col("exam_passed").isin(0, 1)).withColumn(
        "label", F.col("exam_passed").cast("double")
    )
    data = _written(data, f"{model_dir}/features")
    model = _classifier(EXAM_FEATURES, "label").fit(data.where(F.col("date_exam_completed") < F.lit(train_before)))
    model.write().save(f"{model_dir}/model")
    scored = model.transform(data)
    held_out = scored.where(F.col("date_exam_completed") >= F.lit(train_before))
    _save_metrics(spark, model_dir, {"held_out_auc": _auc(held_out, "label"), "held_out_rows": held_out.count()})
    return scored.select(
        "exam_attempt_id", "student_id", "exam_id", "date_exam_completed",
        F.col("exam_passed").cast("int").alias("exam_passed"),
        vector_to_array("probability")[1].alias("pass_probability"),
    )


# Segments ------------------------------------------------------------------------------------------


SEGMENT_FEATURES = ["minutes", "active_days", "courses", "exams", "purchases"]


def learner_profiles(
    students: DataFrame, learning: DataFrame, engagement: DataFrame, attempts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Per registered student: minutes, active days, courses, exam attempts
    and purchases (zero where absent)."""
    people = students.select("student_id").distinct()
    watched = learning.groupBy("student_id").agg(
        F.coalesce(F.sum("minutes_watched"), F.lit(0)).cast("double").alias("minutes"),
        F.count_distinct("course_id").alias("courses"),
    )
    days = engagement.where(F.col("date_engaged").isNotNull()).groupBy("student_id").agg(
        F.count_distinct("date_engaged").alias("active_days")
    )
    exams = attempts.groupBy("student_id").agg(F.count_distinct("exam_attempt_id").alias("exams"))
    bought = purchases.groupBy("student_id").agg(F.count_distinct("purchase_id").alias("purchases"))
    out = people
    for part in (watched, days, exams, bought):
        out = out.join(part, "student_id", "left")
    return out.fillna(0, subset=SEGMENT_FEATURES)


def learner_segments(
    students: DataFrame, learning: DataFrame, engagement: DataFrame, attempts: DataFrame, purchases: DataFrame,
    model_dir: str, k: int = SEGMENTS,
) -> DataFrame:
    """Each registered student's behaviour segment, with the features it was placed by.

    KMeans runs over the standardised logarithms of the features, so that one
    shared account with very many records is no segment of its own.
    """
    spark = students.sparkSession
    profiles = learner_profiles(students, learning, engagement, attempts, purchases)
    logs = {f"log_{name}": F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) for name in SEGMENT_FEATURES}
    profiles = _written(profiles.withColumns(logs), f"{model_dir}/features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(logs), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=50),
        ]
    )
    model = pipeline.fit(profiles)
    model.write().save(f"{model_dir}/model")
    placed = model.transform(profiles)
    _save_metrics(spark, model_dir, {"training_cost": model.stages[-1].summary.trainingCost, "k": k})
    return placed.select(
        "student_id", F.col("segment").cast("int"), F.col("minutes").alias("total_minutes"),
        "active_days", "courses", "exams", "purchases",
    )


# Recommendations --------------------------------------------------------------------------------------


def _histories(learning: DataFrame, catalog: DataFrame, validation_first, train_last, holdout_last) -> DataFrame:
    """One row per student with what they watched, so that lists are made and checked without joins.

    ``earlier`` and ``train`` hold catalog courses with a strength that grows with
    minutes, ``earlier`` only those from before the validation month; ``earlier_any``
    and ``train_any`` tell whether there is any record, also of other courses.
    ``new_in_month`` and ``new_held_out`` hold the courses first watched then.
    """
    day = F.col("date_watched")
    earlier, train = day < F.lit(validation_first), day <= F.lit(train_last)

    def strength(period):
        minutes = F.coalesce(F.sum(F.when(period, F.col("minutes_watched").cast("double"))), F.lit(0.0))
        return F.when(F.max(period), F.log1p(F.greatest(minutes, F.lit(0.0))) + F.lit(1.0))

    pairs = (
        learning.where(day <= F.lit(holdout_last)).groupBy("student_id", "course_id")
        .agg(
            strength(earlier & train).alias("earlier"), strength(train).alias("train"),
            F.max(train & ~earlier).alias("in_month"), F.max(~train).alias("held_out"),
        )
        .join(catalog.withColumn("known", F.lit(True)), "course_id", "left")
    )
    watched = pairs.repartition("student_id").groupBy("student_id").agg(
        F.collect_list(F.struct("course_id", "known", "earlier", "train", "in_month", "held_out")).alias("c"),
        F.max(F.col("earlier").isNotNull()).alias("earlier_any"), F.max(F.col("train").isNotNull()).alias("train_any"),
    )

    def rated(period):
        kept = F.filter("c", lambda c: c["known"] & c[period].isNotNull())
        return F.transform(kept, lambda c: F.struct(c["course_id"].alias("course_id"), c[period].alias("strength"))).alias(period)

    def new(since, before):
        return F.filter("c", lambda c: c[since] & c[before].isNull())["course_id"]

    return watched.select(
        "student_id", rated("earlier"), rated("train"), "earlier_any", "train_any",
        new("in_month", "earlier").alias("new_in_month"), new("held_out", "train").alias("new_held_out"),
    )


def _by_popularity(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: all catalog courses, those with most viewing records first."""
    counts = catalog.join(records.groupBy("course_id").agg(F.count(F.lit(1)).alias("records")), "course_id", "left")
    ranked = F.sort_array(F.collect_list(F.struct((-F.coalesce("records", F.lit(0))).alias("order"), "course_id")))
    return counts.agg(ranked["course_id"].alias("popular"))


def _numbered(ids: DataFrame, number_as: str) -> DataFrame:
    """Each distinct id with a small integer of its own, as ALS needs.

    Ids are numbered within blocks, so no task has to sort all of them.
    """
    (name,) = ids.columns
    block = F.pmod(F.xxhash64(name), F.lit(ID_BLOCKS))
    place = F.row_number().over(Window.partitionBy(block).orderBy(name)) - 1
    return ids.distinct().select(name, (place * ID_BLOCKS + block).cast("int").alias(number_as))


def _fit_als(histories: DataFrame, period: str, folder: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """An implicit-feedback model, and the numbers it knows students and courses by."""
    watched = histories.where(F.size(period) > 0)
    users = _written(_numbered(watched.select("student_id"), "user"), f"{folder}/users")
    rated = watched.select("student_id", period).join(users, "student_id").select("user", F.explode(period).alias("r"))
    rated = _written(rated.select("user", "r.course_id", "r.strength"), f"{folder}/ratings")
    items = _written(_numbered(rated.select("course_id"), "item"), f"{folder}/items")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=8, regParam=0.05,
        alpha=20.0, maxIter=12, seed=SEED, coldStartStrategy="drop", nonnegative=True,
        numUserBlocks=max(10, rated.count() // RATINGS_PER_BLOCK),
    )
    model = als.fit(rated.join(F.broadcast(items), "course_id").select("user", "item", "strength"))
    model.write().save(f"{folder}/model")
    return model, users, items


def _with_model_courses(fitted: tuple[ALSModel, DataFrame, DataFrame], histories: DataFrame, period: str, top: int) -> DataFrame:
    """``histories`` with ``suggested``: the ``top`` unseen courses that the model rates highest for each student.

    The model's factors of all courses, as many rows as the catalog has, go to every task.
    """
    model, users, items = fitted
    factors = model.itemFactors.join(items, F.col("id") == F.col("item")).select("course_id", "features").orderBy("course_id").collect()
    course_ids = np.array([row.course_id for row in factors])
    course_factors = np.array([row.features for row in factors], dtype=np.float32).T

    @F.pandas_udf("array<bigint>")
    def best_unseen(features: pd.Series, seen: pd.Series) -> pd.Series:
        lists = []
        rows = max(1, SCORES_AT_ONCE // len(course_ids))
        for start in range(0, len(features), rows):
            scores = np.stack(features.iloc[start : start + rows]) @ course_factors
            watched = seen.iloc[start : start + rows]
            scores[np.repeat(np.arange(len(watched)), watched.map(len)), np.searchsorted(course_ids, np.concatenate(watched.array))] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            unseen = np.isfinite(np.take_along_axis(scores, best, axis=1))
            lists += [course_ids[places[kept]] for places, kept in zip(best, unseen)]
        return pd.Series(lists)

    known = model.userFactors.join(users, F.col("id") == F.col("user")).select("student_id", "features")
    scored = histories.where(F.size(period) > 0).join(known, "student_id")
    others = histories.where(F.size(period) == 0).withColumn("suggested", F.array().cast("array<bigint>"))
    return scored.withColumn("suggested", best_unseen("features", F.col(period)["course_id"])).drop("features").unionByName(others)


def _recommend(histories: DataFrame, period: str, popular: DataFrame, top: int) -> DataFrame:
    """``histories`` with ``list``: up to ``top`` unseen catalog courses, those
    ``suggested`` by a model first, if there are any, then by popularity."""
    seen = F.col(period)["course_id"]
    suggested = F.col("suggested") if "suggested" in histories.columns else F.array().cast("array<bigint>")
    candidates = F.concat(suggested, F.slice("popular", F.lit(1), F.lit(top) + F.size(seen)))
    listed = histories.where(f"{period}_any").crossJoin(F.broadcast(popular))
    return listed.withColumn("list", F.slice(F.array_except(candidates, seen), 1, top)).drop("popular")


def held_out_recall(lists: DataFrame, histories: DataFrame, new: str) -> float:
    """Share of the courses in ``new``, over all students, that appear in the student's list."""
    total = histories.agg(F.sum(F.size(new))).first()[0]
    hits = lists.agg(F.sum(F.size(F.array_intersect("list", new)))).first()[0]
    return (hits or 0) / total if total else float("nan")


def course_recommendations(
    learning: DataFrame, courses: DataFrame, model_dir: str,
    train_last=RECO_TRAIN_LAST, holdout_last=RECO_HOLDOUT_LAST, validation_first=RECO_VALIDATION_FIRST,
    top: int = RECO_TOP,
) -> DataFrame:
    """Ten unwatched catalog courses per learner with training records.

    A model of implicit feedback (ALS) is fitted without the last training month,
    on which it is then compared with the popularity list, and saved with both
    recalls.  If it does at least as well, it is fitted again on all training
    records and its courses lead the lists.  Otherwise, and where it knows too few,
    courses go by how often they are watched.
    """
    catalog = courses.select("course_id").distinct()
    dated = learning.where(F.col("date_watched").isNotNull() & F.col("student_id").isNotNull())
    histories = _written(_histories(dated, catalog, validation_first, train_last, holdout_last), f"{model_dir}/histories")
    train = dated.where(F.col("date_watched") <= F.lit(train_last))

    # Students who took up nothing new in the validation month have no part in either recall.
    judged = histories.where(F.size("new_in_month") > 0)
    popular = _by_popularity(train.where(F.col("date_watched") < F.lit(validation_first)), catalog)
    fitted = _fit_als(histories, "earlier", model_dir)
    trial = _recommend(_with_model_courses(fitted, judged, "earlier", top), "earlier", popular, top)
    model_recall = held_out_recall(trial, judged, "new_in_month")
    use_als = model_recall >= held_out_recall(_recommend(judged, "earlier", popular, top), judged, "new_in_month")

    popular = _by_popularity(train, catalog)
    kept = ["student_id", "list", "new_held_out"]
    lists = _written(_recommend(histories, "train", popular, top).select(kept), f"{model_dir}/popularity_lists")
    recalls = {"uses_als": float(use_als), "model_recall": model_recall, "popularity_recall": held_out_recall(lists, histories, "new_held_out")}
    if use_als:
        suggested = _with_model_courses(_fit_als(histories, "train", f"{model_dir}/refitted"), histories, "train", top)
        lists = _written(_recommend(suggested, "train", popular, top).select(kept), f"{model_dir}/model_lists")
    recalls["held_out_recall"] = held_out_recall(lists, histories, "new_held_out") if use_als else recalls["popularity_recall"]
    _save_metrics(learning.sparkSession, model_dir, recalls)
    return lists.select("student_id", F.posexplode("list").alias("place", "course_id")).select(
        "student_id", (F.col("place") + 1).cast("int").alias("rank"), "course_id"
    )


# Jobs over a snapshot folder ------------------------------------------------------------------------------


def run_renewal_prediction(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return renewal_prediction(
        t.student_purchases, t.student_learning, t.student_engagement, work_dir(spark, "renewal_prediction")
    )


def run_exam_pass_prediction(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exam_pass_prediction(t.student_exams, t.exam_info, t.student_learning, work_dir(spark, "exam_pass_prediction"))


def run_learner_segments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return learner_segments(
        t.student_info, t.student_learning, t.student_engagement, t.student_exams, t.student_purchases,
        work_dir(spark, "learner_segments"),
    )


def run_course_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_recommendations(t.student_learning, t.course_info, work_dir(spark, "course_recommendations"))
