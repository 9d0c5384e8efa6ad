"""The chance that a registered student who has never bought buys in the next month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources import Tables, work_dir

# Month ends the model looks back from, each with the purchases of the month after it.
MONTH_ENDS = [dt.date(2022, 4, 30), dt.date(2022, 5, 31), dt.date(2022, 6, 30), dt.date(2022, 7, 31), dt.date(2022, 8, 31)]
SCORED = dt.date(2022, 9, 30)

RECENCY = ["log_days_registered"]
FEATURES = [*RECENCY, "new_this_week", "new_this_month", "log_minutes", "log_recent_minutes", "log_days", "log_recent_days"]


def conversion_rows(
    students: DataFrame, purchases: DataFrame, learning: DataFrame, engagement: DataFrame, month_ends: list[dt.date]
) -> DataFrame:
    """Per month end, each registered student without a purchase so far: features
    from rows dated up to that day, and ``converted`` from the month after it."""
    first = purchases.groupBy("student_id").agg(F.min("date_purchased").alias("first_purchase"))
    people = students.groupBy("student_id").agg(F.min("date_registered").alias("date_registered"))
    active = learning.select("student_id", F.col("date_watched").alias("day"), F.col("minutes_watched").alias("minutes")).unionByName(
        engagement.select("student_id", F.col("date_engaged").alias("day"), F.lit(None).cast("decimal(12,2)").alias("minutes"))
    )
    # Narrow rows are moved to their student, where all month ends are summed up.
    daily = active.where(F.col("day") <= F.lit(max(month_ends))).groupBy("student_id", "day").agg(
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("double").alias("minutes")
    ).repartition("student_id")

    def used(as_of: dt.date):
        past = F.col("day") <= F.lit(as_of)
        recent = past & (F.col("day") > F.lit(as_of - dt.timedelta(days=30)))
        return F.struct(
            F.sum(F.when(past, F.col("minutes"))).alias("minutes"), F.sum(F.when(recent, F.col("minutes"))).alias("recent_minutes"),
            F.count_if(past).alias("days"), F.count_if(recent).alias("recent_days"),
        )

    usage = daily.groupBy("student_id").agg(F.array(*[used(day) for day in month_ends]).alias("usage"))
    days = F.posexplode(F.array(*[F.lit(day) for day in month_ends])).alias("month", "as_of")
    rows = people.join(first, "student_id", "left").join(usage, "student_id", "left").select("*", days).where(
        (F.col("date_registered") <= F.col("as_of")) & F.coalesce(F.col("first_purchase") > F.col("as_of"), F.lit(True))
    ).select("student_id", "as_of", "date_registered", "first_purchase", F.get("usage", F.col("month")).alias("used")).select("*", "used.*")
    registered = F.datediff("as_of", "date_registered")

    def log(name: str):
        return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)).cast("double"), F.lit(0.0))).alias(f"log_{name}")

    return rows.select(
        "student_id", "as_of", "date_registered",
        F.coalesce(F.col("first_purchase") <= F.last_day(F.date_add("as_of", 1)), F.lit(False)).cast("int").alias("converted"),
        F.log1p(registered.cast("double")).alias("log_days_registered"),
        (registered < 7).cast("double").alias("new_this_week"), (registered < 30).cast("double").alias("new_this_month"),
        log("minutes"), log("recent_minutes"), log("days"), log("recent_days"),
    )


def _model(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="converted", maxIter=100, regParam=0.001),
    ])


def _auc(rows: DataFrame, score: str) -> float:
    return BinaryClassificationEvaluator(labelCol="converted", rawPredictionCol=score, numBins=0).evaluate(rows)


def conversion_prediction(
    students: DataFrame, purchases: DataFrame, learning: DataFrame, engagement: DataFrame, model_dir: str,
    month_ends: list[dt.date] = MONTH_ENDS, scored: dt.date = SCORED,
) -> DataFrame:
    """``(student_id, converted, conversion_probability)`` for the students open on ``scored``.

    Activity joins the model when that ranks the last known month better than the
    date of registration alone.  The model and its area under the ROC curve are
    saved under ``model_dir``, beside that of ranking the newest students first.
    """
    data = conversion_rows(students, purchases, learning, engagement, [*month_ends, scored])
    data.write.parquet(f"{model_dir}/features")
    data = data.sparkSession.read.schema(data.schema).parquet(f"{model_dir}/features")
    known, last = data.where(F.col("as_of") < F.lit(scored)), F.lit(max(month_ends))
    newest = F.unix_date("date_registered").cast("double").alias("newest")
    earlier, month = known.where(F.col("as_of") < last), known.where(F.col("as_of") == last).select("*", newest)
    wins = _auc(_model(FEATURES).fit(earlier).transform(month), "rawPrediction") > _auc(month, "newest")
    model = _model(FEATURES if wins else RECENCY).fit(known)
    model.write().save(f"{model_dir}/model")
    result = model.transform(data.where(F.col("as_of") == F.lit(scored)).select("*", newest))
    metrics = [("auc", _auc(result, "rawPrediction")), ("newest_first_auc", _auc(result, "newest")), ("uses_activity", float(wins))]
    data.sparkSession.createDataFrame(metrics, "metric string, value double").write.parquet(f"{model_dir}/metrics")
    return result.select("student_id", "converted", vector_to_array("probability")[1].alias("conversion_probability"))


def run_conversion_prediction(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return conversion_prediction(
        t.student_info, t.student_purchases, t.student_learning, t.student_engagement, work_dir(spark, "conversion_prediction")
    )
