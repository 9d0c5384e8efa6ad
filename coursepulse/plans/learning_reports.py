"""Course, exam and learner reports over viewing, exams and certificates.

Viewing records are always reduced (per student-day, student-course or
course-day, with partial aggregation) before they meet another table, so a
heavy shared account or a hot course reaches each join as few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import CERT_COURSE, DEFAULT_AS_OF, EXAM_COURSE
from coursepulse.functions import MINUTES_TOTAL, as_day, clean_code, month_start, ratio, week_monday
from coursepulse.operators import flag_in_period, flag_membership
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.plans.tracks import pair_milestones
from coursepulse.sources import Tables


def _people(students: DataFrame) -> DataFrame:
    return students.select("student_id", "date_registered").dropDuplicates(["student_id"])


# Exams ------------------------------------------------------------------------------


def exam_pass_rates(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Attempts, examinees, passes and pass rate per known exam."""
    known = attempts.join(exams.select("exam_id", "exam_category"), "exam_id")
    out = known.groupBy("exam_id", "exam_category").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("student_id").alias("examinees"),
        F.count(F.when(F.col("exam_passed") == 1, 1)).alias("passed"),
        F.count("exam_passed").alias("__decided"),
    )
    return out.withColumn("pass_rate", ratio("passed", "__decided")).drop("__decided")


def exam_attempts_to_pass(attempts: DataFrame) -> DataFrame:
    """Attempts each student needed to first pass each exam.

    Attempts are ordered by completion day (undated last), then attempt id.
    """
    order = Window.partitionBy("student_id", "exam_id").orderBy(
        F.col("date_exam_completed").asc_nulls_last(), "exam_attempt_id"
    )
    numbered = attempts.withColumn("__n", F.row_number().over(order))
    passed = F.col("exam_passed") == 1
    out = numbered.groupBy("student_id", "exam_id").agg(
        F.min(F.when(passed, F.struct(F.col("__n"), F.col("date_exam_completed")))).alias("__first"),
        F.count(F.lit(1)).alias("total_attempts"),
    )
    return out.where(F.col("__first").isNotNull()).select(
        "student_id", "exam_id",
        F.col("__first.__n").cast("int").alias("attempts_to_pass"),
        F.col("__first.date_exam_completed").alias("first_pass_date"),
        "total_attempts",
    )


def certificate_lead_time(certificates: DataFrame, learning: DataFrame) -> DataFrame:
    """Days from a student's first viewing of a course to its certificate."""
    first = learning.groupBy("student_id", "course_id").agg(F.min("date_watched").alias("first_watched"))
    certs = certificates.where(F.col("certificate_type") == CERT_COURSE).select(
        "certificate_id", "student_id", "course_id", as_day("date_issued").alias("issue_date")
    )
    return certs.join(first, ["student_id", "course_id"], "left").select(
        "certificate_id", "student_id", "course_id", "issue_date", "first_watched",
        F.datediff("issue_date", "first_watched").alias("lead_days"),
    )


# Tracks ------------------------------------------------------------------------------


def track_funnel_by_enrolment_month(
    enrollments: DataFrame, attempts: DataFrame, exams: DataFrame,
    track_courses: DataFrame, certificates: DataFrame,
) -> DataFrame:
    """Funnel counts per track and month of first enrolment, pairs counted once."""
    flags = pair_milestones(enrollments, attempts, exams, track_courses, certificates)
    first = enrollments.groupBy("student_id", "track_id").agg(
        month_start(F.min("date_enrolled")).alias("month")
    )
    rows = flags.join(first, ["student_id", "track_id"])
    return rows.groupBy("track_id", "month").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.sum("course_attempt").cast("bigint").alias("attempted_course_exam"),
        F.sum("course_completed").cast("bigint").alias("completed_course_exam"),
        F.sum("final_attempt").cast("bigint").alias("attempted_final"),
        F.sum("certified").cast("bigint").alias("certified"),
    )


def track_course_coverage(
    enrollments: DataFrame, track_courses: DataFrame, learning: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Per enrolled pair: the track's courses, and how many the student
    watched and was certified in."""
    pairs = enrollments.select("student_id", "track_id").distinct()
    bridge = track_courses.select("track_id", "course_id").distinct()
    watched = learning.select("student_id", "course_id").distinct().withColumn("__w", F.lit(1))
    certified = (
        certificates.where(F.col("certificate_type") == CERT_COURSE)
        .select("student_id", "course_id").distinct().withColumn("__c", F.lit(1))
    )
    # Each pair fans out to its track's courses: bounded by the catalog.
    rows = (
        pairs.join(bridge, "track_id", "left")
        .join(watched, ["student_id", "course_id"], "left")
        .join(certified, ["student_id", "course_id"], "left")
    )
    out = rows.groupBy("student_id", "track_id").agg(
        F.count("course_id").alias("track_courses"),
        F.count("__w").alias("watched_courses"),
        F.count("__c").alias("certified_courses"),
    )
    return out.withColumn("watched_share", ratio("watched_courses", "track_courses"))


# Courses ------------------------------------------------------------------------------


def course_rating_summary(ratings: DataFrame, courses: DataFrame) -> DataFrame:
    """Rating count, mean, star distribution and raters per rated course."""
    r = ratings.where(F.col("course_rating").isNotNull())
    stars = [
        F.count(F.when(F.col("course_rating") == k, 1)).alias(f"stars_{k}") for k in range(1, 6)
    ]
    out = r.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("course_rating").alias("mean_rating"),
        *stars,
        F.count_distinct("student_id").alias("raters"),
    )
    return out.join(courses.select("course_id", "course_title"), "course_id", "left").select(
        "course_id", "course_title", "ratings", "mean_rating",
        *[f"stars_{k}" for k in range(1, 6)], "raters",
    )


def rating_vs_watch_time(ratings: DataFrame, learning: DataFrame) -> DataFrame:
    """Mean minutes a rater watched the rated course, per star value."""
    rated = ratings.where(F.col("course_rating").isNotNull()).select(
        "student_id", "course_id", "course_rating"
    ).distinct()
    watched = learning.groupBy("student_id", "course_id").agg(
        F.sum("minutes_watched").alias("__m"), F.lit(1).alias("__seen")
    )
    rows = rated.join(watched, ["student_id", "course_id"], "left")
    return rows.groupBy("course_rating").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.coalesce(F.col("__m"), F.lit(0))).cast("double").alias("mean_minutes"),
        F.count(F.when(F.col("__seen").isNull(), 1)).alias("never_watched"),
    )


def learner_country_summary(
    students: DataFrame, purchases: DataFrame, learning: DataFrame
) -> DataFrame:
    """Students, buyers and viewing minutes per normalised country code."""
    people = students.dropDuplicates(["student_id"]).select(
        "student_id", clean_code("student_country").alias("country")
    )
    people = flag_membership(people, purchases, "student_id", "__buyer")
    minutes = learning.groupBy("student_id").agg(F.sum("minutes_watched").alias("__m"))
    rows = people.join(minutes, "student_id", "left")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("__buyer").cast("bigint").alias("buyers"),
        F.coalesce(F.sum("__m"), F.lit(0)).cast(MINUTES_TOTAL).alias("minutes"),
    )


def course_paid_free_minutes(
    learning: DataFrame, periods: DataFrame, courses: DataFrame
) -> DataFrame:
    """Per catalog course: minutes on paid, free and undecided student-days."""
    dated = learning.where(F.col("date_watched").isNotNull() & F.col("student_id").isNotNull())
    per_course_day = dated.groupBy("student_id", "date_watched", "course_id").agg(
        F.sum("minutes_watched").alias("__m")
    )
    rows = flag_in_period(per_course_day, periods, "student_id", "date_watched").join(
        courses.select("course_id"), "course_id"
    )

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("__m"))), F.lit(0)).cast(MINUTES_TOTAL)

    out = rows.groupBy("course_id").agg(
        total(F.col("paid") == 1).alias("paid_minutes"),
        total(F.col("paid") == 0).alias("free_minutes"),
        total(F.col("paid").isNull()).alias("unknown_minutes"),
    )
    return out.withColumn(
        "paid_share", ratio("paid_minutes", F.col("paid_minutes") + F.col("free_minutes"))
    )


def course_learning_funnel(
    learning: DataFrame, attempts: DataFrame, exams: DataFrame,
    certificates: DataFrame, courses: DataFrame,
) -> DataFrame:
    """Per catalog course: viewers, course-exam takers, passers, certified."""
    viewers = learning.groupBy("course_id").agg(F.count_distinct("student_id").alias("viewers"))
    course_exams = exams.where(F.col("exam_category") == EXAM_COURSE).select("exam_id", "course_id")
    takes = attempts.join(course_exams, "exam_id")
    takers = takes.groupBy("course_id").agg(
        F.count_distinct("student_id").alias("exam_takers"),
        F.count_distinct(F.when(F.col("exam_passed") == 1, F.col("student_id"))).alias("exam_passers"),
    )
    certified = (
        certificates.where(F.col("certificate_type") == CERT_COURSE)
        .groupBy("course_id").agg(F.count_distinct("student_id").alias("certified"))
    )
    out = (
        courses.select("course_id").distinct()
        .join(viewers, "course_id", "left")
        .join(takers, "course_id", "left")
        .join(certified, "course_id", "left")
    )
    return out.select(
        "course_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("viewers", "exam_takers", "exam_passers", "certified")],
    )


def course_watch_daily(learning: DataFrame) -> DataFrame:
    """Minutes, viewers and records per course and viewing day."""
    return (
        learning.where(F.col("date_watched").isNotNull())
        .groupBy("course_id", "date_watched")
        .agg(
            F.sum("minutes_watched").alias("minutes_watched"),
            F.count_distinct("student_id").alias("viewers"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def student_course_progress(
    learning: DataFrame, courses: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Per student and catalog course: minutes, first/last day, share of the
    course watched and whether it is certified."""
    usage = learning.groupBy("student_id", "course_id").agg(
        F.sum("minutes_watched").alias("minutes_watched"),
        F.min("date_watched").alias("first_watched"),
        F.max("date_watched").alias("last_watched"),
    )
    certified = (
        certificates.where(F.col("certificate_type") == CERT_COURSE)
        .select("student_id", "course_id").distinct().withColumn("__c", F.lit(1))
    )
    rows = usage.join(courses.select("course_id", "course_duration"), "course_id").join(
        certified, ["student_id", "course_id"], "left"
    )
    return rows.select(
        "student_id", "course_id", "minutes_watched", "first_watched", "last_watched",
        ratio("minutes_watched", "course_duration").alias("progress"),
        F.coalesce(F.col("__c"), F.lit(0)).alias("certified"),
    )


def top_courses_by_minutes(learning: DataFrame, courses: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-watched catalog courses of each month by minutes.

    Ranking happens per month over at most one row per catalog course."""
    monthly = (
        learning.where(F.col("date_watched").isNotNull())
        .groupBy(month_start("date_watched").alias("month"), "course_id")
        .agg(F.sum("minutes_watched").alias("minutes"))
        .where(F.col("minutes").isNotNull())
        .join(courses.select("course_id", "course_title"), "course_id")
    )
    order = Window.partitionBy("month").orderBy(F.col("minutes").desc(), "course_id")
    ranked = monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("month", "rank", "course_id", "course_title", "minutes")


# Learners ------------------------------------------------------------------------------


def first_course_watched(learning: DataFrame, students: DataFrame) -> DataFrame:
    """Each registered student's first viewing day and course (smallest id on
    ties), and the days from registration to it."""
    first = (
        learning.where(F.col("date_watched").isNotNull())
        .groupBy("student_id")
        .agg(F.min(F.struct("date_watched", "course_id")).alias("__f"))
    )
    return _people(students).join(first, "student_id").select(
        "student_id",
        F.col("__f.date_watched").alias("first_date"),
        F.col("__f.course_id").alias("first_course_id"),
        F.datediff(F.col("__f.date_watched"), F.col("date_registered")).alias("days_to_first_watch"),
    )


def lifetime_learning_summary(
    students: DataFrame, learning: DataFrame, engagement: DataFrame,
    attempts: DataFrame, certificates: DataFrame,
) -> DataFrame:
    """Per registered student: minutes, watch days, courses, engaged days,
    exam attempts and certificates (zeros when nothing matches)."""
    views = learning.groupBy("student_id").agg(
        F.sum("minutes_watched").alias("__m"),
        # Sets are small, and spare a shuffled row for each day and each course.
        F.size(F.collect_set("date_watched")).alias("watch_days"),
        F.size(F.collect_set("course_id")).alias("courses_watched"),
    )
    engaged = engagement.groupBy("student_id").agg(F.count_distinct("date_engaged").alias("engaged_days"))
    exams = attempts.groupBy("student_id").agg(F.count(F.lit(1)).alias("exam_attempts"))
    certs = certificates.groupBy("student_id").agg(F.count(F.lit(1)).alias("certificates"))
    rows = (
        students.select("student_id").distinct()
        .join(views, "student_id", "left")
        .join(engaged, "student_id", "left")
        .join(exams, "student_id", "left")
        .join(certs, "student_id", "left")
    )
    counts = ("watch_days", "courses_watched", "engaged_days", "exam_attempts", "certificates")
    return rows.select(
        "student_id",
        F.coalesce("__m", F.lit(0)).cast(MINUTES_TOTAL).alias("total_minutes"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def engagement_streaks(engagement: DataFrame) -> DataFrame:
    """Maximal runs of consecutive engaged days per student.

    Days minus their rank within the student are constant along a run."""
    days = (
        engagement.where(F.col("student_id").isNotNull())
        .select("student_id", "date_engaged").distinct()
    )
    order = Window.partitionBy("student_id").orderBy("date_engaged")
    runs = days.withColumn("__run", F.date_sub("date_engaged", F.row_number().over(order)))
    return runs.groupBy("student_id", "__run").agg(
        F.min("date_engaged").alias("streak_start"),
        F.max("date_engaged").alias("streak_end"),
    ).select(
        "student_id", "streak_start", "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).alias("streak_days"),
    )


def onboarding_lag(students: DataFrame, engagement: DataFrame) -> DataFrame:
    """Days from registration to first engagement, per registration month."""
    people = _people(students)
    days = engagement.select("student_id", "date_engaged").distinct()
    first = (
        days.join(people, "student_id")
        .where(F.col("date_engaged") >= F.col("date_registered"))
        .groupBy("student_id")
        .agg(F.min("date_engaged").alias("__first"))
    )
    rows = people.join(first, "student_id", "left").withColumn(
        "__lag", F.datediff("__first", "date_registered")
    )
    return rows.groupBy(month_start("date_registered").alias("month")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count("__lag").alias("onboarded"),
        F.count(F.when(F.col("__lag") == 0, 1)).alias("onboarded_same_day"),
        F.count(F.when(F.col("__lag") <= 7, 1)).alias("onboarded_within_7"),
        F.avg("__lag").alias("mean_lag_days"),
    )


def monthly_active_learners(
    learning: DataFrame, engagement: DataFrame, periods: DataFrame
) -> DataFrame:
    """Distinct active learners, watchers and paying learners per month."""
    views = learning.select("student_id", F.col("date_watched").alias("day"), F.lit(1).alias("__v"))
    engaged = engagement.select("student_id", F.col("date_engaged").alias("day"), F.lit(0).alias("__v"))
    days = (
        views.unionByName(engaged)
        .where(F.col("student_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("student_id", "day")
        .agg(F.max("__v").alias("__v"))
    )
    flagged = flag_in_period(days, periods, "student_id", "day")
    per_student = flagged.groupBy(month_start("day").alias("month"), "student_id").agg(
        F.max("__v").alias("__v"), F.max(F.when(F.col("paid") == 1, 1)).alias("__p")
    )
    return per_student.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_learners"),
        F.count(F.when(F.col("__v") == 1, 1)).alias("watchers"),
        F.count("__p").alias("paid_learners"),
    )


def weekly_retention_cohorts(
    students: DataFrame, engagement: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 12
) -> DataFrame:
    """Share of each weekly registration cohort engaged in each of the first
    ``weeks`` + 1 weeks after registering (zero counts included)."""
    people = _people(students).withColumn("cohort_week", week_monday("date_registered"))
    sizes = people.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    days = (
        engagement.where(F.col("date_engaged") <= F.lit(as_of))
        .select("student_id", "date_engaged").distinct()
    )
    offset = F.floor(F.datediff("date_engaged", "date_registered") / 7).cast("int")
    active = (
        days.join(people, "student_id")
        .select("cohort_week", "student_id", offset.alias("week_offset"))
        .where(F.col("week_offset").between(0, weeks))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count_distinct("student_id").alias("active_students"))
    )
    grid = sizes.withColumn("week_offset", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    out = grid.join(active, ["cohort_week", "week_offset"], "left")
    return out.select(
        "cohort_week", "week_offset", "cohort_size",
        F.coalesce("active_students", F.lit(0)).cast("bigint").alias("active_students"),
        ratio(F.coalesce("active_students", F.lit(0)), "cohort_size").alias("retention"),
    )


# Jobs ------------------------------------------------------------------------------


def run_exam_pass_rates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exam_pass_rates(t.student_exams, t.exam_info)


def run_exam_attempts_to_pass(spark: SparkSession, base: str) -> DataFrame:
    return exam_attempts_to_pass(Tables(spark, base).student_exams)


def run_certificate_lead_time(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return certificate_lead_time(t.student_certificates, t.student_learning)


def run_track_funnel_by_enrolment_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return track_funnel_by_enrolment_month(
        t.student_career_track_enrollments, t.student_exams, t.exam_info,
        t.career_track_info, t.student_certificates,
    )


def run_track_course_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return track_course_coverage(
        t.student_career_track_enrollments, t.career_track_info, t.student_learning,
        t.student_certificates,
    )


def run_course_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_rating_summary(t.course_ratings, t.course_info)


def run_rating_vs_watch_time(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rating_vs_watch_time(t.course_ratings, t.student_learning)


def run_learner_country_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return learner_country_summary(t.student_info, t.student_purchases, t.student_learning)


def run_course_paid_free_minutes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_paid_free_minutes(
        t.student_learning, subscription_periods(t.student_purchases), t.course_info
    )


def run_course_learning_funnel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_learning_funnel(
        t.student_learning, t.student_exams, t.exam_info, t.student_certificates, t.course_info
    )


def run_course_watch_daily(spark: SparkSession, base: str) -> DataFrame:
    return course_watch_daily(Tables(spark, base).student_learning)


def run_student_course_progress(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return student_course_progress(t.student_learning, t.course_info, t.student_certificates)


def run_top_courses_by_minutes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_courses_by_minutes(t.student_learning, t.course_info)


def run_first_course_watched(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return first_course_watched(t.student_learning, t.student_info)


def run_lifetime_learning_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lifetime_learning_summary(
        t.student_info, t.student_learning, t.student_engagement, t.student_exams,
        t.student_certificates,
    )


def run_engagement_streaks(spark: SparkSession, base: str) -> DataFrame:
    return engagement_streaks(Tables(spark, base).student_engagement)


def run_onboarding_lag(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return onboarding_lag(t.student_info, t.student_engagement)


def run_monthly_active_learners(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_active_learners(
        t.student_learning, t.student_engagement, subscription_periods(t.student_purchases)
    )


def run_weekly_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return weekly_retention_cohorts(t.student_info, t.student_engagement)
