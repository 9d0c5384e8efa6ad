"""Viewing is shuffled once per student, not once more for each day and course."""

from coursepulse.plans.learning_reports import lifetime_learning_summary


def test_viewing_rows_are_not_multiplied(spark):
    viewing = spark.createDataFrame([(1, 5, None, None), (1, 6, None, None)], "student_id bigint, course_id bigint, date_watched date, minutes_watched decimal(12,2)")
    others = [spark.createDataFrame([], f"student_id bigint{more}") for more in (", date_engaged date", "", "")]
    found = lifetime_learning_summary(spark.createDataFrame([(1,)], "student_id bigint"), viewing, *others)
    assert [tuple(row)[2:] for row in found.collect()] == [(0, 2, 0, 0, 0)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
