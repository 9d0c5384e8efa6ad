"""Every job of the library by name, each a function of (spark, snapshot folder).

Used by the end-to-end batch job and by tests; a scheduler or notebook can
look a job up here by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coursepulse.plans import (
    active_learners,
    activity,
    approximate,
    batch,
    before_purchase,
    completion,
    conversion,
    conversion_intervals,
    course_graph,
    course_patterns,
    courses,
    exam_difficulty,
    exams,
    first_week,
    learning_reports,
    models,
    month_snapshots,
    operator_jobs,
    purchase_paths,
    quality,
    student_buckets,
    student_records,
    subscription_reports,
    subscriptions,
    survival,
    tracks,
    unusual_days,
    watch_buckets,
    watch_cube,
)

Job = Callable[[SparkSession, str], DataFrame]

# The core snapshot analyses, in the order the batch job writes them.
CORE: dict[str, Job] = {
    "engaged_student_count": activity.run_engaged_student_count,
    "subscription_periods": subscriptions.run_subscription_periods,
    "daily_watch_time": subscriptions.run_daily_watch_time,
    "onboarding_status": activity.run_onboarding_status,
    "daily_engagement": subscriptions.run_daily_engagement,
    "course_watch_metrics": courses.run_course_watch_metrics,
    "course_rating_values": courses.run_course_rating_values,
    "exam_attempts": exams.run_exam_attempts,
    "certificate_paid_status": subscriptions.run_certificate_paid_status,
    "track_progress": tracks.run_track_progress,
    "track_funnel_wide": tracks.run_track_funnel_wide,
    "track_funnel": tracks.run_track_funnel,
    "pre_conversion_watch_buckets": watch_buckets.run_pre_conversion_watch_buckets,
    "paid_watch_buckets": watch_buckets.run_paid_watch_buckets,
}

JOBS: dict[str, Job] = {
    **CORE,
    "daily_watch_time_min": subscriptions.run_daily_watch_time_min,
    "track_funnel_count_once": tracks.run_track_funnel_count_once,
    "column_profile": quality.run_column_profile,
    "repeated_row_report": quality.run_repeated_row_report,
    "orphan_references": quality.run_orphan_references,
    "dedup_learning_records": quality.run_dedup_learning_records,
    "invalid_purchases": quality.run_invalid_purchases,
    "activity_date_checks": quality.run_activity_date_checks,
    "normalized_student_info": quality.run_normalized_student_info,
    "load_learning_tables": quality.run_load_learning_tables,
    "purchase_refund_summary": subscription_reports.run_purchase_refund_summary,
    "plan_mix_by_month": subscription_reports.run_plan_mix_by_month,
    "churn_by_plan_month": subscription_reports.run_churn_by_plan_month,
    "daily_active_subscribers": subscription_reports.run_daily_active_subscribers,
    "subscription_coverage_spans": subscription_reports.run_subscription_coverage_spans,
    "repurchase_gaps": subscription_reports.run_repurchase_gaps,
    "time_to_first_purchase": subscription_reports.run_time_to_first_purchase,
    "conversion_by_registration_month": subscription_reports.run_conversion_by_registration_month,
    "lapsed_subscribers": subscription_reports.run_lapsed_subscribers,
    "refund_watch_behaviour": subscription_reports.run_refund_watch_behaviour,
    "paid_share_of_watch_time": subscription_reports.run_paid_share_of_watch_time,
    "exam_pass_rates": learning_reports.run_exam_pass_rates,
    "exam_attempts_to_pass": learning_reports.run_exam_attempts_to_pass,
    "certificate_lead_time": learning_reports.run_certificate_lead_time,
    "track_funnel_by_enrolment_month": learning_reports.run_track_funnel_by_enrolment_month,
    "track_course_coverage": learning_reports.run_track_course_coverage,
    "course_rating_summary": learning_reports.run_course_rating_summary,
    "rating_vs_watch_time": learning_reports.run_rating_vs_watch_time,
    "learner_country_summary": learning_reports.run_learner_country_summary,
    "course_paid_free_minutes": learning_reports.run_course_paid_free_minutes,
    "course_learning_funnel": learning_reports.run_course_learning_funnel,
    "course_watch_daily": learning_reports.run_course_watch_daily,
    "student_course_progress": learning_reports.run_student_course_progress,
    "top_courses_by_minutes": learning_reports.run_top_courses_by_minutes,
    "first_course_watched": learning_reports.run_first_course_watched,
    "lifetime_learning_summary": learning_reports.run_lifetime_learning_summary,
    "engagement_streaks": learning_reports.run_engagement_streaks,
    "onboarding_lag": learning_reports.run_onboarding_lag,
    "monthly_active_learners": learning_reports.run_monthly_active_learners,
    "weekly_retention_cohorts": learning_reports.run_weekly_retention_cohorts,
    "course_co_watch_pairs": course_graph.run_course_co_watch_pairs,
    "course_cowatch_components": course_graph.run_course_cowatch_components,
    "course_transition_rank": course_graph.run_course_transition_rank,
    "course_similarity_top": course_graph.run_course_similarity_top,
    "approx_daily_engaged_students": approximate.run_approx_daily_engaged_students,
    "approx_course_viewers_monthly": approximate.run_approx_course_viewers_monthly,
    "approx_watch_minutes_quantiles": approximate.run_approx_watch_minutes_quantiles,
    "approx_top_courses": approximate.run_approx_top_courses,
    "learner_analytics_batch": batch.run_learner_analytics_batch,
    "derive_periods": operator_jobs.run_derive_periods,
    "flag_in_period": operator_jobs.run_flag_in_period,
    "flag_membership": operator_jobs.run_flag_membership,
    "conversion_window": operator_jobs.run_conversion_window,
    "period_envelope": operator_jobs.run_period_envelope,
    "sum_in_window": operator_jobs.run_sum_in_window,
    "bucketize": operator_jobs.run_bucketize,
    "funnel_counts": operator_jobs.run_funnel_counts,
    "stages_to_rows": operator_jobs.run_stages_to_rows,
    "per_member_usage": operator_jobs.run_per_member_usage,
    "milestone_flags": operator_jobs.run_milestone_flags,
    "subscriber_survival": survival.run_subscriber_survival,
    "track_time_to_certificate": completion.run_track_time_to_certificate,
    "course_dropoff_points": completion.run_course_dropoff_points,
    "exam_difficulty": exam_difficulty.run_exam_difficulty,
    "student_timeline": student_records.run_student_timeline,
    "last_course_before_purchase": before_purchase.run_last_course_before_purchase,
    "rolling_active_learners": active_learners.run_rolling_active_learners,
    "daily_watch_time_from_buckets": student_buckets.run_daily_watch_time_from_buckets,
    "frequent_course_sets": course_patterns.run_frequent_course_sets,
    "course_learning_paths": course_patterns.run_course_learning_paths,
    "matching_course_histories": course_patterns.run_matching_course_histories,
    "course_purchase_influence": purchase_paths.run_course_purchase_influence,
    "unusual_watch_days": unusual_days.run_unusual_watch_days,
    "conversion_rate_intervals": conversion_intervals.run_conversion_rate_intervals,
    "first_week_effect": first_week.run_first_week_effect,
    "watch_time_cube": watch_cube.run_watch_time_cube,
    "student_month_snapshots": month_snapshots.run_student_month_snapshots,
    "conversion_prediction": conversion.run_conversion_prediction,
    "renewal_prediction": models.run_renewal_prediction,
    "exam_pass_prediction": models.run_exam_pass_prediction,
    "learner_segments": models.run_learner_segments,
    "course_recommendations": models.run_course_recommendations,
}
