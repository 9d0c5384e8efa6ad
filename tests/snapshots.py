"""Where the test snapshots lie, and the tables they hold."""

import os

TABLE_NAMES = [
    "student_info",
    "student_purchases",
    "student_learning",
    "student_engagement",
    "course_info",
    "course_ratings",
    "exam_info",
    "student_exams",
    "student_certificates",
    "student_career_track_enrollments",
    "career_track_info",
]


def data_dir(name: str) -> str:
    """A snapshot folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
