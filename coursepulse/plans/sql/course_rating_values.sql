-- Every rating value, duplicates kept.
SELECT course_rating FROM course_ratings
