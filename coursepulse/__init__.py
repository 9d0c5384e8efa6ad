"""Learner and subscription analytics for online course platforms, on Spark.

The library reads the platform's raw exports (students, purchases, viewing,
engagement, ratings, exams, certificates and career tracks) and derives
subscription periods, paid/free activity, onboarding, course usage, career-track
funnels, watch-time buckets and many operational reports from them.

Layout:

* ``sources``   -- table names, loading and idempotent keyed sinks.
* ``functions`` -- column expressions shared by many jobs.
* ``operators`` -- reusable DataFrame transforms with no course knowledge.
* ``plans``     -- the analyses, one function per result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

from coursepulse.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
