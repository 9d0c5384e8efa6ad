"""Course-to-course analyses: co-viewing pairs, clusters, similarity and
transition rank, for cross-selling and catalog navigation.

All four start from viewing records reduced per (student, course), so a heavy
shared account weighs as one student and never multiplies rows.  Co-viewing
and similarity use the item-product operator, which never lists course pairs
per student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.operators.cooccurrence import pair_products
from coursepulse.operators.graph import connected_components, weighted_pagerank
from coursepulse.sources import Tables

# Least number of common students for a pair report row and for a cluster link.
PAIR_MIN_STUDENTS = 20
LINK_MIN_STUDENTS = 50
SIMILAR_TOP = 5


def _co_watch_counts(learning: DataFrame) -> DataFrame:
    """``(course_a, course_b, both)`` with ``course_a <= course_b``; the
    diagonal holds each course's number of distinct viewers."""
    return pair_products(learning, "student_id", "course_id").select(
        "course_id_a", "course_id_b", F.col("dot").cast("bigint").alias("both")
    )


def course_co_watch_pairs(learning: DataFrame, min_students: int = PAIR_MIN_STUDENTS) -> DataFrame:
    """Course pairs watched by at least ``min_students`` common students, with
    the lift ``both * N / (n(a) * n(b))`` over all N distinct viewers."""
    counts = _co_watch_counts(learning)
    viewers = counts.where(F.col("course_id_a") == F.col("course_id_b")).select(
        F.col("course_id_a").alias("course"), F.col("both").alias("n")
    )
    total = learning.where(F.col("student_id").isNotNull()).agg(F.count_distinct("student_id")).first()[0]
    na = viewers.select(F.col("course").alias("course_a"), F.col("n").alias("n_a"))
    nb = viewers.select(F.col("course").alias("course_b"), F.col("n").alias("n_b"))
    pairs = counts.where(
        (F.col("course_id_a") < F.col("course_id_b")) & (F.col("both") >= min_students)
    ).select(F.col("course_id_a").alias("course_a"), F.col("course_id_b").alias("course_b"), "both")
    return (
        pairs.join(na, "course_a")
        .join(nb, "course_b")
        .select(
            "course_a",
            "course_b",
            F.col("both").alias("both_students"),
            (F.col("both").cast("double") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias(
                "lift"
            ),
        )
    )


def course_cowatch_components(learning: DataFrame, min_students: int = LINK_MIN_STUDENTS) -> DataFrame:
    """Connected groups of courses linked by at least ``min_students`` common
    viewers; courses without a link are absent."""
    links = _co_watch_counts(learning).where(
        (F.col("course_id_a") < F.col("course_id_b")) & (F.col("both") >= min_students)
    )
    labels = connected_components(links, "course_id_a", "course_id_b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("course_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )


def course_transitions(learning: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: how many students watched ``dst`` right after
    ``src``, courses ordered per student by first watch date, then course id."""
    firsts = (
        learning.where(F.col("date_watched").isNotNull() & F.col("student_id").isNotNull())
        .groupBy("student_id", "course_id")
        .agg(F.min("date_watched").alias("first_watched"))
    )
    order = Window.partitionBy("student_id").orderBy("first_watched", "course_id")
    steps = firsts.select(
        F.col("course_id").alias("src"), F.lead("course_id").over(order).alias("dst")
    ).where(F.col("dst").isNotNull())
    return steps.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def course_transition_rank(learning: DataFrame, damping: float = 0.85) -> DataFrame:
    """Random-walk score of each course over the transition graph, with the
    total transition weight entering it."""
    edges = course_transitions(learning)
    scores = weighted_pagerank(edges, "src", "dst", "weight", damping=damping)
    inflow = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    return scores.join(inflow, "node", "left").select(
        F.col("node").alias("course_id"),
        "score",
        F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
    )


def course_similarity_top(learning: DataFrame, top: int = SIMILAR_TOP) -> DataFrame:
    """For each course, its ``top`` most cosine-similar courses over per-student
    minute totals (similarity above 0 only), best first, ties by course id."""
    prod = pair_products(learning, "student_id", "course_id", value="minutes_watched")
    norms = prod.where(F.col("course_id_a") == F.col("course_id_b")).select(
        F.col("course_id_a").alias("course"), F.sqrt("dot").alias("norm")
    )
    pairs = (
        prod.where(F.col("course_id_a") < F.col("course_id_b"))
        .join(norms.select(F.col("course").alias("course_id_a"), F.col("norm").alias("norm_a")), "course_id_a")
        .join(norms.select(F.col("course").alias("course_id_b"), F.col("norm").alias("norm_b")), "course_id_b")
        .select("course_id_a", "course_id_b", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"))
        .where(F.col("similarity") > 0)
    )
    both_ways = pairs.select(
        F.col("course_id_a").alias("course_id"), F.col("course_id_b").alias("similar_course_id"), "similarity"
    ).unionByName(
        pairs.select(
            F.col("course_id_b").alias("course_id"), F.col("course_id_a").alias("similar_course_id"), "similarity"
        )
    )
    order = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "similar_course_id")
    return (
        both_ways.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("course_id", F.col("rank").cast("int"), "similar_course_id", "similarity")
    )


# Jobs over a snapshot folder -------------------------------------------------------


def run_course_co_watch_pairs(spark: SparkSession, base: str) -> DataFrame:
    return course_co_watch_pairs(Tables(spark, base).student_learning)


def run_course_cowatch_components(spark: SparkSession, base: str) -> DataFrame:
    return course_cowatch_components(Tables(spark, base).student_learning)


def run_course_transition_rank(spark: SparkSession, base: str) -> DataFrame:
    return course_transition_rank(Tables(spark, base).student_learning)


def run_course_similarity_top(spark: SparkSession, base: str) -> DataFrame:
    return course_similarity_top(Tables(spark, base).student_learning)
