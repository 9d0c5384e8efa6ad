"""Usage per group: totals, distinct members and the total per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_member_usage(
    facts: DataFrame,
    group: str,
    member: str,
    value: str,
    total_as: str = "total",
    members_as: str = "members",
    per_member_as: str = "per_member",
) -> DataFrame:
    """Per ``group``: exact sum of ``value``, distinct non-NULL members and
    their ratio (unrounded, NULL for no members).

    The distinct count is planned by Spark as a two-level aggregation, first
    on (group, member) with partial aggregation, so a hot group is spread
    over many tasks before its final count.
    """
    agg = facts.groupBy(group).agg(
        F.sum(value).alias(total_as), F.count_distinct(member).alias(members_as)
    )
    return agg.withColumn(per_member_as, F.try_divide(F.col(total_as), F.col(members_as)))
