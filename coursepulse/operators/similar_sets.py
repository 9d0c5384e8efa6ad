"""Finding, for each of many sets, another one that is nearly the same."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Two sets that share 80% of their members miss each other in every band twice in 10,000 times.
BANDS = 16
BAND_HASHES = 4
# Neighbours in a bucket that a set is compared with, on each side.
REACH = 6
# Sketches of 64 bits by which most pairs are ruled out.
SKETCHES = 2


def _lowest_hash(number: int) -> Column:
    return F.array_min(F.transform("items", lambda item: F.xxhash64(item, F.lit(number))))


def _in_order(hashes: list[Column]) -> Column:
    """One number that sorts like the hashes, one after the other, each cut to 15 bits."""
    return reduce(lambda before, after: before * 2**15 + after, [F.pmod(value, F.lit(2**15)) for value in hashes])


def _sketch(number: int) -> Column:
    def flip(bits, item):
        place = F.pmod(F.xxhash64(item), F.lit(64 * SKETCHES)) - 64 * number
        return F.when(place.between(0, 63), bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int")))).otherwise(bits)

    return F.aggregate("items", F.lit(0).cast("bigint"), flip)


def match_similar_sets(sets: DataFrame, key: str, items: str, min_similarity: float, reach: int = REACH) -> DataFrame:
    """``(key, items, match, similarity)``: every set with a similar partner, and one such partner.

    The similarity of two sets is the number of common members over that of all
    members.  ``items`` must be sorted and without repeats, ``key`` unique.  Equal sets are
    matched exactly.  Of others, only distinct ones are compared: MinHash values put
    similar ones into the same buckets, and each is compared, exactly, with its nearest neighbours there
    by further MinHash values.  So the work grows with the number of sets, not with the square of a bucket; a
    set may miss its partner only in buckets full of others like it.
    """
    rows = sets.select(F.col(key).alias("key"), F.col(items).alias("items"))
    equal = rows.groupBy("items").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    hashes = [_lowest_hash(i) for i in range(BANDS * BAND_HASHES)]
    of_band = [hashes[i * BAND_HASHES : (i + 1) * BAND_HASHES] for i in range(BANDS)]
    # Within a bucket, sets that also share the first hashes of the next band lie side by side.
    bands = [F.struct(F.xxhash64(F.lit(i), *of_band[i]).alias("id"), _in_order(of_band[(i + 1) % BANDS]).alias("place")) for i in range(BANDS)]
    size = F.size("items")
    single = F.col("first") == F.col("last")
    # Buckets hold no members, only what tells most pairs apart: the size and, in each of a few
    # sketches, one bit per value of a hash, set if an odd number of members has it.
    sketches = [f"sketch{i}" for i in range(SKETCHES)]
    told = equal.select(
        "first", size.alias("size"), single.alias("single"), *[_sketch(i).alias(name) for i, name in enumerate(sketches)],
        F.array(*bands).alias("buckets"),
    )
    # A plain explode would first filter by the buckets and so hash every set twice.
    members = told.select(F.struct("first", "size", "single", *sketches).alias("one"), F.explode_outer("buckets").alias("bucket"))
    in_bucket = Window.partitionBy("bucket.id").orderBy("bucket.place", "one.size", "one.first")
    ahead = F.array(*[F.lead("one", n).over(in_bucket) for n in range(1, reach + 1)])
    pairs = members.select("one", ahead.alias("ahead")).select("one", F.explode("ahead").alias("other"))
    # Two sets differ in at least as many members as their sketches differ in bits.
    differing = sum(F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"other.{name}"))) for name in sketches)
    allowed = (F.col("one.size") + F.col("other.size")) * ((1 - min_similarity) / (1 + min_similarity)) + 1e-6
    pairs = pairs.where((F.col("one.single") | F.col("other.single")) & (differing <= allowed)).select(
        F.col("one.first").alias("one"), F.col("other.first").alias("two")
    ).distinct()
    full = [equal.select(F.col("first").alias(side), F.struct("items", single.alias("single")).alias(f"set_{side}")) for side in ("one", "two")]
    common = F.size(F.array_intersect("set_one.items", "set_two.items"))
    similarity = common / (F.size("set_one.items") + F.size("set_two.items") - common)
    near = pairs.join(full[0], "one").join(full[1], "two").withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    both = near.where("set_one.single").select(F.col("one").alias("first"), F.col("two").alias("match"), "similarity").unionByName(
        near.where("set_two.single").select(F.col("two").alias("first"), F.col("one").alias("match"), "similarity")
    )
    best = both.groupBy("first").agg(F.max(F.struct("similarity", "match")).alias("best"))
    same = rows.join(equal.where("first != last"), "items").select(
        "key", "items", F.when(F.col("key") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("match"),
        F.lit(1.0).alias("similarity"),
    )
    others = equal.join(best, "first").select(F.col("first").alias("key"), "items", "best.match", "best.similarity")
    return same.unionByName(others).withColumnsRenamed({"key": key, "items": items})
