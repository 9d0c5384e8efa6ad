"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate on a host when the pages that contain it, divided by all
pages of the host, exceed a ratio.  The same line may be boilerplate on one
site and text on another.

Copies of an article repeat its lines too, but those are text.  What tells them from a
template is how widely a line spreads: a template's lines stand on pages that
differ, an article's on pages that are much alike.  So a line that is not on
nearly every page must exceed the ratio on pages that aren't copies of each other.
Pages are copies if they share most of their lines and characters, apart from the
lines that are on nearly every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table

# Share of a host's pages beyond which a line is boilerplate.
MAX_RATIO = 0.05
# Share of a host's pages beyond which a line is boilerplate whatever the pages are.
EVERYWHERE = 0.95
# A line on a single page is not repeated, however small the host.
MIN_PAGES = 2
# Low bits of a line's mark, which hold its length.
LENGTH_BITS = 20
# Orders of pages by which lines choose the page that others are compared with.
ORDERS = 8


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """128 bits that stand for a line without its outer white space."""
    line = F.trim(line)
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"))


def _mark(line: Column) -> Column:
    """64 bits that stand for a line within two pages and tell its length."""
    longest = (1 << LENGTH_BITS) - 1
    return F.shiftleft(F.xxhash64(line), LENGTH_BITS).bitwiseOR(F.least(F.length(line), F.lit(longest)).cast("bigint"))


def _characters(marks: Column) -> Column:
    longest = F.lit((1 << LENGTH_BITS) - 1).cast("bigint")
    return F.aggregate(marks, F.lit(0).cast("bigint"), lambda total, mark: total + mark.bitwiseAND(longest))


def _copies(sheets: DataFrame, repeated: DataFrame) -> DataFrame:
    """``(node, component)`` for pages that are copies of the page ``component``.

    Every repeated line names one of its pages, and the line's other pages are
    compared with that one.  So the comparisons grow with the lines and not with
    the square of a group, and as lines choose by different orders, a page that
    merely quotes an article does not come between its copies.
    """
    on_page = sheets.select("host", "page", F.size("marks").alias("n_lines"), F.explode("keys").alias("key"))
    pairs = (
        on_page.alias("p")
        .join(repeated.alias("r"), F.expr("p.host <=> r.host AND p.key = r.key"))
        .groupBy("page", "n_lines")
        .agg(F.count(F.lit(1)).alias("n_repeated"), F.collect_set("named").alias("named"))
        .where("2 * n_repeated > n_lines")
        .select("page", F.explode("named").alias("named"))
        .where("page != named")
    )
    pairs = stored(pairs, "page_pairs")
    both = pairs.join(sheets.select("page", "marks"), "page").join(
        sheets.select(F.col("page").alias("named"), F.col("marks").alias("named_marks")), "named"
    )
    shared = F.array_intersect("marks", "named_marks")

    def most(measure) -> Column:
        return 2 * measure(shared) > F.greatest(measure(F.col("marks")), measure(F.col("named_marks")))

    return connected_components(both.where(most(F.size) & most(_characters)).select(F.col("page").alias("u"), F.col("named").alias("v")))


def boilerplate_lines(
    pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``(host, keys)``: one row per host that has boilerplate, with its lines' keys.

    A host's list is bounded by its mean lines per page over ``max_ratio``.
    """
    lines = F.array_remove(F.array_distinct(F.transform(_lines(F.col(text)), lambda line: F.trim(line))), "")
    sheets = stored(
        pages.select(F.col(host).alias("host"), lines.alias("lines"))
        .select("host", F.transform("lines", _key).alias("keys"), F.transform("lines", _mark).alias("marks"))
        .groupBy("host", F.xxhash64("host", F.array_sort("marks")).alias("page"))
        .agg(F.first("keys").alias("keys"), F.first("marks").alias("marks"), F.count(F.lit(1)).alias("n_rows")),
        "distinct_pages",
    )
    totals = stored(sheets.groupBy("host").agg(F.sum("n_rows").alias("n_pages")), "host_pages")
    order = F.xxhash64(F.pmod(F.col("key.a"), F.lit(ORDERS)))
    counted = (
        sheets.select("host", "page", "n_rows", F.explode("keys").alias("key"))
        .groupBy("host", "key")
        .agg(F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("n_sheets"), F.min(F.col("page").bitwiseXOR(order)).alias("named"))
        .where(F.col("n") >= min_pages)
    )
    repeated = stored(
        counted.alias("r").join(totals.alias("t"), F.expr("r.host <=> t.host"))
        .select(
            "r.host", "key", "n", "n_sheets", "n_pages", F.col("named").bitwiseXOR(order).alias("named"),
            (F.col("n") >= EVERYWHERE * F.col("n_pages")).alias("everywhere"),
        ),
        "repeated_lines",
    )
    common = stored(repeated.where("everywhere").groupBy("host").agg(F.collect_list("key").alias("common")), "lines_everywhere")
    own = F.filter(
        F.arrays_zip("keys", "marks"), lambda line: F.col("common").isNull() | ~F.array_contains("common", line["keys"])
    )
    rest = stored(
        sheets.alias("s").join(common.alias("c"), F.expr("s.host <=> c.host"), "left")
        .select("s.host", "page", own.alias("own"))
        .select("host", "page", F.col("own.keys").alias("keys"), F.col("own.marks").alias("marks")),
        "pages_without_common_lines",
    )
    copies = _copies(rest, repeated.where("n_sheets > 1 AND NOT everywhere"))
    copies = stored(copies.select(F.col("node").alias("page"), "component"), "copied_pages")
    frequent = stored(repeated.where(~F.col("everywhere") & (F.col("n_sheets") > max_ratio * F.col("n_pages"))), "frequent_lines")
    spread = (
        rest.join(copies, "page", "left")
        .select("host", F.coalesce("component", "page").alias("page"), F.explode("keys").alias("key")).alias("p")
        .join(frequent.alias("f"), F.expr("p.host <=> f.host AND p.key = f.key"))
        .select("p.host", "p.key", "p.page", "n_pages")
        .distinct()
        .groupBy("host", "key", "n_pages")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= min_pages) & (F.col("n") > max_ratio * F.col("n_pages")))
    )
    found = spread.select("host", "key").unionByName(repeated.where("everywhere").select("host", "key"))
    return found.groupBy("host").agg(F.collect_list("key").alias("keys"))


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` without boilerplate lines, plus ``n_lines`` and ``n_dropped``.

    Every row and column stays; only ``text`` changes.  A page on which every
    line is boilerplate is a copy of other pages, not a template, and stays as
    it is.  A null text stays null, a null host counts as one host, blank lines
    are never boilerplate, and input columns named like the two counts are
    replaced.
    """
    bad = stored(boilerplate_lines(pages, host, text, max_ratio, min_pages), "boilerplate").select(
        F.col("host").alias("_boilerplate_host"), F.col("keys").alias("_boilerplate_keys")
    )
    lines = _lines(F.col(text))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_boilerplate_keys"), _key(line)))
    kept = F.when(F.col("_boilerplate_keys").isNull(), lines).otherwise(kept)
    has_text = F.exists(F.col("_boilerplate_kept"), lambda line: F.trim(line) != "")
    names = [name for name in pages.columns if name not in ("n_lines", "n_dropped")]
    return (
        pages.join(bad, F.col(host).eqNullSafe(F.col("_boilerplate_host")), "left")
        .withColumn("_boilerplate_kept", kept)
        .withColumn("_boilerplate_kept", F.when(has_text, F.col("_boilerplate_kept")).otherwise(lines))
        .select(
            *[
                F.when(F.col(text).isNotNull(), F.array_join("_boilerplate_kept", "\n")).alias(text) if name == text
                else F.col(f"`{name}`")
                for name in names
            ],
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size("_boilerplate_kept")).cast("long").alias("n_dropped"),
        )
    )


def run_drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines their source repeats, with how many lines went."""
    return drop_boilerplate(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "text", "n_lines", "n_dropped"
    )
