"""Drops lines that a site repeats on many of its pages: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.llm.staging import measured, stage, text_key

#: Lines are dropped above this share of a site's pages. On fewer pages than the second number nothing tells a repeated
#: line from an article and its near copy, which can count as two pages.
MAX_SHARE = 0.1
MIN_PAGES = 3
#: Share of a page's text that near copies have in common.
NEAR = 0.8


def _line_key(line: Column) -> Column:
    """Two hashes of the trimmed line, 128 bits together."""
    return F.struct(F.xxhash64(F.trim(line)).alias("x"), F.xxhash64(F.lit("line"), F.trim(line)).alias("y"))


def site_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): keys of the lines that more than ``max_share`` of the site's pages hold, and ``min_pages`` at least.

    Copies of a page count as one page, else a page delivered often would lose all of its own text. So do near
    copies: pages that have ``NEAR`` of their text in lines that are found too often, until no more of them are found.
    A site has at most its lines per page divided by ``max_share`` of them, so the list of a site stays short
    however many pages it has. Pages without a site (NULL) count as one site. Blank lines don't count.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.struct(_line_key(line).alias("key"), F.length(F.trim(line)).alias("size"))))
    pages = docs.select(F.col(site).alias("site"), text_key("text").alias("page"), F.filter(lines, lambda line: line["size"] > 0).alias("lines"))
    pages = stage(pages.groupBy("site", "page").agg(F.first("lines").alias("lines")).withColumn("copy_of", F.lit(None).cast("binary")), "site-pages")
    while True:
        often = measured(_frequent_lines(pages, max_share, min_pages), "frequent-lines")
        pages = stage(_with_near_copies(pages, often), "site-pages")
        if pages.where("is_new").isEmpty():
            return often.select("site", F.transform("lines", lambda line: line["key"]).alias("lines"))
        pages = pages.drop("is_new")


def _frequent_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """(site, lines): the lines over the limits, each with the number ``n`` of pages that hold it. Near copies are one page."""
    alone = pages.where("copy_of is null")
    copies = pages.where("copy_of is not null")
    totals = alone.select("site").union(copies.select("site", "copy_of").distinct().select("site")).groupBy("site").agg(F.count("*").alias("pages"))
    held = alone.select("site", F.explode("lines.key").alias("line"))
    held = held.union(copies.select("site", "copy_of", F.explode("lines.key").alias("line")).distinct().select("site", "line"))
    counts = held.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).withColumnRenamed("site", "of")
    totals = measured(totals, "site-totals")
    often = counts.join(totals, F.col("of").eqNullSafe(totals.site)).where(F.col("n") > max_share * F.col("pages"))
    return often.groupBy("site").agg(F.collect_list(F.struct("n", F.col("line").alias("key"))).alias("lines"))


def _with_near_copies(pages: DataFrame, often: DataFrame) -> DataFrame:
    """``pages`` with ``copy_of`` set, and ``is_new`` where it was not set before.

    Near copies go by the rarest frequent line that they hold. It is one of the first ``k + 1`` lines of their
    common text in that order if each changed ``k`` lines, so a group counts as a few pages, however large it is.
    """
    often = often.select(F.col("site").alias("of"), F.col("lines").alias("often"))
    joined = pages.join(often, pages.site.eqNullSafe(F.col("of")), "left")
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["size"])
    shared = F.filter("lines", lambda line: F.array_contains(F.col("often.key"), line["key"]))
    joined = joined.withColumn("shared", F.when(F.col("copy_of").isNull() & F.col("often").isNotNull(), shared))
    is_new = F.coalesce((F.size("shared") > 0) & (size(F.col("shared")) >= NEAR * size(F.col("lines"))), F.lit(False))
    rarest = F.array_min(F.filter("often", lambda line: F.array_contains(F.col("shared.key"), line["key"])))["key"]
    name = F.unhex(F.md5(F.concat_ws(" ", rarest["x"], rarest["y"]).cast("binary")))
    joined = joined.withColumn("is_new", is_new)
    return joined.select("site", "page", "lines", F.when(F.col("is_new"), name).otherwise(F.col("copy_of")).alias("copy_of"), "is_new")


def drop_boilerplate_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_dropped``, the number of lines taken out.

    Every other column and row stays as it is. A text that only has such lines becomes empty; NULL stays NULL.
    Lines are compared without spaces at their ends. A page that repeats a line counts once for it.
    """
    found = measured(site_boilerplate(docs, site, max_share, min_pages), "site-boilerplate").select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    joined = docs.join(found, docs[site].eqNullSafe(F.col("_site")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_lines"), _line_key(line)))
    joined = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    return joined.withColumns({
        "text": F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")),
        "n_dropped": F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_kept")),
    }).drop("_site", "_lines", "_kept")
