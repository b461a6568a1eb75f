"""Site-relative line de-duplication: lines on a large share of a site's pages go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """(site, lines): hashes of the lines on more than ``max_ratio`` of a site's pages.

    A page counts once for each of its lines. A site has few such lines:
    at most its mean number of lines a page, divided by ``max_ratio``.
    """
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_key)
    keys = pages.select(F.col(site).alias("site"), F.array_distinct(lines).alias("lines"))
    totals = keys.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    shared = (keys.select("site", F.explode("lines").alias("line"))
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    often = shared.join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
    return often.where(F.col("n") > max_ratio * F.col("pages")).groupBy("site").agg(
        F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float = 0.1,
                     min_pages: int = 5) -> DataFrame:
    """``pages`` without boilerplate lines, with ``lines_dropped`` added.

    A line goes if more than ``max_ratio`` of the site's pages hold it, and at
    least ``min_pages`` do, so small sites keep what two or three pages share.
    Lines are compared without outer spaces; blank ones stay. Null is a site of
    its own; a null text stays null with no lines dropped. Every page stays,
    also one that is left empty.
    """
    common = boilerplate(pages, site, text, max_ratio, min_pages).select(
        F.col("site").alias("boiler__site"), F.col("lines").alias("boiler__lines"))
    joined = pages.join(common, pages[site].eqNullSafe(common["boiler__site"]), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("boiler__lines", _line_key(x)))
    touched = F.col("boiler__lines").isNotNull() & F.col(text).isNotNull()
    return (joined.withColumn("lines_dropped", F.when(touched, F.size(lines) - F.size(kept)).otherwise(0))
            .withColumn(text, F.when(touched, F.array_join(kept, "\n")).otherwise(F.col(text)))
            .drop("boiler__site", "boiler__lines"))


def visible_text(html: Column) -> Column:
    """The text of a page, one line for each stretch between tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "\n")
    lines = F.regexp_replace(F.regexp_replace(bare, r"<[^>]*>", "\n"), r"\s*\n\s*", "\n")
    return F.btrim(lines, F.lit("\n "))


def site_of(url: Column) -> Column:
    """The host of a URL in lower case; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(host != "", host)
