"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, key: Column, name: str, buckets: int = 4096) -> DataFrame:
    """``rows`` with a column ``name``: 0, 1, 2, ... within each value of ``group``.

    The order within a group is that of a hash of ``key``, the same on every
    run. Rows are ranked within small hash ranges, whose counts give each range
    its first number; so no task ever sorts a whole group. Null is a group of
    its own; rows equal in ``key`` get different
    numbers. A column already called ``name`` is replaced.
    """
    rows = rows.drop(name)
    rank = F.xxhash64(key)
    dealt = rows.select(F.struct("*").alias("row"), F.col(group).alias("grp"), rank.alias("rank"),
                        F.pmod(rank, F.lit(buckets)).cast("int").alias("bucket"))
    counts = dealt.groupBy("grp", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("grp").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(F.col("grp").alias("of"), F.col("bucket").alias("at"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("grp", "bucket").orderBy("rank")).cast("long") - 1
    ranked = dealt.withColumn("within", within)
    return (ranked.join(first, F.col("grp").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
            .select("row.*", (F.col("first") + F.col("within")).alias(name)))
