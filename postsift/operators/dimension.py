"""Upserting author snapshots into a user dimension.

The merge keeps per user the snapshot that ranks first under the snapshot
order; new users are inserted. Because the order is a total order on the
snapshot's values, merging is associative and idempotent: merging a batch
twice, or merging batches in pieces, gives the dimension built from all
rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.flat import USER_FIELDS, latest_snapshot
from postsift.schemas import USER_COLUMNS, struct_type
from postsift.session import found_paths, stored


def merge_snapshots(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The dimension after upserting ``snapshots`` (both in the user shape)."""
    both = dimension.select(*USER_FIELDS).unionByName(snapshots.select(*USER_FIELDS))
    return latest_snapshot(both, ["user_id"]).select(*USER_FIELDS)


class UserDimension:
    """The stored dimension: one row a user, in ``parts`` partitions by a hash of the id.

    A merge replaces only the partitions whose users it touches. ``parts`` must
    stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 256):
        self.spark, self.path, self.parts = spark, path, parts

    def read(self) -> DataFrame:
        schema = struct_type(USER_COLUMNS + [("part", "int")])
        if not found_paths(self.spark, f"{self.path}/part=*"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def merge(self, snapshots: DataFrame) -> None:
        part = F.pmod(F.xxhash64("user_id"), F.lit(self.parts)).cast("int").alias("part")
        new = snapshots.where(F.col("user_id").isNotNull() & F.col("tweet_count").isNotNull())
        touched = [r["part"] for r in new.select(part).distinct().collect()]
        if not touched:
            return
        merged = merge_snapshots(self.read().where(F.col("part").isin(touched)), new)
        # Stored apart first: Spark can't overwrite files that it still reads.
        rows = stored(merged.select("*", part), "merged-users")
        rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "part").parquet(self.path)
