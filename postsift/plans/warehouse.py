"""Partitioned table sets: the clean zone and the warehouse.

Every table is a catalog table stored as Parquet and partitioned by the
run columns ``source`` and ``search_query``. Loading a run replaces only
that run's partitions (dynamic partition overwrite), so runs load
independently and a re-run leaves the tables as a single load would. A
run that yields no rows for a table has its old partition dropped. Rows
are sorted within files by the table's first column, which keeps Parquet
min/max statistics selective for lookups by id.

Row counts per run come from an ``Observation`` on the written rows: no
second pass over the data.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postsift.schemas import RUN_COLUMNS, USER_COLUMNS, WAREHOUSE_TABLES, conform, ddl
from postsift.session import found_paths

log = logging.getLogger(__name__)

Run = tuple[str, str]  # (source, search_query)

CLEAN_TABLES: dict[str, list[tuple[str, str]]] = {
    "posts": [("tweet_id", "string"), ("user_id", "string"), ("created_at", "string"),
              ("language", "string"), ("text", "string"), ("retweet_count", "int"),
              ("reply_count", "int"), ("like_count", "int"), ("quote_count", "int")],
    "users": USER_COLUMNS + [("location", "string")],
    "mentions": WAREHOUSE_TABLES["mentions"],
    "annotations": WAREHOUSE_TABLES["annotations"],
    "context_annotations": WAREHOUSE_TABLES["context_annotations"],
    "urls": WAREHOUSE_TABLES["urls"],
    "hashtags": WAREHOUSE_TABLES["hashtags"],
}


class TableSet:
    """A database of run-partitioned tables at one location, which also names it."""

    def __init__(self, spark: SparkSession, location: str, tables: Mapping[str, list],
                 database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.tables = dict(tables)
        self.database = database or f"postsift_{hashlib.md5(self.location.encode()).hexdigest()[:10]}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> "TableSet":
        """Create the database and any missing table (never alters existing ones).

        A table opened over a location that already holds data (written by
        an earlier job) has its partitions recovered from storage, so a
        table set can be reopened by any later job.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.location}'")
        existing = {r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
                    if not r.isTemporary}
        for table, columns in self.tables.items():
            cols = ddl(columns + [("source", "string"), ("search_query", "string")])
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet "
                f"PARTITIONED BY (source, search_query) LOCATION '{self.location}/{table}'")
            if table not in existing and found_paths(self.spark, f"{self.location}/{table}"):
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
                self.spark.catalog.refreshByPath(f"{self.location}/{table}")
        return self

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def current(self, table: str) -> DataFrame:
        """The table with what other jobs, or another table set over the same location, wrote."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def load(self, table: str, rows: DataFrame, runs: Sequence[Run],
             mode: str = "overwrite") -> dict[Run, int]:
        """Write ``rows`` (carrying the run columns) into the runs' partitions.

        ``mode='overwrite'`` replaces exactly the partitions of ``runs``;
        ``mode='append'`` adds to them. Returns rows written per run.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown mode {mode!r}")
        columns = self.tables[table]
        shaped = conform(rows, columns + [("source", "string"), ("search_query", "string")])
        wanted = F.lit(False)
        for s, q in runs:
            wanted = wanted | ((F.col("source") == s) & (F.col("search_query") == q))
        shaped = shaped.where(wanted)
        obs = Observation(f"load_{table}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count_if((F.col("source") == s) & (F.col("search_query") == q)).alias(f"n{i}")
                   for i, (s, q) in enumerate(runs)] or [F.count(F.lit(1)).alias("n")]
        shaped = shaped.observe(obs, *metrics)
        shaped = shaped.sortWithinPartitions(*RUN_COLUMNS, columns[0][0])
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            shaped.write.insertInto(self.name(table), overwrite=(mode == "overwrite"))
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        got = obs.get
        counts = {run: int(got.get(f"n{i}", 0)) for i, run in enumerate(runs)}
        if mode == "overwrite":
            for (s, q), n in counts.items():
                if n == 0:
                    self._empty_partition(table, s, q)
                    self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION "
                                   f"(source='{_sql_str(s)}', search_query='{_sql_str(q)}')")
        for (s, q), n in counts.items():
            log.info("%s: wrote %d rows for run (%s, %s)", table, n, s, q)
        return counts

    def _empty_partition(self, table: str, source: str, search_query: str) -> None:
        """Overwrite a partition with no rows, so its old files can't come back when the location is reopened."""
        nothing = ", ".join(f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in self.tables[table])
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (source='{_sql_str(source)}', "
                       f"search_query='{_sql_str(search_query)}') SELECT {nothing} WHERE false")

    def partition_counts(self, runs: Sequence[Run], tables: Sequence[str] | None = None) -> DataFrame:
        """Stored rows per run and table, zeros included (one row per pair)."""
        tables = list(tables or self.tables)
        grid = self.spark.createDataFrame(
            [(s, q, t) for s, q in runs for t in tables],
            "source string, search_query string, table string")
        stored = None
        for t in tables:
            counted = (self.table(t).groupBy("source", "search_query")
                       .agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(t)))
            stored = counted if stored is None else stored.unionByName(counted)
        return (grid.join(stored, ["source", "search_query", "table"], "left")
                .select("source", "search_query", "table",
                        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")))


def scan_clean(zone, table: str, runs: Sequence[Run] | None = None) -> DataFrame:
    """A stored table's declared columns plus the run columns, optionally
    only the given runs (a partition filter, so other runs are not read).

    ``zone`` is a ``TableSet`` or anything else with ``tables`` and ``current``.
    """
    df = zone.current(table)
    if runs is not None:
        cond = F.lit(False)
        for s, q in runs:
            cond = cond | ((F.col("source") == s) & (F.col("search_query") == q))
        df = df.where(cond)
    return df.select(*[c for c, _ in zone.tables[table]], *RUN_COLUMNS)


def _sql_str(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def counts_frame(spark: SparkSession, counts: Mapping[str, Mapping[Run, int]]) -> DataFrame:
    """Per-run, per-table counts as rows: source, search_query, table, rows."""
    rows = [(s, q, t, int(n)) for t, per_run in counts.items() for (s, q), n in per_run.items()]
    return spark.createDataFrame(rows, "source string, search_query string, table string, rows bigint")


def warehouse(spark: SparkSession, location: str, database: str | None = None) -> TableSet:
    return TableSet(spark, location, WAREHOUSE_TABLES, database).create()


def clean_zone(spark: SparkSession, location: str, database: str | None = None) -> TableSet:
    return TableSet(spark, location, CLEAN_TABLES, database).create()
