"""CSV exports: reading a post export and writing tables that read back intact.

CSV is written RFC 4180 style: fields quoted when needed, quotes doubled
inside quotes, line breaks allowed inside quoted fields, white space kept.
Reading uses the same dialect with ``multiLine`` (a quoted field may span
lines), which makes a file unsplittable; land large exports to Parquet once
and work from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.sources.landing import FLAT_PAYLOAD_COLUMNS

CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_INT = {"retweet_count", "favorite_count", "followers_count", "friends_count", "statuses_count",
        "listed_count", "favourites_count", "display_text_width"}
_BOOL = {"is_retweet", "verified"}

# Declared schema of a flat export: counters INT, flags BOOLEAN, all else
# STRING (including the always-empty quoted_verified).
FLAT_EXPORT_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in _INT else T.BooleanType() if c in _BOOL
                  else T.StringType()) for c in FLAT_PAYLOAD_COLUMNS])


def read_flat_csv(spark: SparkSession, path: str, schema: T.StructType = FLAT_EXPORT_SCHEMA,
                  encoding: str = "UTF-8", **options: str) -> DataFrame:
    """Read a CSV export with a declared schema (no inference pass)."""
    opts = {**CSV_DIALECT, "encoding": encoding, "mode": "FAILFAST", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV files with a header; nested columns become JSON."""
    flat_cols = [F.to_json(F.col(f.name)).alias(f.name)
                 if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else F.col(f.name)
                 for f in df.schema.fields]
    (df.select(*flat_cols).write.mode(mode)
     .options(**{k: v for k, v in CSV_DIALECT.items() if k != "multiLine"},
              quoteAll="false", emptyValue='""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_DIALECT, mode="FAILFAST").csv(path)
