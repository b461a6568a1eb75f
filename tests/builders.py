"""Builders of small landed tables for unit tests (rows made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postsift.sources.csv_files import FLAT_EXPORT_SCHEMA

EXPORT_SCHEMA = T.StructType(
    [T.StructField("emitted_at", T.TimestampType()), T.StructField("payload_hash", T.StringType()),
     T.StructField("stream", T.StringType())] + list(FLAT_EXPORT_SCHEMA.fields))

RUNS_SCHEMA = ("stream string, source string, search_query string, keyword string, "
               "languages array<string>, format string")

T0 = datetime(2019, 5, 2, 12, 0, 0, tzinfo=timezone.utc)


def export_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        base = {"emitted_at": T0, "payload_hash": f"h{i}", "stream": "s_a", "status_id": f"p{i}"}
        base.update(r)
        full.append(tuple(base.get(f.name) for f in EXPORT_SCHEMA.fields))
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def keyword_runs(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        ("s_a", "dataset", "alpha", "Alpha", None, "flat"),
        ("s_b", "dataset", "beta", "Beta", None, "flat"),
        ("api_search", "api", "movie", "Alpha", ["en"], "nested"),
    ]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


PAGE_SCHEMA = """
emitted_at timestamp, payload_hash string, query string,
payload struct<
  data: array<struct<id: string, author_id: string, created_at: string, lang: string, text: string,
    public_metrics: struct<retweet_count: int, reply_count: int, like_count: int, quote_count: int>,
    entities: struct<
      mentions: array<struct<id: string, username: string>>,
      annotations: array<struct<probability: double, type: string, normalized_text: string>>,
      urls: array<struct<display_url: string>>,
      hashtags: array<struct<tag: string>>>,
    context_annotations: array<struct<domain: struct<name: string>, entity: struct<name: string>>>>>,
  includes: struct<users: array<struct<id: string, name: string, username: string, description: string,
    location: string, public_metrics: struct<followers_count: int, following_count: int,
    tweet_count: int, listed_count: int>>>>>
"""


def api_pages(spark: SparkSession, payloads: list) -> DataFrame:
    rows = [(T0, f"page{i}", "Alpha", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)
