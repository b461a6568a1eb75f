"""Configured runs and the raw rows that belong to each.

A run is one row of ``keyword_runs``: which landed stream (or connection)
it reads, the ``source`` and ``search_query`` it writes to the clean
tables, an optional keyword and the languages kept before labelling.
The run table is configuration; Spark broadcasts it while it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.keywords import with_keywords


@dataclass(frozen=True)
class Run:
    stream: str
    source: str
    search_query: str
    keyword: str | None
    languages: tuple[str, ...] | None
    format: str


def list_runs(keyword_runs: DataFrame, fmt: str | None = None) -> list[Run]:
    """The configured runs as values: one per row of the run table."""
    df = keyword_runs if fmt is None else keyword_runs.where(F.col("format") == fmt)
    rows = df.orderBy("source", "search_query", "stream").collect()
    return [Run(r["stream"], r["source"], r["search_query"], r["keyword"],
                tuple(r["languages"]) if r["languages"] is not None else None,
                r["format"]) for r in rows]


def flat_runs(keyword_runs: DataFrame) -> DataFrame:
    return keyword_runs.where(F.col("format") == "flat")


def nested_run(keyword_runs: DataFrame) -> Run:
    """The single API run (format 'nested')."""
    runs = list_runs(keyword_runs, "nested")
    if len(runs) != 1:
        raise ValueError(f"expected one nested run, found {len(runs)}")
    return runs[0]


def tag_stream_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows joined to the run reading their stream, with run columns.

    While the run table is small enough to broadcast, the large side is never
    shuffled and a stream holding most rows is no hot key.
    """
    runs = runs.select(F.col("stream").alias("__run_stream"), "source", "search_query")
    tagged = raw.drop("source").join(runs, raw["stream"] == runs["__run_stream"], "inner")
    return tagged.drop("__run_stream")


def flat_run_rows(export_rows: DataFrame, keyword_runs: DataFrame) -> DataFrame:
    """Export rows of every flat run, tagged with its source and search_query.

    The raw ``source`` column (the posting client) is replaced by the run's.
    """
    return tag_stream_runs(export_rows, flat_runs(keyword_runs))


def flat_stream_rows(export_rows: DataFrame, keyword_runs: DataFrame) -> DataFrame:
    """Export rows whose stream is a flat run's, untagged (all runs together)."""
    streams = flat_runs(keyword_runs).select(F.col("stream").alias("__run_stream"))
    return export_rows.join(streams, export_rows["stream"] == streams["__run_stream"],
                            "left_semi")


def select_run(df: DataFrame, source: str, search_query: str) -> DataFrame:
    """Rows of one run, by exact match on both run columns (partition filter)."""
    return df.where((F.col("source") == source) & (F.col("search_query") == search_query))


def keyword_runs_of(keyword_runs: DataFrame, source: str | None = None) -> list[Run]:
    """Flat runs with a keyword (optionally of one source)."""
    runs = [r for r in list_runs(keyword_runs, "flat") if r.keyword is not None]
    return [r for r in runs if source is None or r.source == source]


def keyword_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """(keyword, source, search_query): one row for each run."""
    return spark.createDataFrame([(r.keyword, r.source, r.search_query) for r in runs],
                                 "keyword string, source string, search_query string").distinct()


def tag_keyword_runs(raw: DataFrame, runs: Sequence[Run], text: str = "text") -> DataFrame:
    """Raw rows tagged with every keyword run whose keyword their text contains.

    One scan serves all runs. A row matching no keyword is dropped; one matching
    two runs, also two with one keyword, serves both.
    """
    known = keyword_table(raw.sparkSession, runs)
    return with_keywords(raw.drop("source", "search_query"), known, text).drop("keyword")
