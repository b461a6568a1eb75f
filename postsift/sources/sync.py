"""Copying a landing table to a destination: full refresh and incremental.

* Full refresh copies every source row, appending to or overwriting the
  destination (Parquet table files).
* Incremental sync is a Structured Streaming query over the landing
  folder: the file source remembers in its checkpoint which files were
  copied and the file sink commits each batch exactly once, so a stopped
  job restarts where it left off, without loss or duplicates, and two
  runs over successive landings equal one run over both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postsift.sources.landing import stream_path

# What one micro-batch copies at most, so that a stop loses little work.
BATCH_BYTES = 16 << 30


def sync_full_refresh(source: DataFrame, destination: str, mode: str = "append") -> None:
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    source.write.mode(mode).parquet(destination)


def start_incremental_sync(spark: SparkSession, source_path: str, destination: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start the copy stream; with ``available_now`` it stops when caught up."""
    schema = spark.read.format(fmt).load(source_path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    stream = reader.load(stream_path(spark, source_path))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", destination))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_sync(spark: SparkSession, source_path: str, destination: str, checkpoint: str,
                     files_per_batch: int | None = None, fmt: str = "parquet") -> None:
    """Copy everything not yet copied, then return."""
    query = start_incremental_sync(spark, source_path, destination, checkpoint,
                                   files_per_batch, fmt)
    query.awaitTermination()
