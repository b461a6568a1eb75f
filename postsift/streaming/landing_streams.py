"""Streaming jobs over landed export records.

Each job reads the landing folder with the streaming file source (new
files are picked up as they land) and keeps its state in a checkpoint.

Running results are kept as an append-only log of updates: every
micro-batch writes the keys whose value changed, under its own batch id,
with overwrite. A batch replayed after a failure rewrites the same slice,
so the log is exactly-once. Counts only grow, so the current value of a
key is the largest logged value; ``current_counts`` reads the result
table that way, and it can be queried while the stream runs.

De-duplication state is kept without a watermark, because a record may
land again at any later time. It therefore grows with the number of
distinct keys, so the jobs use the RocksDB state store, which keeps state
on local disk with snapshots in the checkpoint, instead of executor
memory. A checkpoint remembers its provider, so restarts keep it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift.functions.timeparse import parse_created_at
from postsift.operators.classify import LabelModel
from postsift.schemas import SENTIMENTS
from postsift.sources.landing import stream_path
from postsift.sources.sync import BATCH_BYTES
from postsift.streaming.slices import SliceLog

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB for queries started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """The files of ``path`` as a stream, in batches of ``files_per_batch`` or else ``BATCH_BYTES``."""
    use_rocksdb_state(spark)
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(stream_path(spark, path))


def _write_slice(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _start(updates: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _start_log(updates: DataFrame, log: SliceLog, result: Callable[[DataFrame], DataFrame], checkpoint: str,
               available_now: bool, view: str | None) -> StreamingQuery:
    """Log what each batch changes. The view ``view`` shows the result, from before the first batch on."""
    def show() -> None:
        if view:
            result(log.read()).createOrReplaceTempView(view)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        show()
    show()
    return _start(updates, write, checkpoint, available_now)


def _largest(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    others = [c for c in log.columns if c not in keys and c != value]
    return log.groupBy(*keys).agg(F.max(value).alias(value), *[F.min(c).alias(c) for c in others])


def _start_counts(counts: DataFrame, key: str, log_path: str, checkpoint: str,
                  available_now: bool, view: str | None) -> StreamingQuery:
    def result(log: DataFrame) -> DataFrame:
        return _largest(log, [key], "posts")
    log = SliceLog(counts.sparkSession, log_path, counts.schema, result)
    return _start_log(counts, log, result, checkpoint, available_now, view)


def current_counts(spark: SparkSession, log_path: str, keys: list[str], value: str) -> DataFrame:
    """The result table: per key, its latest (largest) logged value."""
    return _largest(SliceLog(spark, log_path).read(), keys, value)


# -- distinct records ------------------------------------------------------------

def start_dedup_records(stream: DataFrame, passed_path: str, stats_log: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Pass each payload hash on once, at its first landing, and log its landings.

    The state keeps each hash's earliest record and the time of the first and
    the last batch that held it. The two are equal exactly when the hash is new.
    A replayed batch keeps its time and rewrites its own slice of both outputs.
    """
    others = [c for c in stream.columns if c != "payload_hash"]
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy("payload_hash").agg(
        F.min_by(F.struct(*others), F.struct("emitted_at", "stream")).alias("record"),
        F.min("emitted_at").alias("first_emitted_at"),
        F.min("status_id").alias("status_id"),
        F.count(F.lit(1)).alias("landings"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"))

    def write(batch: DataFrame, batch_id: int) -> None:
        is_new = F.col("first_batch") == F.col("last_batch")
        _write_slice(batch.select("payload_hash", "first_emitted_at", "status_id", "landings",
                                  F.when(is_new, F.col("record")).alias("record")), batch_id, stats_log)
        written = stream.sparkSession.read.parquet(f"{stats_log}/batch_id={batch_id}")
        _write_slice(written.where("record IS NOT NULL").select("payload_hash", "record.*"),
                     batch_id, passed_path)
    return _start(seen, write, checkpoint, available_now)


def dedup_result(spark: SparkSession, stats_log: str) -> DataFrame:
    log = spark.read.parquet(stats_log)
    return log.groupBy("payload_hash").agg(
        F.min("status_id").alias("status_id"),
        F.min("first_emitted_at").alias("first_emitted_at"),
        F.max("landings").alias("landings"))


# -- hourly volume -----------------------------------------------------------------

def hourly_posts(stream: DataFrame) -> DataFrame:
    """Distinct posts per hour of post time; late rows update their hour."""
    hours = (stream.select("status_id",
                           F.date_trunc("hour", parse_created_at("created_at")).alias("hour"))
             .where(F.col("hour").isNotNull()))
    return hours.dropDuplicates(["status_id", "hour"]).groupBy("hour").agg(
        F.count(F.lit(1)).alias("posts"))


def start_hourly_volume(stream: DataFrame, log_path: str, checkpoint: str,
                        available_now: bool = True, view: str | None = None) -> StreamingQuery:
    """Count posts by hour; the temporary view ``view`` shows the result after every batch."""
    return _start_counts(hourly_posts(stream), "hour", log_path, checkpoint, available_now, view)


# -- hourly sentiment --------------------------------------------------------------

def first_texts(labelled: DataFrame) -> DataFrame:
    """Each post's label in each hour of post time: that of its text landed first, ties to the smallest text."""
    rows = labelled.withColumn("hour", F.date_trunc("hour", parse_created_at("created_at"))).where(
        F.col("hour").isNotNull() & F.col("text").isNotNull())
    return rows.groupBy("status_id", "hour").agg(F.min(F.struct("emitted_at", "text", "sentiment")).alias("first"))


def _earliest(log: DataFrame) -> DataFrame:
    return log.groupBy("status_id", "hour").agg(F.min("first").alias("first"))


def sentiment_by_hour(log: DataFrame) -> DataFrame:
    """Posts and labels by hour. A post whose earlier text landed late has left its former label."""
    return _earliest(log).groupBy("hour").agg(F.count(F.lit(1)).alias("posts"), *(
        F.count_if(F.col("first.sentiment") == s).alias(s) for s in SENTIMENTS))


def start_hourly_sentiment(stream: DataFrame, model: LabelModel, log_path: str, checkpoint: str,
                           available_now: bool = True, view: str | None = None) -> StreamingQuery:
    """Count posts by hour and sentiment, labelled by a saved ``model``; ``view`` shows the result at any time."""
    texts = stream.select("status_id", "created_at", "emitted_at", "text")
    first = first_texts(model.transform(texts, tasks=["sentiment"]))
    log = SliceLog(stream.sparkSession, log_path, first.schema, _earliest)
    return _start_log(first, log, sentiment_by_hour, checkpoint, available_now, view)


# -- hashtag counts ----------------------------------------------------------------

def tag_posts(stream: DataFrame) -> DataFrame:
    """Distinct posts per tag (cell split on single spaces, empty pieces dropped)."""
    tags = (stream.select("status_id", F.explode(F.split("hashtags", " ", -1)).alias("tag"))
            .where(F.col("tag") != ""))
    return tags.dropDuplicates(["tag", "status_id"]).groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"))


def start_hashtag_counts(stream: DataFrame, log_path: str, checkpoint: str,
                         available_now: bool = True, view: str | None = None) -> StreamingQuery:
    """Count posts by tag; the temporary view ``view`` shows the result after every batch."""
    return _start_counts(tag_posts(stream), "tag", log_path, checkpoint, available_now, view)
