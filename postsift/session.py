"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times and adaptive execution, which
# coalesces small shuffles and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

PARTITION_ROWS = 200_000


def build_session(app_name: str = "postsift", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a fresh local folder, registered so
    that ``DataFrame.checkpoint`` works. On a cluster the setting is required:
    a machine-local folder would scatter the files over the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share; this session runs on a cluster and names none")
        root = tempfile.mkdtemp(prefix="postsift-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared checkpoint folder.

    Jobs that need somewhere to write (a clean zone, a warehouse, a
    stream checkpoint) use one per run, so runs never collide.
    """
    return f"{checkpoint_root(spark)}/postsift-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared folder.

    Cuts the lineage: a lost executor rereads the files instead of repeating
    the work behind them, and several readers share one computation.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def spread(spark: SparkSession, rows: int) -> Iterator[None]:
    """Deals the shuffles of ``rows`` rows over enough partitions that a task's share doesn't grow with the table.

    Adaptive execution joins partitions again that turn out small.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    usual = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(setting, max(usual, -(-rows // PARTITION_ROWS)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def found_paths(spark: SparkSession, pattern: str, only_files: bool = False) -> list[str]:
    """Existing paths that match a path or glob, on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in files.globStatus(path) or [] if f.isFile() or not only_files)
