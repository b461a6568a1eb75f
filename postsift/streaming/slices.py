"""Append-only logs of micro-batches, each written exactly once and merged as they grow old."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postsift.session import found_paths

MERGE_EVERY = 64


class SliceLog:
    """Rows of a stream, one folder per batch.

    A batch that is replayed after a failure rewrites its own folder, so every
    row is there once. Each full run of ``every`` batches is also written as one
    folder, reduced by ``fold``; readers take that one instead. So a read opens
    few folders however long the stream has run. Replaced folders stay on disk.
    Without ``schema``, it is that of the files, and at least one batch must exist.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                 fold: Callable[[DataFrame], DataFrame] = lambda rows: rows, every: int = MERGE_EVERY):
        self.spark, self.path, self.schema = spark, path, schema
        self.fold, self.every = fold, every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if (batch_id + 1) % self.every == 0:
            first = batch_id + 1 - self.every
            old = self._open([p for n, p in self._parts(self.path, "batch_id") if first <= n <= batch_id])
            self.fold(old).write.mode("overwrite").parquet(f"{self.path}-merged/first={first}")

    def _parts(self, path: str, name: str) -> list[tuple[int, str]]:
        done = [p.removesuffix("/_SUCCESS") for p in found_paths(self.spark, f"{path}/{name}=*/_SUCCESS")]
        return [(int(p.rsplit("=", 1)[1]), p) for p in done]

    def _open(self, parts: list[str]) -> DataFrame:
        if not parts and self.schema:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*parts)

    def read(self) -> DataFrame:
        """All rows so far. A row that ``fold`` would reduce may still be there in several versions."""
        merged = self._parts(f"{self.path}-merged", "first")
        covered = {first for first, _ in merged}
        return self._open([p for _, p in merged] + [
            p for n, p in self._parts(self.path, "batch_id") if n - n % self.every not in covered])
