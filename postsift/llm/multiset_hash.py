"""Homomorphic multiset hashes of documents.

Every paragraph is hashed to a wide vector of numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, each number modulo a power
of two. So the order of paragraphs doesn't matter, and a paragraph is inserted
or deleted by adding or subtracting its vector.

A vector has two parts. Four 64-bit numbers from a cryptographic hash decide
equality. 128 counters of 16 bits, in which each three-word shingle of the
paragraph adds or takes away one, tell how alike two documents are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postsift.llm.texts import BLOCK_BYTES, Block, mixed, prefix_sums, span_hashes, words

EXACT, COUNTERS = 4, 128


class Fingerprint:
    """A sum of paragraph vectors."""

    def __init__(self, exact: np.ndarray | None = None, counters: np.ndarray | None = None):
        self.exact = np.zeros(EXACT, np.uint64) if exact is None else exact
        self.counters = np.zeros(COUNTERS, np.int16) if counters is None else counters

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.counters + other.counters)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.counters - other.counters)

    def __str__(self) -> str:
        return (self.exact.astype(">u8").tobytes() + self.counters.astype(">i2").tobytes()).hex()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal sums, else the cosine of the counters, from 0 to just below 1."""
        if (self.exact == other.exact).all():
            return 1.0
        a, b = self.counters.astype(float), other.counters.astype(float)
        norm = np.sqrt((a @ a) * (b @ b))
        return float(np.clip(a @ b / norm, 0.0, 1 - 1e-9)) if norm else 0.0


def fingerprint(text: str) -> Fingerprint:
    """The sum over the paragraphs (lines) of ``text``; an empty text is one empty paragraph."""
    paragraphs = text.encode("utf-8", "replace").split(b"\n")
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EXACT).digest() for p in paragraphs)
    total = Fingerprint(np.frombuffer(digests, np.uint64).reshape(-1, EXACT).sum(0, dtype=np.uint64))
    first = 0
    while first < len(paragraphs):
        last, held = first, 0
        while last < len(paragraphs) and (last == first or held + len(paragraphs[last]) <= BLOCK_BYTES):
            held += len(paragraphs[last])
            last += 1
        total.counters = total.counters + _counters(paragraphs[first:last])
        first = last
    return total


def _counters(paragraphs: list[bytes]) -> np.ndarray:
    """Summed counters; a paragraph of one or two words is one shingle."""
    bounds = np.cumsum([0, *map(len, paragraphs)])
    block = Block(0, np.frombuffer(b"".join(paragraphs), np.uint8), bounds)
    starts, ends = words(block)
    if not len(starts):
        return np.zeros(COUNTERS, np.int16)
    hashes = span_hashes(prefix_sums(block.data), starts, ends)
    of = np.searchsorted(bounds, starts, "right")
    follows = np.zeros((2, len(of)), bool)
    for i in (1, 2):
        follows[i - 1, :-i or None] = of[i:] == of[:len(of) - i] if len(of) > i else False
    shingles = hashes * np.uint64(3)
    for i in (1, 2):
        at = np.flatnonzero(follows[i - 1])
        shingles[at] = mixed(shingles[at]) + hashes[at + i]
    begins = np.append(True, of[1:] != of[:-1])
    picked = mixed(shingles[follows[1] | begins])
    lanes = (picked % np.uint64(COUNTERS)).astype(np.int64)
    signs = np.where(picked >> np.uint64(63), 1.0, -1.0)
    return np.bincount(lanes, signs, COUNTERS).astype(np.int64).astype(np.int16)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def _in_order(docs: DataFrame, part_rows: int) -> DataFrame:
    """Rows (part, extra, id, text): parts in descending order of id, each followed by the next part's first row."""
    ids = docs.select(F.coalesce("id", F.lit(-2 ** 63)).alias("id"))
    parts = max(1, -(-ids.count() // part_rows))
    edges = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    edges = np.unique(edges or [])[:parts - 1] if parts > 1 else np.zeros(0, np.int64)

    @F.arrow_udf("int")
    def part_of(column: pa.Array) -> pa.Array:
        return pa.array(len(edges) - np.searchsorted(edges, column.to_numpy(zero_copy_only=False)), pa.int32())

    tops = {r.part: r.top for r in ids.groupBy(part_of("id").alias("part")).agg(F.max("id").alias("top")).collect()}
    order = sorted(tops)
    before = [(tops[p], order[i - 1]) for i, p in enumerate(order)]
    extra = F.broadcast(docs.sparkSession.createDataFrame(before, "top long, before int"))
    keyed = docs.withColumn("id_key", F.coalesce("id", F.lit(-2 ** 63)))
    placed = keyed.withColumn("own", part_of("id_key")).join(extra, F.col("id_key") == F.col("top"), "left")
    copies = F.array_compact(F.array(
        F.struct(F.col("own").alias("part"), F.lit(False).alias("extra")),
        F.when(F.col("top").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")))))
    rows = placed.select("id", "text", "id_key", F.inline(copies))
    return rows.repartitionById(len(edges) + 1, F.col("part")).sortWithinPartitions(
        "part", "extra", F.desc("id_key"), "text").select("part", "extra", "id", "text")


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = []
        for part, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            own = fingerprint(text)
            if held and held[0] == part:
                rows.append(_row(*held[1:], text, own))
            held = None if extra else (part, doc_id, text, own)
        columns = zip(*rows) if rows else [[]] * len(SCHEMA)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SCHEMA.types)], schema=SCHEMA)


def _row(doc_id: int, text: str, own: Fingerprint, following: str, next_own: Fingerprint) -> tuple:
    changed = edited(text, following)
    other = fingerprint(changed)
    return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), str(own), str(other),
            own.likeness(other), own.likeness(next_own))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_rows: int = 20_000) -> DataFrame:
    """Every document's fingerprint, that of its edited text, and how alike they are.

    The edit takes its new end from the document that follows in descending
    order of id; the last is followed by the first. Null ids come last; rows of
    one id follow each other in the order of their texts. A null text counts
    as empty. The texts are shuffled once, into ranges of ids.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _in_order(rows, part_rows).mapInArrow(_compared, from_arrow_schema(SCHEMA))
