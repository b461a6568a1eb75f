"""Exact removal of long repeated passages through run-length Burrows-Wheeler indexes.

A passage is a string of ``LENGTH`` bytes. Equal passages share their anchor: the
20-byte piece with the smallest hash. Only passages whose anchor occurs more than
once can be repeated, and they are dealt by anchor over many small indexes. Each
index is a run-compressed Burrows-Wheeler transform of the different contexts it
received, with the earliest place of each repeated interval kept as a sample.
Every context is streamed backwards through the transform; where it is inside a
repeated interval with an earlier sample, a long match is marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.texts import Block, blocks, prefix_sums, span_hashes
from postsift.session import stored

LENGTH, ANCHOR = 100, 20
SIDE = (LENGTH - ANCHOR) // 2
# Passages around an anchor with more occurrences are dealt in runs of 8 by what all 8 share.
HOT, RUN = 1000, 8
# Bytes of text for each index. Building one takes some 200 times the bytes of its contexts.
INDEX_BYTES = 1 << 20


class Stretches(NamedTuple):
    """Runs of passage starts with one anchor: first and last start, anchor place and hash, text number."""

    low: np.ndarray
    high: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    text: np.ndarray


def stretches(block: Block, sums: np.ndarray) -> Stretches:
    """All passages of a block's texts by anchor; the leftmost of equal anchors counts."""
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        return Stretches(*(np.zeros(0, np.int64),) * 5)
    starts = np.arange(len(block.data) - ANCHOR + 1)
    hashes = span_hashes(sums, starts, starts + ANCHOR)
    # The upper half of a hash and the place: the smallest is the leftmost smallest anchor.
    least = (hashes >> np.uint64(32) << np.uint64(31)) | starts.astype(np.uint64)
    width, covered = LENGTH - ANCHOR + 1, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    least = np.minimum(least[:n], least[width - covered:width - covered + n])
    place = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    whole = text[:n] == text[LENGTH - 1:]
    at = np.flatnonzero(whole)
    new = np.flatnonzero((np.diff(place[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    low, high = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    return Stretches(low, high, place[low], hashes[place[low]].view(np.int64), text[low])


def _chosen(block: Block, anchors: pa.Array, hot: pa.Array) -> tuple[Stretches, np.ndarray]:
    """The stretches whose anchor is repeated, those of hot anchors in runs, and what decides their index."""
    sums = prefix_sums(block.data)
    found = stretches(block, sums)
    anchors, hot = (_pairs(a, found) for a in (anchors, hot))
    found, is_hot = Stretches(*(c[anchors] for c in found)), hot[anchors]
    # Offsets to the anchor in whole runs: the same for equal passages in any text.
    first, last = (found.place - found.high) // RUN, (found.place - found.low) // RUN
    parts = np.where(is_hot, last - first + 1, 1)
    of = np.repeat(np.arange(len(parts)), parts)
    run = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    cut = is_hot[of]
    place = found.place[of]
    low = np.where(cut, np.maximum(found.low[of], place - run * RUN - RUN + 1), found.low[of])
    high = np.where(cut, np.minimum(found.high[of], place - run * RUN), found.high[of])
    shared = span_hashes(sums, np.where(cut, place - run * RUN, 0),
                         np.where(cut, place - run * RUN - RUN + 1 + LENGTH, 0)).view(np.int64)
    return (Stretches(low, high, place, found.anchor[of], found.text[of]),
            np.where(cut, shared ^ run, found.anchor[of]))


def _pairs(lists: pa.Array, found: Stretches) -> np.ndarray:
    """Whether each stretch's anchor is in its text's list."""
    lists = lists.fill_null([])
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    listed = pd.MultiIndex.from_arrays([np.repeat(np.arange(len(sizes)), sizes), values])
    return pd.MultiIndex.from_arrays([found.text, found.anchor]).isin(listed)


class RunIndex:
    """A run-compressed Burrows-Wheeler transform of ``contexts`` for passages of ``LENGTH`` bytes.

    Each context ends with an end mark of its own; the marks sort first, in
    order. ``samples`` has the first context and place of each interval of rows
    that begin with one and the same passage.
    """

    def __init__(self, contexts: list[bytes]):
        self.sizes = np.array([len(c) for c in contexts])
        ends = np.cumsum(self.sizes + 1)
        symbols = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + len(contexts)
        symbols[ends - 1] = np.arange(len(contexts))
        left = np.repeat(ends, self.sizes + 1) - 1 - np.arange(len(symbols))
        rows, rank, rest = _suffix_order(symbols, left, len(contexts))
        before = symbols[rows - 1]
        heads = np.flatnonzero(np.diff(before, prepend=-1))
        self.heads, letters = heads, before[heads]
        lengths = np.diff(np.append(heads, len(rows)))
        order = np.argsort(letters, kind="stable")
        self.to = np.empty(len(heads), np.int64)
        self.to[order] = np.cumsum(lengths[order]) - lengths[order]
        self._sample(rows, rank, rest, np.repeat(ends, self.sizes + 1))

    def _sample(self, rows: np.ndarray, rank: np.ndarray, rest: np.ndarray, ends: np.ndarray) -> None:
        whole = ends[rows] - 1 - rows >= LENGTH
        differs = np.append(True, (rank[rows[1:]] != rank[rows[:-1]]) | (rest[rows[1:]] != rest[rows[:-1]]))
        starts = np.flatnonzero(differs | ~whole)
        sizes = np.diff(np.append(starts, len(rows)))
        earliest = np.minimum.reduceat(rows, starts)
        repeated = sizes > 1
        self.starts, self.ends = starts[repeated], (starts + sizes)[repeated]
        self.samples = earliest[repeated]

    def matches(self) -> np.ndarray:
        """For every place of the joined contexts, whether its passage begins at an earlier place too."""
        begins = np.cumsum(self.sizes + 1) - self.sizes - 1
        marked = np.zeros(self.sizes.sum() + len(self.sizes), bool)
        row, place = np.arange(len(self.sizes)), begins + self.sizes
        while len(row) and len(self.starts):
            inside = place > begins
            row, place, begins = row[inside], place[inside] - 1, begins[inside]
            run = np.searchsorted(self.heads, row, "right") - 1
            row = self.to[run] + row - self.heads[run]
            at = np.searchsorted(self.starts, row, "right") - 1
            marked[place] = (at >= 0) & (row < self.ends[at]) & (self.samples[at] < place)
        return marked


def _suffix_order(symbols: np.ndarray, left: np.ndarray, marks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array by prefix doubling; and two ranks that are equal for equal passages.

    ``left`` is each place's distance to its end mark, the only symbols below ``marks``.
    """
    known = 7  # nine bits for each symbol; what is behind an end mark doesn't matter
    plain = np.append(np.where(symbols < marks, 0, symbols - marks + 1), np.zeros(known, np.int64))
    packed = np.zeros(len(symbols), np.int64)
    for i in range(known):
        packed = packed * 512 + np.where(left >= i, plain[i:len(symbols) + i], 0)
    mark = np.where(left < known, np.cumsum(symbols < marks) - (symbols < marks) + 1, 0)
    order = np.lexsort((mark, packed))
    new = np.append(False, (np.diff(packed[order]) != 0) | (np.diff(mark[order]) != 0))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    half = rest = None
    while known <= left.max(initial=0) or rest is None:
        if 2 * known > LENGTH and rest is None:  # two overlapping ranks cover a passage
            half, rest = rank, np.append(rank[LENGTH - known:], np.full(LENGTH - known, -1))[:len(rank)]
        later = np.append(rank[known:], np.zeros(min(known, len(rank)), np.int64))[:len(rank)]
        _, rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)
        known *= 2
    return np.argsort(rank), half, rest


def _alone(frame: pd.DataFrame) -> np.ndarray:
    """Whether a context surely shares no passage with another one; a context never repeats itself.

    Contexts that share a passage also share the ``SIDE`` bytes before or behind its anchor.
    """
    sizes = frame["context"].map(len).to_numpy()
    sums = prefix_sums(np.frombuffer(b"".join(frame["context"]), np.uint8))
    anchor = np.cumsum(sizes) - sizes + frame["anchor_at"].to_numpy()
    alone = np.ones(len(frame), bool)
    for first, last in ((-SIDE, ANCHOR), (0, ANCHOR + SIDE)):
        inside = np.flatnonzero((frame["anchor_at"] + first >= 0) & (frame["anchor_at"] + last <= sizes))
        shared = pd.Series(span_hashes(sums, anchor[inside] + first, anchor[inside] + last)).duplicated(keep=False)
        alone[inside[shared]] = False
    return alone


def _index(frame: pd.DataFrame) -> pd.DataFrame:
    """The repeated passages of each context's first occurrence, as runs of places from ``low``."""
    alone = _alone(frame)
    lone, frame = frame[alone], frame[~alone].sort_values(["id", "low"])
    nothing = pd.DataFrame({"id": lone["id"], "low": lone["low"], "begin": [[]] * len(lone), "end": [[]] * len(lone)})
    if frame.empty:
        return nothing
    marked = RunIndex(frame["context"].tolist()).matches()
    ends = np.cumsum(frame["context"].map(len).to_numpy() + 1)
    edge = np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    of = np.searchsorted(ends, first, "right")
    begins = np.append(0, ends[:-1])
    cuts = np.searchsorted(of, np.arange(1, len(frame)))
    found = pd.DataFrame({"id": frame["id"], "low": frame["low"],
                          "begin": np.split(first - begins[of], cuts), "end": np.split(last - begins[of], cuts)})
    return pd.concat([nothing, found])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) of every document.

    ``kept`` holds the bytes that are in no passage of 100 bytes that also
    starts earlier: in a document of smaller id, or before in the same one. Null
    texts count as empty, null ids come last. Rows that repeat an id count as
    one place, so none of them is earlier than the other. All comparisons are
    exact but for the 64-bit hashes that find and deal the anchors.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2 ** 63 - 1)).alias("id"),
                        F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Counting and joining read the same shuffled rows, so the anchors are found once. (A plain ``explode``
    # would filter one side before the shuffle.)
    seen = texts.mapInArrow(_anchors, "anchor long, ids array<long>").repartition("anchor")
    often = seen.groupBy("anchor").agg(F.sum(F.size("ids")).alias("n")).where("n > 1")
    repeated = stored(seen.join(often, "anchor").select(F.explode_outer("ids").alias("id"), "anchor", "n").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(F.col("n") > HOT, F.col("anchor"))).alias("hot")), "repeated-anchors")

    contexts = texts.join(repeated, "id").mapInArrow(_contexts, "deal long, context binary, id long, low long, anchor_at long")
    firsts = contexts.groupBy("deal", "context").agg(F.min(F.struct("id", "low", "anchor_at")).alias("first")).select(
        F.pmod("deal", F.lit(size // INDEX_BYTES + 1)).alias("part"), "deal", "context", "first.*")
    spans = firsts.groupBy("part").applyInPandas(_index, "id long, low long, begin array<int>, end array<int>")
    known = spans.groupBy("id").agg(F.collect_list(F.struct("low", "begin", "end")).alias("firsts"))
    kept = texts.join(repeated, "id", "left").join(known, "id", "left").mapInArrow(
        _kept, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return kept.withColumn("id", F.when(F.col("id") != 2 ** 63 - 1, F.col("id")))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each block, with the texts that have them, twice where one anchors two stretches."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = stretches(block, prefix_sums(block.data))
            ids = batch.column(0).slice(block.first, len(block.bounds) - 1)
            order = np.argsort(found.anchor, kind="stable")
            anchor = found.anchor[order]
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else order
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(anchor)), pa.int32()),
                                             ids.take(pa.array(found.text[order])))
            yield pa.RecordBatch.from_arrays([pa.array(anchor[first]), lists], names=["anchor", "ids"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of passages with a repeated anchor."""
    for batch in batches:
        for block, rows in _rows(batch):
            found, deal = _chosen(block, rows["anchors"], rows["hot"])
            data = block.data.tobytes()
            context = [data[a:b + LENGTH] for a, b in zip(found.low.tolist(), found.high.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(deal), pa.array(context, pa.binary()), rows["id"].take(pa.array(found.text)),
                pa.array(found.low - block.bounds[found.text]), pa.array(found.place - found.low)],
                names=["deal", "context", "id", "low", "anchor_at"])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[Block, dict[str, pa.Array]]]:
    for block in blocks(batch.column("text")):
        n = len(block.bounds) - 1
        yield block, {name: batch.column(name).slice(block.first, n) for name in batch.schema.names if name != "text"}


def _sizes(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, rows in _rows(batch):
            found, _ = _chosen(block, rows["anchors"], rows["hot"])
            firsts = rows["firsts"].flatten()
            text = np.repeat(np.arange(len(block.bounds) - 1), _sizes(rows["firsts"]))
            low = firsts.field("low").to_numpy(zero_copy_only=False).astype(np.int64) + block.bounds[text]
            begin, end = (np.repeat(low, _sizes(firsts.field(name)))
                          + firsts.field(name).flatten().to_numpy(zero_copy_only=False) for name in ("begin", "end"))
            # Only the first occurrence of a context can hold passages that are new.
            later = ~np.isin(found.low, low)
            up = np.concatenate([begin, found.low[later]])
            down = np.concatenate([end - 1, found.high[later]]) + LENGTH
            size = len(block.data) + 1
            gone = np.cumsum(np.bincount(up, minlength=size) - np.bincount(down, minlength=size))[:-1] > 0
            out = []
            for a, b in zip(block.bounds[:-1], block.bounds[1:]):
                part = gone[a:b]
                out.append((block.data[a:b][~part].tobytes(), int(b - a), int(part.sum()),
                            int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())))
            kept, size, removed, spans = zip(*out)
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(kept, pa.binary()), pa.array(size), pa.array(removed),
                                              pa.array(spans)], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])
