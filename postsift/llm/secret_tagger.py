"""Secrets in texts: three fixed patterns, and a linear-chain conditional random field that finds more.

The field tags each token as the begin of a secret, its inside, or neither. It
looks at the token's shape, the words beside it and the kind of text. It learns
from what the patterns find, so it also knows secrets by their shape and setting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.texts import Block, blocks, lowered, prefix_sums, span_hashes

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS, HEX = re.compile(rb"AKIA[A-Z0-9]+"), re.compile(rb"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "tagged"]
SPANS = "array<struct<kind:string,start:long,end:long>>"

BEGIN, INSIDE, OUTSIDE = range(3)
#: Values of each feature: kinds of characters, three words before, the next word,
#: both neighbours' kinds, and how many digits and symbols the whole text has.
SIZES = [16, 1 << 16, 1 << 16, 1 << 16, 1 << 16, 17, 17, 12, 12]
OFFSETS, MISSING = np.cumsum([0, *SIZES[:-1]]), sum(SIZES)
REACH = 8
SAMPLE_TEXTS, SAMPLE_WINDOWS = 30_000, 2_000
STEPS = 120
WINDOW = ["secret", "features", "disorder", "labels"]


class Field(NamedTuple):
    """Weights of labels: by feature, by disorder, by the label before and for a text's first token."""

    words: np.ndarray
    disorder: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


class Tokens(NamedTuple):
    """Runs of letters, digits and ``_ + / -``, and single symbols; ``text`` is the row of each.

    ``disorder``, from 0 to 1, is high for long runs that mix capitals, small
    letters and digits. ``mixed`` lists the tokens above 0; ``features`` has
    one row for each of these. Of the others, only ``kinds`` matters.
    """

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    kinds: np.ndarray
    disorder: np.ndarray
    mixed: np.ndarray
    features: np.ndarray


def _counts(mask: np.ndarray) -> np.ndarray:
    return np.append(np.int32(0), np.cumsum(mask, dtype=np.int32))


def tokens(block: Block) -> Tokens:
    data = block.data
    digit, lower = (data >= 48) & (data <= 57), (data >= 97) & (data <= 122)
    upper, joint = (data >= 65) & (data <= 90), np.isin(data, list(b"_+/-"))
    run = digit | lower | upper | joint | (data >= 128)
    symbol = ~run & (data != 32) & ~((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[block.bounds] = True
    starts = np.flatnonzero(symbol | (run & (cut[:-1] | ~np.append(False, run[:-1]))))
    ends = np.flatnonzero(symbol | (run & (cut[1:] | ~np.append(run[1:], False)))) + 1
    text = np.searchsorted(block.bounds, starts, "right") - 1
    sums = [_counts(m) for m in (lower, upper, digit, joint | symbol)]
    kinds = sum((s[ends] > s[starts]).astype(np.int64) << i for i, s in enumerate(sums))
    kind = lower + 2 * upper + 3 * digit
    turns = _counts(np.append(False, (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)))
    changes = np.clip(turns[ends] - turns[np.minimum(starts + 1, ends)] - 1, 0, 6)
    disorder = np.minimum(np.log2(ends - starts), 5) * changes / 30
    some = np.flatnonzero(disorder)
    sums_of_words = prefix_sums(lowered(data)) if len(some) else None

    def beside(by: int) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens have another one ``by`` places on in their text, and its number."""
        at = np.clip(some + by, 0, len(starts) - 1)
        return (text[at] == text[some]) & (at == some + by), at

    columns = []
    for by in (-1, -2, -3, 1) if len(some) else ():
        there, at = beside(by)
        word = (span_hashes(sums_of_words, starts[at], ends[at]) >> np.uint64(48)).astype(np.int64)
        columns.append(np.where(there, word, 0))
    for by in (-1, 1) if len(some) else ():
        there, at = beside(by)
        columns.append(np.where(there, kinds[at], 16))
    sizes = np.maximum(np.diff(block.bounds), 1)
    columns += [np.minimum(-np.log2(np.diff(s[block.bounds]) / sizes + 2.0 ** -11), 11).astype(np.int64)[text[some]]
                for s in sums[2:]] if len(some) else []
    features = np.stack(columns, 1) + OFFSETS[1:] if columns else np.zeros((0, len(SIZES) - 1), np.int64)
    return Tokens(starts, ends, text, kinds, disorder, some, features)


def patterns(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(kind, start, end, start of the secret itself) of each match, in bytes."""
    for m in ASSIGN.finditer(text):
        if m.end() - m.start(2) >= 6:
            yield 0, m.start(), m.end(), m.start(2)
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield 1, m.start(), m.end(), m.start()
    for m in HEX.finditer(text):
        yield 2, m.start(), m.end(), m.start()


def block_patterns(block: Block) -> np.ndarray:
    """One row (text, kind, start, end, start of the secret) a match, in bytes of the block."""
    whole, found = block.data.tobytes(), []
    for i, (low, high) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
        found += [(i, kind, low + s, low + e, low + v) for kind, s, e, v in patterns(whole[low:high])]
    return np.array(found, np.int64).reshape(-1, 5)


def best_labels(scores: np.ndarray, first: np.ndarray, field: Field) -> np.ndarray:
    """The most likely labels (Viterbi) of many texts in a row; ``first`` marks where each starts.

    The row is cut into as many pieces as each has tokens. All pieces advance
    together, for each label that the token before the piece may have; then
    the pieces are joined.
    """
    n = len(scores)
    size = int(np.ceil(np.sqrt(max(n, 1))))
    scores = np.vstack([scores, np.zeros((size * size - n, 3))]).reshape(size, size, 3).transpose(1, 2, 0).copy()
    first = np.append(first, np.ones(size * size - n, bool)).reshape(size, size).T.copy()
    back = np.empty((size, 3, 3, size), np.int8)  # token, entry label, own label, piece
    gain = np.where(np.eye(3, dtype=bool), 0.0, -np.inf)[:, :, None].repeat(size, 2)
    for t in range(size):
        a, b, c = (gain[:, y, None] + np.where(first[t], field.first[:, None], field.pairs[y][:, None]) for y in range(3))
        gain = np.maximum(a, b)
        back[t] = np.where(c > gain, 2, b > a)
        gain = np.maximum(gain, c) + scores[t]
    total, came = np.zeros(3), np.empty((size, 3), np.int8)
    for piece in range(size):
        ways = total[:, None] + gain[:, :, piece]
        came[piece] = ways.argmax(0)
        total = ways.max(0)
        total -= total.max()
    ends, label = np.empty((2, size), np.int8), int(total.argmax())
    for piece in range(size - 1, -1, -1):
        ends[:, piece] = came[piece, label], label
        label = came[piece, label]
    entry, now = ends
    labels, every = np.empty((size, size), np.int8), np.arange(size)
    for t in range(size - 1, -1, -1):
        labels[:, t] = now
        now = back[t, entry, now, every]
    return labels.ravel()[:n]


def tagged(found: Tokens, field: Field) -> np.ndarray:
    """One row (text, start, end) for each secret that the field sees, in bytes of the block."""
    if not len(found.starts):
        return np.zeros((0, 3), np.int64)
    scores = np.take(field.words, found.kinds, axis=0)
    scores[found.mixed] += (field.words[found.features].sum(1)
                            + found.disorder[found.mixed, None] * field.disorder)
    labels = best_labels(scores, np.append(True, np.diff(found.text) > 0), field)
    part = labels != OUTSIDE
    before = np.append(False, part[:-1]) & np.append(False, found.text[1:] == found.text[:-1])
    heads = np.flatnonzero(part & ((labels == BEGIN) | ~before))
    follows = part & (labels == INSIDE) & before
    stops = np.flatnonzero(part & ~np.append(follows[1:], False))
    return np.stack([found.text[heads], found.starts[heads], found.ends[stops]], 1)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled stretches of tokens: one round each pattern's secret, and one from each text without any,
    where its tokens look most like one."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            found, spans = tokens(block), block_patterns(block)
            labels = np.full(len(found.starts), OUTSIDE, np.int8)
            for _, _, _, end, secret in spans:
                low, high = np.searchsorted(found.starts, (secret, end))
                labels[low:high] = INSIDE
                labels[low:low + 1] = BEGIN
            bare = np.setdiff1d(found.text, spans[:, 0])
            order = np.lexsort((found.disorder, found.text))
            most = order[np.searchsorted(found.text, bare + 1) - 1]
            middles = np.append(np.flatnonzero(labels == BEGIN), most)
            rows = []
            for at in middles:
                low, high = np.searchsorted(found.text, (found.text[at], found.text[at] + 1))
                some = slice(max(low, at - REACH), min(high, at + REACH + 1))
                features = np.full((some.stop - some.start, len(SIZES)), MISSING)
                features[:, 0] = found.kinds[some]
                own = slice(*np.searchsorted(found.mixed, (some.start, some.stop)))
                features[found.mixed[own] - some.start, 1:] = found.features[own]
                rows.append((bool((labels[some] != OUTSIDE).any()), features.ravel(),
                             found.disorder[some], labels[some]))
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int8())))], WINDOW)


def learn(texts: DataFrame, column: str) -> Field:
    """A field fitted to what the patterns find in a sample of the texts.

    About ``SAMPLE_TEXTS`` texts are read, chosen by hash. The driver receives at
    most ``SAMPLE_WINDOWS`` stretches with secrets and as many without, each of
    up to 17 tokens. Without any text, the field finds nothing.
    """
    rows = texts.select(F.col(column).alias("text"))
    share = min(1.0, SAMPLE_TEXTS / max(1, rows.count()))
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    windows = some.mapInArrow(_windows, "secret boolean, features array<int>, disorder array<double>, labels array<tinyint>").withColumn(
        "rank", F.xxhash64("features")).dropDuplicates(["rank"])
    taken = [r for kind in (True, False) for r in
             windows.where(F.col("secret") == kind).orderBy("rank").limit(SAMPLE_WINDOWS).collect()]
    return fit([(np.array(r["features"]).reshape(-1, len(SIZES)), np.array(r["disorder"]), np.array(r["labels"]))
                for r in taken])


def fit(windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Field:
    """The field with the greatest conditional likelihood of the labels, less a small penalty on weights.

    ``windows`` are (features, disorder, labels). Each secret counts a second time
    without its setting, so that its looks alone weigh too.
    """
    if not windows:
        return Field(np.zeros((MISSING, 3)), np.zeros(3), np.zeros((3, 3)), np.array([0.0, 0.0, 1.0]))
    bare = [(np.where((y != OUTSIDE)[:, None] & (OFFSETS > 0), MISSING, x), z, y) for x, z, y in windows if (y != OUTSIDE).any()]
    windows = windows + bare
    rows, longest = len(windows), max(len(y) for *_, y in windows)
    real = np.zeros((longest, rows), bool)
    seen = np.full((longest, rows, len(SIZES)), MISSING)
    labels, disorder = np.zeros((longest, rows), int), np.zeros((longest, rows))
    for i, (x, z, y) in enumerate(windows):
        real[:len(y), i], seen[:len(y), i], disorder[:len(y), i], labels[:len(y), i] = True, x, z, y
    truth = np.eye(3)[labels] * real[:, :, None]
    known = np.zeros((4, 3))
    known[3] = truth[0].sum(0)
    both = real[1:] & real[:-1]
    np.add.at(known, (labels[:-1][both], labels[1:][both]), 1)
    used, seen = np.unique(seen, return_inverse=True)
    seen = seen.reshape(longest, rows, len(SIZES))
    weights = np.zeros((len(used) + 5, 3))
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        scores = weights[seen].sum(2) + disorder[:, :, None] * weights[-5]
        emit = np.exp(scores - scores.max(2, keepdims=True))
        pairs, first = np.exp(weights[-4:-1]), np.exp(weights[-1])
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t in range(longest):
            ahead[t] = emit[t] * (ahead[t - 1] @ pairs if t else first)
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        expected = np.zeros((4, 3))
        for t in range(longest - 1, 0, -1):
            onward = emit[t] * behind[t]
            joint = ahead[t - 1][:, :, None] * pairs * onward[:, None]
            expected[:3] += (joint / joint.sum((1, 2), keepdims=True))[real[t]].sum(0)
            behind[t - 1] = np.where(real[t, :, None], onward @ pairs.T, 1)
            behind[t - 1] /= behind[t - 1].sum(1, keepdims=True)
        chance = ahead * behind
        chance *= real[:, :, None] / chance.sum(2, keepdims=True)
        expected[3] = chance[0].sum(0)
        gap = (truth - chance).reshape(-1, 3)
        slope = np.stack([np.bincount(seen.ravel(), np.repeat(gap[:, y], len(SIZES)), len(used)) for y in range(3)], 1)
        slope[used == MISSING] = 0  # what is missing says nothing
        slope = np.vstack([slope, disorder.reshape(1, -1) @ gap, known - expected]) - 0.05 * weights
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights += 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    words = np.zeros((MISSING + 1, 3))
    words[used] = weights[:-5]
    return Field(words[:-1], weights[-5], weights[-4:-1], weights[-1])


def find_secrets(texts: DataFrame, key: str, column: str, field: Field) -> DataFrame:
    """(``key``, secrets): every text's spans as (kind, start, end), in code points, ``end`` exclusive.

    Kinds ``assign``, ``access`` and ``hex`` are the patterns' matches, with the
    name before an assigned secret. ``tagged`` are the field's secrets that touch
    none of those. Spans are in the order of start, then kind. Null and empty
    texts have no spans. Rows that repeat a key are all kept. A task needs about
    250 bytes of memory for each byte of its longest text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for block in blocks(batch.column("text")):
                base, more = block_patterns(block), tagged(tokens(block), shared.value)
                covered = _counts(_cover(base, len(block.data)))
                more = more[covered[more[:, 2]] == covered[more[:, 1]]]
                spans = np.vstack([base[:, :4], np.insert(more, 1, 3, 1)])
                spans = spans[np.lexsort((spans[:, 1], spans[:, 2]))]
                points = _counts((block.data & 0xC0) != 0x80)
                zero = points[block.bounds[spans[:, 0]]]
                for text, kind, start, end in zip(spans[:, 0].tolist(), spans[:, 1].tolist(),
                                                  (points[spans[:, 2]] - zero).tolist(), (points[spans[:, 3]] - zero).tolist()):
                    rows[block.first + text].append({"kind": KINDS[kind], "start": start, "end": end})
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("key"), pa.array(rows, kind)], ["key", "secrets"])

    kept = texts.select(F.col(key).alias("key"), F.col(column).alias("text"))
    kind = kept.schema["key"].dataType.simpleString()
    return kept.mapInArrow(scan, f"key {kind}, secrets {SPANS}").withColumnRenamed("key", key)


def _cover(spans: np.ndarray, size: int) -> np.ndarray:
    """Which bytes lie in a span."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, spans[:, 2], 1)
    np.add.at(change, spans[:, 3], -1)
    return np.cumsum(change[:size]) > 0
