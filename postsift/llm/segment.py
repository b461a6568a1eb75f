"""Sampling distinct tokenizations of a text: Gumbel top-k over the piece lattice.

All ways to cut a text into pieces of a SentencePiece vocabulary form a lattice
of paths. Perturbing each path's log-probability with Gumbel noise and keeping
the ``k`` largest draws ``k`` different paths without replacement. An A-star
search finds them without listing the paths: the largest perturbed value of a
set of paths is drawn from the set's total probability, and only the set with
the largest value is opened. Each opened set gives one path and, for each of its
steps, the set of paths that leave it there.

The noise comes from a row's key, so a row's samples are the same on every run.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.texts import Block, blocks, mixed, prefix_sums, span_hashes

SPACE = 32
SLOT_BITS = 19
RARE = -60.0  # log-probability
BLOCK_BYTES = 1 << 19  # a block's lattices take some 250 bytes for each byte of text


class Vocabulary:
    """Pieces of a SentencePiece model as bytes, weighted by Zipf's law over their rank.

    Single bytes have pieces of their own, so every text can be cut and is
    decoded exactly. A text is read with one space before it.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        found: dict[bytes, int] = {}
        for i in sorted(usable, key=lambda i: not model.is_byte(i)):
            piece = model.id_to_piece(i)
            found[bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()] = i
        if any(bytes([b]) not in found for b in range(256)):
            raise ValueError(f"{model_file} has no pieces for single bytes; texts could not be decoded exactly")
        self.pieces = {i: piece for piece, i in found.items()}
        self.ids = np.array(list(found.values()), np.int32)
        ranks = np.array([0 if model.is_byte(int(i)) else -model.get_score(int(i)) for i in self.ids])
        ranks[[model.is_byte(int(i)) for i in self.ids] | (ranks > 1e8)] = 10 * len(self.ids)
        self.weights = -np.log(ranks + 2) - np.log((1 / (ranks + 2)).sum())
        self.longest = max(map(len, found))
        # All beginnings of pieces follow the pieces, so that a search stops where no piece goes on.
        starts = sorted({p[:n] for p in found for n in range(1, len(p) + 1)} - found.keys())
        ends = np.cumsum([len(p) for p in (*found, *starts)])
        data = np.frombuffer(b"".join((*found, *starts)), np.uint8)
        self.hashes = span_hashes(prefix_sums(data), np.append(0, ends[:-1]), ends)
        self.slots = _slots(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in ``ids``, a larger number for the beginning of a piece, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        open_ = np.arange(len(hashes))
        for shift, table in self.slots:
            at = table[_slot(hashes[open_], shift)]
            open_, at = open_[at >= 0], at[at >= 0]
            hit = self.hashes[at] == hashes[open_]
            out[open_[hit]] = at[hit]
            open_ = open_[~hit]
        return out

    def joined(self, ids: list[int]) -> bytes:
        """The bytes that were cut into ``ids``, without the space before them."""
        return b"".join(map(self.pieces.__getitem__, ids))[1:]

    def decode(self, ids: list[int]) -> str:
        return self.joined(ids).decode("utf-8", "replace")


def _slot(hashes: np.ndarray, shift: int) -> np.ndarray:
    return ((hashes >> np.uint64(shift)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _slots(hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Tables from slots to places; what finds its slot taken goes to the next table."""
    tables, left = [], np.arange(len(hashes), dtype=np.int32)
    while len(left):
        shift = (11 * len(tables)) % (64 - SLOT_BITS)
        table = np.full(1 << SLOT_BITS, -1, np.int32)
        table[_slot(hashes[left], shift)] = left
        tables.append((shift, table))
        left = left[table[_slot(hashes[left], shift)] != left]
    return tables


class Lattice:
    """The lattices of all texts of a block. Equal words share one."""

    def __init__(self, vocabulary: Vocabulary, block: Block):
        data = np.insert(block.data, block.bounds[:-1], SPACE)
        bounds = block.bounds + np.arange(len(block.bounds))
        cut = np.append(True, (data[1:] == SPACE) & (data[:-1] != SPACE)) if len(data) else np.zeros(0, bool)
        cut[bounds[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, same = np.unique(span_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        sizes = ends[first] - starts[first]
        offsets = np.append(0, np.cumsum(sizes))
        source = np.repeat(starts[first] - offsets[:-1], sizes) + np.arange(offsets[-1])
        #: Where each word of the texts starts and ends among the shared lattices' positions.
        self.start, self.end = offsets[same], offsets[same + 1]
        self.texts = np.searchsorted(starts, bounds)
        self._connect(vocabulary, data[source], np.repeat(offsets[1:], sizes) - np.arange(offsets[-1]))

    def _connect(self, vocabulary: Vocabulary, data: np.ndarray, left: np.ndarray) -> None:
        """Edges by position, longest first, each with its probability among those that reach the word's end."""
        sums, found = prefix_sums(data), []
        place = np.arange(len(data))
        count = np.zeros(len(data), np.int64)
        for n in range(1, vocabulary.longest + 1):
            place = place[left[place] >= n]
            piece = vocabulary.find(span_hashes(sums, place, place + n))
            place, piece = place[piece >= 0], piece[piece >= 0]
            hit = piece < len(vocabulary.ids)
            found.append((n, place[hit], piece[hit]))
            count[place[hit]] += 1
        # Positions nearest to their word's end come first, so that each builds on finished ones.
        order = np.argsort(left, kind="stable")
        self.first, self.count = np.zeros(len(data) + 1, np.int64), np.append(count, 0)
        self.first[order] = np.cumsum(count[order]) - count[order]
        free = self.first.copy()
        self.at, self.length, piece = (np.empty(count.sum(), np.int32) for _ in range(3))
        for n, place, pieces in reversed(found):
            edge = free[place]
            free[place] += 1
            self.at[edge], self.length[edge], piece[edge] = place, n, pieces
        reach = np.zeros(len(data) + 1)  # log-probability of all ways from a position to the word's end
        total = vocabulary.weights[piece]
        go_on = self.at + self.length
        ends_here = left[self.at] == self.length
        tiers = np.flatnonzero(np.diff(left[order], prepend=0, append=-1))
        for low, high in zip(tiers[:-1], tiers[1:]):
            places = order[low:high]
            firsts = self.first[places]
            edges = slice(firsts[0], firsts[-1] + count[places[-1]])
            total[edges] += np.where(ends_here[edges], 0.0, reach[go_on[edges]])
            reach[places] = np.logaddexp.reduceat(total[edges], firsts - firsts[0])
        self.piece = vocabulary.ids[piece]
        self.log_p = np.minimum(total - reach[self.at], 0.0)
        self.p = np.exp(self.log_p)

    def walk(self, word: np.ndarray, start: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path through each of ``word`` from ``start``: its edges, and how many each word has."""
        here, active, steps = start.copy(), np.flatnonzero(start < self.end[word]), []
        while len(active):
            chance = uniform(seed[active] + np.uint64(len(steps)))
            edge = self.first[here[active]]
            last = edge + self.count[here[active]] - 1
            moving = np.arange(len(active))
            while len(moving):
                chance[moving] -= self.p[edge[moving]]
                moving = moving[(chance[moving] > 0) & (edge[moving] < last[moving])]
                edge[moving] += 1
            steps.append((active, edge))
            here[active] += self.length[edge]
            active = active[here[active] < self.end[word[active]]]
        counts = np.zeros(len(word), np.int64)
        for active, _ in steps:
            counts[active] += 1
        offsets = np.append(0, np.cumsum(counts))
        path = np.empty(offsets[-1], np.int64)
        for i, (active, edge) in enumerate(steps):
            path[offsets[active] + i] = edge
        return path, counts


def uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from 64-bit seeds."""
    return ((mixed(seed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)).astype(float) + 0.5) / 2 ** 53


@dataclass
class Path:
    """One sampled path of a text.

    ``leaving`` has the best perturbed value of the paths that leave it at each
    of its first steps, ``before`` the log-probability before the step. Steps
    less likely than ``RARE`` to be reached are left out.
    """

    edges: np.ndarray
    words: np.ndarray
    log_p: float
    leaving: np.ndarray
    before: np.ndarray
    used: dict[int, list[int]] = field(default_factory=dict)


def _below(top: np.ndarray, mass: np.ndarray, some: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The largest perturbed value in sets of log-probability ``mass``, given that it is below ``top``."""
    draw = np.log(-np.log(uniform(seed))) - mass
    return np.where(some, -np.logaddexp(-top, draw), -np.inf)


def sample(lattice: Lattice, keys: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` different (piece ids, log-probability, log inclusion probability).

    They come in the order of their perturbed values. A text with fewer than
    ``k`` tokenizations gives them all.
    """
    n = len(keys)
    of = np.repeat(np.arange(n), np.diff(lattice.texts))
    within = np.arange(len(of)) - lattice.texts[of]
    seeds = mixed(keys.view(np.uint64))
    top = -np.log(-np.log(uniform(seeds)))
    found: list[list[Path]] = [[] for _ in range(n)]
    word, start, text = np.arange(len(of)), lattice.start, of
    opened: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), 0.0)] * n
    live = np.arange(n)
    for turn in range(k):
        salt = mixed(seeds + np.uint64(turn + 1))
        path, counts = lattice.walk(word, start, mixed(salt[text] + within[word].astype(np.uint64)))
        cuts = np.append(0, np.cumsum(counts))[np.searchsorted(text, np.append(live, n))]
        step_word = np.repeat(word, counts)
        log_p = np.append(0, np.cumsum(lattice.log_p[path]))
        begin = np.array([opened[i][2] for i in live])
        sizes = np.diff(cuts)
        before = log_p[:-1] + np.repeat(begin - log_p[cuts[:-1]], sizes)
        near = np.flatnonzero(before > RARE)
        near_text = np.searchsorted(cuts, near, "right") - 1
        leave = np.log(np.maximum(-np.expm1(lattice.log_p[path[near]]), 1e-300))
        seed = mixed(salt[live][near_text] ^ np.uint64(1 << 62)) + (near - cuts[near_text]).astype(np.uint64)
        leaving = _below(top[live][near_text], before[near] + leave, lattice.log_p[path[near]] < -1e-12, seed)
        near_cuts = np.searchsorted(near, cuts)
        again = []
        for j, i in enumerate(live):
            head, head_words, reached = opened[i]
            steps, tail = slice(cuts[j], cuts[j + 1]), slice(near_cuts[j], near_cuts[j + 1])
            held = np.full(len(head), -np.inf)
            found[i].append(Path(np.concatenate([head, path[steps]]), np.concatenate([head_words, step_word[steps]]),
                                 reached + log_p[cuts[j + 1]] - log_p[cuts[j]],
                                 np.concatenate([held, leaving[tail]]), np.concatenate([held, before[near[tail]]])))
            if turn + 1 < k and _open(lattice, found[i], opened, top, i, int(salt[i])):
                again.append(i)
        live = np.array(again, np.int64)
        if not len(live):
            break
        # The opened sets' paths go on after the step they were opened at.
        at = np.array([opened[i][1][-1] for i in live])
        rest = [np.arange(a, lattice.texts[i + 1]) for a, i in zip(at, live)]
        word = np.concatenate(rest)
        text = np.repeat(live, [len(r) for r in rest])
        start = lattice.start[word].copy()
        edge = np.array([opened[i][0][-1] for i in live])
        start[np.append(0, np.cumsum([len(r) for r in rest])[:-1])] = lattice.at[edge] + lattice.length[edge]
    out = []
    for paths in found:
        threshold = max(p.leaving.max(initial=-np.inf) for p in paths)
        out.append([(lattice.piece[p.edges], float(p.log_p), _log_inclusion(p.log_p - threshold)) for p in paths])
    return out


def _open(lattice: Lattice, paths: list[Path], opened: list, top: np.ndarray, i: int, salt: np.uint64) -> bool:
    """Picks the set with the largest value and the step by which its best path leaves; false if none is left."""
    best = max(paths, key=lambda p: p.leaving.max(initial=-np.inf))
    step = int(best.leaving.argmax()) if len(best.leaving) else 0
    if not len(best.leaving) or best.leaving[step] == -np.inf:
        return False
    used = best.used.setdefault(step, [int(best.edges[step])])
    place = lattice.at[used[0]]
    first = int(lattice.first[place])
    rest = [e for e in range(first, first + int(lattice.count[place])) if e not in used]
    noise = random.Random(salt)
    edge = noise.choices(rest, [math.exp(lattice.log_p[e] - max(lattice.log_p[r] for r in rest)) for e in rest])[0]
    used.append(edge)
    rest.remove(edge)
    top[i], before = best.leaving[step], best.before[step]
    best.leaving[step] = -math.inf
    if rest:
        draw = math.log(noise.expovariate(1.0)) - before - np.logaddexp.reduce(lattice.log_p[rest])
        best.leaving[step] = -np.logaddexp(-top[i], draw)
    opened[i] = (np.append(best.edges[:step], edge), best.words[:step + 1], before + lattice.log_p[edge])
    return True


def _log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))): how likely the path's value exceeds the first one left out."""
    return float(above if above < -30 else np.log(-np.expm1(-np.exp(min(above, 700.0)))))


OUT = {"sample": "int", "ids": "array<int>", "log_prob": "double", "log_inclusion": "double"}


def sampled_pieces(docs: DataFrame, id_col: str, text_col: str, model_file: str, k: int = 2,
                   seed_col: str | None = None, decode: bool = False) -> DataFrame:
    """(id, sample, ids, log_prob, log_inclusion): up to ``k`` different tokenizations of every text.

    With ``decode``, each sample is decoded at once, where the text still is; the
    column ``exact`` says whether that gave the text back.
    ``with_decoded`` gives the text back exactly. Null texts count as
    empty and have one tokenization. Rows with equal ids and texts get equal
    samples; a null id is a key like any other. ``seed_col`` replaces the id as
    the source of the noise.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    out = OUT | ({"exact": "boolean"} if decode else {})

    def given_back(block: Block, at: np.ndarray, ids: list[np.ndarray]) -> list[bool]:
        return [vocabulary.value.joined(own.tolist()) == block.data[block.bounds[i]:block.bounds[i + 1]].tobytes()
                for i, own in zip(at.tolist(), ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), BLOCK_BYTES):
                rows = len(block.bounds) - 1
                keys = batch.column(1).slice(block.first, rows).to_numpy(zero_copy_only=False)
                found = sample(Lattice(vocabulary.value, block), keys, k)
                flat = [s for samples in found for s in samples]
                at = np.repeat(np.arange(rows), [len(s) for s in found])
                lengths = np.cumsum([0, *(len(s[0]) for s in flat)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, rows).take(pa.array(at)),
                    pa.array([i + 1 for samples in found for i in range(len(samples))], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([s[0] for s in flat]))),
                    pa.array([s[1] for s in flat]), pa.array([s[2] for s in flat]),
                    *([pa.array(given_back(block, at, [s[0] for s in flat]))] if decode else [])],
                    names=["id", *out])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(seed_col or id_col).alias("key"),
                       F.col(text_col).alias("text")).mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in {"id": id_type, **out}.items()))


def with_decoded(rows: DataFrame, ids_col: str, model_file: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the text that was cut into the piece ids of ``ids_col``; null stays null."""
    vocabulary = rows.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else vocabulary.value.decode(x) for x in ids.to_pylist()], pa.string())
    return rows.withColumn(name, decoded(F.col(ids_col)))
