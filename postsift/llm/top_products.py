"""Exact top-k inner-product search: a ball tree for each shard, searched by branch and bound."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import stored

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8192, 512, 128
NONE = np.iinfo(np.int64).min
PAIR = ("dim int, shard int, data binary, query_id array<long>, vec_id array<long>, "
        "score array<long>")
PAIR_COLUMNS = ["dim", "shard", "data", "query_id", "vec_id", "score"]


@dataclass
class BallTree:
    """Vectors in tree order. Node ``i`` covers rows ``spans[i]``, all within
    ``radii[i]`` of ``centers[i]``; its children are nodes ``2i + 1`` and ``2i + 2``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: dict[int, tuple[int, int]]
    centers: dict[int, np.ndarray]
    radii: dict[int, float]
    least: dict[int, int]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> BallTree:
    tree = BallTree(ids, vectors, {}, {}, {}, {})
    order = np.arange(len(ids))
    stack = [(0, 0, len(ids))]
    while stack:
        node, low, high = stack.pop()
        own = vectors[order[low:high]].astype(float)
        tree.spans[node] = (low, high)
        tree.centers[node] = own.mean(0)
        tree.radii[node] = float(np.sqrt(((own - tree.centers[node]) ** 2).sum(1).max()))
        tree.least[node] = int(ids[order[low:high]].min())
        if high - low > LEAF_ROWS:
            middle = (high - low) // 2
            axis = own[:, own.var(0).argmax()] if own.shape[1] else np.zeros(len(own))
            order[low:high] = order[low:high][np.argpartition(axis, middle)]
            stack += [(2 * node + 1, low, low + middle), (2 * node + 2, low + middle, high)]
    tree.ids, tree.vectors = ids[order], vectors[order]
    return tree


class Search:
    """The best ``k`` of one block of queries so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: tuple | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.floor = floor or (self.scores[:, -1].copy(), self.found[:, -1].copy())

    def kth(self, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score and id to beat: the block's own, or one found in another shard."""
        own, theirs = (self.scores[who, -1], self.found[who, -1]), (self.floor[0][who], self.floor[1][who])
        better = (theirs[0] > own[0]) | ((theirs[0] == own[0]) & (theirs[1] < own[1]))
        return np.where(better, theirs[0], own[0]), np.where(better, theirs[1], own[1])

    def run(self, tree: BallTree) -> None:
        self._visit(tree, 0, np.arange(len(self.ids)), np.full(len(self.ids), np.inf))

    def _bound(self, tree: BallTree, node: int, who: np.ndarray) -> np.ndarray:
        near = self.vectors[who].astype(float) @ tree.centers[node]
        bound = near + self.norms[who] * tree.radii[node]
        return np.floor(bound + 1e-9 * (np.abs(near) + self.norms[who] * tree.radii[node]) + 1e-6)

    def _visit(self, tree: BallTree, node: int, who: np.ndarray, bound: np.ndarray) -> None:
        score, found = self.kth(who)
        who = who[(bound > score) | ((bound == score) & (tree.least[node] <= found))]
        if not len(who):
            return
        if 2 * node + 1 not in tree.spans:
            self._scan(tree, node, who)
            return
        children = (2 * node + 1, 2 * node + 2)
        bounds = [self._bound(tree, c, who) for c in children]
        first_left = bounds[0] >= bounds[1]
        for some, order in ((first_left, (0, 1)), (~first_left, (1, 0))):
            for c in order if some.any() else ():
                self._visit(tree, children[c], who[some], bounds[c][some])

    def _scan(self, tree: BallTree, node: int, who: np.ndarray) -> None:
        rows = slice(*tree.spans[node])
        scores = products(self.vectors[who], tree.vectors[rows])
        ids = np.broadcast_to(tree.ids[rows], scores.shape)
        scores[ids == self.ids[who, None]] = NONE
        kth = self.kth(who)[0]
        better = (scores >= np.maximum(kth, NONE + 1)[:, None]).any(1)
        who, scores, ids = who[better], scores[better], ids[better]
        scores = np.hstack([self.scores[who], scores])
        ids = np.where(scores == NONE, np.iinfo(np.int64).max, np.hstack([self.found[who], ids]))
        best = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=-1)[:, :self.k]
        self.scores[who] = np.take_along_axis(scores, best, 1)
        self.found[who] = np.take_along_axis(ids, best, 1)

    def found_rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, found ids and scores, one entry for each match."""
        real = self.scores != NONE
        return np.repeat(self.ids, real.sum(1)), self.found[real], self.scores[real]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits are held at its ends."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest * max(1, a.shape[1]) < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def _packed(rows: DataFrame, part: str, parts: int, pack) -> DataFrame:
    """One row (dim, ``part``, data) for each part of the vectors of one length."""
    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(vector=frame["vector"].map(tuple)).sort_values(["id", "vector"]).drop_duplicates("id")
        vectors = np.array(frame["vector"].tolist(), np.int64).reshape(len(frame), key[0])
        small = np.promote_types(np.min_scalar_type(int(vectors.min(initial=0))),
                                 np.min_scalar_type(-1 - int(vectors.max(initial=0))))
        data = pickle.dumps(pack(frame["id"].to_numpy(), vectors.astype(small)))
        return pd.DataFrame({"dim": [key[0]], part: [key[1]], "data": [data]})
    dealt = rows.select("id", "vector", F.size("vector").alias("dim"),
                        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(part))
    return dealt.groupBy("dim", part).applyInPandas(build, f"dim int, {part} int, data binary")


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query.

    Both tables have ``id`` (long) and ``vector`` (array of long). Ties go to
    the smaller id; a vector is no candidate for the query of its own id. Rows
    with a null id, null vector or null component take no part, and vectors of
    different lengths have no product. Of rows that repeat an id, the smallest
    vector counts.

    Every block of queries first searches one shard. The kth scores found there
    go with it to all others, which skip each ball that can't beat them.
    """
    whole = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    queries, candidates = queries.where(whole), candidates.where(whole)
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    trees = stored(_packed(candidates, "shard", shards, build_tree), "ball-trees")
    asked = _packed(queries, "block", blocks, lambda ids, vectors: (ids, vectors, None))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, shard, block, tree in frame.itertuples(index=False):
                ids, vectors, floor = pickle.loads(block)
                best = Search(ids, vectors, k, floor)
                if tree is not None:
                    best.run(pickle.loads(tree))
                told = None if floor else pickle.dumps((ids, vectors, best.kth(np.arange(len(ids)))))
                yield pd.DataFrame([(dim, shard, told, *best.found_rows())], columns=PAIR_COLUMNS)

    def searched(pairs: DataFrame) -> DataFrame:
        return (pairs.join(trees.withColumnRenamed("data", "tree"), ["dim", "shard"], "left")
                .select("dim", "shard", "data", "tree").mapInPandas(search, PAIR))

    home = stored(searched(asked.withColumn("shard", F.pmod("block", F.lit(shards)))), "top-first")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    rest = searched(home.select("dim", F.explode(others).alias("shard"), "data"))
    found = home.drop("data").union(rest.drop("data")).select(
        F.inline(F.arrays_zip("query_id", "vec_id", "score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
