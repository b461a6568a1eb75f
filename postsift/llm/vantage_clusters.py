"""Exact k-means over integer vectors: every round searches a vantage-point tree of the centroids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.session import stored

LEAF, BLOCK_ROWS = 4, 4096
LARGEST = 2 ** 63 - 1
WHOLE = pa.decimal128(38, 0)


class Node(NamedTuple):
    """A vantage point with two children, or a leaf of a few centroids.

    ``reach`` holds the least and greatest distance from the vantage point to
    the centroids below each child.
    """

    members: np.ndarray
    children: tuple[int, ...] = ()
    reach: tuple[tuple[float, float], ...] = ()


class Clusters(NamedTuple):
    """``members``: (id, cluster, distance). ``centroids``: (cluster, centroid, size, inertia)."""

    members: DataFrame
    centroids: DataFrame


def number_type(rows: np.ndarray, points: np.ndarray) -> type:
    """``float`` where it holds every squared distance exactly, else ``object`` (Python integers)."""
    widest = max(np.abs(a.astype(float)).max(initial=0) for a in (rows, points))
    return float if 4 * widest ** 2 * max(1, points.shape[1]) < 2 ** 53 else object


def squared(rows: np.ndarray, points: np.ndarray, kind: type) -> np.ndarray:
    """Exact squared distance of every row to every point."""
    rows, points = rows.astype(kind), points.astype(kind)
    return (rows ** 2).sum(1)[:, None] - 2 * (rows @ points.T) + (points ** 2).sum(1)


def build_tree(centroids: np.ndarray) -> list[Node]:
    """Node 0 is the root. The nearer half of the centroids below a vantage point is its first child."""
    nodes: list = [None]
    stack = [(0, np.arange(len(centroids)))]
    while stack:
        at, members = stack.pop()
        if len(members) <= LEAF:
            nodes[at] = Node(np.sort(members))
            continue
        vantage, others = members[:1], members[1:]
        kind = number_type(centroids, centroids)
        far = np.sqrt(squared(centroids[others], centroids[vantage], kind)[:, 0].astype(float))
        halves = np.array_split(np.argsort(far, kind="stable"), 2)
        children = (len(nodes), len(nodes) + 1)
        nodes += [None, None]
        nodes[at] = Node(vantage, children, tuple((far[h].min(), far[h].max()) for h in halves))
        stack += [(child, others[half]) for child, half in zip(children, halves)]
    return nodes


def nearest(rows: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its exact squared distance; ties go to the smaller number.

    Each row opens nodes in the order of its own lower bounds until the next
    bound exceeds its best distance. A bound that equals it is still opened, as
    a centroid with a smaller number may lie there.
    """
    kind = number_type(rows, centroids)
    best = np.full(len(rows), len(centroids))
    distance = np.full(len(rows), np.inf, kind)
    bounds = np.full((len(rows), len(tree)), np.inf)
    bounds[:, 0] = 0
    who = np.arange(len(rows))
    while len(who):
        node = bounds[who].argmin(1)
        bound = bounds[who, node]
        radius = np.sqrt(distance[who].astype(float)) * (1 + 1e-9)
        open_ = (bound <= radius) & (bound < np.inf)
        who, node, bound = who[open_], node[open_], bound[open_]
        bounds[who, node] = np.inf
        for at in np.unique(node):
            here, least, one = who[node == at], bound[node == at], tree[at]
            found = squared(rows[here], centroids[one.members], kind)
            column = found.argmin(1)
            value, number = found[np.arange(len(here)), column], one.members[column]
            better = (value < distance[here]) | ((value == distance[here]) & (number < best[here]))
            distance[here[better]], best[here[better]] = value[better], number[better]
            if one.children:
                away = np.sqrt(found[:, 0].astype(float))
                for child, (low, high) in zip(one.children, one.reach):
                    gap = np.maximum(low - away, away - high) - 1e-9 * (away + high)
                    bounds[here, child] = np.maximum(least, gap)
    return best, distance


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, tree: list[Node]) -> Iterator[tuple]:
    """(batch, vectors, cluster, distance) for each run of rows."""
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(start, BLOCK_ROWS)
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield batch, vectors, *nearest(vectors, centroids, tree)


def _sums(shared) -> Callable:
    """One row (cluster, rows, total) for each cluster met in a task, with exact sums."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, tree = shared.value
        rows, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for _, vectors, cluster, _ in _assigned(batches, centroids, tree):
            small = np.abs(vectors.astype(float)).max(initial=0) < 2 ** 40
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                rows[c] += len(own)
                total[c] += own.astype(np.int64 if small else object).sum(0).astype(object)
        met = np.flatnonzero(rows)
        totals = [[Decimal(int(x)) for x in total[c]] for c in met]
        yield pa.record_batch([pa.array(met, pa.int32()), pa.array(rows[met]), pa.array(totals, pa.list_(WHOLE))],
                              ["cluster", "rows", "total"])
    return add_up


def _labels(shared) -> Callable:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, *shared.value):
            held = np.minimum(distance, LARGEST) if distance.dtype == object else distance
            yield pa.record_batch([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(held.astype(np.int64))],
                                  ["id", "cluster", "distance"])
    return label


def cluster(vectors: DataFrame, size: int, k: int, rounds: int, order: Column) -> Clusters:
    """Groups ``vectors`` (id, vector: array of long) around ``k`` centroids.

    Vectors of another length than ``size``, null vectors and those with a null
    component take no part. Rows that repeat an id or a vector count each. The
    first centroids are the ``k`` rows that come first by ``order``, then by id
    and vector; fewer rows give fewer centroids, and none an empty result. Every
    round moves each centroid to the floor of its vectors' mean; one without
    vectors stays. Then all rows are assigned once more.

    Distances are squared and exact; ties go to the smaller cluster number. A
    distance or sum beyond 64 bits is held at the largest long. Only ``k``
    centroids are broadcast or reach the driver, however many rows there are:
    tasks send one sum a cluster.
    """
    spark = vectors.sparkSession
    rows = vectors.where((F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull()))
    first = rows.select("vector", order.alias("order"), "id").orderBy("order", "id", "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), size)
    rows = rows.select("id", "vector") if first else rows.select("id", "vector").limit(0)
    for _ in range(rounds if first else 0):
        shared = spark.sparkContext.broadcast((centroids, build_tree(centroids)))
        sums = rows.mapInArrow(_sums(shared), "cluster int, rows long, total array<decimal(38,0)>")
        means = (sums.select("cluster", "rows", F.posexplode("total").alias("at", "part"))
                 .groupBy("cluster", "at").agg(F.sum("rows").alias("rows"), F.sum("part").alias("total")))
        moved = centroids.copy()
        for r in means.collect():
            moved[r["cluster"], r["at"]] = int(r["total"]) // r["rows"]
        centroids = moved
        shared.unpersist()
    shared = spark.sparkContext.broadcast((centroids, build_tree(centroids)))
    kind = vectors.schema["id"].dataType.simpleString()
    members = stored(rows.mapInArrow(_labels(shared), f"id {kind}, cluster int, distance long"), "clusters")
    held = F.least(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(LARGEST)).cast("long")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), held.alias("inertia"))
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)],
                                   "cluster int, centroid array<long>")
    return Clusters(members, places.join(sizes, "cluster", "left").fillna(0, ["size", "inertia"]))
