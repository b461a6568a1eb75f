"""K-d tree partitioning: shards of nearly equal bytes that are close in their metadata.

A node of the tree stands for a range of shards. It is split along its widest
metadata dimension at the weighted quantile that gives each side the bytes of
its shards, until every node is one shard. All nodes of a level are split
together; quantiles come from distributed histograms that are refined around
the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import stored

# A row's place on an axis is one number: 16 bits for the dimension's value, 30
# for the row's group and 17 that tell apart the rows of a group.
VALUE_AT, GROUP_AT = 47, 17
# Each histogram shows the bits from one of these positions up to the one before.
STEPS = (51, 39, 27, GROUP_AT, 5, 0)


def _axes(rows: DataFrame, dims: list[str], group: str, key: str) -> Column:
    spans = rows.agg(*(f(d).cast("double") for d in dims for f in (F.min, F.max))).first()
    tail = (F.shiftleft(F.pmod(F.xxhash64(group), F.lit(1 << (VALUE_AT - GROUP_AT))), GROUP_AT)
            + F.pmod(F.xxhash64(key), F.lit(1 << GROUP_AT)))
    axes = []
    for d, low, high in zip(dims, spans[::2], spans[1::2]):
        wide = (high or 0) - (low or 0)
        value = F.coalesce((F.col(d) - low) / wide, F.lit(0.0)) if wide else F.lit(0.0)
        axes.append(F.shiftleft(F.floor(value * 65535).cast("long"), VALUE_AT) + tail)
    return F.array(*axes)


def kd_shards(rows: DataFrame, size: str, dims: list[str], group: str, key: str, shards: int,
              tolerance: float = 0.01) -> DataFrame:
    """``rows`` with ``shard``, 0 to ``shards - 1``, of nearly equal sums of ``size``.

    ``dims`` are numbers of finite value; null counts as the smallest. Rows
    equal in ``dims`` and ``group`` stay together unless they hold more than
    ``tolerance`` of a shard's bytes where a cut falls; only then does ``key``
    divide them. With fewer rows than shards, some shards stay empty.
    """
    rows = stored(rows.select(F.struct(*(c for c in rows.columns if c != "shard")).alias("row"),
                              F.col(size).alias("size"), _axes(rows, dims, group, key).alias("axes"),
                              F.lit(0).alias("shard")), "kd-rows")
    whole = rows.agg(F.sum("size")).first()[0] or 0
    nodes = {0: shards}
    while any(n > 1 for n in nodes.values()):
        cuts = _cuts(rows, len(dims), nodes, tolerance * whole / shards)
        if not cuts:
            break
        table = F.broadcast(rows.sparkSession.createDataFrame(
            cuts, "node int, axis int, cut long, right int"))
        right = F.get("axes", F.col("axis")) >= F.col("cut")
        moved = rows.join(table, rows["shard"] == table["node"], "left").withColumn(
            "shard", F.when(right, F.col("right")).otherwise(F.col("shard")))
        rows = stored(moved.select("row", "size", "axes", "shard"), "kd-rows")
        nodes = {k: v for first, n in nodes.items()
                 for k, v in (((first, n // 2), (first + n // 2, n - n // 2)) if n > 1 else ((first, n),))}
    return rows.select("row.*", "shard")


def _cuts(rows: DataFrame, dims: int, nodes: dict[int, int],
          slack: float) -> list[tuple[int, int, int, int]]:
    """(node, axis, cut, first shard of the right side) of every node that is split."""
    values = [F.shiftright(F.get("axes", F.lit(i)), VALUE_AT) for i in range(dims)]
    found = rows.groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.array(*(F.max(v) - F.min(v) for v in values)).alias("widths")).collect()
    open_, cuts = [], []
    for r in found:
        n = nodes[r.shard]
        if n > 1:  # node, axis, bits fixed so far, bytes still to go left
            open_.append((r.shard, r.widths.index(max(r.widths)), 0, r.bytes * (n // 2) / n))
    before = 63
    for at in STEPS:
        if not open_:
            break
        refined = []
        for r in _cut_bins(rows, open_, before, at):
            # The bin that holds the cut: small enough, or one row's width, and it goes to the nearer side.
            if at == 0 or (r.held <= slack and at >= GROUP_AT):
                past = r.want - r.left > r.held / 2
                cuts.append((r.node, r.axis, (r.bin + past) << at, r.node + nodes[r.node] // 2))
            else:
                refined.append((r.node, r.axis, r.bin, r.want - r.left))
        open_, before = refined, at
    return cuts


def _cut_bins(rows: DataFrame, open_: list, before: int, at: int) -> list:
    """For every open node, the histogram bin in which the wanted bytes are reached."""
    state = F.broadcast(rows.sparkSession.createDataFrame(
        open_, "node int, axis int, fixed long, want double"))
    place = F.get("axes", F.col("axis"))
    inside = rows.join(state, rows["shard"] == state["node"]).where(
        F.shiftright(place, before) == F.col("fixed"))
    bins = inside.groupBy("node", "axis", "want", F.shiftright(place, at).alias("bin")).agg(
        F.sum("size").alias("held"))
    upto = Window.partitionBy("node").orderBy("bin")
    reached = bins.withColumn("upto", F.sum("held").over(upto)).withColumn(
        "last", F.lead("bin").over(upto).isNull())
    hit = reached.where((F.col("upto") >= F.col("want")) | F.col("last")).groupBy("node").agg(
        F.min(F.struct("bin", "held", "upto", "axis", "want")).alias("b"))
    return hit.select("node", "b.axis", "b.bin", "b.held", "b.want",
                      (F.col("b.upto") - F.col("b.held")).alias("left")).collect()
