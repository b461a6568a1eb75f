"""The mention network: weighted edges, node sizes, PageRank and
connected components, as iterative DataFrame jobs.

Iterations cut their lineage by writing each step to the session's shared
checkpoint folder, so a lost executor recomputes one step, not the whole
history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators import star
from postsift.session import checkpoint_root, stored

log = logging.getLogger(__name__)


def weighted_mention_edges(posts: DataFrame, split_mentions: DataFrame) -> DataFrame:
    """author -> mentioned with posts (distinct post ids) and summed likes.

    Post facts are reduced to one row per post before the join, so a post
    landed several times adds its likes once.
    """
    facts = star.post_facts(posts).where(F.col("author").isNotNull()).select(
        "tweet_id", "author", "likes")
    pairs = split_mentions.select("tweet_id", F.col("user_id").alias("mentioned")).distinct()
    joined = pairs.join(facts.hint("merge"), "tweet_id")
    return joined.groupBy("author", "mentioned").agg(
        F.sum("likes").cast("bigint").alias("likes"),
        F.count(F.lit(1)).alias("posts"))


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Per user on an edge: likes of the edges touching it, and their number."""
    ends = edges.select(F.explode(F.array_distinct(F.array("author", "mentioned"))).alias("user_id"),
                        "likes")
    return ends.groupBy("user_id").agg(F.sum("likes").cast("bigint").alias("likes"),
                                       F.count(F.lit(1)).alias("edges"))


def mention_edges(posts: DataFrame, split_mentions: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) author -> mentioned pairs, no self-loops."""
    authors = posts.groupBy("tweet_id").agg(F.min("user_id").alias("src")).where(
        F.col("src").isNotNull())
    pairs = split_mentions.select("tweet_id", F.col("user_id").alias("dst")).distinct()
    return (pairs.join(authors, "tweet_id").select("src", "dst")
            .where(F.col("src") != F.col("dst")).distinct())


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 300) -> DataFrame:
    """PageRank fixed point with uniform teleport and dangling mass spread
    evenly; ranks sum to 1.

    Iterates until the largest relative change of any rank is below
    ``tol`` (the error is then a small multiple of ``tol``). Per step: one
    join of ranks to out-edges and one aggregation by target, written as a
    checkpoint, then one small aggregate over the checkpoint that yields
    both the convergence measure and the next step's dangling mass.
    """
    edges = edges.select("src", "dst").distinct()
    nodes = _checkpointed(edges.select(F.col("src").alias("id"))
                          .union(edges.select(F.col("dst").alias("id"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _checkpointed(edges.join(out_deg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    has_out = out_deg.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = _checkpointed(nodes.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for step in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        new = _checkpointed(
            ranks.join(contrib, ranks["id"] == contrib["dst"], "left")
            .select("id", "has_out", F.col("rank").alias("old"),
                    (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks, dangling = new.drop("old"), stats["dangling"] or 0.0
        log.info("pagerank step %d: max relative change %.3g", step, stats["change"])
        if stats["change"] is not None and stats["change"] < tol:
            return ranks.select(F.col("id").alias("user_id"), "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component) of every node on an edge; the label is the smallest id.

    ``edges`` has ``src`` and ``dst`` of one type; direction, repeats, loops
    and nulls are ignored. Alternates two star steps until nothing changes:
    every node first hangs its larger neighbours on its smallest neighbour,
    then its smaller ones. Paths shrink by a constant factor a round, so long
    chains end after a few dozen rounds, and the edges never grow in number.
    """
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    links = stored(edges.where(F.col("src") != F.col("dst"))
                   .select(high.alias("high"), low.alias("low")).distinct(), "links")
    seen = None
    while (state := _link_state(links)) != seen:
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
        log.info("components: %s links", state[0])
    tops = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(tops)


def _link_state(links: DataFrame) -> tuple:
    digest = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _large_star(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("e")).select("e.*")
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (links.join(least, links["low"] == least["node"])
            .select("high", F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(user_id, component, size): each node's component, named by its smallest id."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("user_id"), "component", "size")
