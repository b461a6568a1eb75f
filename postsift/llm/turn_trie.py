"""The prefix trie of many conversations: ternary search trees over ranges of the turn sequences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.session import stored

SHARD_TURNS = 200_000
ID_BITS = 8
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, words long, key string, parent_key string")
COLUMNS = [c.split()[0] for c in NODE.split(", ")]
NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = -1


def encode_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation as an array of (id, words), from (conv_id, turn, role, text).

    Equal pairs of role and text get equal ids. ``words`` counts the runs
    without ASCII white space. Turns are in the order of ``turn``, nulls first;
    ties stand in the order of their ids, so equal turns are tied alike in all
    conversations. A null role or text is empty; rows without a conv_id take no
    part. Texts are never shuffled, only their SHA-256 digests, ids and counts.
    One conversation must fit into a task as ids, 24 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    ids = stored(rows.groupBy("digest").agg(F.max("words").cast("long").alias("words")).sortWithinPartitions("digest")
                 .select("digest", F.monotonically_increasing_id().alias("id"), "words"), "turn-ids")
    return (rows.drop("words").join(ids, "digest").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "id", "words"))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words")))
                    .alias("turns")))


class TernaryTree:
    """A ternary search tree of turn sequences; each of its nodes stands for one prefix.

    ``low`` and ``high`` lead to siblings with smaller and larger turn ids,
    ``below`` to the next turn. Node 0 is the empty prefix.
    """

    def __init__(self) -> None:
        self.turn, self.words, self.parent, self.depth = [NONE], [0], [NONE], [0]
        self.low, self.high, self.below = [NONE], [NONE], [NONE]
        self.ends: dict[int, tuple[int, int, str]] = {}

    def _step(self, parent: int, turn: int, words: int) -> int:
        links, place, at = self.below, parent, self.below[parent]
        while at != NONE:
            if turn == self.turn[at]:
                return at
            links, place = (self.low if turn < self.turn[at] else self.high), at
            at = links[at]
        links[place] = at = len(self.turn)
        for column, value in ((self.turn, turn), (self.words, words), (self.parent, parent), (self.low, NONE),
                              (self.high, NONE), (self.below, NONE), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return at

    def insert(self, turns: list[tuple[int, int]], end: tuple[int, int, str]) -> None:
        at = 0
        for turn, words in turns:
            at = self._step(at, turn, words)
        self.ends[at] = end

    def path(self, turns: list[tuple[int, int]]) -> list[int]:
        """The nodes of all prefixes of an inserted sequence, shortest first."""
        nodes = [0]
        for turn, words in turns:
            nodes.append(self._step(nodes[-1], turn, words))
        return nodes

    def rows(self, edge: dict[int, str]) -> Iterator[tuple]:
        """One row (``COLUMNS``) a node.

        Nodes in ``edge`` may continue in a neighbouring shard. Their rows hold
        only what lies below them within this shard, without other edge nodes.
        """
        size = len(self.turn)
        convs, least = [0] * size, [2 ** 63 - 1] * size
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for at, (count, first, _) in self.ends.items():
            convs[at], least[at] = count, first
        for at in range(size - 1, -1, -1):  # a node always follows its parent
            parent = self.parent[at]
            if at not in edge:
                leaves[at] = leaves[at] or 1
                saved[at] += (convs[at] - 1) * self.words[at]
                children[parent] += 1
                leaves[parent] += leaves[at]
                saved[parent] += saved[at]
            if parent != NONE:
                convs[parent] += convs[at]
                least[parent] = min(least[parent], least[at])
        for at in range(size):
            parent = self.parent[at]
            yield (least[at], self.depth[at], None if parent == NONE or parent in edge else least[parent],
                   convs[at], children[at], leaves[at], saved[at], self.ends[at][2] if at in self.ends else NO_ENDS,
                   self.words[at], edge.get(at), edge.get(parent))


def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, tuple[int, int, str]]]:
    """Each distinct sequence with (conversations, smallest id, SHA-256 of all ids), from sorted rows."""
    last, count, least, digest = None, 0, 0, None
    for batch in batches:
        turns = batch.column("turns")
        flat = turns.flatten()
        pairs = list(zip(flat.field("id").to_pylist(), flat.field("words").to_pylist()))
        start = 0
        for length, n, first, ids in zip(turns.value_lengths().to_pylist(), batch.column("n").to_pylist(),
                                         batch.column("least").to_pylist(), batch.column("ids").to_pylist()):
            own, start = pairs[start:start + length], start + length
            if own == last:
                count += n
                digest.update(b"," + ids.encode())
                continue
            if last is not None:
                yield last, (count, least, digest.hexdigest())
            last, count, least, digest = own, n, first, hashlib.sha256(ids.encode())
    if last is not None:
        yield last, (count, least, digest.hexdigest())


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    found = list(sequences(batches))
    if not found:
        return
    tree, halves = TernaryTree(), [(0, len(found))]
    while halves:  # medians first, so that siblings form balanced trees
        low, high = halves.pop()
        if low < high:
            middle = (low + high) // 2
            tree.insert(*found[middle])
            halves += [(low, middle), (middle + 1, high)]
    edge: dict[int, str] = {}
    for turns, _ in (found[0], found[-1]):
        key = ""
        for at in tree.path(turns):
            key = hashlib.sha256(f"{key} {tree.turn[at]}".encode()).hexdigest()
            edge[at] = key
    schema = pa.schema([(c, pa.string() if "sha" in c or "key" in c else pa.int64()) for c in COLUMNS])
    rows = tree.rows(edge)
    while some := [row for _, row in zip(range(10_000), rows)]:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _joined_edges(frame: pd.DataFrame) -> pd.DataFrame:
    """Adds up the edge nodes' subtrees, deepest first."""
    rows = frame.sort_values("depth", ascending=False).to_dict("records")
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        if r["depth"]:
            parent = by_key[r["parent_key"]]
            parent["n_children"] += 1
            parent["n_leaves"] += r["n_leaves"]
            parent["saved_tokens"] += r["saved_tokens"]
            r["parent_conv_id"] = parent["conv_id"]
    out = pd.DataFrame(rows, columns=COLUMNS)
    return out.astype({"parent_conv_id": "Int64"})


def prefix_nodes(rebuilt: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations (conv_id, turns as in ``encode_turns``).

    A node's members are the conversations that start with its prefix; the
    smallest member and the depth identify it. Columns: conv_id (smallest
    member), depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves, saved_tokens (the words that need no second reading
    if each prefix is read once, over the subtree) and ends_sha256 (digest of
    the ids that end here). A conversation with null or no turns ends at the
    root; an empty table has no nodes. ``conv_id`` must be unique and not null.

    Equal conversations are counted in runs of 256 ids before the sequences are
    dealt in ranges, so a much-copied one reaches its task as few rows. Only
    the first and last path of each range can continue in another one. These
    edge nodes are joined in one task: two paths a range, at most.
    """
    turns = F.coalesce("turns", F.from_json(F.lit("[]"), "array<struct<id:long,words:long>>"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    copies = (rebuilt.groupBy(turns.alias("turns"), F.shiftright("conv_id", ID_BITS).alias("run"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), ids.alias("ids")))
    total = rebuilt.agg(F.sum(F.size(turns) + 1)).first()[0] or 0
    dealt = (copies.repartitionByRange(-(-total // SHARD_TURNS) or 1, "turns").sortWithinPartitions("turns", "run"))
    nodes = stored(dealt.select("turns", "n", "least", "ids").mapInArrow(_shard_nodes, NODE), "trie-nodes")
    edges = nodes.where("key is not null").groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "words", "parent_key")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    edges = stored(edges.select(COLUMNS).groupBy().applyInPandas(_joined_edges, NODE), "trie-edges")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_parent"))
    lone = F.concat_ws(" ", "conv_id", "depth")  # keeps rows without an edge parent apart
    inner = (nodes.where("key is null").withColumn("parent_key", F.coalesce("parent_key", lone))
             .join(parents, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "edge_parent")))
    return inner.select(COLUMNS[:8]).union(edges.select(COLUMNS[:8]))
