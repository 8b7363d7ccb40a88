"""Prefix trie of conversations.

Conversations that begin alike share the work of reading their common turns. The trie shows where:
every distinct sequence of first turns is a node, with the conversations that begin so, the ways to
go on, and the words that need not be read again.

Turns are replaced by digests, and a conversation by its path, the digests of its turns one after
another. Paths are sorted into range shards. Each shard numbers the turns it meets, inserts its paths
into a ternary search tree, the median first, which keeps the tree balanced, and adds up all nodes in
one iterative traversal. A node can lie in several shards only if it is on the last path of a shard
and on the first one of the next. These few nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

DIGEST = 16
SHARD_TURNS = 200_000

PATHS = "shard int, path binary, words array<int>, n_convs long, conv_id long, ends string"
NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (a digest of role and text for every turn) and ``words`` (counts of their words)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256)
    turn = F.struct("turn", role.alias("role"), F.substring(digest, 1, 2 * DIGEST).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), True)
    sorted_turns = F.sort_array(F.collect_list("turn"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(sorted_turns.alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words")))


def distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds rows sorted by path and id into one row a path.

    ``ends`` is the SHA-256 of the ids, joined by commas. It grows with every batch, so a path that very
    many conversations share takes no memory."""
    shard, path, found = TaskContext.get().partitionId(), None, None

    def row(items: list) -> pa.RecordBatch:
        done = [[shard, p, words, n, first, ends.hexdigest()] for p, words, n, first, ends in items]
        types = [pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)],
                               names=["shard", "path", "words", "n_convs", "conv_id", "ends"])

    for batch in batches:
        finished = []
        ids, words = batch.column("conv_id").to_pylist(), batch.column("words")
        at = 0
        for path, same in groupby(batch.column("path").to_pylist()):
            size = sum(1 for _ in same)
            text = ",".join(map(str, ids[at:at + size])).encode()
            if found is not None and found[0] == path:
                found[2] += size
                found[4].update(b"," + text)
            else:
                if found is not None:
                    finished.append(found)
                found = [path, words[at].as_py(), size, ids[at], hashlib.sha256(text)]
            at += size
        if finished:
            yield row(finished)
    if found is not None:
        yield row([found])


def medians(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class TurnTree:
    """A ternary search tree of turn numbers; node 0 is the root that every path starts from.

    ``down`` leads to the next turn of a path, ``low`` and ``high`` to other turns at the same place."""

    def __init__(self):
        self.turn, self.low, self.high, self.down, self.parent, self.depth, self.words = ([x] for x in (
            -1, 0, 0, 0, -1, 0, 0))

    def _place(self, node: int, turn: int) -> tuple[list[int], int]:
        """The link that leads, or would lead, from ``node`` to its next ``turn``."""
        links, at = self.down, node
        while links[at] and self.turn[links[at]] != turn:
            at = links[at]
            links = self.low if turn < self.turn[at] else self.high
        return links, at

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Adds a path and returns its last node."""
        node = 0
        for turn, size in zip(turns, words, strict=True):
            links, at = self._place(node, turn)
            if not links[at]:
                links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0),
                                      (self.parent, node), (self.depth, self.depth[node] + 1), (self.words, size)):
                    column.append(value)
            node = links[at]
        return node

    def follow(self, turns: list[int]) -> list[int]:
        """The nodes that a path shares with the tree, from the root on."""
        nodes = [0]
        for turn in turns:
            links, at = self._place(nodes[-1], turn)
            if not links[at]:
                break
            nodes.append(links[at])
        return nodes

    def visit(self) -> Iterator[int]:
        """All nodes, each after the one before it on its path."""
        yield 0
        waiting = [self.down[0]]
        while waiting:
            node = waiting.pop()
            if node:
                yield node
                waiting += [self.low[node], self.high[node], self.down[node]]


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard.

    ``side`` marks the last path of the shard before (-1) and the first one of the shard after (1).
    Nodes on them carry a ``node`` key and hold this shard's part only; a node that the shard before
    has as well is counted there as a child and with the words it costs once."""
    rows = rows.sort_values("path", ignore_index=True)
    bounds = np.concatenate([[0], np.cumsum([len(p) // DIGEST for p in rows["path"]])])
    digests = np.frombuffer(b"".join(rows["path"]), dtype=f"S{DIGEST}")
    numbers = np.unique(digests, return_inverse=True)[1].tolist() if len(digests) else []
    turns = [numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    own, tree, last = np.flatnonzero(rows["side"] == 0), TurnTree(), {}
    for i in medians(len(own)):
        last[own[i]] = tree.insert(turns[own[i]], list(rows["words"][own[i]]))

    size = len(tree.turn)
    n_convs, first, ends = [0] * size, [None] * size, [None] * size
    for i, node in last.items():
        n_convs[node], first[node], ends[node] = int(rows["n_convs"][i]), int(rows["conv_id"][i]), rows["ends"][i]
    keys, earlier, goes_on = {}, set(), set()
    for i in np.flatnonzero(rows["side"] != 0):
        shared, key = tree.follow(turns[i]), hashlib.blake2b(digest_size=DIGEST)
        for depth, node in enumerate(shared):
            if depth:
                key.update(rows["path"][i][(depth - 1) * DIGEST:depth * DIGEST])
            keys[node] = key.digest()
        if rows["side"][i] < 0:
            earlier.update(shared)
        elif len(turns[i]) >= len(shared):
            goes_on.add(shared[-1])

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    order = list(tree.visit())
    for node in reversed(order):
        new = node not in earlier
        leaves[node] += not tree.down[node] and node not in goes_on
        saved[node] += (n_convs[node] - new) * tree.words[node]
        if node:
            up = tree.parent[node]
            n_convs[up] += n_convs[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    out = [(keys.get(node), keys.get(tree.parent[node]), tree.depth[node], first[node],
            None if not node or tree.parent[node] in keys else first[tree.parent[node]],
            n_convs[node], children[node], leaves[node], saved[node], ends[node]) for node in order]
    names = [column.split()[0] for column in NODES.split(", ")]
    return pd.DataFrame(out, columns=names).astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (a node), the root without turns included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ids
    that have no turns. A conversation is read in the order of ``turn``, null first, then of ``role``;
    a null role or text counts as empty and repeated turns count as often as they occur. Rows without
    ``conv_id`` are left out, further columns are not read, and an empty table gives no rows.

    ``conv_id`` is the smallest id that begins so and names the node together with ``depth``;
    ``parent_conv_id`` is that of the node one turn up. ``n_convs`` counts the conversations,
    ``n_children`` the different next turns and ``n_leaves`` the nodes below without a next turn.
    ``saved_tokens`` is the number of words that reading each node once saves, here and below.
    ``ends_sha256`` is the digest of the ids that end here, ascending and joined by commas.

    The text of a turn may have any length. A task holds one conversation's digests (16 bytes a turn) and
    a shard of about ``shard_turns`` turns."""
    paths = stored(conversation_paths(turns, conversations), "conversation_paths")
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = stored(paths.repartitionByRange(1 + size // shard_turns, "path").sortWithinPartitions("path", "conv_id")
                    .mapInArrow(distinct_paths, PATHS), "conversation_shards")
    # The outermost paths of each shard, one row a shard, tell its neighbours what they have in common.
    by_shard = Window.orderBy("shard")
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "shard", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after"))
    marks = edges.select("shard", F.explode(F.array(F.struct(F.col("before").alias("path"), F.lit(-1).alias("side")),
                                                    F.struct(F.col("after").alias("path"), F.lit(1).alias("side")))).alias("m"))
    rows = shards.withColumn("side", F.lit(0)).unionByName(
        marks.select("shard", "m.path", "m.side").where("path is not null"), True)
    nodes = stored(rows.groupBy("shard").applyInPandas(shard_nodes, NODES), "trie_nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (nodes.where("node is not null").groupBy("node", "parent", "depth")
              .agg(F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"), *sums,
                   F.max("ends").alias("ends")))
    merged = stored(merged, "trie_boundaries")  # at most two paths a shard
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    return (nodes.where("node is null").unionByName(merged).join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
