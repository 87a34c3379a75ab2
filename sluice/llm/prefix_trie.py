"""Prefix trie of conversations: which openings they share, and how much text sharing them saves.

A turn's id is a digest of fixed width, so a conversation is a byte string and
every prefix of whole turns ends at a multiple of that width.  Conversations
are sorted by these strings and cut into shards.  Each shard is an adaptive
radix tree; only byte depths at which a turn ends become nodes of the trie.
Neighbouring shards can have only the nodes on their common edge in common;
these carry partial sums, which are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import broadcast_if_small, cut_lineage
from sluice.llm.radix_tree import Node, RadixTree, shared_length

#: Bytes of a turn's id.
WIDTH = 16
#: Turns in one radix tree, on average.
TREE_TURNS = 200_000
OUTPUT_ROWS = 10_000

NO_MEMBERS = hashlib.sha256().hexdigest()

_PARTS = "node binary, parent_node binary, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string"
_SCHEMA = pa.schema(
    [("node", pa.binary()), ("parent_node", pa.binary()), ("shard", pa.int32())]
    + [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.string()), ("ends_sha256", pa.string())]
)


class Ending(NamedTuple):
    """The conversations that consist of one key: the key, their ids in ascending order, and the length of each turn's text."""

    key: bytes
    ids: list[int]
    chars: list[int]


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of (role, text), from a table with one row per turn.

    Turns are in order of ``turn``, null first, and in order of role and text
    where that is equal.  A null role or text becomes empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))


def _turn_id(turn: Column) -> Column:
    """Hex digits of a turn's id; the role's length keeps role and text apart."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over ``conversations`` (``conv_id``, ``turns`` as an array of (role, text)).

    A node is a sequence of turns that at least one conversation, its member,
    starts with; the root is the empty sequence.  Returns per node:

    - ``conv_id``: its smallest member, which with ``depth``, the number of turns, names the node
    - ``parent_conv_id``: the same of the node one turn shorter, null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: members, nodes one turn longer, and childless nodes in its subtree
    - ``saved_tokens``: characters saved by storing every text in its subtree once instead of once per member
    - ``ends_sha256``: SHA-256 of the comma-joined ids of the members that end here, in ascending order

    A subtree includes its top.  A null array counts as a conversation without
    turns, a null role or text as an empty one; rows without a ``conv_id`` are
    left out.  No conversations give no nodes, not even a root.
    """
    key = F.unhex(F.array_join(F.transform("turns", _turn_id), "")).alias("key")
    chars = F.transform("turns", lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0))).alias("chars")
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)).alias("turns")
    paths = cut_lineage(conversations.filter("conv_id is not null").select("conv_id", turns).select("conv_id", key, chars))
    total = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    order = [F.desc("key"), F.asc("conv_id")]
    dealt = paths.repartitionByRange(-(-total // TREE_TURNS) or 1, *order).sortWithinPartitions(*order)
    shards = cut_lineage(dealt.withColumn("shard", F.spark_partition_id()))
    parts = cut_lineage(shards.mapInArrow(_shard_nodes(_edges(shards)), _PARTS))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    on_edges = parts.filter("node is not null")
    merged = on_edges.groupBy("node", "parent_node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    in_order = on_edges.filter("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = in_order.mapInArrow(_joined_digests, "node binary, ends_sha256 string")
    merged = merged.join(digests, "node", "left").fillna(NO_MEMBERS, ["ends_sha256"])
    merged = cut_lineage(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))

    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent"))
    below_edges = parts.filter("node is null and parent_node is not null").select("parent_node", *columns).union(merged.select("parent_node", *columns))
    linked = below_edges.join(broadcast_if_small(parents), "parent_node", "left").withColumn("parent_conv_id", F.col("parent"))
    return parts.filter("node is null and parent_node is null").select(columns).union(linked.select(columns))


def _edges(shards: DataFrame) -> dict[int, tuple[bytes | None, bytes | None]]:
    """For each shard, the turns that it has in common with the shard before and the one after; None where there is none."""
    ends = shards.groupBy("shard").agg(F.max("key").alias("first"), F.min("key").alias("last")).orderBy("shard").collect()  # two keys a shard
    common = [left.last[: shared_length(left.last, right.first) // WIDTH * WIDTH] for left, right in pairwise(ends)]
    return {row.shard: (before, after) for row, before, after in zip(ends, [None, *common], [*common, None], strict=False)}


def _shard_nodes(edges: dict[int, tuple[bytes | None, bytes | None]]):
    """The task that builds one shard's tree and returns its nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, shard = RadixTree(), None
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("key", "conv_id", "chars", "shard")), strict=True))
        for key, copies in groupby(rows, itemgetter(0)):
            _, ids, chars, shards = zip(*copies, strict=True)
            tree.insert(key, Ending(key, list(ids), chars[0]))
            shard = shards[0]
        if shard is None:
            return
        found = trie_nodes(tree, shard, *edges[shard])
        while part := list(islice(found, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)

    return run


class _Subtree:
    """Figures of everything below and at a tree node; ``tops`` counts trie nodes that have no parent in it."""

    __slots__ = ("leaves", "least", "members", "saved", "some", "tops")

    def __init__(self) -> None:
        self.members = self.tops = self.leaves = self.saved = 0
        self.least: int | None = None
        self.some: Ending | None = None

    def add(self, members: int, least: int, some: Ending, tops: int = 0, leaves: int = 0, saved: int = 0) -> None:
        self.members, self.tops, self.leaves, self.saved = self.members + members, self.tops + tops, self.leaves + leaves, self.saved + saved
        self.least, self.some = least if self.least is None else min(self.least, least), some


def trie_nodes(tree: RadixTree, shard: int, before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """The trie's nodes in one shard's tree, as rows of the parts table.

    A node on the edge to another shard has its digest as ``node``.  What counts
    once for all members (the node as a child, as a leaf, and its text that
    must be stored) counts in the first shard that holds it.
    """

    def seen(prefix: bytes) -> bool:
        return before is not None and before.startswith(prefix)

    def shared(prefix: bytes) -> bytes | None:
        return hashlib.sha256(prefix).digest() if seen(prefix) or (after is not None and after.startswith(prefix)) else None

    nodes = list(tree.walk())
    subtrees = [_Subtree() for _ in nodes]
    figures: list[list[tuple[int, int, int]]] = []  # of each tree node's trie nodes, the shortest last
    for (node, parent, length), own in zip(reversed(nodes), reversed(subtrees), strict=True):
        if node.value is not None:
            own.add(len(node.value.ids), node.value.ids[0], node.value)
            own.leaves += own.leaves == 0 and not seen(node.value.key)
        figures.append([])
        for depth in reversed(_depths(node, length)):
            new = not seen(own.some.key[: depth * WIDTH])
            own.saved += (own.members - new) * (own.some.chars[depth - 1] if depth else 0)
            figures[-1].append((own.tops, own.leaves, own.saved))
            own.tops = int(new)
        if parent >= 0:
            subtrees[parent].add(own.members, own.least, own.some, own.tops, own.leaves, own.saved)

    nearest: list[tuple[bytes | None, int | None]] = []  # the last trie node at or above each tree node
    for (node, parent, length), own, found in zip(nodes, subtrees, reversed(figures), strict=True):
        above = nearest[parent] if parent >= 0 else (None, None)
        for depth, (children, leaves, saved) in zip(_depths(node, length), reversed(found), strict=True):
            name, ends, digest = shared(own.some.key[: depth * WIDTH]), None, NO_MEMBERS
            if node.value is not None and depth * WIDTH == length:
                ends = ",".join(map(str, node.value.ids))
                ends, digest = (ends, None) if name else (None, hashlib.sha256(ends.encode()).hexdigest())
            yield name, above[0], shard, own.least, depth, None if above[0] else above[1], own.members, children, leaves, saved, ends, digest
            above = name, own.least
        nearest.append(above)


def _depths(node: Node, length: int) -> range:
    """The numbers of turns that end within a tree node's own path; none at all for the root."""
    return range((length - len(node.path)) // WIDTH + 1 if length else 0, length // WIDTH + 1)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, joined by commas in the order they come, one list in memory at a time."""
    rows = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True))
    for node, parts in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, ends in parts:
            digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
