"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents with one fingerprint are one entry.  Fingerprints at most ``radius``
bits apart agree in two of ``radius + 2`` blocks of bits at least, so each
pair of blocks deals the fingerprints into shards, and every link lies within
a shard.  A shard's fingerprints form a BK-tree, whose children are keyed by
their Hamming distance to the parent; a search follows only the edges within
the radius of the query's own distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluice.checkpoints import cut_lineage
from sluice.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Fingerprints in one tree; larger shards are cut into slices, and every two slices share a tree.
TREE_SIZE = 1024
#: Stands for a null id, so that it comes after all others.
LAST_ID = (1 << 63) - 1
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, words_per_shingle: int) -> int:
    """Fingerprint of a whole text: bit by bit, the majority of its word shingles' XXH64 hashes.

    A-Z count as lower case and words end at ASCII white space.  A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    counts, shingles, digest = np.zeros(BITS, np.int64), len(words) - width + 1, xxhash.xxh64_intdigest
    for first in range(0, shingles, SHINGLES_AT_ONCE):
        last = min(shingles, first + SHINGLES_AT_ONCE)
        spans = zip(starts[first:last].tolist(), ends[first + width - 1 : last + width - 1].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", last - first)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > shingles, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """All columns but ``text``, and the ``fingerprint`` (as a signed 64-bit number), of every row."""
    others = documents.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(text.as_py(), words_per_shingle) for text in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    names = others.columns
    return documents.mapInArrow(run, StructType([*others.schema, StructField("fingerprint", LongType())]))


class BKTree:
    """Burkhard-Keller tree over distinct fingerprints, each child keyed by its distance to the parent."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.children: list[list[tuple[int, int]]] = [[] for _ in prints]
        waiting = [np.arange(len(prints))]
        while waiting:
            node, *others = waiting.pop()
            others = np.array(others, np.int64)
            distances = np.bitwise_count(prints[others] ^ prints[node])
            for distance in np.unique(distances).tolist():
                group = others[distances == distance]
                self.children[node].append((distance, int(group[0])))
                waiting.append(group)

    def near_any(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Which of the tree's fingerprints lie within ``radius`` bits of any query."""
        near = np.zeros(len(self.prints), bool)
        waiting = [(0, queries)]
        while waiting:
            node, asking = waiting.pop()
            distances = np.bitwise_count(asking ^ self.prints[node]).astype(np.int64)
            near[node] = distances.min() <= radius
            for edge, child in self.children[node]:
                if len(following := asking[np.abs(distances - edge) <= radius]):
                    waiting.append((child, following))
        return near


def linked_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a shard, the position of the first one that links of up to ``radius`` bits lead to."""
    if len(prints) == 2:
        return np.array([0, int(np.bitwise_count(prints[0] ^ prints[1]) > radius)])
    tree = BKTree(prints)
    first = np.full(len(prints), -1)
    for start in range(len(prints)):
        reached = np.array([start]) if first[start] < 0 else np.array([], np.int64)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(tree.near_any(prints[reached], radius) & (first < 0))
    return first


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hexadecimal digits) and
    ``component_id`` (the smallest ``doc_id`` of the group, null only if all
    are) for every row.  Null texts count as empty; texts without words share
    fingerprint 0, which links like any other.  Other columns are not read.
    """
    prints = cut_lineage(fingerprints(documents.select("doc_id", "text"), words_per_shingle))
    named = _first_of_groups(prints, F.col("doc_id"), radius).select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """Exactly one row, unchanged, of every group of near copies: one with the smallest ``doc_id``, null ids last.

    Rows are told apart by their id and a hash of all their columns, so ids may
    be null or repeated; of rows equal in every column one stays.
    """
    number = F.coalesce("doc_id", F.lit(LAST_ID)).alias("number")
    content = F.xxhash64("text", F.struct("*")).alias("content")
    prints = cut_lineage(fingerprints(documents.select(number, content, "text"), words_per_shingle))
    kept = _first_of_groups(prints, F.struct("number", "content"), radius).select("first.*").distinct()
    rows = documents.select(F.struct("*").alias("row"), number, content)
    return rows.join(kept, ["number", "content"], "left_semi").dropDuplicates(["number", "content"]).select("row.*")


def _first_of_groups(prints: DataFrame, key: Column, radius: int) -> DataFrame:
    """Every distinct ``fingerprint`` with the smallest key of its group as ``first``.

    Fingerprints themselves are the nodes that are linked, whatever the keys.
    Copies are gathered before any search, shards larger than a tree are cut
    into slices, and a shard yields one link per fingerprint, not all pairs.
    """
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("own")))
    components = connected_components(_shard_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    linked = cut_lineage(distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("own").alias("group_first"))
    grouped = linked.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "group_first")
    return cut_lineage(distinct.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "own").alias("first")))


def _shard_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes whose fingerprints are within the radius of each other."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [one | two for one, two in combinations(masks, 2)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    shards = F.array(*(F.struct(F.lit(number).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for number, mask in enumerate(signed)))
    dealt = distinct.select("node", "fingerprint", F.inline(shards))
    large = cut_lineage(dealt.groupBy("blocks", "bits").agg(F.ceil(F.count("*") / TREE_SIZE).alias("slices")).filter("slices > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slices", F.lit(1)) - 1))
    sliced = dealt.join(large, ["blocks", "bits"], "left").select("node", "fingerprint", "blocks", "bits", own.alias("own"), other.alias("other"))
    shard = ["blocks", "bits", "low", "high"]
    sliced = sliced.select("node", "fingerprint", "blocks", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, prints in _runs(batches, shard):
            first = linked_groups(prints, radius)
            if len(linked := np.flatnonzero(first != np.arange(len(first)))):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[first[linked]])], ["a", "b"])

    return sliced.repartition(*shard).sortWithinPartitions(*shard, "fingerprint").mapInArrow(run, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes and fingerprints of each run of two or more rows with equal keys, in rows sorted by them."""
    rest = np.empty((len(keys) + 2, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in (*keys, "node", "fingerprint")])
        rows = np.concatenate([rest, rows], axis=1)
        cuts = np.flatnonzero((rows[:-2, 1:] != rows[:-2, :-1]).any(axis=0)) + 1
        rest = rows[:, cuts[-1] :] if len(cuts) else rows
        yield from _large_runs(rows, np.append(0, cuts))
    yield from _large_runs(rest, np.array([0, rest.shape[1]]))


def _large_runs(rows: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for run in np.flatnonzero(np.diff(cuts) > 1):
        part = rows[-2:, cuts[run] : cuts[run + 1]]
        yield part[0], part[1].view(np.uint64)
