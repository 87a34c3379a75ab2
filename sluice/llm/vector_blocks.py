"""Vectors gathered into blocks of bounded size, and joins of every block with every other.

Comparing all vectors with all others needs each two blocks together once.
Rows are packed into arrays where they are, so a block travels as a few large
values, and pairs of blocks are dealt to tasks by both block numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import broadcast_if_small, cut_lineage

PACK_ROWS = 1024
#: Tasks that pairs of blocks are dealt to at most.
PAIR_TASKS = 4096


def numbered_rows(embeddings: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and ``embedding`` of every row, where ``row`` is unique and ascends with ``vec_id``."""
    order = ["vec_id", F.xxhash64("embedding")]
    dealt = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(dealt.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding"))


def vector_blocks(vectors: DataFrame, rows: int, build: Callable[[np.ndarray, np.ndarray], Any]) -> DataFrame:
    """Blocks of about ``rows`` vectors of one length each: ``length``, ``blocks`` (their number for that length), ``block`` and ``content``.

    ``content`` is the pickled result of ``build(row numbers, matrix)``.  Vectors that
    are null or empty, or hold a null or non-finite number, are in no block.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PACK_ROWS):
                ids, column = (values.slice(first, PACK_ROWS) for values in (batch["row"], batch["embedding"]))
                lengths = np.array([-1 if size is None else size for size in column.value_lengths().to_pylist()])
                for length in np.unique(lengths[lengths > 0]).tolist():
                    chosen = pa.array(lengths == length)
                    matrix = column.filter(chosen).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                    valid = np.isfinite(matrix).all(axis=1)
                    content = pickle.dumps((ids.filter(chosen).to_numpy()[valid], matrix[valid]))
                    yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "vectors": [int(valid.sum())], "content": [content]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, contents in enumerate(batch["contents"]):
                parts = [pickle.loads(content.as_py()) for content in contents]
                ids, matrix = (np.concatenate(arrays) for arrays in zip(*parts, strict=True))
                order = np.argsort(ids, kind="stable")
                place = [batch[name].slice(row, 1) for name in ("length", "blocks", "block")]
                yield pa.RecordBatch.from_arrays([*place, pa.array([pickle.dumps(build(ids[order], matrix[order]))])], ["length", "blocks", "block", "content"])

    packs = cut_lineage(vectors.select("row", "embedding").mapInArrow(pack, "length int, vectors long, content binary").filter("vectors > 0"))
    counts = cut_lineage(packs.groupBy("length").agg(F.ceil(F.sum("vectors") / rows).cast("int").alias("blocks")))
    dealt = packs.join(broadcast_if_small(counts), "length").withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    gathered = dealt.groupBy("length", "blocks", "block").agg(F.collect_list("content").alias("contents"))
    return cut_lineage(gathered.mapInArrow(gather, "length int, blocks int, block int, content binary"))


def with_every_block(left: DataFrame, right: DataFrame, once: bool = False) -> DataFrame:
    """``left_block``, ``left``, ``right_block`` and ``right`` for each pair of blocks of equal length; with ``once``, only where left <= right."""
    counts = [cut_lineage(side.select("length", F.col("blocks").alias("others")).distinct()) for side in (left, right)]
    each_left = left.join(broadcast_if_small(counts[1]), "length").select("length", F.col("block").alias("left_block"), F.col("content").alias("left"), "others")
    each_right = right.join(broadcast_if_small(counts[0]), "length").select("length", F.col("block").alias("right_block"), F.col("content").alias("right"), "others")
    first = F.col("left_block") if once else F.lit(0)
    last = F.col("right_block") if once else F.col("others") - 1
    each_left = each_left.withColumn("right_block", F.explode(F.sequence(first, F.col("others") - 1))).drop("others")
    each_right = each_right.withColumn("left_block", F.explode(F.sequence(F.lit(0), last))).drop("others")
    pairs = counts[0].join(counts[1].toDF("length", "more"), "length").agg(F.sum(F.col("others").cast("long") * F.col("more"))).first()[0] or 1
    keys = ["length", "left_block", "right_block"]
    tasks = min(pairs, PAIR_TASKS)
    return each_left.repartition(tasks, *keys).join(each_right.repartition(tasks, *keys), keys)
