"""Near-duplicate vectors by dual traversal of cover trees.

Unit vectors of one block form a cover tree: nested levels whose covering
radii halve.  Two trees are walked together, level by level.  A pair of nodes
is dropped once its centres are too far apart for any link, and accepted as a
whole once they are so close that all vectors below must be linked, so dense
groups of copies cost no more than their nodes.  Remaining pairs of single
vectors are compared exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage
from sluice.llm.components import connected_components
from sluice.llm.vector_blocks import numbered_rows, vector_blocks, with_every_block

MIN_COSINE = 0.9
#: Vectors in one tree, and the covering radii of its levels below the root.
TREE_ROWS = 8192
RADII = (0.5, 0.25, 0.125, 0.0625)

_ROWS_AT_ONCE = 1024
_PAIRS_AT_ONCE = 200_000
_SLACK = 1e-9


class CoverTree:
    """Unit vectors in tree order; every level splits them into runs with a centre (their first) and a radius."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        matrix = matrix.astype(float)
        largest = np.abs(matrix).max(axis=1, initial=0)
        some = largest > 0
        matrix = matrix[some] / largest[some, None]
        self.points, self.ids = matrix / np.linalg.norm(matrix, axis=1, keepdims=True), ids[some]
        self.starts: list[np.ndarray] = []
        self.radii: list[np.ndarray] = []
        starts, count = np.zeros(min(1, len(self.ids)), np.int64), len(self.ids)
        for radius in RADII:
            parts = [starts[:0]]
            sizes = np.diff(np.append(starts, count))
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                run = slice(start, start + size)
                centre = _cover(self.points[run], radius)
                order = np.lexsort((np.arange(size) != centre, centre))
                self.points[run], self.ids[run] = self.points[run][order], self.ids[run][order]
                parts.append(start + np.flatnonzero(np.diff(centre[order], prepend=-1)))
            starts = np.sort(np.concatenate([starts[sizes == 1], *parts]))
            centres = np.repeat(starts, np.diff(np.append(starts, count)))
            far = np.linalg.norm(self.points - self.points[centres], axis=1)
            self.starts.append(starts)
            self.radii.append(np.maximum.reduceat(far, starts) if count else far)
        self.starts.append(np.arange(count))
        self.radii.append(np.zeros(count))

    def ends(self, level: int) -> np.ndarray:
        return np.append(self.starts[level][1:], len(self.ids))


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the position of its centre: points are centres unless an earlier centre covers them."""
    near, centre, centres = 1 - radius**2 / 2, np.full(len(points), -1), np.zeros(0, np.int64)
    for first in range(0, len(points), _ROWS_AT_ONCE):
        rows = np.arange(first, min(len(points), first + _ROWS_AT_ONCE))
        if len(centres):
            cosines = points[rows] @ points[centres].T
            best = cosines.argmax(axis=1)
            covered = cosines[np.arange(len(rows)), best] >= near
            centre[rows[covered]] = centres[best[covered]]
            rows = rows[~covered]
        cosines = points[rows] @ points[rows].T >= near
        waiting = np.ones(len(rows), bool)
        for row in range(len(rows)):
            if waiting[row]:
                reached = cosines[row] & waiting
                reached[row] = True
                centre[rows[reached]] = rows[row]
                waiting &= ~reached
        centres = np.flatnonzero(centre[: first + _ROWS_AT_ONCE] == np.arange(min(len(points), first + _ROWS_AT_ONCE)))
    return centre


def linked_vectors(left: CoverTree, right: CoverTree, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of linked vectors, how many links each has between the trees, and the smallest id each is connected to."""
    reach = np.sqrt(2 - 2 * min_cosine)
    trees = (left,) if same else (left, right)
    base = 0 if same else len(left.ids)
    count = sum(len(tree.ids) for tree in trees)
    links, chained, bridges = np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64), [np.zeros((2, 0), np.int64)]

    def accept(level: int, a: np.ndarray, b: np.ndarray) -> None:
        from_a, to_a = left.starts[level][a], left.ends(level)[a]
        from_b, to_b = base + right.starts[level][b], base + right.ends(level)[b]
        itself = (a == b) & same
        for start, end, others in ((from_a, to_a, to_b - from_b - itself), (from_b[~itself], to_b[~itself], (to_a - from_a)[~itself])):
            np.add.at(links, start, others)
            np.add.at(links, end, -others)
            np.add.at(chained, start, 1)
            np.add.at(chained, end - 1, -1)
        bridges.append(np.stack([from_a, from_b]))

    waiting = [(0, a, b) for a, b in _top_pairs(left, right, same, reach)]
    while waiting:
        level, a, b = waiting.pop()
        cosines = np.einsum("ij,ij->i", left.points[left.starts[level][a]], right.points[right.starts[level][b]])
        if level == len(RADII):
            linked = (cosines >= min_cosine) & ~((a == b) & same)
            accept(level, a[linked], b[linked])
            continue
        apart, radii = np.sqrt(np.maximum(0, 2 - 2 * cosines)), left.radii[level][a] + right.radii[level][b]
        whole = apart + radii <= reach - _SLACK
        accept(level, a[whole], b[whole])
        open_pairs = ~whole & (apart <= radii + reach + _SLACK)
        waiting += [(level + 1, *pair) for pair in _child_pairs(left, right, level, a[open_pairs], b[open_pairs], same)]
    run = np.cumsum(np.append(True, np.cumsum(chained)[: count - 1] == 0))[:count] - 1
    ids = np.concatenate([tree.ids for tree in trees])
    smallest = np.full(run[-1] + 1 if count else 0, np.iinfo(np.int64).max)
    np.minimum.at(smallest, run, ids)
    one, two = run[np.concatenate(bridges, axis=1)]
    while len(one):
        least = np.minimum(smallest[one], smallest[two])
        if (least == smallest[one]).all() and (least == smallest[two]).all():
            break
        np.minimum.at(smallest, one, least)
        np.minimum.at(smallest, two, least)
    links = np.cumsum(links)[:count]
    linked = np.flatnonzero(links)
    return ids[linked], links[linked], smallest[run[linked]]


def _top_pairs(left: CoverTree, right: CoverTree, same: bool, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of first-level nodes that may hold a link, found block by block with the radii of the widest nodes."""
    by_radius = [np.argsort(tree.radii[0], kind="stable") for tree in (left, right)]
    for first in range(0, len(by_radius[0]), _ROWS_AT_ONCE):
        a = by_radius[0][first : first + _ROWS_AT_ONCE]
        for second in range(first if same else 0, len(by_radius[1]), _ROWS_AT_ONCE):
            b = by_radius[1][second : second + _ROWS_AT_ONCE]
            bound = reach + left.radii[0][a[-1]] + right.radii[0][b[-1]] + _SLACK
            near = left.points[left.starts[0][a]] @ right.points[right.starts[0][b]].T >= 1 - bound**2 / 2
            rows, columns = np.nonzero(np.triu(near) if same and first == second else near)
            for part in range(0, len(rows), _PAIRS_AT_ONCE):
                yield a[rows[part : part + _PAIRS_AT_ONCE]], b[columns[part : part + _PAIRS_AT_ONCE]]


def _child_pairs(left: CoverTree, right: CoverTree, level: int, a: np.ndarray, b: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of the children of each pair of nodes, in runs of bounded size; a node with itself gives each pair once."""
    first_a, first_b = (np.searchsorted(tree.starts[level + 1], tree.starts[level][nodes]) for tree, nodes in ((left, a), (right, b)))
    size_a, size_b = (np.searchsorted(tree.starts[level + 1], tree.ends(level)[nodes]) - first for tree, nodes, first in ((left, a, first_a), (right, b, first_b)))
    ends = np.cumsum(size_a * size_b)
    total = int(ends[-1]) if len(ends) else 0
    for start in range(0, total, _PAIRS_AT_ONCE):
        numbers = np.arange(start, min(total, start + _PAIRS_AT_ONCE))
        pair = np.searchsorted(ends, numbers, side="right")
        within = numbers - (ends - size_a * size_b)[pair]
        child_a, child_b = first_a[pair] + within // size_b[pair], first_b[pair] + within % size_b[pair]
        once = ~((a == b)[pair] & same & (child_a > child_b))
        yield child_a[once], child_b[once]


def vector_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between all vectors with a cosine of ``min_cosine`` or more, and the groups they form.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``, true for
    the first vector of its group.  Only vectors of equal length can link; those
    that are null, zero, or hold null or non-finite numbers link with nothing.
    Every row is a vector of its own, also where several share an id.  Other
    columns are not read.

    Every two blocks of vectors meet once.  A block pair gives one row per
    linked vector, with its number of links and one link towards its group, so
    a group of copies never becomes a list of pairs.
    """
    vectors = numbered_rows(embeddings)
    blocks = vector_blocks(vectors, TREE_ROWS, CoverTree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other, left, right in zip(batch["left_block"], batch["right_block"], batch["left"], batch["right"], strict=True):
                found = linked_vectors(pickle.loads(left.as_py()), pickle.loads(right.as_py()), one == other, min_cosine)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["row", "links", "nearest"])

    linked = cut_lineage(with_every_block(blocks, blocks, once=True).mapInArrow(run, "row long, links long, nearest long"))
    links = linked.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select(F.col("row").alias("a"), F.col("nearest").alias("b"))).toDF("row", "first")
    ids = vectors.select("row", "vec_id")
    grouped = groups.join(ids.toDF("first", "component_id"), "first")
    rows = ids.join(links, "row", "left").join(grouped, "row", "left")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("first").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.coalesce("first", "row") == F.col("row")).alias("kept"),
    )
