"""Exact top-k inner-product search with M-trees.

One more coordinate makes all vectors of a tree equally long; then the largest
inner product is the smallest distance, and a metric tree finds it.  A tree's
pages hold entries with a covering radius and their distance to the page's own
centre.  A search opens the page with the lowest possible distance first, and
the stored distances rule out most entries before anything is computed.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.vector_blocks import numbered_rows, vector_blocks, with_every_block

#: Steps that one unit of a component is divided into.
LEVELS = 256
#: Every so many-th id is a query.
QUERY_STEP = 50
TREE_ROWS, QUERY_ROWS = 8192, 512
#: Entries of a page.
PAGE = 128

#: Products of components below this add up exactly as doubles.
_EXACT = 2.0**53


def quantised(matrix: np.ndarray) -> np.ndarray:
    """floor(256 x) of every component, as 64-bit integers."""
    return np.floor(LEVELS * matrix.astype(float)).astype(np.int64)


class Page:
    """Entries of one node: positions of their centres, covering radii, distances to the page's centre, and child pages."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray, from_parent: np.ndarray, children: list[Page] | None):
        self.centres, self.radii, self.from_parent, self.children = centres, radii, from_parent, children


class MTree:
    """Paged metric tree over the quantised vectors of one block."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, vectors = ids, quantised(matrix)
        self.exact = np.abs(vectors).max(initial=0).astype(float) ** 2 * vectors.shape[1] < _EXACT
        self.vectors = vectors.astype(float) if self.exact else vectors
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.longest = squares.max(initial=0)
        self.lifted = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.root = self._page(np.arange(len(ids)), np.zeros(self.lifted.shape[1]))[0]

    def _page(self, members: np.ndarray, parent: np.ndarray) -> tuple[Page, float]:
        """The page for some vectors and its covering radius around ``parent``."""
        far = np.linalg.norm(self.lifted[members] - parent, axis=1)
        if len(members) <= PAGE:
            return Page(members, np.zeros(len(members)), far, None), far.max(initial=0)
        centres = members[np.linspace(0, len(members) - 1, -(-len(members) // (PAGE // 2))).astype(int)[:PAGE]]
        cosines = self.lifted[members] @ self.lifted[centres].T - (self.lifted[centres] ** 2).sum(axis=1) / 2
        nearest = cosines.argmax(axis=1)
        groups = [members[nearest == number] for number in range(len(centres))]
        if max(map(len, groups)) == len(members):  # equal vectors
            groups = np.array_split(members, len(centres))
        held = [(centre, *self._page(group, self.lifted[centre])) for centre, group in zip(centres, groups, strict=True) if len(group)]
        centres, pages, radii = zip(*held, strict=True)
        centres = np.array(centres)
        return Page(centres, np.array(radii), np.linalg.norm(self.lifted[centres] - parent, axis=1), list(pages)), far.max(initial=0)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest (score, id) of vectors other than ``own_id``; ties go to smaller ids."""
        query = query.astype(float) if self.exact and np.abs(query).max(initial=0) ** 2 * len(query) < _EXACT else query
        length = float((query.astype(float) ** 2).sum())
        lifted = np.append(query.astype(float), 0.0)
        slack = 1e-6 * (1 + np.sqrt(length + self.longest))
        best: list[tuple[int, int]] = []
        limit = np.inf
        waiting = [(0.0, 0, np.sqrt(length), self.root)]
        opened = 0
        while waiting:
            nearest, _, from_centre, page = heapq.heappop(waiting)
            if nearest > limit:
                break
            possible = np.flatnonzero(np.abs(from_centre - page.from_parent) - page.radii <= limit)
            entries = page.centres[possible]
            if page.children is None:
                scores = (self.vectors[entries] @ query).astype(np.int64)
                if len(best) == k:
                    entries, scores = entries[scores >= best[-1][0]], scores[scores >= best[-1][0]]
                if len(scores) > k + 1:
                    likely = scores >= np.partition(scores, -(k + 1))[-(k + 1)]
                    entries, scores = entries[likely], scores[likely]
                best += [(score, number) for score, number in zip(scores.tolist(), self.ids[entries].tolist(), strict=True) if number != own_id]
                best = sorted(best, key=lambda found: (-found[0], found[1]))[:k]
                if len(best) == k:
                    limit = np.sqrt(max(0.0, length + self.longest - 2.0 * best[-1][0])) + slack
                continue
            away = np.linalg.norm(self.lifted[entries] - lifted, axis=1)
            lower = away - page.radii[possible]
            for entry in np.flatnonzero(lower <= limit).tolist():
                opened += 1
                heapq.heappush(waiting, (max(0.0, lower[entry]), opened, away[entry], page.children[possible[entry]]))
        return best


def top_inner_products(embeddings: DataFrame, k: int = 5, query_step: int = QUERY_STEP) -> DataFrame:
    """For every row whose ``vec_id`` is divisible by ``query_step``, the ``k`` other rows of highest inner product.

    Scores are integer inner products of the vectors in steps of 1/256, rounded
    down.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties
    go to the smaller ``vec_id``.  Only vectors of equal length are compared.
    Those that are null or hold a null or non-finite number take no part.  Every
    row is a vector of its own, also where several share an id.  Other columns
    are not read.

    Every block of queries meets the tree of every block of vectors once and
    keeps ``k`` rows a query, before the best of all trees are ranked.
    """
    vectors = numbered_rows(embeddings)
    trees = vector_blocks(vectors, TREE_ROWS, MTree)
    queries = vector_blocks(vectors.filter(F.col("vec_id") % query_step == 0), QUERY_ROWS, lambda rows, matrix: (rows, quantised(matrix)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                tree, (rows, asked) = pickle.loads(left.as_py()), pickle.loads(right.as_py())
                found = [(own, row, score) for own, query in zip(rows.tolist(), asked, strict=True) for score, row in tree.search(own, query, k)]
                columns = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["query_row", "row", "score"])

    found = with_every_block(trees, queries).mapInArrow(run, "query_row long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "row"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    ids = vectors.select("row", "vec_id")
    return best.join(ids, "row").join(ids.toDF("query_row", "query_id"), "query_row").select("query_id", "rank", "vec_id", "score")
