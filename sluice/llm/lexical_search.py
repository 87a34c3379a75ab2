"""Ranked lexical search over documents by Block-Max MaxScore.

Documents are indexed where they are read, in shards of bounded size.  A term's
postings lie in compressed blocks, each with the largest share of the term's
weight that any of its documents can get.  A query first scores the documents
of its essential terms, those without which no document can enter the best k.
The other terms only add to documents found so far, and a block is decompressed
only where its maximum could still lift one of them into the best k.  The best
of every shard are merged at the end.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage

#: Postings of one shard, about; a longer text makes a shard of its own.
SHARD_POSTINGS = 700_000
#: Documents in one compressed block of a term.
BLOCK = 128
#: Queries in one group, about; all groups are sent to every executor if they take up to so many bytes together.
GROUP_QUERIES, BROADCAST_BYTES = 2_000, 32_000_000
#: Tasks that larger sets of queries are copied to, about.
QUERY_TASKS = 4096
#: How strongly a document's length counts, in hundredths, and how soon repeats of a term stop to count.
LENGTH_SHARE, SATURATION, PRECISION = 75, 8, 1_000_000_000

# Letters A-Z become lower case, all other ASCII characters but digits and small letters become blanks.
_TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: runs of ASCII letters and digits and of any other non-ASCII character."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Corpus(NamedTuple):
    """Documents with at least one term, and all their terms."""

    documents: int
    terms: int

    def damping(self, lengths: Iterable[int]) -> np.ndarray:
        """How much documents of so many terms hold back repeats of a term, 100 for the mean length."""
        return np.array([100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // self.terms for length in lengths], np.int64)

    def weight(self, holders: int) -> int:
        """Weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def share(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """The part of a term's weight, in billionths of a thousand, for a document that holds it so many times."""
    return PRECISION * times // (1000 * times + SATURATION * damping)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Numbers below 2^35 in seven-bit groups, the last group of each marked, and where each begins."""
    sizes = 1 + sum((numbers >> shift > 0).astype(np.int64) for shift in (7, 14, 21, 28))
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for group in range(int(sizes.max(initial=0))):
        longer = sizes > group
        packed[starts[longer] + group] = numbers[longer] >> 7 * group & 127
    packed[starts + sizes - 1] |= 128
    return packed.tobytes(), starts


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    groups = np.frombuffer(packed, np.uint8)
    ends = np.flatnonzero(groups & 128)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(groups)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((groups & 127).astype(np.int64) << 7 * place, starts)


def _kth_best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


class Shard:
    """Inverted index over some documents.

    ``first_block[t]`` to ``first_block[t + 1]`` are the blocks of term t; each has
    a largest share, a first and last document, and its packed gaps and counts.
    """

    def __init__(self, ids: list[int | None], counts: list[Counter[bytes]], corpus: Corpus):
        numbers: dict[bytes, int] = defaultdict(count().__next__)  # a new term gets the next number
        held = np.fromiter(map(numbers.__getitem__, chain.from_iterable(counts)), np.int64)
        times = np.fromiter(chain.from_iterable(held_by.values() for held_by in counts), np.int64)
        documents = np.repeat(np.arange(len(counts)), list(map(len, counts)))
        self.damping = corpus.damping(map(Counter.total, counts))
        order = np.argsort(held, kind="stable")
        held, times, documents = held[order], times[order], documents[order]
        holders = np.bincount(held, minlength=len(numbers))
        within = np.arange(len(held)) - np.repeat(np.cumsum(holders) - holders, holders)
        starts = np.flatnonzero(within % BLOCK == 0)
        gaps = np.diff(documents, prepend=0)
        gaps[starts] = 0
        self.packed, at = pack_numbers(np.column_stack([gaps, times]).ravel())
        self.ids, self.terms, self.holders = ids, dict(numbers), holders
        self.first_block = np.append(0, np.cumsum(-(-holders // BLOCK)))
        self.block_start = np.append(at[2 * starts], len(self.packed))
        self.first, self.last = documents[starts], documents[np.append(starts[1:], len(held)) - 1]
        self.largest = np.maximum.reduceat(share(times, self.damping[documents]), starts)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks of one term, in ascending order, and their shares of the term's weight."""
        numbers = unpack_numbers(b"".join(self.packed[self.block_start[block] : self.block_start[block + 1]] for block in blocks.tolist()))
        gaps, times = numbers[::2], numbers[1::2]
        gaps[::BLOCK] = self.first[blocks] - np.append(0, self.last[blocks[:-1]])  # only a term's last block is not full
        documents = np.cumsum(gaps)
        return documents, share(times, self.damping[documents])

    def search(self, weights: dict[bytes, int], k: int, bar: int = 1) -> list[tuple[int, int]]:
        """(score, document) of all documents that may be among the ``k`` best with a score of ``bar`` or more, ties included."""
        lists = [(weight, range(self.first_block[number], self.first_block[number + 1])) for term, weight in weights.items() if weight > 0 and (number := self.terms.get(term)) is not None]
        lists = sorted(((weight * int(self.largest[blocks.start : blocks.stop].max()), weight, blocks) for weight, blocks in lists), key=lambda entry: -entry[0])
        rest = sum(bound for bound, _, _ in lists)
        scores = np.zeros(len(self.ids), np.int64)
        found: np.ndarray | None = None  # candidates, once no further document can reach the bar
        for bound, weight, blocks in lists:
            if found is None and rest < bar:
                found = np.flatnonzero(scores)
            rest -= bound
            if found is None:
                documents, shares = self.postings(np.arange(blocks.start, blocks.stop))
                scores[documents] += weight * shares
                bar = max(bar, _kth_best(scores[documents], k))
                continue
            found = found[scores[found] + bound + rest >= bar]
            place = np.searchsorted(self.last[blocks.start : blocks.stop], found)
            inside = place < len(blocks)
            inside[inside] = self.first[blocks.start + place[inside]] <= found[inside]
            most = np.zeros(len(found), np.int64)
            most[inside] = weight * self.largest[blocks.start + place[inside]]
            hopeful = scores[found] + most + rest >= bar
            found, wanted = found[hopeful], np.unique(place[hopeful & inside])
            if len(wanted):
                documents, shares = self.postings(blocks.start + wanted)
                scores[documents] += weight * shares
            bar = max(bar, _kth_best(scores[found], k))
        found = np.flatnonzero(scores) if found is None else found
        return [(score, document) for score, document in zip(scores[found].tolist(), found.tolist(), strict=True) if score >= bar]


def index_documents(documents: DataFrame) -> tuple[DataFrame, Corpus]:
    """Shards of an inverted index over ``doc_id`` and ``text`` as ``shard``, and the counts of the whole corpus."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(terms(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"documents": [sum(length > 0 for length in lengths)], "terms": [sum(lengths)]})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    totals = texts.select("text").mapInArrow(measure, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    corpus = Corpus(*(total or 0 for total in totals))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, postings = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if held := Counter(terms(text.as_py())):
                    ids.append(doc_id.as_py())
                    counts.append(held)
                    postings += len(held)
                if postings >= SHARD_POSTINGS:
                    yield pa.RecordBatch.from_pydict({"shard": [pickle.dumps(Shard(ids, counts, corpus))]})
                    ids, counts, postings = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict({"shard": [pickle.dumps(Shard(ids, counts, corpus))]})

    return cut_lineage(texts.mapInArrow(build, "shard binary")), corpus


def _query_groups(queries: DataFrame) -> tuple[DataFrame, int]:
    """Queries gathered as (``part``, ``queries``), a pickled dict of item and term counts, and the number of groups."""
    texts = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    count = -(-texts.count() // GROUP_QUERIES) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch["part"].to_pylist(), batch["rows"], strict=True):
                items: dict[int | None, Counter[bytes]] = {}
                for row in rows.as_py():
                    items.setdefault(row["item_id"], Counter()).update(terms(row["text"]))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "queries": [pickle.dumps(items)]})

    part = F.pmod(F.xxhash64("item_id"), F.lit(count)).cast("int").alias("part")
    groups = texts.groupBy(part).agg(F.collect_list(F.struct("item_id", "text")).alias("rows"))
    return cut_lineage(groups.mapInArrow(run, "part int, queries binary")), count


def _each_with(shards: DataFrame, groups: DataFrame, count: int) -> DataFrame:
    """Every shard beside every group of queries."""
    shards = shards.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    if (groups.agg(F.sum(F.length("queries"))).first()[0] or 0) <= BROADCAST_BYTES:
        return shards.join(F.broadcast(groups), "part")
    copies = max(1, QUERY_TASKS // count)
    shards = shards.withColumn("copy", F.pmod(F.xxhash64("shard"), F.lit(copies)).cast("int"))
    return shards.join(groups.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))), ["part", "copy"])


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each shard and group of queries, how many of the shard's documents hold each of the group's terms."""
    for batch in batches:
        for part, content, queries in zip(batch["part"].to_pylist(), batch["shard"], batch["queries"], strict=True):
            shard, asked = pickle.loads(content.as_py()), set().union(*pickle.loads(queries.as_py()).values())
            held = [term for term in asked if term in shard.terms]
            holders = [int(shard.holders[shard.terms[term]]) for term in held]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(held), pa.int32()), pa.array(held, pa.binary()), pa.array(holders, pa.int64())], ["part", "term", "holders"])


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of highest score for each item of ``queries`` (``item_id``, ``text``).

    A document's score adds up, over the item's terms with repeats, the term's
    weight times a share that grows with the term's occurrences in the document
    and falls with the document's length.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores are ranked by ascending ``doc_id``, null
    last.  Only scores above 0 count, so an item without known terms has no rows.

    Every row of ``documents`` (``doc_id``, ``text``) is a document of its own, and a
    null text has no terms.  Query rows that share an ``item_id`` are one item with
    the terms of all its different texts.  Other columns are not read.
    """
    shards, corpus = index_documents(documents)
    groups, count = _query_groups(queries)
    holders = _each_with(shards, groups, count).mapInArrow(_holders, "part int, term binary, holders long").groupBy("part", "term").agg(F.sum("holders").alias("holders"))
    known = holders.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("term", "holders"))).alias("holders"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, queries, held in zip(batch["part"].to_pylist(), batch["queries"], batch["holders"], strict=True):
                weights = {term: corpus.weight(number) for term, number in held.as_py()}
                items = {item: {term: times * weights[term] for term, times in asked.items() if term in weights} for item, asked in pickle.loads(queries.as_py()).items()}
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "queries": [pickle.dumps(items)]})

    weighted = cut_lineage(groups.join(known, "part").mapInArrow(weigh, "part int, queries binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars: dict[int | None, int] = {}  # a score that k documents seen by this task reach
        for batch in batches:
            for content, queries in zip(batch["shard"], batch["queries"], strict=True):
                shard, found = pickle.loads(content.as_py()), []
                for item, weights in pickle.loads(queries.as_py()).items():
                    best = [(-score, shard.ids[document] is None, shard.ids[document]) for score, document in shard.search(weights, k, bars.get(item, 1))]
                    best = sorted(best, key=lambda row: row if row[2] is not None else (*row[:2], 0))[:k]
                    if len(best) == k:
                        bars[item] = max(bars.get(item, 1), -best[-1][0])
                    found += [(item, doc_id, -score) for score, _, doc_id in best]
                columns = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["item_id", "doc_id", "score"])

    found = _each_with(shards, weighted, count).mapInArrow(run, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
