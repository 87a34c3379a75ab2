"""Packing tokenised documents into full training sequences by minimum bin slack.

Documents are tokenised where they are and cut into pieces no longer than a
sequence.  How many pieces there are of each length is a table of bounded
size, and packing needs no more than that: for each sequence, a subset-sum
bitset over the lengths still available finds the fullest combination, which
is taken as often as the counts allow.  The resulting plan gives every piece,
by its length and number within that length, a sequence and an offset.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.byte_pairs import text_slices
from sluice.checkpoints import cut_lineage

#: Tokens in a sequence, and the id that ends every document.
SEQUENCE_TOKENS = 4096
END_ID = 1

#: Encoded words a task keeps for reuse, and characters of text encoded at once.
STORED_WORDS = 800_000
CHARS_AT_ONCE = 4_000_000

_UNIT = np.dtype("<u4").itemsize


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins signs across white space.

    So a text's ids are those of its words one after the other, and each
    distinct word needs the tokenizer once.  Words of letters alone are given
    to it many at a time; the ids that end a word tell them apart again.
    """

    def __init__(self, tokenizer_json: str, word_end: str = "</w>"):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(word_end)]] = True
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without special tokens."""
        raw = [text.encode() for text in texts]
        apart = [b"\xcc" in text and _COMPOSED_IF_SMALL.search(text) is not None for text in raw]
        split = [[] if alone else text.lower().split() for text, alone in zip(raw, apart, strict=True)]  # ASCII only; the tokenizer does the rest
        wanted = set().union(*split)
        if len(self.words) + len(wanted) > STORED_WORDS:
            self.words = {word: self.words[word] for word in wanted if word in self.words}
        self._encode_words([word for word in wanted if word not in self.words])
        return [self._encode_each([text])[0] if alone else b"".join(map(self.words.__getitem__, words)) for text, alone, words in zip(texts, apart, split, strict=True)]

    def _encode_words(self, words: list[bytes]) -> None:
        """Store the ids of words; signs after a word of letters are encoded apart from it, as the tokenizer would.

        The tokenizer splits some letters into a letter and a mark, which may join the signs after it, so what
        counts is the word as the tokenizer normalises it.
        """
        stems = [word.rstrip(_TRAILING_SIGNS) for word in words]
        texts = list(map(bytes.decode, stems))
        spelt = [text.isalpha() and (text.isascii() or self.tokenizer.normalizer.normalize_str(text).isalpha()) for text in texts]
        letters = list({text for text, alone in zip(texts, spelt, strict=True) if alone and text.encode() not in self.words})
        signs = list({word[len(stem) :].decode() for word, stem, alone in zip(words, stems, spelt, strict=True) if alone})
        others = [word.decode() for word, alone in zip(words, spelt, strict=True) if not alone]
        encoded = dict(zip(others + signs, self._encode_each(others + signs), strict=True))
        for first in range(0, len(letters), _WORDS_TOGETHER):
            part = letters[first : first + _WORDS_TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            whole = ids.tobytes()
            together = len(ends) == len(part)
            encoded.update(zip(part, (whole[a:b] for a, b in zip([0, *ends], ends, strict=False)) if together else self._encode_each(part), strict=True))
        for word, stem, text, alone in zip(words, stems, texts, spelt, strict=True):
            if alone:
                ids = encoded.get(text) or self.words[stem]
                self.words[word] = ids + encoded[word[len(stem) :].decode()]
            else:
                self.words[word] = encoded[word.decode()]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(tokens.ids, "<u4").tobytes() for tokens in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


#: Signs that never join the letters before them into one token.
_TRAILING_SIGNS = b".,;:!?#$%&*|)"
_WORDS_TOGETHER = 1000
#: Capitals and marks that only the small letter has a joint character with; lower case must wait for the tokenizer here.
_COMPOSED_IF_SMALL = re.compile("H\u0331|T\u0308|W\u030a|Y\u030a|J\u030c".encode())


def document_pieces(documents: DataFrame, tokenizer_json: str, sequence_tokens: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Token pieces of every text: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if kept, ``ids``.

    ``task`` and ``number`` count the pieces of each length within the task that made them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        task, numbers, end = TaskContext.get().partitionId(), defaultdict(int), end_id.to_bytes(_UNIT, "little")
        for doc_ids, texts in text_slices(batches, CHARS_AT_ONCE):
            rows = []
            for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                ids += end
                for piece, first in enumerate(range(0, len(ids), sequence_tokens * _UNIT)):
                    part = ids[first : first + sequence_tokens * _UNIT]
                    length = len(part) // _UNIT
                    rows.append((doc_id, piece, first // _UNIT, length, zlib.crc32(part), task, numbers[length], *([np.frombuffer(part, "<i4")] * keep_ids)))
                    numbers[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"] + ["ids"] * keep_ids
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def fullest_combination(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths whose sum comes closest to ``capacity`` from below, the longest available length included.

    ``counts[length]`` pieces of each length are available.  A bitset holds
    the sums reachable with the lengths tried so far, longest first; the
    search ends once the sequence can be filled completely.
    """
    longest = int(np.flatnonzero(counts)[-1])
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        available = min(int(counts[length]) - (length == longest), room // length)
        taken = 1
        while available > 0:  # powers of two and a rest, so that any number up to the count can be put together
            taken = min(taken, available)
            steps.append((reachable, length, taken))
            reachable |= (reachable << (length * taken)) & within
            available -= taken
            taken *= 2
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, [longest]
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            chosen += [length] * taken
    return chosen


class PackingPlan:
    """For each length, runs of piece numbers and where their sequences and offsets begin."""

    def __init__(self, counts: dict[int, int], capacity: int):
        left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            left[length] = count
        taken, runs, self.sequences = np.zeros(capacity + 1, np.int64), defaultdict(list), 0
        while left.any():
            chosen = fullest_combination(left, capacity)
            lengths, each = np.unique(chosen, return_counts=True)
            times = int((left[lengths] // each).min())
            offset = 0
            for length, per_sequence in zip(lengths.tolist(), each.tolist(), strict=True):
                runs[length].append((int(taken[length]), self.sequences, per_sequence, offset))
                offset += length * per_sequence
            left[lengths] -= each * times
            taken[lengths] += each * times
            self.sequences += times
        self.runs = {length: np.array(rows, np.int64).T for length, rows in runs.items()}

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given by their lengths and their numbers within the length."""
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        present, first = np.unique(lengths[order], return_index=True)
        for length, rows in zip(present.tolist(), np.split(order, first[1:]), strict=True):
            starts, sequences, per_sequence, offsets = self.runs[length]
            run = np.searchsorted(starts, numbers[rows], side="right") - 1
            within = numbers[rows] - starts[run]
            sequence[rows] = sequences[run] + within // per_sequence[run]
            offset[rows] = offsets[run] + within % per_sequence[run] * length
        return sequence, offset


def pack_documents(documents: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Pack all texts into as few sequences of at most ``sequence_tokens`` tokens as minimum bin slack finds.

    Each document is its tokens and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Only documents longer than a sequence are cut.  Returns
    one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id``, ``offset`` and, with
    ``keep_ids``, the ``ids``.  Repeated rows are packed each; other columns are
    not read; an empty table gives no rows.

    Pieces are numbered within task and length, and the counts of the tasks
    are added up afterwards, so no length gathers its pieces in one place.
    The plan on the driver grows with the number of lengths, not of pieces.
    """
    pieces = cut_lineage(document_pieces(documents, tokenizer_json, sequence_tokens, end_id, keep_ids))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cut_lineage(per_task.withColumn("first", F.coalesce(F.sum("pieces").over(before), F.lit(0))))
    plan = PackingPlan({row.length: row.pieces for row in firsts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}, sequence_tokens)
    shared = documents.sparkSession.sparkContext.broadcast(plan)
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    numbered = pieces.join(firsts.drop("pieces"), ["length", "task"]).select(*kept, (F.col("first") + F.col("number")).alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = shared.value.place(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids + ", sequence_id long, offset long"
    return numbered.mapInArrow(run, schema)
