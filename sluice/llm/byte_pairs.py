"""Byte-level BPE encoding and decoding with numpy matrices.

The distinct pieces of a batch of texts are encoded together: pieces of
similar length fill the rows of one padded matrix of token ids, and in each
round every row merges its leftmost pair of lowest rank, found in a hashed
table of all pairs that the vocabulary can join.  Finished rows leave the
matrix.  Text is then put together from a bounded store of encoded words.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern published with the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words a task keeps for reuse, and matrix cells it fills at once.
STORED_WORDS = 600_000
MATRIX_CELLS = 2_000_000
#: Characters of text split and encoded at once.
CHARS_AT_ONCE = 4_000_000

_NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Open-addressing hash table from two token ids to the id of their joined bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        left, right, joined = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    joined.append(rank)
        keys = (np.array(left, np.int64) << 32) | np.array(right, np.int64)
        values = np.array(joined, np.int32)
        bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self.mask, self.shift = (1 << bits) - 1, np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, _NONE, np.int32)
        slots = self._slots(keys)
        self.probes = 1
        while len(keys):
            free = self.keys[slots] < 0
            winners = np.flatnonzero(free)[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[winners]] = keys[winners]
            self.values[slots[winners]] = values[winners]
            waiting = np.ones(len(keys), bool)
            waiting[winners] = False
            keys, values, slots = keys[waiting], values[waiting], (slots[waiting] + 1) & self.mask
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Joined ids of id pairs, ``_NONE`` where the vocabulary has no such token; ids below 0 are padding."""
        shape = left.shape
        keys = (left.astype(np.int64).ravel() << 32) | right.astype(np.int64).ravel()
        out = np.full(len(keys), _NONE, np.int32)
        open_rows = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = self._slots(keys[open_rows])
        for _ in range(self.probes):
            stored = self.keys[slots]
            hit = stored == keys[open_rows]
            out[open_rows[hit]] = self.values[slots[hit]]
            going = ~hit & (stored >= 0)
            if not going.any():
                break
            open_rows, slots = open_rows[going], (slots[going] + 1) & self.mask
        return out.reshape(shape)


def merge_rows(ids: np.ndarray, table: PairTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fully merged rows of a matrix padded with -1 on the right, in the order they finish.

    Yields the numbers of the rows that finished in a round and their padded ids.
    """
    rows = np.arange(len(ids))
    ranks = table.find(ids[:, :-1], ids[:, 1:])
    while ids.shape[1] > 1:
        each = np.arange(len(rows))
        at = ranks.argmin(axis=1)
        best = ranks[each, at]
        if (final := best == _NONE).any():
            yield rows[final], ids[final]
            rows, ids, ranks, at, best = rows[~final], ids[~final], ranks[~final], at[~final], best[~final]
            if not len(rows):
                return
            width = int((ids >= 0).sum(axis=1).max())
            ids, ranks, each = ids[:, :width], ranks[:, : width - 1], each[: len(rows)]
        ids = _close_gap(ids, at + 1)
        ids[each, at] = best
        ranks = _close_gap(ranks, at)
        inner, later = np.flatnonzero(at < ranks.shape[1]), np.flatnonzero(at > 0)
        ranks[inner, at[inner]] = table.find(best[inner], ids[inner, at[inner] + 1])
        ranks[later, at[later] - 1] = table.find(ids[later, at[later] - 1], best[later])
    yield rows, ids


def _close_gap(matrix: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """Drop one cell per row, at ``gap``, moving the rest left."""
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), gap] = False
    return matrix[keep].reshape(len(matrix), matrix.shape[1] - 1)


class BytePairCodec:
    """Encodes texts to little-endian 32-bit ids and back, keeping a bounded store of encoded words.

    Where a single space stands between two signs that are no white space, a
    match of the split pattern starts at the space.  So texts are cut there
    first, and the pattern and the merges run over distinct words only.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.table = PairTable(ranks)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [_spaced_words(text) for text in texts]
        wanted = set().union(*cut)
        if len(self.words) + len(wanted) > STORED_WORDS:
            self.words = {word: self.words[word] for word in wanted if word in self.words}
        self._encode_words([word for word in wanted if word not in self.words])
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_words(self, words: list[str]) -> None:
        """Store the ids of words; those that start at a single space are split as one text."""
        spaced = [len(word) > 1 and word[0] == " " and not (word[1].isspace() or word[-1].isspace()) for word in words]
        joined = [word for word, safe in zip(words, spaced, strict=True) if safe]
        alone = [word for word, safe in zip(words, spaced, strict=True) if not safe]
        pieces = self.split("".join(joined))
        for word in alone:
            pieces += self.split(word)
        encoded = self._encode_pieces(list(set(pieces)))
        ids = list(map(encoded.__getitem__, pieces))
        words = joined + alone
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        byte_ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        ends = np.append(0, byte_ends)[np.searchsorted(piece_ends, word_ends, side="right")].tolist()
        flat = b"".join(ids)
        self.words.update(zip(words, map(flat.__getitem__, map(slice, [0, *ends], ends)), strict=False))

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        data = list(map(str.encode, pieces))
        known = list(map(self.ranks.get, data))
        encoded = {piece: rank.to_bytes(4, "little") for piece, rank in zip(pieces, known, strict=True) if rank is not None}
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        widths = np.where([rank is None for rank in known], _padded_widths(lengths), 0)
        for width in np.unique(widths[widths > 0]).tolist():
            members = np.flatnonzero(widths == width)
            for part in np.array_split(members, -(-len(members) * width // MATRIX_CELLS)):
                ids = np.full((len(part), width), -1, np.int32)
                ids[np.arange(width) < lengths[part, None]] = self.byte_ids[np.frombuffer(b"".join(map(data.__getitem__, part.tolist())), np.uint8)]
                for rows, final in merge_rows(ids, self.table):
                    filled = final >= 0
                    flat, ends = final[filled].astype("<u4").tobytes(), (4 * filled.sum(axis=1).cumsum()).tolist()
                    encoded.update(zip(map(pieces.__getitem__, part[rows].tolist()), map(flat.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        return encoded


def _spaced_words(text: str) -> list[str]:
    """The text cut before its single spaces; left whole where white space meets white space at a space."""
    if _WIDE_SPACE.search(text):
        return _SPACED.findall(text)
    first, *others = text.split(" ")
    return [first, *map(" ".__add__, others)]


_WIDE_SPACE = regex.compile(r"\s{2}")
#: The same cuts for texts with runs of white space: a run's last space belongs to the word after it.
_SPACED = regex.compile(r" ?\S+|\s+(?!\S)|\s+")


def _padded_widths(lengths: np.ndarray) -> np.ndarray:
    """Matrix widths for pieces: their lengths rounded up by an eighth to a quarter at most."""
    step = 2 ** np.maximum(0, np.floor(np.log2(np.maximum(lengths, 1))) - 2).astype(np.int64)
    return -(-lengths // step) * step


@lru_cache(maxsize=2)
def _codec(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> BytePairCodec:
    return BytePairCodec(dict(ranks), pattern)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, with digests of the ids and of their decoded bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` and, with ``keep_ids``, the
    ``ids`` themselves.  Null texts count as empty and have no ids.  Repeated
    rows are each encoded; other columns are not read.

    Each task works alone on its own rows, so there is no shuffle.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for doc_ids, texts in text_slices(batches, CHARS_AT_ONCE):
            encoded = codec.encode(texts)
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                "decoded_sha256": pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded]),
            }
            if keep_ids:
                columns["ids"] = pa.array([np.frombuffer(ids, "<i4") for ids in encoded], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts (null as empty) of (id, text) batches, cut into runs of about ``chars`` characters."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
