"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label.  Every passage
is encoded, a gated attention layer weighs the passages, and the document is
scored by its weighted representation, so that one junk passage can decide
about a long text.  Passages are described by how kinds of signs follow each
other and by how words repeat, which holds for any language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from sluice.llm.labelled import Holdout, keep_predicted, score_documents, training_texts

#: Every third document, by hash, is never learnt from.
HOLDOUT = Holdout(3, 1)
PASSAGE_WORDS = 64
#: Bytes of text described at once.
BYTES_AT_ONCE = 1_000_000
ENCODED, GATED, STEPS, RATE = 16, 8, 150, 0.03
#: Labelled rows of each class in the training sample.
TRAINING_ROWS = 1000

_KINDS = 10
_KIND = np.full(256, 9, np.uint8)  # signs of their own kind unless named below
for _number, _signs in enumerate((b" \t\n\r\v\f", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(128, 256)), b"0123456789", b".,;:?", b"!", b"|", b"'\"()-")):
    _KIND[list(_signs)] = _number
FIGURES = _KINDS * _KINDS + 4


def passage_figures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Figures of all passages, and for each text where its passages begin; an empty text has one passage of zeros."""
    figures, firsts, at, done = [], [], 0, 0
    while at < len(texts):
        part, size = [], 0
        while at < len(texts) and (not part or size < BYTES_AT_ONCE):
            part.append(b" " + texts[at].encode() + b" ")
            size += len(part[-1])
            at += 1
        rows, starts = _figures(part)
        figures.append(rows)
        firsts.append(starts + done)
        done += len(rows)
    return (np.concatenate(figures), np.concatenate(firsts)) if figures else (np.zeros((0, FIGURES)), np.zeros(0, np.int64))


def _figures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    kinds = _KIND[data]
    space = kinds == 0
    word_starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    text_starts = np.cumsum([0, *map(len, texts)])
    words_before = np.searchsorted(word_starts, text_starts)
    words = np.diff(words_before)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    firsts = np.cumsum(passages) - passages
    within = np.arange(len(word_starts)) - np.repeat(words_before[:-1], words)
    word_passage = np.repeat(firsts, words) + within // PASSAGE_WORDS
    total = int(passages.sum())
    if not len(word_starts):
        return np.zeros((total, FIGURES)), firsts
    head = word_starts[0]
    lengths = np.diff(np.append(word_starts, len(data)))
    byte_passage = np.repeat(word_passage, lengths)
    follows = byte_passage * (_KINDS * _KINDS) + kinds[head - 1 : -1].astype(np.int64) * _KINDS + kinds[head:]
    counts = np.bincount(follows, minlength=total * _KINDS * _KINDS).reshape(total, -1)
    signs, size = counts.sum(axis=1), np.bincount(word_passage, minlength=total)
    position = np.arange(head, len(data)) - np.repeat(word_starts, lengths)
    powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(64, dtype=np.uint64)
    values = np.where(space[head:], np.uint64(0), (data[head:].astype(np.uint64) | np.uint64(32)) * powers[position % 64])
    hashes = np.add.reduceat(values, word_starts - head)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_passage[1:] == word_passage[:-1])
    order = np.lexsort((hashes, word_passage))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (word_passage[order][1:] != word_passage[order][:-1])
    some = np.maximum(size, 1)
    rest = (
        np.bincount(word_passage[again], minlength=total) / some,
        np.bincount(word_passage[order][new], minlength=total) / some,
        np.log1p(size) / np.log1p(PASSAGE_WORDS),
        np.minimum(signs / some, 30) / 10,
    )
    return np.column_stack([np.sqrt(counts / np.maximum(signs, 1)[:, None]), *rest]), firsts


class AttentionModel:
    """Passage encoder, gated attention and document score, fitted by Adam on whole bags."""

    def __init__(self, texts: list[str], labels: np.ndarray, seed: int = 7):
        figures, firsts = passage_figures(texts)
        self.centre, self.spread = figures.mean(axis=0), figures.std(axis=0) + 0.02
        rows = ((figures - self.centre) / self.spread).astype(np.float32)
        random = np.random.default_rng(seed)
        shapes = {"encode": (FIGURES, ENCODED), "shift": (ENCODED,), "tanh": (ENCODED, GATED), "gate": (ENCODED, GATED), "attend": (GATED,), "decide": (ENCODED,), "bias": (1,)}
        self.weights = {name: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32) for name, shape in shapes.items()}
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        importance, labels = importance.astype(np.float32), labels.astype(np.float32)
        moments = {name: (np.zeros(shape), np.zeros(shape)) for name, shape in shapes.items()}
        for step in range(1, STEPS + 1):
            for name, gradient in self._gradients(rows, firsts, labels, importance).items():
                gradient = gradient + 1e-4 * self.weights[name]
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                self.weights[name] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def score(self, texts: list[str]) -> np.ndarray:
        """Likelihood from 0 to 1 that each whole text has label 1."""
        if not texts:
            return np.zeros(0)
        figures, firsts = passage_figures(texts)
        return self._forward(((figures - self.centre) / self.spread).astype(np.float32), firsts)[-1].astype(float)

    def _forward(self, rows: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        own = self.weights
        encoded = np.tanh(rows @ own["encode"] + own["shift"])
        seen, gate = np.tanh(encoded @ own["tanh"]), 1 / (1 + np.exp(-encoded @ own["gate"]))
        pull = (seen * gate) @ own["attend"]
        sizes = np.diff(np.append(firsts, len(rows)))
        attention = np.exp(pull - np.repeat(np.maximum.reduceat(pull, firsts), sizes))
        attention /= np.repeat(np.add.reduceat(attention, firsts), sizes)
        document = np.add.reduceat(encoded * attention[:, None], firsts)
        return encoded, seen, gate, attention, sizes, document, 1 / (1 + np.exp(-np.clip(document @ own["decide"] + own["bias"], -30, 30)))

    def _gradients(self, rows: np.ndarray, firsts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        own = self.weights
        encoded, seen, gate, attention, sizes, document, odds = self._forward(rows, firsts)
        error = importance * (odds - labels)
        to_document = np.repeat(error[:, None] * own["decide"], sizes, axis=0)
        to_attention = (to_document * encoded).sum(axis=1)
        to_pull = attention * (to_attention - np.repeat(np.add.reduceat(attention * to_attention, firsts), sizes))
        to_seen = to_pull[:, None] * own["attend"] * gate * (1 - seen**2)
        to_gate = to_pull[:, None] * own["attend"] * seen * gate * (1 - gate)
        to_encoded = (attention[:, None] * to_document + to_seen @ own["tanh"].T + to_gate @ own["gate"].T) * (1 - encoded**2)
        return {
            "encode": rows.T @ to_encoded, "shift": to_encoded.sum(axis=0), "tanh": encoded.T @ to_seen, "gate": encoded.T @ to_gate,
            "attend": (seen * gate).T @ to_pull, "decide": document.T @ error, "bias": error.sum(keepdims=True),
        }


def fit_quality(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit the classifier on a bounded sample of rows with a ``quality`` label outside the holdout."""
    return AttentionModel(*training_texts(documents, labels, "quality", HOLDOUT, TRAINING_ROWS))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every whole text: ``doc_id``, ``held_out``, ``score`` (higher is better) and ``predicted``.

    Only texts are looked at.  Null and empty texts get the score of a text
    without words.  Repeated rows are each scored; other columns are not read.
    Without a labelled row outside the holdout there is nothing to learn from,
    which is an error; no documents give no rows.
    """
    return score_documents(documents, lambda: fit_quality(documents, labels), HOLDOUT)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, unchanged, whose text is predicted to be of good quality."""
    return keep_predicted(documents, lambda: fit_quality(documents, labels), 1)
