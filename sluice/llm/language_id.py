"""Language of whole texts by averaged subword embeddings.

Runs of one to three letters, marked where a word begins or ends, are hashed to
rows of an embedding table.  Their average is a text's representation, and a
linear softmax layer turns it into one probability per language.  Both layers
are fitted by stochastic gradient descent; texts kept out of the fit calibrate
the probabilities and the score below which a guess is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import broadcast_if_small, cut_lineage
from sluice.llm.labelled import Holdout

#: Every fourth document, by hash, is never learnt from.
HOLDOUT = Holdout(4, 2)
UNKNOWN = "und"

LONGEST = 3
BUCKET_BITS, DIMENSIONS = 14, 16
#: Characters described at once.
CHARS_AT_ONCE = 1 << 20
#: Documents learnt from per language, about, and the lengths of the short passages that each also gives.
TRAINING_ROWS, PASSAGE_CHARS = 300, (20, 100)
EPOCHS, BATCH, RATE = 8, 32, 0.1
#: The longest step of either layer's weights, before the rate: one odd text can't throw the fit off.
LONGEST_STEP = 20.0
#: Share of right guesses among accepted texts.
PRECISION = 0.99

_MIX = np.uint32(2654435769)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def subword_counts(text: str) -> np.ndarray | None:
    """How often each hashed subword occurs in a whole text; None for a text without letters."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for first in range(0, len(text), CHARS_AT_ONCE):
        part = " " * (first == 0) + text[max(0, first - LONGEST + 1) : first + CHARS_AT_ONCE].lower() + " "
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        inside = _letters()[codes]
        codes = np.where(inside, codes, np.uint32(0))
        hashes = codes.copy()
        for size in range(1, LONGEST + 1):
            if size > 1:
                hashes = hashes[:-1] * _MIX + codes[size - 1 :]
            whole = inside if size == 1 else inside[:-1] | inside[1:] if size == 2 else inside[1:-1]
            counts += np.bincount(((hashes[whole] + np.uint32(size)) * _MIX) >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return counts if counts.any() else None


class LanguageModel:
    """Log-odds of every language for every subword, and the score from which guesses are accepted."""

    def __init__(self, languages: list[str], table: np.ndarray, offsets: np.ndarray, accepted: float):
        self.languages, self.table, self.offsets, self.accepted = languages, table, offsets, accepted

    def guess(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        counts = subword_counts(text or "") if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        odds = softmax((counts @ self.table) / counts.sum() + self.offsets)
        return self.languages[int(odds.argmax())], float(odds.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_language_model(averages: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit on rows of subword shares with a language each; every fifth row only calibrates."""
    names, labels = np.unique(languages, return_inverse=True)
    if not len(names):
        return LanguageModel([], np.zeros((0, 0)), np.zeros(0), 1.0)
    chance = np.random.default_rng(0)
    order = chance.permutation(len(labels))
    checks, learnt = order[::5], np.delete(order, np.s_[::5])
    scale = np.sqrt(averages.shape[1])  # brings shares of many subwords near 1
    embeddings = chance.normal(0, 0.1, (averages.shape[1], DIMENSIONS)).astype(np.float32)
    output, offsets = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps, step = EPOCHS * -(-len(learnt) // BATCH), 0
    for _ in range(EPOCHS):
        for first in range(0, len(learnt), BATCH):
            rows = chance.choice(learnt, BATCH)
            shares = averages[rows] * scale
            hidden = shares @ embeddings
            wrong = softmax(hidden @ output + offsets)
            wrong[np.arange(BATCH), labels[rows]] -= 1
            rate = RATE * (1 - step / steps) / BATCH
            steepest = shares.T @ (wrong @ output.T), hidden.T @ wrong
            for weights, slope in zip((embeddings, output), steepest, strict=True):
                weights -= rate * slope * min(1.0, LONGEST_STEP * BATCH / (np.linalg.norm(slope) + 1e-9))
            offsets -= rate * wrong.sum(axis=0)
            step += 1
    table = scale * embeddings @ output
    logits = averages[checks] @ table + offsets
    right = labels[checks]
    heat = min(np.geomspace(0.05, 20, 60), key=lambda heat: -np.log(softmax(logits / heat)[np.arange(len(right)), right] + 1e-12).sum())
    odds = softmax(logits / heat)
    return LanguageModel(names.tolist(), table / heat, offsets / heat, _acceptance(odds.max(axis=1), odds.argmax(axis=1) == right))


def _acceptance(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score such that guesses with it or a higher one are right often enough; 1 if there is none."""
    order = np.argsort(-scores, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
    return float(scores[order[good[-1]]]) if len(good) else 1.0


def training_rows(documents: DataFrame, rows_per_language: int) -> tuple[np.ndarray, np.ndarray]:
    """Subword shares and languages of a bounded sample of the documents outside the holdout.

    About ``rows_per_language`` documents of each language, chosen by a hash of
    their id.  A whole text gives one row and two short passages of it one each.
    """
    usable = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").filter("text is not null and lang is not null")
    usable = usable.filter(~F.coalesce(HOLDOUT.covers(F.col("doc_id")), F.lit(False)))
    sizes = cut_lineage(usable.groupBy("lang").agg(F.count("*").alias("size")))
    chosen = usable.join(broadcast_if_small(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id"), "size") < rows_per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                places = [(zlib.crc32(text[:1000].encode(), chars) % max(1, len(text) - chars), chars) for chars in PASSAGE_CHARS]
                for piece in [text] + [text[first : first + chars] for first, chars in places]:
                    if (counts := subword_counts(piece)) is not None:
                        used = np.flatnonzero(counts)
                        shares = (counts[used] / counts.sum()).astype(np.float32)
                        yield pa.RecordBatch.from_pydict({"lang": [lang], "subwords": [used.astype(np.uint16).tobytes()], "shares": [shares.tobytes()]})

    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, subwords binary, shares binary").collect()  # a few kilobytes a row
    rows.sort()
    averages = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
    for average, row in zip(averages, rows, strict=True):
        average[np.frombuffer(row.subwords, np.uint16)] = np.frombuffer(row.shares, np.float32)
    return averages, np.array([row.lang for row in rows], str)


def identify_languages(documents: DataFrame, rows_per_language: int = TRAINING_ROWS, reject: bool = False) -> DataFrame:
    """The language of every whole text, learnt from the documents' own ``lang`` outside the holdout.

    Returns for each row ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the
    calibrated probability of that language) and ``accepted``, which is false
    where the score is too low to trust.  With ``reject``, such texts get ``und``.
    A null text and one without a letter get ``und`` and 0, and so does every
    text if no document has a language to learn from.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_language_model(*training_rows(documents, rows_per_language)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guesses = [model.value.guess(text.as_py()) for text in batch["text"]]
            languages, scores = zip(*guesses, strict=True) if guesses else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array([score >= model.value.accepted and score > 0 for score in scores], pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    guessed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")
    held_out = F.coalesce(HOLDOUT.covers(F.col("doc_id")), F.lit(False)).alias("held_out")
    language = F.when(F.col("accepted") | ~F.lit(reject), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred")
    return guessed.select("doc_id", held_out, language, "score", "accepted")
