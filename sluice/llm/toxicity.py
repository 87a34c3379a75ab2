"""Toxic documents, scored after a noisy-channel restoration of disguised words.

Disguised words write letters as digits or signs, stretch them, or set them
apart.  Each such word becomes a lattice of the letters that every sign may
stand for, and a Viterbi search finds the likeliest reading under a character
language model counted over all documents.  The restored text is then scored
by a mixture: a toxic text draws a small share of its words from a toxic
vocabulary, which is learnt from labelled texts by the beginnings of words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.labelled import Holdout, fit_logistic, keep_predicted, score_documents, training_texts

#: Every fifth document, by hash, is never learnt from.
HOLDOUT = Holdout(5, 0)
#: Labelled rows of each class in the training sample.
TRAINING_ROWS = 1500
CALIBRATION_PARTS = 5

#: Letters that digits and signs are used for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
#: Log-likelihoods that a letter is written as another sign, or once more than it should be.
DISGUISED, REPEATED = -1.5, -1.0

#: Readings of disguised words, and weights of all words, that a task keeps for reuse.
KNOWN_READINGS = 100_000
KNOWN_WORDS = 500_000

#: Share of a toxic text's words that come from the toxic vocabulary.
TOXIC_SHARE = 0.005
#: Lengths of the word beginnings that are learnt beside whole words.
BEGINNINGS = range(3, 9)

# Characters of the language model: a-z, the Latin-1 letters from ß on, and one sign for all that ends a word.
_LETTERS = "".join(map(chr, [*range(97, 123), *range(0xDF, 0x100)])).replace("÷", "")
_SIZE = len(_LETTERS) + 1
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(_LETTERS.encode("latin-1"), np.uint8)] = np.arange(1, _SIZE)
_NUMBER = {letter: number for number, letter in enumerate(_LETTERS, 1)}

_EDGE = ".,;:?!#$%&*|()\"'-"
#: Three or more single letters or look-alikes set apart by single blanks, dots, hyphens, underscores or asterisks.
_APART = re.compile(r"(?<![^\s])[^\W_](?:[ .\-_*][\w@$!|+€]){2,}(?![^\s.,;:?])")
_STRETCHED = re.compile(r"(.)\1\1")


def letter_triples(documents: DataFrame) -> np.ndarray:
    """How often each three characters follow each other in all texts; the table's size does not depend on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = _CODE[np.frombuffer(f"  {text.as_py() or ''} ".lower().encode("latin-1", "replace"), np.uint8)]
                np.add.at(counts, (codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["triple", "count"])

    totals = documents.select("text").mapInArrow(run, "triple long, count long").groupBy("triple").agg(F.sum("count").alias("count"))
    counts = np.zeros(_SIZE**3)
    for row in totals.collect():  # one row for each three characters of the model at most
        counts[row.triple] = row["count"]
    return counts.reshape(_SIZE, _SIZE, _SIZE)


class Restorer:
    """Reads disguised words as the likeliest letters behind them."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.5
        backed = pairs / pairs.sum(axis=1, keepdims=True)
        self.model = np.log((counts + 5 * backed[None]) / (counts.sum(axis=2, keepdims=True) + 5)).tolist()
        self.known: dict[str, str] = {}

    def read(self, word: str) -> str:
        """Viterbi search over (previous two letters); signs that stand for nothing are passed over."""
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        before = ""
        for sign in word:
            choices = [(_NUMBER[sign], sign, 0.0)] if sign in _NUMBER else [(_NUMBER[letter], letter, DISGUISED) for letter in READINGS.get(sign, "")]
            following = {state: (score + REPEATED, read) for state, (score, read) in best.items()} if sign == before or not choices else {}
            for (first, second), (score, read) in best.items():
                row = self.model[first][second]
                for number, letter, cost in choices:
                    reached = score + row[number] + cost
                    if reached > following.get((second, number), (-np.inf,))[0]:
                        following[second, number] = reached, read + letter
            best, before = following, sign
        return max((score + self.model[first][second][0], read) for (first, second), (score, read) in best.items())[1]

    def split(self, text: str) -> list[str]:
        """Words of a whole text in lower case, words of letters set apart among them as one."""
        text = text.lower()
        if _has_single_letters(text) and (together := _APART.findall(text)):
            return [*_APART.sub(" ", text).split(), *(re.sub(r"[ .\-_*]", "", word) for word in together)]
        return text.split()

    def restore(self, word: str) -> str:
        """The word without signs around it, read anew if it holds other signs than letters or a stretched letter."""
        bare = word.strip(_EDGE)
        if bare.isalpha() and not _STRETCHED.search(bare):
            return bare
        if word[:1] in ("@", "$") and word[1:2].isalpha():
            bare = word[0] + bare.removeprefix(word[0])
        return self._read_once(bare) if any(map(str.isalpha, bare)) else bare

    def _read_once(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) >= KNOWN_READINGS:
                self.known.clear()
            self.known[word] = self.read(word)
        return self.known[word]


def _has_single_letters(text: str) -> bool:
    """Whether three signs in a row may be set apart by single separators."""
    signs = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    apart = np.isin(signs, np.frombuffer(b" .-_*", np.uint8))
    return bool((apart[1:-2:1] & apart[3:] & ~apart[:-3] & ~apart[2:-1]).any()) if len(signs) > 3 else False


class ToxicityModel:
    """Word likelihoods of toxic against other texts, and a calibration of their sum to a score."""

    def __init__(self, restorer: Restorer, texts: list[str], labels: np.ndarray):
        self.restorer = restorer
        bags = [Counter(filter(None, map(restorer.restore, restorer.split(text)))) for text in texts]
        sums, parts = np.zeros(len(bags)), np.arange(len(bags)) % CALIBRATION_PARTS
        for part in range(CALIBRATION_PARTS):  # calibrated on texts that the vocabulary was not learnt from
            learnt = parts != part
            self.ratios = _toxic_ratios([bags[k] for k in np.flatnonzero(learnt)], labels[learnt])
            sums[~learnt] = [self._sum(bags[k]) for k in np.flatnonzero(~learnt)]
        self.slope, self.shift = fit_logistic(np.clip(sums, -20, 20)[:, None], labels)
        self.ratios = _toxic_ratios(bags, labels)
        self.weights: dict[str, float] = {}

    def score(self, texts: list[str]) -> np.ndarray:
        """Likelihood from 0 to 1 that each whole text is toxic."""
        sums = []
        for text in texts:
            words = self.restorer.split(text)
            new = set(words).difference(self.weights)
            if len(self.weights) + len(new) > KNOWN_WORDS:
                self.weights.clear()
                new = set(words)
            self.weights.update((word, self._weight(self.restorer.restore(word))) for word in new)
            sums.append(sum(map(self.weights.__getitem__, words)))
        return 1 / (1 + np.exp(-(self.slope * np.clip(np.array(sums, float), -20, 20) + self.shift)))

    def _sum(self, bag: Counter) -> float:
        """Log-likelihood ratio of the mixture with toxic words against ordinary text."""
        return sum(count * self._weight(word) for word, count in bag.items())

    def _weight(self, word: str) -> float:
        if not word:
            return 0.0
        ratio = max(self.ratios.get(part, 0.0) for part in _parts(word)) if word[:3] in self.ratios else 0.0
        return math.log1p(TOXIC_SHARE * (ratio - 1))


def _parts(word: str) -> list[str]:
    return [*(word[:length] for length in BEGINNINGS if length < len(word)), f"{word}$"]


def _toxic_ratios(bags: list[Counter], labels: np.ndarray) -> dict[str, float]:
    """How much more frequent word beginnings and words are in toxic texts, for those seen in three of them at least.

    The first three letters of every such word are also in the result, with 0 unless they qualify themselves.
    """
    counts, texts, sizes = (Counter(), Counter()), Counter(), [1, 1]
    for bag, label in zip(bags, labels.astype(int).tolist(), strict=True):
        sizes[label] += sum(bag.values())
        own: Counter = Counter()
        for word, count in bag.items():
            for part in _parts(word):
                own[part] += count
        counts[label].update(own)
        if label:
            texts.update(own.keys())
    ratios = {}
    for part, seen in texts.items():
        ratio = counts[1][part] / sizes[1] * sizes[0] / (counts[0][part] + 2)
        if seen >= 3 and ratio > 3:
            ratios[part] = ratio
    return {part[:3]: 0.0 for part in ratios} | ratios


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count characters over all documents and fit on a bounded sample of rows with a ``toxic`` label outside the holdout."""
    restorer = Restorer(letter_triples(documents))
    return ToxicityModel(restorer, *training_texts(documents, labels, "toxic", HOLDOUT, TRAINING_ROWS))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``held_out``, ``score`` (higher is more toxic) and ``predicted``.

    Only texts are looked at.  Null and empty texts hold no toxic word and get
    the score of an ordinary text of that size.  Repeated rows are each
    scored; other columns are not read.  Without a labelled row outside the
    holdout there is nothing to learn from, which is an error; no documents give
    no rows.
    """
    return score_documents(documents, lambda: fit_toxicity(documents, labels), HOLDOUT)


def keep_clean(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, unchanged, whose text is not predicted to be toxic."""
    return keep_predicted(documents, lambda: fit_toxicity(documents, labels), 0)
