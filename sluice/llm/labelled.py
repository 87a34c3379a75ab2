"""Labelled training rows, and applying a text model to whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage

#: Characters of a text that a model is fitted on; a longer text gives a stretch of this length.
TRAINING_CHARS = 20_000


class TextModel(Protocol):
    """Anything that scores whole texts from 0 to 1."""

    def score(self, texts: list[str]) -> np.ndarray: ...


class Holdout(NamedTuple):
    """The rows kept out of training: crc32 of the id as text, modulo ``folds``, equals ``fold``."""

    folds: int
    fold: int

    def covers(self, doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string")) % self.folds == self.fold


def training_texts(documents: DataFrame, labels: DataFrame, label: str, holdout: Holdout, rows_per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of a bounded sample of labelled rows outside the holdout.

    Up to ``rows_per_class`` labelled documents of each class, chosen by a hash of
    their id.  Of a text over ``TRAINING_CHARS`` long, a stretch chosen by its hash
    is learnt from; a null text counts as empty.  Rows without a label are left
    out.  It is an error if none has one.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(~holdout.covers(F.col("doc_id")))
    usable = cut_lineage(usable.filter("label in (0, 1)").join(documents.select("doc_id"), "doc_id", "left_semi"))
    sample = reduce(DataFrame.union, (usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)))
    text = F.coalesce("text", F.lit(""))
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - TRAINING_CHARS, F.lit(0)) + 1).cast("int")
    texts = documents.select("doc_id", F.substring(text, start + 1, F.lit(TRAINING_CHARS)).alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").collect()  # at most 2 * rows_per_class ids are sent
    if not rows:
        raise ValueError(f"no document outside the holdout has a label in {label!r}")
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return [row.text for row in rows], np.array([row.label for row in rows], float)


def score_documents(documents: DataFrame, fit: Callable[[], TextModel], holdout: Holdout) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) of every whole text; null counts as empty.

    The model is fitted by ``fit``, unless there are no documents.
    """
    if documents.isEmpty():
        return documents.sparkSession.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    shared = documents.sparkSession.sparkContext.broadcast(fit())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(holdout.covers(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_predicted(documents: DataFrame, fit: Callable[[], TextModel], predicted: int) -> DataFrame:
    """The rows, unchanged and with all their columns, whose text the model from ``fit`` gives the class ``predicted``."""
    if documents.isEmpty():
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(fit())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([text or "" for text in batch["text"].to_pylist()])
            yield batch.filter(pa.array((scores >= 0.5) == bool(predicted)))

    return documents.mapInArrow(run, documents.schema)


def fit_logistic(figures: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights and intercept of a logistic regression with a small ridge penalty, by Newton's method."""
    rows = np.column_stack([figures, np.ones(len(figures))])
    solution, ridge = np.zeros(rows.shape[1]), penalty * np.eye(rows.shape[1])
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        gradient = rows.T @ (odds - labels) / len(labels) + ridge @ solution
        solution -= np.linalg.solve((rows * (odds * (1 - odds))[:, None]).T @ rows / len(labels) + ridge, gradient)
    return solution
