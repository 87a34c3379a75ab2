"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import line_dedup, packing, quality, simhash, toxicity
from sluice.llm.queries import tokenizer_file
from sluice.session import job_folder, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return toxicity.keep_clean(docs, read_table(spark, tables_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return line_dedup.remove_boilerplate(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    return simhash.keep_first(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in full training sequences."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as tokenizer:
        return packing.pack_documents(docs, tokenizer.read())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_clean),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; every stage's result is a Parquet folder of this run."""
    docs, folder = read_table(spark, tables_dir, "documents"), job_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
