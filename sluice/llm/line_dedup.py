"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch per line estimates on how many sites the line stands;
sketches merge in the aggregation, however frequent a line is.  Lines whose
estimate is too close to the threshold to tell are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import broadcast_if_small, cut_lineage

#: Sites on which a line must stand to be boilerplate.
MIN_SITES = 10
#: Precision of the sketches (2^12 registers, 1.6 % standard error), and how far estimates are distrusted.
SKETCH_BITS = 12
DISTRUST = 0.1


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` (its hash) and ``first_doc`` (smallest ``doc_id`` holding it) of lines on ``min_sites`` sites or more.

    A document's site is its ``source``; a missing one counts as one more site.
    Lines of any length count, except those of white space alone.
    """
    line = F.explode(F.split("text", "\n")).alias("text")
    lines = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), line)
    lines = lines.filter(F.col("text").rlike(r"[^\s\p{Z}]")).select("doc_id", "site", line_key(F.col("text")).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc"))
    margin = max(1, round(DISTRUST * min_sites))
    spread = cut_lineage(spread.filter(F.col("sites") >= min_sites - margin))
    unsure = spread.filter(F.col("sites") <= min_sites + margin)
    exact = lines.join(broadcast_if_small(unsure.select("line")), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"), F.min("doc_id").alias("first_doc"))
    return cut_lineage(spread.filter(F.col("sites") > min_sites + margin).union(exact.filter(F.col("sites") >= min_sites).select("line", "sites", "first_doc")).select("line", "first_doc"))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with shared boilerplate lines taken out of ``text``, all other columns unchanged.

    A line stays in the document with the smallest ``doc_id`` that holds it, so
    no line is lost from the corpus.  Lines of white space alone always stay.
    Rows without a ``doc_id`` count as holders of their lines but keep them all.
    A null text stays null; a document of boilerplate alone keeps an empty text.
    ``n_chars``, if there is such a column, gives the length of the new text.
    """
    boilerplate = boilerplate_lines(documents, min_sites)
    held = documents.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
    found = held.join(broadcast_if_small(boilerplate), "line").filter("doc_id <> first_doc").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lines"))
    rows = documents.select(F.struct("*").alias("row")).join(cut_lineage(found), F.col("row.doc_id") == F.col("id"), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("lines", line_key(line)))
    text = F.when(F.col("id").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns))
