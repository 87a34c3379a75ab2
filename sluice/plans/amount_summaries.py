"""Quartiles of every lake table's amounts, kept up to date from small summaries stored per batch folder.

A summary is a KLL sketch: a few thousand of the amounts, weighted so that any
quantile can be read within a known rank error.  Sketches merge, so a table's
quartiles need its folders' summaries and never the rows behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage
from sluice.session import job_folder, read_table
from sluice.sinks.parquet import write_partitions

QUARTILES = (0.25, 0.5, 0.75)
#: Size of a sketch; at 1,000 a quantile's rank is off by about 0.3% of the amounts.
SKETCH_SIZE = 1000
SUMMARY_SCHEMA = "table_path string, batch string, amounts bigint, sketch binary, folder string"


def summarise_amounts(rows: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per table and batch folder in ``rows``; null and NaN amounts are left out.

    Sketches are built before the shuffle, so a folder with many rows burdens no task.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return rows.groupBy("table_path", "batch").agg(
        F.count(amount).alias("amounts"), F.kll_sketch_agg_double(amount, sketch_size).alias("sketch")
    ).withColumn("folder", F.hex("batch"))


def store_summaries(rows: DataFrame, root: str) -> None:
    """Store the summaries of all folders in ``rows`` under ``root``, replacing every summary there."""
    # One task writes a batch day's summaries: at most one short row per table.
    summarise_amounts(rows).repartition("folder").write.mode("overwrite").partitionBy("folder").parquet(root)


def update_summaries(rows: DataFrame, root: str) -> None:
    """Add the summaries of the folders in ``rows``, or replace those of folders delivered again.

    ``rows`` holds each of its folders whole.  No other folder's rows are read;
    summaries of other tables with the same batch are written again as they are.
    """
    new = cut_lineage(summarise_amounts(rows))
    stored = rows.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(root)
    kept = stored.join(new.select("folder").distinct(), "folder", "left_semi").join(new, ["table_path", "batch"], "left_anti")
    write_partitions(cut_lineage(new.unionByName(kept)), root, ["folder"])


def merged_quantiles(spark: SparkSession, root: str, quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """Quantiles of each table's amounts from its stored summaries; tables without an amount have no row."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(root).filter("amounts > 0")
    tables = stored.groupBy("table_path").agg(
        F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("amounts").alias("amounts"), F.count(F.lit(1)).alias("folders")
    )
    wanted = F.array(*[F.lit(float(q)) for q in quantiles])
    each = tables.withColumn("each", F.explode(F.arrays_zip(wanted.alias("q"), F.kll_sketch_get_quantile_double("sketch", wanted).alias("value"))))
    return each.select("table_path", "each.q", "each.value", "amounts", "folders")


def merge_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the initial loads, add the summaries of all other folders, and read each table's quartiles from them."""
    root, lake = job_folder(spark, "amount_summaries"), read_table(spark, tables_dir, "lake_rows")
    store_summaries(lake.filter("batch = 'IL'"), root)
    update_summaries(lake.filter("batch <> 'IL'"), root)
    return merged_quantiles(spark, root)
