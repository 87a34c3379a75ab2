"""Land batches as their files arrive, resuming from a checkpoint without loss or repeats.

Landing lines arrive as Parquet files in a folder, each file holding whole
landing files' lines (``server, batch_name, file_name, line_no, line``).  Each
micro-batch

1. stores its lines under ``received/key=<hex of batch_name>/epoch=../`` with
   dynamic partition overwrite, so a micro-batch replayed after a failure
   rewrites the same partitions instead of appending them again, and a batch's
   lines are read back from its own folder without listing the others;
2. re-lands only the batches it touched, from all their lines received so far,
   exactly as the batch ingestion does (staging Parquet and quarantine per
   batch, both overwritten per batch);
3. overwrites those batches' report rows.

Once every file has arrived, the report equals the batch ingestion's report
over the same lines.  The stream checkpoint records which arrival files were
processed, so a restart resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.landing import LandingInputs, ingest_by_policy
from sluice.sinks.parquet import read_folders, rows_by_folder, write_partitions

LINE_SCHEMA = "server string, batch_name string, file_name string, line_no bigint, line string"


def batch_key(batch_name: str) -> str:
    """Folder key of a batch: the hex of its name, safe in any path."""
    return batch_name.encode("utf-8").hex().upper()


def _process(
    spark: SparkSession, lines: DataFrame, epoch_id: int, descriptors: DataFrame, server_envs: DataFrame, root: str
) -> None:
    received = f"{root}/received"
    tagged = lines.withColumn("key", F.hex("batch_name")).withColumn("epoch", F.lit(epoch_id).cast("long"))
    write_partitions(tagged, received, ["key", "epoch"])
    touched = [r["batch_name"] for r in lines.select("batch_name").distinct().collect()]
    if not touched:
        return
    folders = [f"{received}/key={batch_key(b)}" for b in touched]
    so_far = read_folders(spark, LINE_SCHEMA, folders, received).select(*[c.split(" ")[0] for c in LINE_SCHEMA.split(", ")])
    inputs = LandingInputs.build(so_far, descriptors)
    report = ingest_by_policy(inputs, server_envs, f"{root}/staging", f"{root}/quarantine")
    tagged_report = report.withColumn("_batch", F.col("batch_name"))
    write_partitions(tagged_report, f"{root}/report", ["_batch"], rows_by_folder(report, "batch_name").values())


def ingest_landing_stream(
    spark: SparkSession,
    arrivals: str,
    descriptors: DataFrame,
    server_envs: DataFrame,
    root: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process every arrival file not yet processed, then return the per-batch report so far.

    ``root`` holds the checkpoint, the received lines, the staged batches, the
    quarantine and the report.  Runs until the arrivals present now are
    processed (``availableNow``) in micro-batches of ``files_per_trigger`` files.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, epoch_id: _process(spark, df, epoch_id, descriptors, server_envs, root)
        )
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_report(spark, root)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-batch landing report written so far."""
    return spark.read.parquet(f"{root}/report").drop("_batch")
