"""Score purchase requests as they arrive with a model fitted once, exactly once per line.

Requests arrive as Parquet files.  The stream applies a fitted pipeline model
to each micro-batch and appends ``User_ID, Product_ID, Purchase`` (the
prediction) to a Parquet sink.  The file sink and the checkpoint together
commit each micro-batch once, so after a stop and restart no line is lost or
scored twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.regression import score


def score_request_stream(
    spark: SparkSession,
    model: PipelineModel,
    arrivals: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Score every arrival file not yet scored, then return all predictions in the sink."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    scored = score(model, stream).select("User_ID", "Product_ID", F.col("prediction").alias("Purchase"))
    query = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)
