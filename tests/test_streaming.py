"""Streaming forms: same results as the batch jobs, and a restart neither loses nor repeats lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators.regression import fit_forest, score
from sluice.plans.landing import LandingInputs, batch_folder, ingest_by_policy
from sluice.streaming.landing_stream import ingest_landing_stream
from sluice.streaming.scoring_stream import score_request_stream
from tests.conftest import normalised, tables_dir


def _write_rounds(df, folder, key_cols, rounds):
    group = F.abs(F.hash(*key_cols)) % rounds
    for g in range(rounds):
        df.filter(group == g).coalesce(1).write.mode("append").parquet(folder)


def test_landing_stream_matches_batch_after_restart(spark, tmp_path):
    folder = tables_dir("odd")
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    descriptors = spark.read.parquet(f"{folder}/descriptors.parquet")
    envs = spark.read.parquet(f"{folder}/server_envs.parquet")
    arrivals, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    keys = ["server", "batch_name", "file_name"]
    first = lines.filter(F.abs(F.hash(*keys)) % 2 == 0)
    rest = lines.filter(F.abs(F.hash(*keys)) % 2 == 1)
    _write_rounds(first, arrivals, keys, 2)
    ingest_landing_stream(spark, arrivals, descriptors, envs, out, files_per_trigger=1)
    _write_rounds(rest, arrivals, keys, 2)
    streamed = ingest_landing_stream(spark, arrivals, descriptors, envs, out, files_per_trigger=1)
    again = ingest_landing_stream(spark, arrivals, descriptors, envs, out, files_per_trigger=1)
    batch = ingest_by_policy(
        LandingInputs.build(lines, descriptors), envs, str(tmp_path / "b_staging"), str(tmp_path / "b_quarantine")
    )
    assert normalised(streamed.select(batch.columns).collect()) == normalised(batch.collect())
    assert normalised(again.select(batch.columns).collect()) == normalised(batch.collect())
    # Each batch is its own typed table (inferred batches of one table may differ), so compare per batch.
    for r in batch.filter("status = 'ok'").collect():
        place = (r["server"], r["table_name"], r["batch_name"].split("-")[2], r["batch_name"])
        streamed_rows = spark.read.parquet(batch_folder(f"{out}/staging", *place))
        batch_rows = spark.read.parquet(batch_folder(str(tmp_path / "b_staging"), *place))
        assert streamed_rows.schema == batch_rows.schema
        assert normalised(streamed_rows.collect()) == normalised(batch_rows.collect())
    streamed_q = spark.read.parquet(f"{out}/quarantine")
    batch_q = spark.read.parquet(str(tmp_path / "b_quarantine"))
    assert normalised(streamed_q.select(batch_q.columns).collect()) == normalised(batch_q.collect())
    received = spark.read.parquet(f"{out}/received").drop("epoch", "key")
    assert received.count() == lines.count()
    assert received.exceptAll(lines.select(received.columns)).count() == 0


def test_scoring_stream_scores_each_line_once(spark, tmp_path):
    folder = tables_dir("sf0.001")
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    requests = spark.read.parquet(f"{folder}/purchase_requests.parquet")
    model = fit_forest(purchases)
    arrivals, sink, checkpoint = (str(tmp_path / p) for p in ("arrivals", "sink", "checkpoint"))
    keys = requests.columns
    requests.filter(F.abs(F.xxhash64(*keys)) % 3 == 0).write.mode("append").parquet(arrivals)
    score_request_stream(spark, model, arrivals, requests.schema, sink, checkpoint)
    requests.filter(F.abs(F.xxhash64(*keys)) % 3 != 0).write.mode("append").parquet(arrivals)
    streamed = score_request_stream(spark, model, arrivals, requests.schema, sink, checkpoint)
    streamed = score_request_stream(spark, model, arrivals, requests.schema, sink, checkpoint)
    batch = score(model, requests).select("User_ID", "Product_ID", F.col("prediction").alias("Purchase"))
    assert streamed.count() == requests.count()
    assert normalised(streamed.collect()) == normalised(batch.collect())
