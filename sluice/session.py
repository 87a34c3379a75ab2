"""Session-level helpers: where tables come from and where jobs may write."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.sluice.output.root"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write into.

    ``spark.sluice.output.root`` wins when set.  Otherwise the cluster's
    ``spark.checkpoint.dir`` is used (it must be a shared file system on a
    cluster).  Only a session in a single process may fall back to the SQL
    warehouse folder; elsewhere every executor would write to its own disk.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs, so that reruns overwrite it."""
    return "/".join([shared_root(spark), "sluice", *parts])


MAX_CONCURRENT_JOBS = 8


def run_concurrently(jobs: Sequence[Callable[[], object]], max_workers: int = MAX_CONCURRENT_JOBS) -> list:
    """Run independent Spark actions from a small thread pool and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so many
    small writes (one per table) share the cluster instead of queueing.  The
    first failure is raised after all jobs have finished.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
