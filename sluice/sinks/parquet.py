"""Parquet writers.  Every write replaces its target; none appends."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import run_concurrently

DEFAULT_MAX_ROWS = 30_000_000
#: Folders of at most this many rows are written whole, each by one task.
FOLDER_ROWS = 1_000_000
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Threads that list folders side by side must not restore each other's setting.
_LISTING = Lock()


def write_capped(df: DataFrame, path: str, max_rows: int = DEFAULT_MAX_ROWS) -> None:
    """Overwrite ``path`` with Parquet files of at most ``max_rows`` rows each.

    The writer rolls to a new file at the cap, so files stay bounded without
    funnelling the data through one task.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(path)


def write_compact(df: DataFrame, path: str, files: int = 1) -> None:
    """Overwrite ``path`` with exactly ``files`` Parquet files (fewer only when rows are fewer).

    A round-robin repartition spreads rows evenly; adaptive execution keeps an
    explicit partition count.  ``files=1`` sends all rows through one task, so
    keep it for small outputs.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    df.repartition(files).write.mode("overwrite").parquet(path)


def rows_by_folder(rows: DataFrame, column: str) -> dict[str, int]:
    """How many rows go to each folder that ``column`` names."""
    return dict(map(tuple, rows.groupBy(F.col(f"`{column}`")).agg(F.count(F.lit(1))).collect()))


def spread_folders(df: DataFrame, partition_cols: list[str], sizes: Collection[int] | None = None) -> DataFrame:
    """Gather the rows of each partition folder, so that few tasks write to it.

    A ``rebalance`` splits large folders, but sizes its tasks by bytes alone: one
    task may get thousands of small folders, and making files is what takes time
    there.  If ``sizes``, the rows of every folder, are known and none is large,
    the folders are dealt to several tasks per core instead.
    """
    if not sizes or max(sizes) > FOLDER_ROWS:
        return df.hint("rebalance", *partition_cols)
    tasks = max(4 * df.sparkSession.sparkContext.defaultParallelism, sum(sizes) // FOLDER_ROWS)
    return df.repartition(min(tasks, len(sizes)), *partition_cols)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], sizes: Collection[int] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite makes reruns idempotent per partition while
    leaving partitions of other runs in place.  Each partition's rows are
    gathered into few files (see :func:`spread_folders`, which takes ``sizes``),
    instead of every task writing a small file into every partition.
    """
    (
        spread_folders(df, partition_cols, sizes)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def rows_per_file(spark, path: str) -> DataFrame:
    """One row per Parquet data file under ``path``: ``file_name`` and ``rows``.

    Counts come from a scan of the hidden ``_metadata`` column, grouped per file.
    """
    data = spark.read.parquet(path)
    return data.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"))


# ---------------------------------------------------------------- folders replaced as a set


def folder_key(name: str) -> str:
    """Key of a folder name in a path: its hex, safe whatever the name holds."""
    return name.encode("utf-8").hex().upper()


def _located(spark: SparkSession, folder: str):
    """The file system and path object of ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def encoded_path(spark: SparkSession, folder: str) -> str:
    """Host and path of ``folder``, written as in the ``_metadata.file_path`` of its files, where the scheme comes first."""
    files, path = _located(spark, folder)
    place = files.makeQualified(path).toUri()
    return (place.getRawAuthority() or "") + place.getRawPath()


@contextmanager
def run_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under ``parent`` for one run's intermediate tables, removed when the run ends."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = _located(spark, folder)
        fs.delete(path, True)


def replace_folders(rows: DataFrame, column: str, names: Collection[str], root: str) -> None:
    """Replace the folder of every name in ``names`` by its rows, in one partitioned write.

    ``column`` holds each row's name; folders are ``<root>/folder=<key of the
    name>``.  A name without rows ends with an empty folder, which a partitioned
    write alone would leave as it was.  Folders of other names are untouched.
    """
    spark = rows.sparkSession
    sizes = rows_by_folder(rows, column)
    write_partitions(rows.withColumn("folder", F.hex(column)), root, ["folder"], sizes.values())
    files, _ = _located(spark, root)
    path, empty = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, rows.limit(0)
    for folder in (f"{root}/folder={folder_key(name)}" for name in names if name not in sizes):
        if files.exists(path(folder)):
            empty.write.mode("overwrite").parquet(folder)


# ---------------------------------------------------------------- folders published at their own paths


def read_folders(spark: SparkSession, schema: StructType | str, folders: list[str], table: str | None = None) -> DataFrame:
    """The Parquet files of many small folders, listed by a few tasks per core where Spark would start one per folder.

    ``table`` is the path of the partitioned table that the folders belong to, if they do.
    """
    reader = spark.read.schema(schema)
    with _LISTING:
        before = spark.conf.get(LISTING_TASKS_CONF)
        spark.conf.set(LISTING_TASKS_CONF, 4 * spark.sparkContext.defaultParallelism)
        try:
            return (reader.option("basePath", table) if table else reader).parquet(*folders)
        finally:
            spark.conf.set(LISTING_TASKS_CONF, before)


class StagedFolders:
    """Rows written once into a run's own folder, with a folder per name, each of which is then moved to its place.

    ``column`` holds each row's name; it is not stored.  Moves are the only work
    per name on Spark's driver, so the file system is looked up once for all.
    """

    def __init__(self, rows: DataFrame, column: str, run: str):
        self.spark, self.run, self.key = rows.sparkSession, run, unused_name(rows, "folder")
        keyed = rows.withColumn(self.key, F.hex(F.col(f"`{column}`"))).drop(column)
        self.counts = rows_by_folder(rows, column)
        spread_folders(keyed, [self.key], self.counts.values()).write.option("maxRecordsPerFile", DEFAULT_MAX_ROWS).partitionBy(self.key).parquet(f"{run}/rows")
        rows.limit(0).drop(column).coalesce(1).write.parquet(f"{run}/empty")
        self.files, self.empty = _located(self.spark, f"{run}/empty")
        self.path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.copy = self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
        self.conf = self.spark.sparkContext._jsc.hadoopConfiguration()

    def count(self, name: str) -> int:
        """Rows written for ``name``."""
        return self.counts.get(name, 0)

    def publish(self, name: str, target: str, replaced: str) -> None:
        """Move the folder of ``name`` to ``target``, and what was there before to ``replaced``; without rows it holds an empty file."""
        place = self.path(target)
        if name in self.counts:
            source = self.path(f"{self.run}/rows/{self.key}={folder_key(name)}")
        else:
            source = self.path(f"{self.run}/{folder_key(name)}")
            self.copy(self.files, self.empty, self.files, source, False, self.conf)
        if not self.files.exists(place):
            self.files.mkdirs(place.getParent())
            self._move(source, place)
            return
        before = self.path(replaced)
        self.files.mkdirs(before.getParent())
        self._move(place, before)
        try:
            self._move(source, place)
        except OSError:
            self._move(before, place)
            raise

    def _move(self, source, target) -> None:
        """Rename a folder; the folder above its new place is there."""
        if not self.files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")


def publish_folders(rows: DataFrame, column: str, targets: Collection[str], root: str) -> dict[str, int]:
    """Put the rows of every target at ``<root>/<target>`` with one partitioned write, and count them.

    ``column`` holds each row's target, a relative path; it is not stored.  All
    rows are written once, to a folder per target in a staging area, and each
    folder is then moved into place, so the number of Spark jobs doesn't depend
    on the number of targets.  What a target held before moves to
    ``<root>/_replaced/<run>/<target>``, from where it can be restored or purged.  A
    target without rows ends with a file that has none; others are untouched.
    An error before the moves leaves every target as it was.
    """
    for target in targets:
        if not {"", ".", ".."}.isdisjoint(target.strip("/").split("/")):
            raise ValueError(f"{target!r} is no path below its root")
    if not targets:
        return {}
    with run_folder(rows.sparkSession, f"{root}/_staging") as run:
        staged, replaced = StagedFolders(rows, column, run), f"{root}/_replaced/{uuid.uuid4().hex}"
        run_concurrently(
            [partial(staged.publish, t, f"{root}/{t.strip('/')}", f"{replaced}/{t.strip('/')}") for t in targets]
        )
    return {target: staged.count(target) for target in targets}


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column of ``rows`` is called so in any case."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
