"""Landing files to a DataFrame of lines, the form the landing ingestion works on.

Files sit in ``<root>/<server>/<batch_name>/<file_name>``.  Each file is read
whole and split into numbered lines, so line numbers are exact and line 1 is
the header whatever the split sizes.  A file is read by one task; landing
files are modest, and a file over 2 GB would need a line-numbering scan of its
own.  Spark's file scans skip names starting with '_' or '.', so hidden files
never reach the lines; :func:`list_landing_files` lists every file, hidden
ones included, so the landing report can still count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT = r"^.*/([^/]+)/([^/]+)/([^/]+)$"


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """``server, batch_name, file_name, line_no, line`` for every visible landing file under ``root``."""
    files = spark.read.text(f"{root.rstrip('/')}/*/*/*", wholetext=True).select(
        F.col("value").alias("content"), F.col("_metadata.file_path").alias("path")
    )
    path = F.expr("try_url_decode(path)")
    lines = files.select(
        F.regexp_extract(path, LAYOUT, 1).alias("server"),
        F.regexp_extract(path, LAYOUT, 2).alias("batch_name"),
        F.regexp_extract(path, LAYOUT, 3).alias("file_name"),
        F.split(F.regexp_replace("content", "\n\\z", ""), "\n", -1).alias("lines"),
    )
    return lines.select(
        "server", "batch_name", "file_name", F.posexplode("lines").alias("pos", "line")
    ).select("server", "batch_name", "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """``server, batch_name, file_name`` of every file under ``root``, hidden ones included.

    A file-system listing on the driver (the same metadata Spark lists before
    any file scan); it reads no file contents.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*/*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    rows = []
    for status in statuses:
        if status.isFile():
            path = status.getPath()
            batch = path.getParent()
            rows.append((batch.getParent().getName(), batch.getName(), path.getName()))
    return spark.createDataFrame(rows, "server string, batch_name string, file_name string")
