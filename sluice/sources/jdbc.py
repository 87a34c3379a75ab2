"""Relational sources over JDBC: whole tables read in parallel, and SQL run inside the database.

A partitioned read splits on a numeric column between its minimum and
maximum; the bounds only split the work and never filter rows.  A query read
ships the SQL to the database as an aliased subquery, so its filters run
there.  These readers need a JDBC driver on the classpath and a reachable
database; they are plain uses of Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = read_query(spark, url, query, properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    properties: dict,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``column``.

    Rows outside the bounds still arrive, in the first and last partitions,
    so bounds only balance the work.
    """
    lo, hi = bounds if bounds is not None else column_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1), numPartitions=partitions,
        properties=properties,
    )


def read_query(spark: SparkSession, url: str, query: str, properties: dict, alias: str = "q") -> DataFrame:
    """The result of ``query`` run by the database, read as an aliased subquery."""
    return spark.read.jdbc(url, f"({query}) {alias}", properties=properties)
