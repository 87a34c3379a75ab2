"""Delta runs of a past period, planned with the control table as it was on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.control import DELTA_SCHEDULES, INITIAL_LOAD
from sluice.session import read_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-03-31"
VERSION_COLUMNS = ["ctl_id", "valid_from", "valid_to", "schema_name", "table_name", "load_type", "strategy", "bk", "stype"]


def _first_midnight(moment: Column) -> Column:
    """The first day whose midnight is not before ``moment``."""
    day = moment.cast("date")
    return F.when(day.cast("timestamp_ntz") < moment.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def daily_delta_plans(history: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Every registration that each day's delta run copies, seen as the control table stood at midnight.

    A version holds until the registration's next one starts or it ends itself,
    whichever comes first, so each version gives its own days and no day is
    looked up.  Versions repeated verbatim count once.  There is no cap.
    """
    start, end = (dt.date.fromisoformat(day) for day in (first_day, last_day))
    versions = history.select(*VERSION_COLUMNS).distinct()
    following = F.lead("valid_from").over(Window.partitionBy("ctl_id").orderBy("valid_from"))
    held = versions.withColumn("until", F.least(following, "valid_to"))
    copied = held.filter((F.col("bk") == "X") & F.col("stype").isin(list(DELTA_SCHEDULES)))
    first = F.greatest(_first_midnight(F.col("valid_from")), F.lit(start))
    last = F.least(F.date_sub(_first_midnight(F.col("until")), 1), F.lit(end))
    days = copied.withColumn("first", first).withColumn("last", last).filter("first <= last")
    runs = days.withColumn("day", F.explode(F.sequence("first", "last"))).withColumn("run_date", F.date_format("day", "yyyyMMdd"))
    initial = F.col("load_type").eqNullSafe(INITIAL_LOAD)
    return runs.select(
        "run_date", "ctl_id", F.col("stype").alias("schedule"), F.concat("schema_name", F.lit("/"), "table_name").alias("table_path"), "strategy",
        F.when(initial, INITIAL_LOAD).otherwise(F.concat("run_date", F.lit("_DL"))).alias("source_batch"),
    )


def plan_backfill_as_of(spark: SparkSession, tables_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Delta runs of every day of a past period, with the rows that each source folder still holds."""
    plans = daily_delta_plans(read_table(spark, tables_dir, "control_history"), first_day, last_day)
    folders = read_table(spark, tables_dir, "lake_rows").groupBy("table_path", F.col("batch").alias("source_batch")).agg(F.count(F.lit(1)).alias("held"))
    return plans.join(folders, ["table_path", "source_batch"], "left").select(
        "run_date", "ctl_id", "schedule", "table_path", "strategy", "source_batch", F.coalesce("held", F.lit(0)).cast("long").alias("source_rows")
    )


# Result SQL (DuckDB, views named as tables).
PLAN_BACKFILL_AS_OF_SQL = """
WITH runs AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
), seen AS (
    SELECT DISTINCT strftime(day, '%Y%m%d') AS run_date, h.*
    FROM runs JOIN control_history h ON h.valid_from <= day
    QUALIFY rank() OVER (PARTITION BY day, ctl_id ORDER BY valid_from DESC) = 1 AND (valid_to IS NULL OR valid_to > day)
), planned AS (
    SELECT run_date, ctl_id, stype AS schedule, schema_name || '/' || table_name AS table_path, strategy,
           CASE WHEN load_type = 'IL' THEN 'IL' ELSE run_date || '_DL' END AS source_batch
    FROM seen WHERE bk = 'X' AND stype IN ('DL', '12', '11')
)
SELECT p.*, coalesce(held, 0) AS source_rows
FROM planned p LEFT JOIN (SELECT table_path, batch, count(*) AS held FROM lake_rows GROUP BY ALL) l
     ON l.table_path = p.table_path AND l.batch = p.source_batch
"""
