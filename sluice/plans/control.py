"""The control table: one row per registered lake table, and the run plans derived from it.

Codes compare exactly as written: ``bk`` must be ``'X'`` and ``stype`` the
schedule code, with no trimming or case folding.  Rows repeated verbatim count
once.  Plans are capped at 400 tables per run date and schedule, in a stable
order (schema, table, registration id), so the cap never drops arbitrary rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import job_folder, read_table
from sluice.sinks.delimited import holds_line_breaks, write_delimited
from sluice.sources.delimited import read_semicolon

PLAN_CAP = 400
# Schedules of a delta run, in the order they are processed.
DELTA_SCHEDULES = ("DL", "12", "11")
PLAN_ORDER = ["schema_name", "table_name", "ctl_id"]
PLAN_COLUMNS = [
    "run_date", "schedule", "schedule_order", "rank", "ctl_id", "schema_name", "table_name", "strategy", "batch",
]
INITIAL_LOAD = "IL"
FULL_LOAD = "FL"


def _enabled(control: DataFrame) -> DataFrame:
    return control.distinct().filter(F.col("bk") == "X")


def _batch(run_date: Column) -> Column:
    return F.when(F.col("load_type") == INITIAL_LOAD, F.lit(INITIAL_LOAD)).otherwise(run_date)


def _ranked(rows: DataFrame, cap: int | None) -> DataFrame:
    window = Window.partitionBy("run_date", "schedule").orderBy(*PLAN_ORDER)
    ranked = rows.withColumn("rank", F.row_number().over(window))
    return ranked if cap is None else ranked.filter(F.col("rank") <= cap)


def plan_delta(control: DataFrame, run_dates: Sequence[str], cap: int | None = PLAN_CAP) -> DataFrame:
    """Tables a delta run copies for each run date: schedules DL, 12 and 11, ``cap`` each.

    The dates become an array column exploded per row (no join); the cap is a
    ranked window per (run date, schedule).
    """
    order = F.create_map(*[x for i, s in enumerate(DELTA_SCHEDULES) for x in (F.lit(s), F.lit(i + 1))])
    rows = _enabled(control).filter(F.col("stype").isin(list(DELTA_SCHEDULES)))
    rows = rows.withColumn("run_date", F.explode(F.array(*[F.lit(d) for d in run_dates])))
    rows = rows.withColumn("schedule", F.col("stype")).withColumn("schedule_order", order[F.col("stype")])
    ranked = _ranked(rows, cap).withColumn("batch", _batch(F.col("run_date")))
    return ranked.select(
        *[F.col(c).cast("int") if c in ("schedule_order", "rank") else F.col(c) for c in PLAN_COLUMNS]
    )


def plan_monthly(control: DataFrame, cap: int | None = PLAN_CAP) -> DataFrame:
    """Tables a monthly run copies: schedule ML, ``cap`` at most, always from the initial load."""
    rows = _enabled(control).filter(F.col("stype") == "ML").select(
        "*", F.lit(None).cast("string").alias("run_date"), F.lit("ML").alias("schedule")
    )
    ranked = _ranked(rows, cap)
    return ranked.select(
        "run_date", "schedule", F.lit(1).alias("schedule_order"), F.col("rank").cast("int").alias("rank"),
        "ctl_id", "schema_name", "table_name", "strategy", F.lit(INITIAL_LOAD).alias("batch"),
    )


def plan_schedule(control: DataFrame, schedule: str, run_date: str, cap: int | None = PLAN_CAP) -> DataFrame:
    """Tables a run of any other schedule code copies for ``run_date``, ``cap`` at most."""
    rows = _enabled(control).filter(F.col("stype") == schedule).select(
        "*", F.lit(run_date).alias("run_date"), F.lit(schedule).alias("schedule")
    )
    ranked = _ranked(rows, cap)
    return ranked.select(
        "run_date", "schedule", F.lit(1).alias("schedule_order"), F.col("rank").cast("int").alias("rank"),
        "ctl_id", "schema_name", "table_name", "strategy", _batch(F.col("run_date")).alias("batch"),
    )


def plan_run(control: DataFrame, mode: str, run_date: str | None, cap: int | None = PLAN_CAP) -> DataFrame:
    """The plan of one run: delta for 'DL', monthly for 'ML', else the schedule named by ``mode``.

    Without a cap (None) every selected table is planned.
    """
    if mode == "DL":
        return plan_delta(control, [run_date], cap)
    if mode == "ML":
        return plan_monthly(control, cap)
    return plan_schedule(control, mode, run_date, cap)


def run_coverage(control: DataFrame, cap: int = PLAN_CAP) -> DataFrame:
    """For every control row, whether its schedule's run copies it or the cap leaves it out.

    ``selected`` is how many rows the schedule selects before the cap and
    ``rank`` the row's place among them; both are null for rows that are not
    enabled or have no schedule.
    """
    rows = control.distinct().withColumn("_selected", F.coalesce(F.col("bk") == "X", F.lit(False)) & F.col("stype").isNotNull())
    schedule = Window.partitionBy("stype")
    selected = rows.filter("_selected").select(
        "ctl_id", "schema_name", "table_name", "stype",
        F.count(F.lit(1)).over(schedule).alias("selected"),
        F.row_number().over(schedule.orderBy(*PLAN_ORDER)).cast("int").alias("rank"),
    ).withColumn("status", F.when(F.col("rank") <= cap, "planned").otherwise("left_out"))
    unscheduled = F.when(F.col("bk") == "X", "unscheduled").otherwise("disabled").alias("status")
    others = rows.filter("NOT _selected").select("ctl_id", "schema_name", "table_name", "stype", unscheduled)
    return selected.unionByName(others, allowMissingColumns=True).withColumnRenamed("stype", "schedule")


def table_paths(control: DataFrame, env: str, run_batch: str) -> DataFrame:
    """Source and target lake paths, batch folder and flat name of each control row for a run."""
    env_upper = env.upper()
    table = F.concat(F.col("schema_name"), F.lit("/"), F.col("table_name"))
    folder = F.when((F.lit(run_batch) == INITIAL_LOAD) | (F.col("load_type") == INITIAL_LOAD), INITIAL_LOAD).otherwise(
        F.lit(run_batch + "_DL")
    )
    target = F.when(F.col("strategy") == FULL_LOAD, INITIAL_LOAD).otherwise(F.col("batch_folder"))
    rows = control.distinct().select("ctl_id", table.alias("table"), folder.alias("batch_folder"), "strategy")
    rows = rows.withColumn("target_folder", target)
    return rows.select(
        "ctl_id",
        "table",
        F.translate("table", "/", "_").alias("flat_name"),
        "batch_folder",
        "target_folder",
        F.concat(F.lit(f"from/{env_upper}/"), "table", F.lit("/"), "batch_folder", F.lit("/")).alias("source_path"),
        F.concat(F.lit(f"to/{env_upper}/"), "table", F.lit("/"), "target_folder", F.lit("/")).alias("target_path"),
    )


def schema_summary(control: DataFrame) -> DataFrame:
    """Per schema: distinct tables, distinct registrations and distinct tables enabled with 'X'."""
    return control.groupBy("schema_name").agg(
        F.count_distinct("table_name").alias("tables"),
        F.count_distinct("ctl_id").alias("registrations"),
        F.count_distinct(F.when(F.col("bk") == "X", F.col("table_name"))).alias("enabled"),
    )


def first_rows(control: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct control rows by (schema, table, id), nulls first, numbered from 1.

    Ordering then limiting plans a top-n per partition, never a global sort of
    the table; only the n survivors are numbered.
    """
    order = [F.col(c).asc_nulls_first() for c in PLAN_ORDER]
    top = control.distinct().orderBy(*order).limit(n)
    numbered = top.withColumn("ord", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("ord", *control.columns)


# ---------------------------------------------------------------- jobs over a tables folder

DEFAULT_RUN_DATES = ("20240115",)
DEFAULT_SCHEDULE = "BT"
DEFAULT_RUN_DATE = "20240115"
DEFAULT_ENV = "qual"


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "control")


def derive_table_paths(
    spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV, run_batch: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Lake paths of every control row for a run in ``env`` of batch ``run_batch``."""
    return table_paths(_control(spark, tables_dir), env, run_batch)


def plan_delta_load(spark: SparkSession, tables_dir: str, run_dates: Sequence[str] = DEFAULT_RUN_DATES) -> DataFrame:
    """Tables a delta run copies for each run date."""
    return plan_delta(_control(spark, tables_dir), list(run_dates))


def plan_monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables a monthly run copies."""
    return plan_monthly(_control(spark, tables_dir))


def plan_schedule_load(
    spark: SparkSession, tables_dir: str, schedule: str = DEFAULT_SCHEDULE, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Tables a run of schedule ``schedule`` copies for ``run_date``."""
    return plan_schedule(_control(spark, tables_dir), schedule, run_date)


def report_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each control row's schedule copies it, and how many rows that run selects before its cap."""
    return run_coverage(_control(spark, tables_dir))


def list_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake schemas named in the control table with their table counts."""
    return schema_summary(_control(spark, tables_dir))


def first_control_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` control rows in a stable order."""
    return first_rows(_control(spark, tables_dir), n)


def control_semicolon_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the control table as semicolon text with a header and read it back with inferred types."""
    target = job_folder(spark, "exports", "control_semicolon")
    control = _control(spark, tables_dir)
    write_delimited(control, target, ";")
    return read_semicolon(spark, target, multi_line=holds_line_breaks(control))


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

LIST_SCHEMAS_SQL = """
SELECT schema_name,
       COUNT(DISTINCT table_name) AS tables,
       COUNT(DISTINCT ctl_id) AS registrations,
       COUNT(DISTINCT CASE WHEN bk = 'X' THEN table_name END) AS enabled
FROM control GROUP BY schema_name
"""

DERIVE_TABLE_PATHS_SQL = """
SELECT ctl_id, "table", replace("table", '/', '_') AS flat_name, batch_folder, target_folder,
       'from/QUAL/' || "table" || '/' || batch_folder || '/' AS source_path,
       'to/QUAL/' || "table" || '/' || target_folder || '/' AS target_path
FROM (
    SELECT ctl_id, schema_name || '/' || table_name AS "table", batch_folder,
           CASE WHEN strategy = 'FL' THEN 'IL' ELSE batch_folder END AS target_folder
    FROM (
        SELECT DISTINCT *, CASE WHEN load_type = 'IL' THEN 'IL' ELSE '20240115_DL' END AS batch_folder FROM control
    )
)
"""

_PLAN_SELECT = """
SELECT {run_date} AS run_date, stype AS schedule, CAST({order} AS INTEGER) AS schedule_order,
       CAST(ROW_NUMBER() OVER (PARTITION BY stype ORDER BY schema_name, table_name, ctl_id) AS INTEGER) AS rank,
       ctl_id, schema_name, table_name, strategy, {batch} AS batch
FROM (SELECT DISTINCT * FROM control) WHERE bk = 'X' AND stype IN ({codes})
"""

PLAN_DELTA_LOAD_SQL = "SELECT * FROM (" + _PLAN_SELECT.format(
    run_date="'20240115'",
    order="CASE stype WHEN 'DL' THEN 1 WHEN '12' THEN 2 ELSE 3 END",
    batch="CASE WHEN load_type = 'IL' THEN 'IL' ELSE '20240115' END",
    codes="'DL', '12', '11'",
) + ") WHERE rank <= 400"

PLAN_MONTHLY_LOAD_SQL = "SELECT * FROM (" + _PLAN_SELECT.format(
    run_date="CAST(NULL AS VARCHAR)", order="1", batch="'IL'", codes="'ML'"
) + ") WHERE rank <= 400"

PLAN_SCHEDULE_LOAD_SQL = "SELECT * FROM (" + _PLAN_SELECT.format(
    run_date="'20240115'",
    order="1",
    batch="CASE WHEN load_type = 'IL' THEN 'IL' ELSE '20240115' END",
    codes="'BT'",
) + ") WHERE rank <= 400"

REPORT_RUN_COVERAGE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM control), chosen AS (
    SELECT ctl_id, count(*) OVER (PARTITION BY stype) AS selected,
           CAST(row_number() OVER (PARTITION BY stype ORDER BY schema_name, table_name, ctl_id) AS INTEGER) AS rank
    FROM rows WHERE bk = 'X' AND stype IS NOT NULL
)
SELECT r.ctl_id, r.schema_name, r.table_name, r.stype AS schedule, c.selected, c.rank,
       CASE WHEN r.bk IS DISTINCT FROM 'X' THEN 'disabled' WHEN r.stype IS NULL THEN 'unscheduled'
            WHEN c.rank <= 400 THEN 'planned' ELSE 'left_out' END AS status
FROM rows r LEFT JOIN chosen c USING (ctl_id)
"""

FIRST_CONTROL_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY schema_name NULLS FIRST, table_name NULLS FIRST, ctl_id NULLS FIRST)
            AS INTEGER) AS ord, *
FROM (
    SELECT DISTINCT * FROM control
    ORDER BY schema_name NULLS FIRST, table_name NULLS FIRST, ctl_id NULLS FIRST
    LIMIT 20
)
"""

CONTROL_SEMICOLON_ROUND_TRIP_SQL = "SELECT * FROM control"
