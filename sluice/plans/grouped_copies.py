"""Copies of many tables at once: one partitioned write per strategy instead of one write per table.

The driver holds one short record per registered table; rows never pass through it.
Every target folder lies at its own path under one root.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import copy_strategies as cs
from sluice.plans.control import plan_run, table_paths
from sluice.plans.replication import (
    DEFAULT_MODE, DEFAULT_RUN_DATE, INITIAL_LOAD, batch_rows, data_columns, folder_of,
)
from sluice.session import job_folder, read_table, run_concurrently
from sluice.sinks.parquet import publish_folders

LOG = logging.getLogger(__name__)

DEFAULT_ENV = "dev"
DEFAULT_REGION_NAME = "XXX"


@dataclass(frozen=True)
class TableCopy:
    """One table's copy: its strategy, source batch folder and target folder."""

    strategy: str
    table: str
    folder: str
    target: str


def write_groups(
    lake: DataFrame, copies: list[TableCopy], rows_of: Callable[[str, DataFrame, str], DataFrame], root: str
) -> dict[str, int | Exception]:
    """Write the copies, one job per strategy, and give each target's row count or its group's error.

    ``rows_of(strategy, source, folder)`` selects the rows to copy.
    """
    groups: dict[str, list[TableCopy]] = defaultdict(list)
    for copy in copies:
        groups[copy.strategy].append(copy)

    def write(strategy: str, group: list[TableCopy]) -> dict[str, int | Exception]:
        targets = [copy.target for copy in group]
        try:
            parts = []
            for folder in sorted({copy.folder for copy in group}):
                tables = lake.sparkSession.createDataFrame(
                    [(c.table, c.target) for c in group if c.folder == folder], "table_path string, target string"
                )
                source = batch_rows(lake, folder).join(tables, "table_path", "left_semi")
                parts.append(rows_of(strategy, source, folder).join(tables, "table_path"))
            rows = reduce(DataFrame.unionByName, parts).select(*data_columns(lake), "target")
            return dict(publish_folders(rows, "target", targets, root))
        except Exception as error:  # the other groups still run
            LOG.exception("copies by strategy %s failed", strategy)
            return dict.fromkeys(targets, error)

    results: dict[str, int | Exception] = {}
    for written in run_concurrently([lambda s=s, g=g: write(s, g) for s, g in sorted(groups.items())]):
        results |= written
    return results


def replicate_groups(
    control: DataFrame, lake: DataFrame, master: DataFrame, partners: DataFrame, mode: str, run_date: str, root: str,
    region: cs.Region = cs.DEFAULT_REGION,
) -> DataFrame:
    """One control-driven replication of every selected table, with an audit row per registration.

    Of several registrations with one target folder the highest id is copied
    and the others are 'superseded'.  An error fails only its strategy's tables.
    """
    spark = lake.sparkSession
    planned = sorted(plan_run(control, mode, run_date, cap=None).collect(), key=lambda r: r["ctl_id"])
    folders = sorted({folder_of(r["batch"]) for r in planned})
    in_run = F.col("batch").isin(folders)
    held = {tuple(r) for r in lake.filter(in_run).select("table_path", "batch").distinct().collect()}
    with_partners = {r["batch"] for r in partners.filter(in_run).select("batch").distinct().collect()}

    copies: dict[int, TableCopy] = {}
    results: dict[int, str] = {}
    winners: dict[str, int] = {}
    for row in planned:
        table, folder, strategy = f"{row['schema_name']}/{row['table_name']}", folder_of(row["batch"]), row["strategy"]
        if strategy not in cs.STRATEGIES:
            results[row["ctl_id"]] = "skipped"
        elif (table, folder) not in held or (strategy == "TABLE_X" and folder not in with_partners):
            results[row["ctl_id"]] = "missing"
        else:
            target = f"{table}/{cs.target_folder(strategy, folder)}/"
            copies[row["ctl_id"]] = TableCopy(strategy, table, folder, target)
            winners[target] = row["ctl_id"]
    written = write_groups(
        lake, [copies[i] for i in winners.values()],
        lambda strategy, source, folder: cs.copy_rows(strategy, source, master, partners, folder, region), root,
    )

    audit = []
    for row in planned:
        ctl_id, rows = row["ctl_id"], None
        target = copies[ctl_id].target if ctl_id in copies else None
        if target is None:
            result = results[ctl_id]
        elif winners[target] != ctl_id:
            result = "superseded"
        elif isinstance(written[target], Exception):
            result = "failed"
        else:
            result, rows = "ok", written[target]
        table = f"{row['schema_name']}/{row['table_name']}"
        audit.append((ctl_id, row["schedule"], row["strategy"], table, folder_of(row["batch"]), target, result, rows))
    return spark.createDataFrame(
        audit,
        "ctl_id bigint, schedule string, strategy string, table_path string, source_batch string, "
        "target_folder string, result string, rows_written bigint",
    )


def provision(
    control: DataFrame, lake: DataFrame, master: DataFrame, partners: DataFrame, env: str, region_name: str, root: str
) -> DataFrame:
    """Fill environment ``env`` with every enabled table's initial load, filtered to one region.

    A table's highest enabled registration decides its strategy.  Filters keep
    a source row at most once.  Tables filtered by allow-lists fail, before
    anything is written, if the region is unknown.  Any other error is raised
    once all groups have ended.
    """
    spark = lake.sparkSession
    region = cs.REGIONS.get(region_name)
    enabled = control.filter(F.col("bk") == "X")
    deciding = enabled.groupBy("schema_name", "table_name").agg(F.max("ctl_id").alias("ctl_id"))
    chosen = enabled.join(deciding.select("ctl_id"), "ctl_id", "left_semi")
    tables = table_paths(chosen, env, INITIAL_LOAD).join(chosen.select("ctl_id", "strategy").distinct(), "ctl_id").collect()
    counts = batch_rows(lake, INITIAL_LOAD).groupBy("table_path").count().collect()
    source_rows = {r["table_path"]: r["count"] for r in counts}

    def outcome(row) -> str:
        if row["strategy"] not in cs.STRATEGIES:
            return "skipped"
        if row["table"] not in source_rows:
            return "missing"
        return "failed" if region is None and row["strategy"] in ("F1", "F2") else "ok"

    copies = [TableCopy(r["strategy"], r["table"], INITIAL_LOAD, r["target_path"]) for r in tables if outcome(r) == "ok"]
    written = write_groups(
        lake, copies,
        lambda strategy, source, folder: cs.copy_rows(strategy, source, master, partners, folder, region, multiply=False),
        root,
    )
    for result in written.values():
        if isinstance(result, Exception):
            raise result
    return spark.createDataFrame(
        [
            (r["table"], r["ctl_id"], r["strategy"], r["target_path"], outcome(r), source_rows.get(r["table"], 0),
             written.get(r["target_path"]))
            for r in tables
        ],
        "table string, ctl_id bigint, strategy string, target_path string, result string, source_rows bigint, "
        "written_rows bigint",
    )


# ---------------------------------------------------------------- jobs over a tables folder


def _tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("control", "lake_rows", "master_rows", "partners")]


def replicate_batch_by_control(
    spark: SparkSession, tables_dir: str, mode: str = DEFAULT_MODE, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """One replication run with one write per strategy; an audit row per planned registration."""
    return replicate_groups(*_tables(spark, tables_dir), mode, run_date, job_folder(spark, "replica", "by_strategy"))


def provision_environment(
    spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV, region: str = DEFAULT_REGION_NAME
) -> DataFrame:
    """Fill an environment with every enabled table's initial load, cut down to one region."""
    return provision(*_tables(spark, tables_dir), env, region, job_folder(spark, "environments", env))


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

PROVISION_ENVIRONMENT_SQL = """
WITH chosen AS (
    SELECT ctl_id, strategy, schema_name || '/' || table_name AS t FROM control WHERE bk = 'X'
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY ctl_id DESC) = 1
), source AS (
    SELECT l.*, strategy FROM lake_rows l JOIN chosen ON table_path = t WHERE batch = 'IL'
), materials AS (
    SELECT DISTINCT col4 AS m FROM master_rows WHERE col4 IS NOT NULL
), groups AS (
    SELECT DISTINCT table_path AS gt, col5 AS g FROM source JOIN materials ON value = m WHERE col4 = 'TYPE_A'
), counted AS (
    SELECT table_path, count(*) AS source_rows,
           count(*) FILTER (CASE strategy WHEN 'FL' THEN true WHEN 'F1' THEN col1 = 'ABC'
               WHEN 'F2' THEN col2 IN ('0010', '0011', '0012')
               WHEN 'F3_JOIN' THEN col3 IN (SELECT col3 FROM master_rows WHERE col3 IS NOT NULL)
               WHEN 'F4_MX' THEN g IS NOT NULL
               WHEN 'TABLE_X' THEN id_y IN (SELECT id FROM partners WHERE batch = 'IL' AND id IS NOT NULL) END) AS kept
    FROM source LEFT JOIN groups ON table_path = gt AND col5 = g GROUP BY table_path
), judged AS (
    SELECT *, CASE WHEN strategy IS NULL OR strategy NOT IN ('FL', 'F1', 'F2', 'F3_JOIN', 'F4_MX', 'TABLE_X')
                   THEN 'skipped' WHEN source_rows IS NULL THEN 'missing' ELSE 'ok' END AS result
    FROM chosen LEFT JOIN counted ON t = table_path
)
SELECT t AS "table", ctl_id, strategy, 'to/DEV/' || t || '/IL/' AS target_path, result,
       coalesce(source_rows, 0) AS source_rows, CASE WHEN result = 'ok' THEN kept END AS written_rows
FROM judged
"""

REPLICATE_BATCH_BY_CONTROL_SQL = """
WITH planned AS (
    SELECT DISTINCT ctl_id, stype AS schedule, strategy, schema_name || '/' || table_name AS t,
           CASE WHEN load_type = 'IL' THEN 'IL' ELSE '20240115_DL' END AS b
    FROM control WHERE bk = 'X' AND stype IN ('DL', '12', '11')
), source AS (
    SELECT * FROM lake_rows WHERE batch IN ('IL', '20240115_DL')
), masters AS (
    SELECT col3 AS d, count(*) AS n3 FROM master_rows WHERE col3 IS NOT NULL GROUP BY col3
), groups AS (
    SELECT table_path AS gt, batch AS gb, col5 AS g, count(*) AS n4 FROM source
    WHERE col4 = 'TYPE_A' AND value IN (SELECT col4 FROM master_rows WHERE col4 IS NOT NULL) GROUP BY ALL
), siblings AS (
    SELECT batch AS pb, id, count(*) AS nx FROM partners WHERE id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT table_path, batch, count(*) AS fl, count(*) FILTER (col1 = 'ABC') AS f1,
           count(*) FILTER (col2 IN ('0010', '0011', '0012')) AS f2, coalesce(sum(n3), 0) AS f3,
           coalesce(sum(n4), 0) AS f4, coalesce(sum(nx), 0) AS tx
    FROM source LEFT JOIN masters ON col3 = d LEFT JOIN groups ON table_path = gt AND batch = gb AND col5 = g
         LEFT JOIN siblings ON batch = pb AND id_y = id
    GROUP BY table_path, batch
), judged AS (
    SELECT *, CASE WHEN strategy IS NULL OR strategy NOT IN ('FL', 'F1', 'F2', 'F3_JOIN', 'F4_MX', 'TABLE_X')
                   THEN 'skipped'
                   WHEN fl IS NULL OR (strategy = 'TABLE_X' AND b NOT IN (SELECT batch FROM partners)) THEN 'missing'
              END AS unwritten
    FROM planned LEFT JOIN counted ON t = table_path AND b = batch
), targeted AS (
    SELECT *, CASE WHEN unwritten IS NULL THEN t || '/' || CASE strategy WHEN 'FL' THEN 'IL' ELSE b END || '/' END AS target
    FROM judged
), decided AS (
    SELECT *, coalesce(unwritten, CASE WHEN ctl_id < max(ctl_id) OVER (PARTITION BY target) THEN 'superseded' ELSE 'ok'
                       END) AS result
    FROM targeted
)
SELECT ctl_id, schedule, strategy, t AS table_path, b AS source_batch, target AS target_folder, result,
       CAST(CASE WHEN result = 'ok' THEN CASE strategy WHEN 'FL' THEN fl WHEN 'F1' THEN f1 WHEN 'F2' THEN f2
            WHEN 'F3_JOIN' THEN f3 WHEN 'F4_MX' THEN f4 ELSE tx END END AS BIGINT) AS rows_written
FROM decided
"""
