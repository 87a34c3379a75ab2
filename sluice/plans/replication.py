"""Replication between lake zones, as the control table dictates.

Lake records arrive as one DataFrame (``lake_rows``): ``table_path`` names the
table (``schema/table``), ``batch`` its batch folder (``IL`` or
``yyyyMMdd_DL``) and ``subfolder`` the run subfolder.  A run batch ``B`` reads
folder ``IL`` for ``'IL'`` and ``B_DL`` otherwise, across all subfolders.

Two ways to copy:

* ``copy_all_tables`` applies one strategy to every table of a batch in a
  single distributed job, written partitioned by table and target folder;
* ``replicate`` runs one control-driven replication: it plans from the control
  table, stages the planned source folders with one scan, then copies each
  planned table by its own strategy with one read (of its staged partition)
  and one write, concurrently across tables, isolating failures per table,
  and returns one audit record per planned table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.operators import copy_strategies as cs
from sluice.plans.control import PLAN_CAP, plan_delta, plan_run
from sluice.session import job_folder, read_table, run_concurrently
from sluice.sinks.parquet import DEFAULT_MAX_ROWS, StagedFolders, encoded_path, folder_key, publish_folders, read_folders, run_folder

LOG = logging.getLogger(__name__)

INITIAL_LOAD = "IL"
DEFAULT_BATCH = "IL"
MAX_CONCURRENT_COPIES = 16
#: Days of a backfill whose copies one job writes; their rows lie in the staging area together.
DAYS_PER_WRITE = 14

AUDIT_SCHEMA = (
    "test_id string, ctl_id bigint, element string, schedule string, strategy string, source_batch string, "
    "target_folder string, result string, reason string, rows_written bigint, timestamp timestamp_ntz"
)


def folder_of(run_batch: str) -> str:
    """Batch folder read for run batch ``run_batch``: 'IL' or '<date>_DL'."""
    return INITIAL_LOAD if run_batch == INITIAL_LOAD else f"{run_batch}_DL"


LOCATION_COLUMNS = ("table_path", "batch", "subfolder")


def data_columns(lake: DataFrame) -> list[str]:
    """The record columns a copy writes: all but the table, batch folder and subfolder."""
    return [c for c in lake.columns if c not in LOCATION_COLUMNS]


def batch_rows(lake: DataFrame, folder: str) -> DataFrame:
    """All records of batch folder ``folder`` of every table, across subfolders (pushed to the scan)."""
    return lake.filter(F.col("batch") == folder)


# ---------------------------------------------------------------- one strategy, all tables


def copy_all_tables(
    lake: DataFrame,
    strategy: str,
    run_batch: str,
    target_root: str,
    master: DataFrame | None = None,
    partners: DataFrame | None = None,
    region: cs.Region = cs.DEFAULT_REGION,
    rows_fn=None,
) -> DataFrame:
    """Copy batch ``run_batch`` of every table by ``strategy`` in one job.

    Each table with source rows gets ``<target_root>/<table_path>/<folder>/``
    replaced, even if none of its rows are copied; other tables are left
    alone.  The rows of all tables are written once, by one job.  Returns the
    rows as they now lie in the targets, with ``table_path``, ``source_batch`` and
    ``target_folder`` in front of the data columns.
    """
    spark, folder = lake.sparkSession, folder_of(run_batch)
    source = batch_rows(lake, folder)
    rows = rows_fn(source) if rows_fn is not None else cs.copy_rows(strategy, source, master, partners, folder, region)
    target = F.concat("table_path", F.lit(f"/{cs.target_folder(strategy, folder)}/"))
    stored = rows.select(*data_columns(lake), target.alias("target_folder"))
    targets = {r.target_folder: r.table_path for r in source.select("table_path", target.alias("target_folder")).distinct().collect()}
    publish_folders(stored, "target_folder", targets, target_root)
    schema = stored.drop("target_folder").schema
    if not targets:
        return spark.createDataFrame([], schema).select(*_places("", "", folder), *schema.names)
    written = read_folders(spark, schema, [f"{target_root}/{path}" for path in targets])
    return written.select(*_places(encoded_path(spark, target_root), cs.target_folder(strategy, folder), folder), *schema.names)


def _places(root: str, target: str, folder: str) -> list[Column]:
    """Table, source folder and target folder of rows read from ``<root>/<table_path>/<target>/``.

    ``root`` is as :func:`encoded_path` gives it.  Every row gets its table this
    way, so the path is cut by plain text search, without patterns.
    """
    path = F.col("_metadata.file_path") if root else F.lit("")
    below = F.right(path, F.length(path) - F.instr(path, f"{root}/") - len(root))
    end = F.length(F.substring_index(below, "/", -2 - target.count("/"))) + 1
    encoded = F.left(below, F.length(below) - end)
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    table = F.when(encoded.contains("%"), decoded).otherwise(encoded)
    return [table.alias("table_path"), F.lit(folder).alias("source_batch"), F.concat(table, F.lit(f"/{target}/")).alias("target_folder")]


# ---------------------------------------------------------------- control-driven runs


@dataclass(frozen=True)
class Copy:
    """One table's copy in one run, under a name of its own."""

    name: str
    strategy: str
    table: str
    folder: str


@dataclass
class StagedSources:
    """The source folders a run copies, extracted once into a table partitioned by table and folder.

    One scan of the record table (a semi join with the planned folders) feeds
    every copy of a run; each copy then reads only its own partition folder,
    named by the hex of the table and folder names so the path is known
    without listing the others.  The staged table lives in the shared folder,
    so copies survive executor loss without redoing the extraction, and it is
    removed when the run ends.
    """

    spark: SparkSession
    root: str
    data_schema: StructType
    counts: dict
    table: DataFrame | None = None

    @staticmethod
    def _key(text: str) -> str:
        return text.encode("utf-8").hex().upper()

    @classmethod
    def stage(cls, lake: DataFrame, pairs: list[tuple[str, str]], root: str) -> "StagedSources":
        if not pairs:
            return cls(lake.sparkSession, root, StructType(), {})
        wanted = lake.sparkSession.createDataFrame(pairs, "table_path string, batch string")
        planned = lake.filter(
            F.col("batch").isin(sorted({batch for _, batch in pairs}))
            & F.col("table_path").isin(sorted({table for table, _ in pairs}))
        )
        # The plan's cap bounds the pairs, so they can go to every task.
        return cls.write(planned.join(F.broadcast(wanted), ["table_path", "batch"], "left_semi"), root)

    @classmethod
    def write(cls, rows: DataFrame, root: str) -> "StagedSources":
        """Write records, which name their ``table_path`` and ``batch``, into partition folders under ``root``."""
        spark = rows.sparkSession
        data_schema = StructType([f for f in rows.schema.fields if f.name not in ("table_path", "batch")])
        keyed = rows.select(*data_schema.names, F.hex("table_path").alias("t"), F.hex("batch").alias("b"))
        keyed.hint("rebalance", "t", "b").write.mode("overwrite").partitionBy("t", "b").parquet(root)
        keys = [StructField("t", StringType()), StructField("b", StringType())]
        staged = read_folders(spark, StructType(data_schema.fields + keys), [root])
        counts = {(r["t"], r["b"]): r["count"] for r in staged.groupBy("t", "b").count().collect()}
        return cls(spark, root, data_schema, counts, staged)

    def count(self, table: str, folder: str) -> int:
        """Staged records of one table's batch folder."""
        return self.counts.get((self._key(table), self._key(folder)), 0)

    def holds(self, table: str, folder: str) -> bool:
        """Whether any record of the table's batch folder is staged."""
        return self.count(table, folder) > 0

    def rows(self, table: str, folder: str) -> DataFrame:
        """The staged records of one table's batch folder, read from that partition folder alone."""
        path = f"{self.root}/t={self._key(table)}/b={self._key(folder)}"
        data = self.spark.read.schema(self.data_schema).parquet(path)
        return data.withColumn("table_path", F.lit(table)).withColumn("batch", F.lit(folder))

    def copied(self, copies: list[Copy], master: DataFrame, partners: DataFrame, region: cs.Region) -> DataFrame:
        """The rows that every one of ``copies`` writes, with the copy's ``name``.

        The rows of a strategy are chosen for all its tables and folders at once;
        only partners are matched folder by folder.
        """
        groups: dict[tuple, list[tuple]] = defaultdict(list)
        for c in copies:
            place = f"{self._key(c.table)}/{self._key(c.folder)}"
            groups[c.strategy, c.folder if c.strategy == "TABLE_X" else ""].append((place, c.name))
        data = [f.name for f in self.data_schema.fields if f.name not in LOCATION_COLUMNS]
        parts = []
        for (strategy, folder), places in sorted(groups.items()):
            held = sorted({place for place, _ in places})
            tables, folders = ({place.split("/")[i] for place in held} for i in (0, 1))
            source = self.table.filter(F.col("t").isin(list(tables)) & F.col("b").isin(list(folders)))
            source = source.withColumn("table_path", F.concat_ws("/", "t", "b"))
            wanted = self.spark.createDataFrame([(place,) for place in held], "table_path string")
            source = source.join(F.broadcast(wanted), "table_path", "left_semi")
            names = self.spark.createDataFrame(places, "table_path string, name string")
            rows = cs.copy_rows(strategy, source, master, partners, folder, region)
            parts.append(rows.join(F.broadcast(names), "table_path").select(*data, F.col("name").alias("copy_name")))
        return reduce(DataFrame.unionAll, parts)

    def remove(self) -> None:
        """Delete the staged table, which this run made."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)


def _audit_row(run_id, plan_row, result, reason, rows, target_folder, source_folder, now):
    return (
        run_id,
        plan_row["ctl_id"],
        plan_row["table"],
        plan_row["schedule"],
        plan_row["strategy"],
        source_folder,
        target_folder,
        result,
        reason,
        rows,
        now,
    )


def _partner_counts(partners: DataFrame, folders: list[str]) -> dict:
    """Partner rows per batch folder, for the folders a run reads."""
    if not folders:
        return {}
    rows = partners.filter(F.col("batch").isin(folders)).groupBy("batch").count().collect()
    return {r["batch"]: r["count"] for r in rows}


def _planned_rows(plan: DataFrame) -> list:
    with_table = plan.withColumn("table", F.concat(F.col("schema_name"), F.lit("/"), F.col("table_name")))
    return with_table.collect()


def replicate(
    control: DataFrame,
    lake: DataFrame,
    master: DataFrame,
    partners: DataFrame,
    run_id: str,
    mode: str,
    run_date: str | None,
    lake_root: str,
    region: cs.Region = cs.DEFAULT_REGION,
    cap: int = PLAN_CAP,
    max_workers: int = MAX_CONCURRENT_COPIES,
) -> list[tuple]:
    """Run one replication and return its audit records (one per planned table) as tuples.

    Each planned table is copied by its strategy from its batch folder into
    ``<lake_root>/<schema>/<table>/<target folder>/``, replacing it.  Unknown
    strategies are 'skipped' and write nothing; tables without rows in the
    folder (or, for TABLE_X, without partner rows) are 'missing'; any error
    makes that table 'failed' without stopping the others.  Tables planned
    twice are written in registration order, the last one winning; different
    targets are written concurrently.
    """
    planned = _planned_rows(plan_run(control, mode, run_date, cap))
    sources, availability = _stage(lake, partners, planned, lake_root)
    try:
        return _execute_run(
            sources, master, partners, run_id, planned, availability, lake_root, region, max_workers
        )
    finally:
        sources.remove()


def _planned_pairs(planned: list) -> list[tuple[str, str]]:
    return sorted(
        {(r["table"], folder_of(r["batch"])) for r in planned if r["table"] is not None and r["batch"] is not None}
    )


def _stage(lake: DataFrame, partners: DataFrame, planned: list, lake_root: str):
    pairs = _planned_pairs(planned)
    sources = StagedSources.stage(lake, pairs, f"{lake_root}/_staging/{uuid.uuid4().hex}")
    return sources, (sources, _partner_counts(partners, sorted({f for _, f in pairs})))


def _classify(run_id, planned, availability, now):
    """Audit records of planned rows that write nothing, and the copies to run per target folder."""
    staged, partner_counts = availability
    records: dict[int, tuple] = {}
    tasks: dict[str, list] = defaultdict(list)
    for r in sorted(planned, key=lambda row: row["ctl_id"]):
        folder = folder_of(r["batch"]) if r["batch"] is not None else None
        strategy = r["strategy"]
        if strategy not in cs.STRATEGIES:
            records[r["ctl_id"]] = _audit_row(
                run_id, r, "skipped", f"unknown strategy {strategy!r}", None, None, folder, now
            )
            continue
        target = f"{r['table']}/{cs.target_folder(strategy, folder)}/" if folder and r["table"] is not None else None
        if r["table"] is None or folder is None:
            records[r["ctl_id"]] = _audit_row(
                run_id, r, "failed", "table or batch undefined", None, target, folder, now
            )
            continue
        if not staged.holds(r["table"], folder):
            records[r["ctl_id"]] = _audit_row(
                run_id, r, "missing", f"no rows in {r['table']}/{folder}", None, target, folder, now
            )
            continue
        if strategy == "TABLE_X" and partner_counts.get(folder, 0) == 0:
            records[r["ctl_id"]] = _audit_row(
                run_id, r, "missing", f"no partner rows in {folder}", None, target, folder, now
            )
            continue
        tasks[target].append((run_id, r, folder, target, now))
    return records, tasks


def _run_copies(sources, master, partners, tasks, lake_root, region, max_workers) -> list[tuple]:
    """Run the copies: in the given order within each target folder, different targets side by side."""

    def run_target(items: list) -> list[tuple]:
        out = []
        for run_id, r, folder, target, now in items:
            try:
                rows = _copy_one(sources, master, partners, r, folder, target, lake_root, region)
                out.append(_audit_row(run_id, r, "ok", None, rows, target, folder, now))
            except Exception as exc:  # one table's failure must not stop the run
                out.append(_audit_row(run_id, r, "failed", str(exc), None, target, folder, now))
        return out

    results: list[tuple] = []
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(run_target, items) for _, items in sorted(tasks.items())]
        for fut in futures:
            results += fut.result()
    return results


def _execute_run(sources, master, partners, run_id, planned, availability, lake_root, region, max_workers):
    now = dt.datetime.now().replace(microsecond=0)
    records, tasks = _classify(run_id, planned, availability, now)
    for rec in _run_copies(sources, master, partners, tasks, lake_root, region, max_workers):
        records[rec[1]] = rec
    return [records[k] for k in sorted(records)]


def _copy_one(sources, master, partners, plan_row, folder, target, lake_root, region) -> int:
    source = sources.rows(plan_row["table"], folder)
    data_cols = [f.name for f in sources.data_schema.fields if f.name not in LOCATION_COLUMNS]
    rows = cs.copy_rows(plan_row["strategy"], source, master, partners, folder, region).select(*data_cols)
    observation = Observation(f"copy_{uuid.uuid4().hex}")
    observed = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").option("maxRecordsPerFile", DEFAULT_MAX_ROWS).parquet(f"{lake_root}/{target}")
    return int(observation.get["rows"])


def audit_frame(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Audit records as a DataFrame."""
    return spark.createDataFrame(records, AUDIT_SCHEMA)


def audit_summary(audit: DataFrame, run_id: str) -> DataFrame:
    """One row for a run, even if it planned nothing: tables by result, and rows written by ok tables."""
    return audit.filter(F.col("test_id") == run_id).agg(
        F.lit(run_id).alias("test_id"),
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("result") == "ok").alias("ok"),
        F.count_if(F.col("result") == "missing").alias("missing"),
        F.count_if(F.col("result") == "skipped").alias("skipped"),
        F.count_if(F.col("result") == "failed").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("result") == "ok", F.col("rows_written"))), F.lit(0)).cast("long").alias(
            "rows_written"
        ),
    )


def days(first: str, last: str) -> list[str]:
    """Every date from ``first`` to ``last`` (yyyyMMdd), ascending."""
    start = dt.datetime.strptime(first, "%Y%m%d").date()
    end = dt.datetime.strptime(last, "%Y%m%d").date()
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


def _copy_name(run_id: str, plan_row) -> str:
    return f"{run_id}/{plan_row['ctl_id']}"


def _write_runs(sources, master, partners, runs, region, folder) -> StagedFolders | None:
    """The copies of several runs, written by one job to a folder per copy; None if there are none or the job fails."""
    copies = [
        Copy(_copy_name(run_id, r), r["strategy"], r["table"], source)
        for _, tasks in runs.values() for items in tasks.values() for run_id, r, source, _, _ in items
    ]
    if not copies:
        return None
    try:
        return StagedFolders(sources.copied(copies, master, partners, region), "copy_name", folder)
    except Exception:  # the tables are then copied one by one
        LOG.exception("the joint write of %s failed", ", ".join(runs))
        return None


def _publish_run(staged, tasks, lake_root, replaced, written, folder) -> list[tuple]:
    """Put one run's copies in place, in the given order within each target; targets in ``written`` hold this backfill's own rows."""

    def publish_target(target: str, items: list) -> list[tuple]:
        out = []
        for i, (run_id, r, source, _, now) in enumerate(items):
            name, place = _copy_name(run_id, r), target.strip("/")
            own = i > 0 or target in written
            before = f"{folder}/replaced/{folder_key(name)}" if own else f"{replaced}/{place}"
            try:
                staged.publish(name, f"{lake_root}/{place}", before)
                out.append(_audit_row(run_id, r, "ok", None, staged.count(name), target, source, now))
            except Exception as exc:  # one table's failure must not stop the run
                out.append(_audit_row(run_id, r, "failed", str(exc), None, target, source, now))
        return out

    return [record for records in run_concurrently([partial(publish_target, *task) for task in tasks.items()]) for record in records]


def backfill(
    control: DataFrame, lake: DataFrame, master: DataFrame, partners: DataFrame,
    first: str, last: str, lake_root: str, region: cs.Region = cs.DEFAULT_REGION,
    max_workers: int = MAX_CONCURRENT_COPIES, cap: int = PLAN_CAP,
) -> list[tuple]:
    """Replay the daily delta replication for every day from ``first`` to ``last``, in date order.

    Each day is one run with ``run_id`` = the date and its own audit records;
    targets are overwritten, so a folder written on several days ends with the
    last day's rows.  The plans of all days come from one job, and the source
    folders of all days are staged by one scan.  The copies of
    ``DAYS_PER_WRITE`` days are written by one job, each to a folder of its own,
    and put in place day by day.  If that job fails, these days' tables are copied
    one by one, so that only those at fault fail.  What a target held before
    the backfill moves to ``<lake_root>/_replaced/<run>/<target>``.
    """
    dates = days(first, last)
    planned = _planned_rows(plan_delta(control, dates, cap))
    sources, availability = _stage(lake, partners, planned, lake_root)
    by_day: dict[str, list] = defaultdict(list)
    for r in planned:
        by_day[r["run_date"]].append(r)
    records: list[tuple] = []
    replaced, written = f"{lake_root}/_replaced/{uuid.uuid4().hex}", set()
    try:
        for start in range(0, len(dates), DAYS_PER_WRITE):
            some = dates[start : start + DAYS_PER_WRITE]
            runs = {day: _classify(day, by_day[day], availability, dt.datetime.now().replace(microsecond=0)) for day in some}
            with run_folder(lake.sparkSession, f"{lake_root}/_staging") as run:
                staged = _write_runs(sources, master, partners, runs, region, run)
                for day, (audit, tasks) in runs.items():
                    if staged is None:
                        done = _run_copies(sources, master, partners, tasks, lake_root, region, max_workers)
                    else:
                        done = _publish_run(staged, tasks, lake_root, replaced, written, run)
                    written |= set(tasks)
                    audit |= {record[1]: record for record in done}
                    records += [audit[k] for k in sorted(audit)]
    finally:
        sources.remove()
    return records


# ---------------------------------------------------------------- jobs over a tables folder

DEFAULT_RUN_ID = "run_20240115"
DEFAULT_MODE = "DL"
DEFAULT_RUN_DATE = "20240115"
BACKFILL_FIRST = "20240101"
BACKFILL_LAST = "20240331"


def _lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_rows")


def scan_lake_batch(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Every table's records of one batch folder, across its run subfolders."""
    return batch_rows(_lake(spark, tables_dir), folder_of(run_batch))


def _copy_job(spark, tables_dir, strategy, name, run_batch, rows_fn=None):
    lake = _lake(spark, tables_dir)
    master = read_table(spark, tables_dir, "master_rows")
    partners = read_table(spark, tables_dir, "partners")
    target = job_folder(spark, "copies", name)
    return copy_all_tables(lake, strategy, run_batch, target, master, partners, rows_fn=rows_fn)


def copy_full_load(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Strategy FL for every table of a batch, into the initial-load folder."""
    return _copy_job(spark, tables_dir, "FL", "full_load", run_batch)


def copy_filtered_company(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Strategy F1 for every table of a batch: allowed company codes only."""
    return _copy_job(spark, tables_dir, "F1", "filtered_company", run_batch)


def copy_filtered_plant(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Strategy F2 for every table of a batch: allowed plant codes only."""
    return _copy_job(spark, tables_dir, "F2", "filtered_plant", run_batch)


def copy_join_master(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Strategy F3_JOIN for every table of a batch: rows once per matching master document."""
    return _copy_job(spark, tables_dir, "F3_JOIN", "join_master", run_batch)


def copy_semi_master_values(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Rows of every table of a batch whose material is a master material, never multiplied."""
    master = read_table(spark, tables_dir, "master_rows")
    return _copy_job(
        spark, tables_dir, "F3_JOIN", "semi_master_values", run_batch,
        rows_fn=lambda source: cs.semi_master_values(source, master),
    )


def copy_qualified_groups(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Strategy F4_MX for every table of a batch: whole document groups holding a qualifying row."""
    return _copy_job(spark, tables_dir, "F4_MX", "qualified_groups", run_batch)


def copy_sibling_partners(spark: SparkSession, tables_dir: str, run_batch: str = DEFAULT_BATCH) -> DataFrame:
    """Strategy TABLE_X for every table of a batch: rows once per partner of the same folder."""
    return _copy_job(spark, tables_dir, "TABLE_X", "sibling_partners", run_batch)


def _replicate_job(spark, tables_dir, run_id, mode, run_date, name):
    records = replicate(
        read_table(spark, tables_dir, "control"),
        _lake(spark, tables_dir),
        read_table(spark, tables_dir, "master_rows"),
        read_table(spark, tables_dir, "partners"),
        run_id,
        mode,
        run_date,
        job_folder(spark, "replica", name),
    )
    return audit_frame(spark, records)


def replicate_by_control(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID, mode: str = DEFAULT_MODE,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """One replication run planned from the control table; one audit record per planned table."""
    return _replicate_job(spark, tables_dir, run_id, mode, run_date, "by_control")


def audit_replication_run(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID, mode: str = DEFAULT_MODE,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Summary of one replication run: tables processed, ok, missing, skipped, failed; rows written."""
    return audit_summary(_replicate_job(spark, tables_dir, run_id, mode, run_date, "audited"), run_id)


def backfill_delta_runs(spark: SparkSession, tables_dir: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    """Audit records of the daily delta replication replayed over a period, in date order."""
    records = backfill(
        read_table(spark, tables_dir, "control"),
        _lake(spark, tables_dir),
        read_table(spark, tables_dir, "master_rows"),
        read_table(spark, tables_dir, "partners"),
        first,
        last,
        job_folder(spark, "replica", "backfill"),
    )
    return audit_frame(spark, records)


# ---------------------------------------------------------------- result SQL (DuckDB, views named as tables)

_DATA = "col1, col2, col3, col4, value, col5, id_y, amount, qty, serials, item_text, changed_at"
_L_DATA = ", ".join(f"l.{c}" for c in _DATA.split(", "))

SCAN_LAKE_BATCH_SQL = "SELECT * FROM lake_rows WHERE batch = 'IL'"

COPY_FULL_LOAD_SQL = (
    f"SELECT table_path, 'IL' AS source_batch, table_path || '/IL/' AS target_folder, {_DATA} "
    "FROM lake_rows WHERE batch = 'IL'"
)

COPY_FILTERED_COMPANY_SQL = COPY_FULL_LOAD_SQL + " AND col1 IN ('ABC')"

COPY_FILTERED_PLANT_SQL = COPY_FULL_LOAD_SQL + " AND col2 IN ('0010', '0011', '0012')"

COPY_JOIN_MASTER_SQL = f"""
SELECT l.table_path, 'IL' AS source_batch, l.table_path || '/IL/' AS target_folder, {_L_DATA}
FROM lake_rows l JOIN master_rows m ON l.col3 = m.col3
WHERE l.batch = 'IL'
"""

COPY_SEMI_MASTER_VALUES_SQL = COPY_FULL_LOAD_SQL + (
    " AND value IN (SELECT col4 FROM master_rows WHERE col4 IS NOT NULL)"
)

COPY_QUALIFIED_GROUPS_SQL = f"""
SELECT l.table_path, 'IL' AS source_batch, l.table_path || '/IL/' AS target_folder, {_L_DATA}
FROM lake_rows l
JOIN (SELECT table_path, col5 FROM lake_rows
      WHERE batch = 'IL' AND col4 = 'TYPE_A'
        AND value IN (SELECT col4 FROM master_rows WHERE col4 IS NOT NULL)) q
  ON l.table_path = q.table_path AND l.col5 = q.col5
WHERE l.batch = 'IL'
"""

COPY_SIBLING_PARTNERS_SQL = f"""
SELECT l.table_path, 'IL' AS source_batch, l.table_path || '/IL/' AS target_folder, {_L_DATA}
FROM lake_rows l JOIN partners p ON p.batch = 'IL' AND p.id = l.id_y
WHERE l.batch = 'IL'
"""
