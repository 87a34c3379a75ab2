"""Control-driven replication: audit records, overwrite semantics, failure isolation and the backfill."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import copy_strategies as cs
from sluice.plans import replication as rp
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def tables(spark):
    folder = tables_dir("odd")
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return read("control"), read("lake_rows"), read("master_rows"), read("partners")


def test_replication_audit(spark, tables, tmp_path):
    control, lake, master, partners = tables
    root = str(tmp_path / "lake")
    records = rp.replicate(control, lake, master, partners, "r1", "DL", "20240115", root)
    audit = rp.audit_frame(spark, records)
    rows = audit.collect()
    assert len({r["ctl_id"] for r in rows}) == len(rows)
    assert {r["result"] for r in rows} <= {"ok", "missing", "skipped", "failed"}
    for r in rows:
        if r["strategy"] not in cs.STRATEGIES:
            assert r["result"] == "skipped"
        if r["result"] != "ok":
            assert r["rows_written"] is None
    ok = [r for r in rows if r["result"] == "ok"]
    assert ok
    for r in ok:
        folder = r["source_batch"]
        source = lake.filter((F.col("table_path") == r["element"]) & (F.col("batch") == folder))
        expected = cs.copy_rows(r["strategy"], source, master, partners, folder).count()
        assert r["rows_written"] == expected
        written = spark.read.parquet(f"{root}/{r['target_folder']}")
        assert written.columns == rp.data_columns(lake)
    summary = rp.audit_summary(audit, "r1").first()
    assert summary["processed"] == summary["ok"] + summary["missing"] + summary["skipped"] + summary["failed"]
    staging = os.path.join(root, "_staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []
    again = rp.replicate(control, lake, master, partners, "r2", "DL", "20240115", root)
    assert [(r[1], r[7], r[9]) for r in again] == [(r[1], r[7], r[9]) for r in records]
    for r in ok:
        assert spark.read.parquet(f"{root}/{r['target_folder']}").count() == r["rows_written"]


def record(table, batch, company, number):
    return (table, batch, "run_01", company, "0010", str(number), "TYPE_A", "m", "g", number, 1.0, 1, [1], "text", None)


@pytest.fixture
def two_tables(spark, tables):
    """Records of two tables in an initial and a delta batch, and control rows that copy both."""
    control, lake, master, partners = tables
    rows = [record("s/one", "20240115_DL", "ABC", k) for k in range(3)] + [record("s/two", "20240115_DL", "ABC", 9)]
    rows += [record("s/one", "IL", "XYZ", k) for k in range(5)] + [record("s/two", "IL", "ABC", k) for k in range(2)]
    small = spark.createDataFrame(rows, lake.schema)
    first = control.limit(1).drop("ctl_id", "schema_name", "table_name", "strategy", "bk", "stype", "load_type")
    plan = spark.createDataFrame(
        [(1, "s", "one", "F3_JOIN", "X", "DL", "DL"), (2, "s", "two", "FL", "X", "DL", "DL")],
        "ctl_id long, schema_name string, table_name string, strategy string, bk string, stype string, load_type string",
    )
    return plan.crossJoin(first).select(control.columns), small, master.limit(0), partners


def test_one_failure_does_not_stop_the_run_and_the_next_run_restores_its_target(spark, two_tables, tmp_path):
    control, lake, master, partners = two_tables
    broken = spark.createDataFrame([("1", "m", "t", None)], master.schema).withColumn(
        "col3", F.raise_error(F.lit("master unavailable")).cast("string")
    )
    root = str(tmp_path / "lake")
    failed = rp.replicate(control, lake, broken, partners, "a", "DL", "20240115", root)
    assert [(r[2], r[7]) for r in failed] == [("s/one", "failed"), ("s/two", "ok")]
    assert "master unavailable" in failed[0][8]
    whole = spark.createDataFrame([(str(k), "m", "t", None) for k in range(3)], master.schema)
    again = rp.replicate(control, lake, whole, partners, "b", "DL", "20240115", root)
    assert [(r[2], r[7], r[9]) for r in again] == [("s/one", "ok", 3), ("s/two", "ok", 1)]
    assert spark.read.parquet(f"{root}/s/one/20240115_DL").count() == 3


def test_a_delta_full_load_replaces_the_initial_load_of_its_tables_only(spark, two_tables, tmp_path):
    lake, root = two_tables[1], str(tmp_path / "lake")
    rp.copy_all_tables(lake, "FL", "IL", root)
    only_one = lake.filter("table_path = 's/one'")
    copied = rp.copy_all_tables(only_one, "FL", "20240115", root)
    assert {r.target_folder for r in copied.collect()} == {"s/one/IL/"}
    assert spark.read.parquet(f"{root}/s/one/IL").count() == 3
    assert spark.read.parquet(f"{root}/s/two/IL").count() == 2
    rp.copy_all_tables(lake, "F1", "IL", root)
    assert spark.read.parquet(f"{root}/s/one/IL").count() == 0


def test_copied_rows_name_their_table_whatever_its_path_holds(spark, two_tables, tmp_path):
    root = str(tmp_path / "la ke")
    names = {"s/one", f"s{root}/two", "s/5% é+b", "one"}
    lake = spark.createDataFrame([record(name, "IL", "ABC", 1) for name in names], two_tables[1].schema)
    for _ in range(2):
        copied = rp.copy_all_tables(lake, "F1", "IL", root).collect()
        assert {(r.table_path, r.target_folder) for r in copied} == {(name, f"{name}/IL/") for name in names}


def test_a_run_without_planned_tables_has_a_summary(spark):
    summary = rp.audit_summary(rp.audit_frame(spark, []), "empty").collect()
    assert [tuple(row) for row in summary] == [("empty", 0, 0, 0, 0, 0, 0)]


def test_backfill_keeps_the_last_writer(spark, tmp_path):
    folder = tables_dir("sf0.001")
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")

    control, lake, master, partners = read("control"), read("lake_rows"), read("master_rows"), read("partners")
    root = str(tmp_path / "lake")
    records = rp.backfill(control, lake, master, partners, "20240101", "20240110", root)
    assert [r[0] for r in records] == sorted(r[0] for r in records)
    last = {}
    for r in records:
        if r[7] == "ok":
            last[(r[2], r[6])] = r
    for (table, target), r in last.items():
        assert spark.read.parquet(f"{root}/{target}").count() == r[9]
    assert len({(r[0], r[1]) for r in records}) == len(records)


def test_a_backfill_writes_its_tables_together_with_the_result_of_daily_runs(spark, tmp_path, monkeypatch):
    folder = tables_dir("odd")
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")

    control, lake, master, partners = read("control"), read("lake_rows"), read("master_rows"), read("partners")
    expected = []
    for day in ("20240114", "20240115"):
        expected += rp.replicate(control, lake, master, partners, day, "DL", day, str(tmp_path / "daily"))

    def one_by_one(*args):
        raise AssertionError("a job per table")

    monkeypatch.setattr(rp, "_copy_one", one_by_one)
    records = rp.backfill(control, lake, master, partners, "20240114", "20240115", str(tmp_path / "together"))
    assert [r[:10] for r in records] == [r[:10] for r in expected]
    for target in {r[6] for r in records if r[7] == "ok"}:
        daily, together = (spark.read.parquet(f"{tmp_path}/{way}/{target}") for way in ("daily", "together"))
        assert together.columns == daily.columns
        assert together.exceptAll(daily).isEmpty() and daily.exceptAll(together).isEmpty()


def test_a_backfill_fails_only_the_tables_at_fault(spark, two_tables, tmp_path):
    control, lake, master, partners = two_tables
    broken = spark.createDataFrame([("1", "m", "t", None)], master.schema).withColumn(
        "col3", F.raise_error(F.lit("master unavailable")).cast("string")
    )
    records = rp.backfill(control, lake, broken, partners, "20240115", "20240115", str(tmp_path / "lake"))
    assert [(r[2], r[7]) for r in records] == [("s/one", "failed"), ("s/two", "ok")]
