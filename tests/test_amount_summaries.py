"""Quartiles merged from stored summaries stay within their rank error while folders come and are replaced."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq

from sluice.plans.amount_summaries import merge_amount_quantiles, merged_quantiles, store_summaries, update_summaries
from sluice.session import job_folder
from tests.conftest import tables_dir


def assert_quartiles(found, folders: dict[tuple[str, str], list[float | None]]) -> None:
    """Every quartile is one of the table's amounts and its rank is off by at most 1% of them, plus one."""
    tables: dict[str, list[list[float]]] = {}
    for (table, _), amounts in folders.items():
        known = [a for a in amounts if a is not None and a == a]
        if known:
            tables.setdefault(table, []).append(known)
    assert len(found) == 3 * len(tables)
    assert {(r.table_path, r.q) for r in found} == {(table, q) for table in tables for q in (0.25, 0.5, 0.75)}
    for r in found:
        amounts = sorted(a for folder in tables[r.table_path] for a in folder)
        first, last = bisect_left(amounts, r.value) + 1, bisect_right(amounts, r.value)
        assert first <= last and (r.amounts, r.folders) == (len(amounts), len(tables[r.table_path]))
        wanted = r.q * len(amounts)
        assert first - wanted <= 0.01 * len(amounts) + 1 and wanted - last <= 0.01 * len(amounts) + 1


def test_given_lake(spark):
    for table_set in ("sf0.01", "odd"):
        rows = pq.read_table(f"{tables_dir(table_set)}/lake_rows.parquet", columns=["table_path", "batch", "amount"]).to_pylist()
        folders: dict = {}
        for row in rows:
            folders.setdefault((row["table_path"], row["batch"]), []).append(row["amount"])
        assert_quartiles(merge_amount_quantiles(spark, tables_dir(table_set)).collect(), folders)


def test_folders_added_and_replaced(spark):
    root = job_folder(spark, "amount_summaries_test", uuid.uuid4().hex)
    folders = {
        ("a/x", "IL"): [float(i) for i in range(20_000)],
        ("b/y", "IL"): [5.0, None, float("nan")],
        ("c/z", "IL"): [None],
    }

    def rows(keys):
        return spark.createDataFrame([(*key, amount) for key in keys for amount in folders[key]], "table_path string, batch string, amount double")

    store_summaries(rows(list(folders)), root)
    assert_quartiles(merged_quantiles(spark, root).collect(), folders)

    added = {("a/x", "20240101_DL"): [float(-i) for i in range(30_000)], ("c/z", "20240101_DL"): [1.0, 2.0]}
    folders |= added
    update_summaries(rows(list(added)), root)
    assert_quartiles(merged_quantiles(spark, root).collect(), folders)

    folders["a/x", "IL"] = [1e6] * 50_000  # delivered again; the same batch of other tables stays
    update_summaries(rows([("a/x", "IL")]), root)
    assert_quartiles(merged_quantiles(spark, root).collect(), folders)
