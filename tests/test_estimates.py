"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import duckdb
import pytest

from sluice.plans import inventory, retail
from tests.conftest import tables_dir


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_products_per_age(spark, table_set):
    folder = tables_dir(table_set)
    exact = dict(duckdb.sql(
        f"SELECT Age, COUNT(DISTINCT Product_ID) FROM read_parquet('{folder}/purchases.parquet') GROUP BY Age"
    ).fetchall())
    got = {r["Age"]: r["products_est"] for r in retail.approx_distinct_products_per_age(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for age, n in exact.items():
        assert abs(got[age] - n) <= 0.05 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_documents_per_table(spark, table_set):
    folder = tables_dir(table_set)
    exact = dict(duckdb.sql(
        f"SELECT table_path, COUNT(DISTINCT col3) FROM read_parquet('{folder}/lake_rows.parquet') GROUP BY 1"
    ).fetchall())
    estimates = inventory.approx_distinct_documents_per_table(spark, folder).collect()
    got = {r["table_path"]: r["documents_est"] for r in estimates}
    assert got.keys() == exact.keys()
    for table, n in exact.items():
        assert abs(got[table] - n) <= 0.05 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quartiles_by_age_rank_error(spark, table_set):
    folder = tables_dir(table_set)
    values = {}
    for age, amount in duckdb.sql(
        f"SELECT Age, Purchase FROM read_parquet('{folder}/purchases.parquet') WHERE Purchase IS NOT NULL"
    ).fetchall():
        values.setdefault(age, []).append(amount)
    rows = retail.approx_purchase_quantiles_by_age(spark, folder).collect()
    assert len(rows) == 3 * len(values)
    for r in rows:
        sorted_values = sorted(values[r["Age"]])
        n = len(sorted_values)
        assert r["value"] in sorted_values
        lo = sum(1 for v in sorted_values if v < r["value"])
        hi = sum(1 for v in sorted_values if v <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
