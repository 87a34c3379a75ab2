"""Physical plans: predicates reach the Parquet scans, columns are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from sluice.operators import copy_strategies as cs
from sluice.plans import control, inventory, landing, modeling, replication, retail
from tests.conftest import tables_dir

LAZY_QUERIES = [
    landing.parse_batch_names, landing.route_batches, landing.parse_descriptors, landing.landing_header_check,
    landing.quarantine_landing_rows, inventory.late_delta_records, inventory.repeated_lake_records,
    control.plan_delta_load, control.list_schemas, control.first_control_rows, control.derive_table_paths,
    replication.scan_lake_batch, inventory.list_batches, inventory.lake_folder_sizes, inventory.item_word_counts,
    inventory.unpack_serials, inventory.lake_rows_as_text, retail.products_only_in_requests,
    retail.remap_unseen_products, retail.unseen_product_report, retail.describe_purchases,
    retail.distinct_count_with_null, modeling.keyed_split_purchases, modeling.evaluate_regression,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_batch_filter_reaches_the_scan(spark):
    plan = plan_of(replication.scan_lake_batch(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(batch), EqualTo(batch,IL)]" in plan


def test_amount_filter_reaches_the_scan_and_columns_are_pruned(spark):
    plan = plan_of(retail.large_purchases(spark, tables_dir("sf0.001")).select("User_ID", "Purchase"))
    assert "GreaterThanOrEqual(Purchase,10000)" in plan
    assert "ReadSchema: struct<User_ID:bigint,Purchase:bigint>" in plan


def test_group_copy_aggregates_before_joining(spark):
    folder = tables_dir("sf0.001")
    lake = spark.read.parquet(f"{folder}/lake_rows.parquet")
    master = spark.read.parquet(f"{folder}/master_rows.parquet")
    source = lake.filter((F.col("table_path") == "sd/x") & (F.col("batch") == "IL"))
    plan = plan_of(cs.qualified_groups(source, master))
    assert "EqualTo(col4,TYPE_A)" in plan
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]
