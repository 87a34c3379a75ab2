"""Every query with result SQL returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from sluice.plans import control, control_history, grouped_copies, inventory, lake_state, landing, modeling, replication, retail, text_search
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (landing.parse_batch_names, landing.PARSE_BATCH_NAMES_SQL),
    (landing.route_batches, landing.ROUTE_BATCHES_SQL),
    (control.derive_table_paths, control.DERIVE_TABLE_PATHS_SQL),
    (control.plan_delta_load, control.PLAN_DELTA_LOAD_SQL),
    (control.plan_monthly_load, control.PLAN_MONTHLY_LOAD_SQL),
    (control.plan_schedule_load, control.PLAN_SCHEDULE_LOAD_SQL),
    (control.list_schemas, control.LIST_SCHEMAS_SQL),
    (control.first_control_rows, control.FIRST_CONTROL_ROWS_SQL),
    (control.control_semicolon_round_trip, control.CONTROL_SEMICOLON_ROUND_TRIP_SQL),
    (replication.scan_lake_batch, replication.SCAN_LAKE_BATCH_SQL),
    (replication.copy_full_load, replication.COPY_FULL_LOAD_SQL),
    (replication.copy_filtered_company, replication.COPY_FILTERED_COMPANY_SQL),
    (replication.copy_filtered_plant, replication.COPY_FILTERED_PLANT_SQL),
    (replication.copy_join_master, replication.COPY_JOIN_MASTER_SQL),
    (replication.copy_semi_master_values, replication.COPY_SEMI_MASTER_VALUES_SQL),
    (replication.copy_qualified_groups, replication.COPY_QUALIFIED_GROUPS_SQL),
    (replication.copy_sibling_partners, replication.COPY_SIBLING_PARTNERS_SQL),
    (inventory.list_batches, inventory.LIST_BATCHES_SQL),
    (inventory.list_deltas_since, inventory.LIST_DELTAS_SINCE_SQL),
    (inventory.list_purge_candidates, inventory.LIST_PURGE_CANDIDATES_SQL),
    (inventory.lake_folder_sizes, inventory.LAKE_FOLDER_SIZES_SQL),
    (inventory.count_rows_per_batch, inventory.COUNT_ROWS_PER_BATCH_SQL),
    (inventory.unpack_serials, inventory.UNPACK_SERIALS_SQL),
    (inventory.serials_as_text, inventory.SERIALS_AS_TEXT_SQL),
    (inventory.item_word_pairs, inventory.ITEM_WORD_PAIRS_SQL),
    (inventory.item_word_counts, inventory.ITEM_WORD_COUNTS_SQL),
    (inventory.late_delta_records, inventory.LATE_DELTA_RECORDS_SQL),
    (inventory.repeated_lake_records, inventory.REPEATED_LAKE_RECORDS_SQL),
    (retail.describe_purchases, retail.DESCRIBE_PURCHASES_SQL),
    (retail.purchases_per_age, retail.PURCHASES_PER_AGE_SQL),
    (retail.max_purchase_per_age, retail.MAX_PURCHASE_PER_AGE_SQL.format(view="purchases")),
    (retail.distinct_products, retail.DISTINCT_PRODUCTS_SQL),
    (retail.distinct_count_with_null, retail.DISTINCT_COUNT_WITH_NULL_SQL),
    (retail.products_only_in_requests, retail.PRODUCTS_ONLY_IN_REQUESTS_SQL),
    (retail.large_purchases, retail.LARGE_PURCHASES_SQL),
    (retail.purchases_equal_amount, retail.PURCHASES_EQUAL_AMOUNT_SQL),
    (retail.purchases_in_text_list, retail.PURCHASES_IN_TEXT_LIST_SQL),
    (retail.purchases_category_not_equal, retail.PURCHASES_CATEGORY_NOT_EQUAL_SQL),
    (retail.products_like, retail.PRODUCTS_LIKE_SQL),
    (retail.drop_incomplete_purchases, retail.DROP_INCOMPLETE_PURCHASES_SQL),
    (retail.fill_numeric_nulls, retail.FILL_NUMERIC_NULLS_SQL),
    (retail.export_purchases_csv, retail.EXPORT_PURCHASES_CSV_SQL),
    (retail.read_requests_declared_schema, retail.READ_REQUESTS_DECLARED_SCHEMA_SQL),
    (retail.remap_unseen_products, retail.REMAP_UNSEEN_PRODUCTS_SQL),
    (retail.unseen_product_report, retail.UNSEEN_PRODUCT_REPORT_SQL),
    (retail.purchase_segment_summary, retail.PURCHASE_SEGMENT_SUMMARY_SQL),
    (modeling.index_product_ids, modeling.INDEX_PRODUCT_IDS_SQL),
    (modeling.keyed_split_purchases, modeling.KEYED_SPLIT_PURCHASES_SQL),
    (retail.product_affinity, retail.PRODUCT_AFFINITY_SQL),
    (retail.match_similar_products, retail.MATCH_SIMILAR_PRODUCTS_SQL),
    (control.report_run_coverage, control.REPORT_RUN_COVERAGE_SQL),
    (inventory.landing_file_inventory, inventory.LANDING_FILE_INVENTORY_SQL),
    (lake_state.merge_lake_deltas, lake_state.MERGE_LAKE_DELTAS_SQL),
    (lake_state.enrich_records_with_partner, lake_state.ENRICH_RECORDS_WITH_PARTNER_SQL),
    (grouped_copies.provision_environment, grouped_copies.PROVISION_ENVIRONMENT_SQL),
    (grouped_copies.replicate_batch_by_control, grouped_copies.REPLICATE_BATCH_BY_CONTROL_SQL),
    (inventory.find_missing_delta_days, inventory.FIND_MISSING_DELTA_DAYS_SQL),
    (text_search.search_item_texts, text_search.SEARCH_ITEM_TEXTS_SQL),
    (control_history.plan_backfill_as_of, control_history.PLAN_BACKFILL_AS_OF_SQL),
    (retail.product_trend, retail.PRODUCT_TREND_SQL),
    (modeling.evaluate_regression, modeling.EVALUATE_REGRESSION_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_result_sql(spark, query, sql, table_set):
    folder = tables_dir(table_set)
    assert_same_rows(query(spark, folder), folder, sql)
