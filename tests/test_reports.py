"""Every report compared with its reference SQL over the small tables."""

import pytest

from row_checks import assert_same_rows
from supplymart.plans import assortment, clients, deliveries, quality, repairs, sales, staging, stock, transfers

REPORTS = [
    (staging.run_dim_produit, staging.DIM_PRODUIT_SQL),
    (staging.run_dim_entrepot, staging.DIM_ENTREPOT_SQL),
    (staging.run_stg_commandes, staging.STG_COMMANDES_SQL),
    (staging.run_stg_livraison, staging.STG_LIVRAISON_SQL),
    (staging.run_stg_mouvements, staging.STG_MOUVEMENTS_SQL),
    (sales.run_revenue_by_month, sales.REVENUE_BY_MONTH_SQL),
    (sales.run_revenue_trailing_12_months, sales.REVENUE_TRAILING_12_MONTHS_SQL),
    (sales.run_revenue_by_category_month, sales.REVENUE_BY_CATEGORY_MONTH_SQL),
    (sales.run_units_sold_by_product, sales.UNITS_SOLD_BY_PRODUCT_SQL),
    (sales.run_top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.run_order_summary, sales.ORDER_SUMMARY_SQL),
    (sales.run_sales_of_unavailable_products, sales.SALES_OF_UNAVAILABLE_PRODUCTS_SQL),
    (sales.run_warehouse_sales_share, sales.WAREHOUSE_SALES_SHARE_SQL),
    (sales.run_order_size_distribution, sales.ORDER_SIZE_DISTRIBUTION_SQL),
    (deliveries.run_delivery_status_by_warehouse, deliveries.DELIVERY_STATUS_BY_WAREHOUSE_SQL),
    (deliveries.run_lead_time_stats_by_warehouse, deliveries.LEAD_TIME_STATS_BY_WAREHOUSE_SQL),
    (deliveries.run_late_rate_by_month, deliveries.LATE_RATE_BY_MONTH_SQL),
    (deliveries.run_client_delivery_summary, deliveries.CLIENT_DELIVERY_SUMMARY_SQL),
    (deliveries.run_dispatch_delay_by_warehouse, deliveries.DISPATCH_DELAY_BY_WAREHOUSE_SQL),
    (deliveries.run_conflicting_delivery_ids, deliveries.CONFLICTING_DELIVERY_IDS_SQL),
    (deliveries.run_lead_time_histogram, deliveries.LEAD_TIME_HISTOGRAM_SQL),
    (deliveries.run_delivered_units_by_product_month, deliveries.DELIVERED_UNITS_BY_PRODUCT_MONTH_SQL),
    (deliveries.run_delivery_anomalies_quarantine, deliveries.DELIVERY_ANOMALIES_QUARANTINE_SQL),
    (deliveries.run_delivery_sla_breaches, deliveries.DELIVERY_SLA_BREACHES_SQL),
    (deliveries.run_ordered_shipped_delivered_units, deliveries.ORDERED_SHIPPED_DELIVERED_UNITS_SQL),
    (stock.run_closing_stock_by_product_warehouse, stock.CLOSING_STOCK_BY_PRODUCT_WAREHOUSE_SQL),
    (stock.run_closing_stock_by_product, stock.CLOSING_STOCK_BY_PRODUCT_SQL),
    (stock.run_closing_stock_by_warehouse, stock.CLOSING_STOCK_BY_WAREHOUSE_SQL),
    (stock.run_stock_balance_reconciliation, stock.STOCK_BALANCE_RECONCILIATION_SQL),
    (stock.run_daily_stock_balance, stock.DAILY_STOCK_BALANCE_SQL),
    (stock.run_stock_as_of_date, stock.STOCK_AS_OF_DATE_SQL),
    (stock.run_negative_stock_alerts, stock.NEGATIVE_STOCK_ALERTS_SQL),
    (stock.run_warehouse_capacity_use, stock.WAREHOUSE_CAPACITY_USE_SQL),
    (stock.run_monthly_movement_summary, stock.MONTHLY_MOVEMENT_SUMMARY_SQL),
    (stock.run_dormant_stock, stock.DORMANT_STOCK_SQL),
    (stock.run_fifo_stock_age, stock.FIFO_STOCK_AGE_SQL),
    (stock.run_warehouse_monthly_flow, stock.WAREHOUSE_MONTHLY_FLOW_SQL),
    (stock.run_stock_turnover_by_warehouse, stock.STOCK_TURNOVER_BY_WAREHOUSE_SQL),
    (transfers.run_stock_transfer_plan, transfers.STOCK_TRANSFER_PLAN_SQL),
    (assortment.run_abc_product_classes, assortment.ABC_PRODUCT_CLASSES_SQL),
    (assortment.run_frequent_product_pairs, assortment.FREQUENT_PRODUCT_PAIRS_SQL),
    (assortment.run_order_price_check, assortment.ORDER_PRICE_CHECK_SQL),
    (clients.run_client_retention_by_cohort, clients.CLIENT_RETENTION_BY_COHORT_SQL),
    (repairs.run_repair_staging_text, repairs.REPAIR_STAGING_TEXT_SQL),
    (quality.run_null_counts, quality.NULL_COUNTS_SQL),
    (quality.run_orphan_key_report, quality.ORPHAN_KEY_REPORT_SQL),
    (quality.run_repeated_dimension_keys, quality.REPEATED_DIMENSION_KEYS_SQL),
    (quality.run_unparseable_date_quarantine, quality.UNPARSEABLE_DATE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("run, sql", REPORTS, ids=[r.__name__.removeprefix("run_") for r, _ in REPORTS])
def test_report_matches_reference_sql(spark, sf_small, run, sql):
    assert_same_rows(run(spark, sf_small), sf_small, sql)


def test_stock_sums_agree(spark, sf_small):
    row = stock.run_stock_balance_reconciliation(spark, sf_small).first()
    assert row.balanced and row.stock_by_products == row.stock_total


def test_label_variants_fold_case_accents_and_spaces(spark):
    # Made-up labels for the test.
    rows = [("LIVRÉ ",), ("livre",), ("en  retard",), ("Livré",), ("annulé",), ("livré",), (None,),
            ("livre\u0301\ufe0f",), ("li\u034fvré",), ("livré\u20dd",)]
    raw = spark.createDataFrame(rows, "statut_livraison string")
    out = {r.label: r.folded_match for r in quality.label_variants(
        raw, "livraison", "statut_livraison", ("livré", "en retard", "en transit")).collect()}
    assert out == {"LIVRÉ ": "livré", "livre": "livré", "en  retard": "en retard", "Livré": "livré",
                   "annulé": None, "livre\u0301\ufe0f": "livré", "li\u034fvré": "livré", "livré\u20dd": "livré"}


OPERATOR_KEYS = [
    "sql_query", "table_scan", "create_table_if_absent", "replace_table_rows", "publish_dataset", "drop_null_rows",
    "drop_duplicate_rows", "stamp_load_date", "clean_table", "project_alias", "label_gate", "flag_anomalies",
    "left_join_dimension", "left_join_cast_key", "star_join", "row_counts", "limit_probe", "global_count",
    "global_sum", "global_status_counts", "partition_sum", "partition_conditional_sum", "stock_by_product",
    "stock_by_warehouse", "month_name", "year_name", "upper_text", "lead_time_days", "parse_text_dates",
    "cast_to_text",
]


@pytest.mark.parametrize("key", OPERATOR_KEYS)
def test_operator_job_matches_reference_sql(spark, sf_small, key):
    from supplymart.plans import operator_jobs

    run = getattr(operator_jobs, f"run_{key}")
    assert_same_rows(run(spark, sf_small), sf_small, getattr(operator_jobs, f"{key.upper()}_SQL"))


JOINED_REPORTS = [
    (sales.run_revenue_by_category_month, sales.REVENUE_BY_CATEGORY_MONTH_SQL),
    (sales.run_sales_of_unavailable_products, sales.SALES_OF_UNAVAILABLE_PRODUCTS_SQL),
    (sales.run_revenue_trailing_12_months, sales.REVENUE_TRAILING_12_MONTHS_SQL),
    (stock.run_warehouse_capacity_use, stock.WAREHOUSE_CAPACITY_USE_SQL),
    (stock.run_fifo_stock_age, stock.FIFO_STOCK_AGE_SQL),
    (quality.run_orphan_key_report, quality.ORPHAN_KEY_REPORT_SQL),
]


@pytest.mark.parametrize("run, sql", JOINED_REPORTS, ids=[r.__name__.removeprefix("run_") for r, _ in JOINED_REPORTS])
def test_joined_reports_with_the_large_input_plan(spark, sf_small, large_input_plan, run, sql):
    df = run(spark, sf_small)
    assert_same_rows(df, sf_small, sql)
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
