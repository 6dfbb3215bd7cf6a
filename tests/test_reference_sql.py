"""Every report with a SQL statement of its result, compared with DuckDB running that
SQL over the same Parquet tables."""

import os

import pytest

from tests.compare import assert_same, duck
from tumbler.operators import (audit, billing, cohorts, customer_counts, customers, ledger, operations,
                               order_times, products, rfm, sales, store_credit)
from tumbler.plans import jobs, reports
from tumbler.sources import export, ingest
from tumbler.streaming import order_feed

CASES = {
    "work_queues": (jobs.work_queues, operations.WORK_QUEUES_SQL),
    "queue_counts": (jobs.queue_counts, operations.QUEUE_COUNTS_SQL),
    "open_orders": (jobs.open_orders, operations.OPEN_ORDERS_SQL),
    "wip_summary": (jobs.wip_summary, operations.WIP_SUMMARY_SQL),
    "wip_totals": (jobs.wip_totals, operations.WIP_TOTALS_SQL),
    "order_balances": (jobs.order_balances, billing.ORDER_BALANCES_SQL),
    "completed_kpis": (jobs.completed_kpis, billing.COMPLETED_KPIS_SQL),
    "receivables": (jobs.receivables, billing.RECEIVABLES_SQL),
    "completed_orders": (jobs.completed_orders, billing.COMPLETED_ORDERS_SQL),
    "billing_totals": (jobs.billing_totals, billing.BILLING_TOTALS_SQL),
    "payment_status_breakdown": (jobs.payment_status_breakdown, audit.PAYMENT_STATUS_BREAKDOWN_SQL),
    "check_status_partition": (jobs.check_status_partition, audit.CHECK_STATUS_PARTITION_SQL),
    "check_receipts_reconcile": (jobs.check_receipts_reconcile, audit.CHECK_RECEIPTS_RECONCILE_SQL),
    "never_paid_total": (jobs.never_paid_total, audit.NEVER_PAID_TOTAL_SQL),
    "check_paid_mismatch": (jobs.check_paid_mismatch, audit.CHECK_PAID_MISMATCH_SQL),
    "check_partial_covered": (jobs.check_partial_covered, audit.CHECK_PARTIAL_COVERED_SQL),
    "check_unpaid_with_payments": (jobs.check_unpaid_with_payments,
                                   audit.CHECK_UNPAID_WITH_PAYMENTS_SQL),
    "integrity_verdict": (jobs.integrity_verdict, audit.INTEGRITY_VERDICT_SQL),
    "period_summary": (jobs.period_summary, sales.PERIOD_SUMMARY_SQL),
    "new_vs_returning": (jobs.new_vs_returning, sales.NEW_VS_RETURNING_SQL),
    "ticket_stats": (jobs.ticket_stats, sales.TICKET_STATS_SQL),
    "revenue_per_customer_stats": (jobs.revenue_per_customer_stats,
                                   sales.REVENUE_PER_CUSTOMER_STATS_SQL),
    "period_value_lists": (jobs.period_value_lists, sales.PERIOD_VALUE_LISTS_SQL),
    "management_summary": (jobs.management_summary, sales.MANAGEMENT_SUMMARY_SQL),
    "order_values": (jobs.order_values, sales.ORDER_VALUES_SQL),
    "order_value_histogram": (jobs.order_value_histogram, sales.ORDER_VALUE_HISTOGRAM_SQL),
    "cumulative_evolution": (jobs.cumulative_evolution, sales.CUMULATIVE_EVOLUTION_SQL),
    "compare_periods": (jobs.compare_periods, sales.COMPARE_PERIODS_SQL),
    "customer_directory": (jobs.customer_directory, customers.CUSTOMER_DIRECTORY_SQL),
    "customer_performance": (jobs.customer_performance, customers.CUSTOMER_PERFORMANCE_SQL),
    "customer_pareto": (jobs.customer_pareto, customers.CUSTOMER_PARETO_SQL),
    "customer_period_revenue": (jobs.customer_period_revenue,
                                customers.CUSTOMER_PERIOD_REVENUE_SQL),
    "abc_concentration": (jobs.abc_concentration, customers.ABC_CONCENTRATION_SQL),
    "cohort_activity": (jobs.cohort_activity, cohorts.COHORT_ACTIVITY_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "cohort_period_totals": (jobs.cohort_period_totals, cohorts.COHORT_PERIOD_TOTALS_SQL),
    "rfm_metrics": (jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    "rfm_scores": (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    "rfm_score_boundaries": (jobs.rfm_score_boundaries, rfm.RFM_SCORE_BOUNDARIES_SQL),
    "rfm_segment_summary": (jobs.rfm_segment_summary, rfm.RFM_SEGMENT_SUMMARY_SQL),
    "product_performance": (jobs.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    "product_performance_by_period": (jobs.product_performance_by_period,
                                      products.PRODUCT_PERFORMANCE_BY_PERIOD_SQL),
    "product_grand_totals": (jobs.product_grand_totals, products.PRODUCT_GRAND_TOTALS_SQL),
    "product_rollup": (jobs.product_rollup, products.PRODUCT_ROLLUP_SQL),
    "product_unit_metrics": (jobs.product_unit_metrics, products.PRODUCT_UNIT_METRICS_SQL),
    "top_product_series": (jobs.top_product_series, products.TOP_PRODUCT_SERIES_SQL),
    "product_revenue_pareto": (jobs.product_revenue_pareto, products.PRODUCT_REVENUE_PARETO_SQL),
    "product_frequency_pareto": (jobs.product_frequency_pareto,
                                 products.PRODUCT_FREQUENCY_PARETO_SQL),
    "normalize_ledger_timestamps": (jobs.normalize_ledger_timestamps,
                                    ledger.NORMALIZE_LEDGER_TIMESTAMPS_SQL),
    "ledger_balance": (jobs.ledger_balance, ledger.LEDGER_BALANCE_SQL),
    "customer_balances": (jobs.customer_balances, ledger.CUSTOMER_BALANCES_SQL),
    "customer_statement": (jobs.customer_statement, ledger.CUSTOMER_STATEMENT_SQL),
    "allocate_credit": (jobs.allocate_credit, ledger.ALLOCATE_CREDIT_SQL),
    "current_credit": (jobs.current_credit, ledger.CURRENT_CREDIT_SQL),
    "customer_credit_positions": (jobs.customer_credit_positions,
                                  ledger.CUSTOMER_CREDIT_POSITIONS_SQL),
    "direct_receipts": (jobs.direct_receipts, ledger.DIRECT_RECEIPTS_SQL),
    "cashflow": (jobs.cashflow, ledger.CASHFLOW_SQL),
    "credit_stock": (jobs.credit_stock, ledger.CREDIT_STOCK_SQL),
    "cashflow_report": (jobs.cashflow_report, ledger.CASHFLOW_REPORT_SQL),
    "latest_order_state": (jobs.latest_order_state, order_feed.LATEST_ORDER_STATE_SQL),
    "live_work_queues": (jobs.live_work_queues, order_feed.LIVE_WORK_QUEUES_SQL),
    "distinct_customers": (jobs.distinct_customers, customer_counts.QUARTERLY_CUSTOMERS_SQL),
    "live_queue_counts": (jobs.live_queue_counts, order_feed.LIVE_QUEUE_COUNTS_SQL),
    "ingest_pos_snapshot": (jobs.ingest_pos_snapshot, ingest.INGEST_FLAG_COUNTS_SQL),
    "export_order_report": (jobs.export_order_report, export.ORDER_REPORT_ROWS_SQL),
    "order_period_keys": (jobs.order_period_keys, jobs.ORDER_PERIOD_KEYS_SQL),
    "order_details": (jobs.order_details, billing.ORDER_DETAILS_SQL),
    "financial_summary": (jobs.financial_summary, reports.FINANCIAL_SUMMARY_SQL),
    "customer_financial_summary": (jobs.customer_financial_summary,
                                   reports.CUSTOMER_FINANCIAL_SUMMARY_SQL),
    "period_scorecard": (jobs.period_scorecard, reports.PERIOD_SCORECARD_SQL),
    "customer_profile_snapshot": (jobs.customer_profile_snapshot,
                                  reports.CUSTOMER_PROFILE_SNAPSHOT_SQL),
    "payment_method_mix": (jobs.payment_method_mix, ledger.PAYMENT_METHOD_MIX_SQL),
    "receivables_aging": (jobs.receivables_aging, billing.RECEIVABLES_AGING_SQL),
    "customer_duplicates": (jobs.customer_duplicates, customers.CUSTOMER_DUPLICATES_SQL),
    "credit_positions_by_period": (jobs.credit_positions_by_period,
                                   ledger.CREDIT_POSITIONS_BY_PERIOD_SQL),
    "overdue_orders": (jobs.overdue_orders, operations.OVERDUE_ORDERS_SQL),
    "turnaround_times": (jobs.turnaround_times, order_times.TURNAROUND_TIMES_SQL),
    "queue_wait_times": (jobs.queue_wait_times, order_times.QUEUE_WAIT_TIMES_SQL),
    "order_history": (jobs.order_history, order_times.ORDER_HISTORY_SQL),
    "credit_ageing": (jobs.credit_ageing, store_credit.CREDIT_AGEING_SQL),
    "reconcile_store_credit": (jobs.reconcile_store_credit,
                               store_credit.RECONCILE_STORE_CREDIT_SQL),
    "category_performance": (jobs.category_performance, products.CATEGORY_PERFORMANCE_SQL),
    "products_bought_together": (jobs.products_bought_together,
                                 products.PRODUCTS_BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert_same(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    root = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    want = duck(root, sql)
    assert_same(got, want)
