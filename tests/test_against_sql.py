"""Every job with reference SQL returns the same rows as that SQL (DuckDB).

Runs on the smallest tables and on the odd copy (nulls, repeated rows and
repeated keys). Jobs whose result is ordered are also compared in order.
"""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import duck
from tests.helpers import norm, rows_of
from vitrine.jobs import access, cycle, history, products, quality, reports, sales, serving, upkeep

CASES = {
    "last_purchase": (products.last_purchase, products.LAST_PURCHASE_SQL),
    "customers_by_state": (products.customers_by_state, products.CUSTOMERS_BY_STATE_SQL),
    "active_customers": (products.active_customers, products.ACTIVE_CUSTOMERS_SQL),
    "active_customers_30d": (products.active_customers_30d, products.ACTIVE_CUSTOMERS_30D_SQL),
    "state_distribution": (products.state_distribution, products.STATE_DISTRIBUTION_SQL),
    "total_customers": (products.total_customers, products.TOTAL_CUSTOMERS_SQL),
    "top_states": (products.top_states, products.TOP_STATES_SQL),
    "most_recent": (products.most_recent, products.MOST_RECENT_SQL),
    "active_total": (products.active_total, products.ACTIVE_TOTAL_SQL),
    "active_by_state": (products.active_by_state, products.ACTIVE_BY_STATE_SQL),
    "campaign_audience": (products.campaign_audience, products.CAMPAIGN_AUDIENCE_SQL),
    "retention_audience": (products.retention_audience, products.RETENTION_AUDIENCE_SQL),
    "state_coverage": (products.state_coverage, products.STATE_COVERAGE_SQL),
    "preview_customers_by_state": (
        products.preview_customers_by_state, products.PREVIEW_CUSTOMERS_BY_STATE_SQL),
    "preview_active_customers": (
        products.preview_active_customers, products.PREVIEW_ACTIVE_CUSTOMERS_SQL),
    "active_persons_by_state": (
        products.active_persons_by_state, products.ACTIVE_PERSONS_BY_STATE_SQL),
    "late_deliveries": (products.late_deliveries, products.LATE_DELIVERIES_SQL),
    "customers_by_city": (products.customers_by_city, products.CUSTOMERS_BY_CITY_SQL),
    "orders_by_status_month": (products.orders_by_status_month, products.ORDERS_BY_STATUS_MONTH_SQL),
    "validate_customer_landing": (
        reports.validate_customer_landing, reports.VALIDATE_CUSTOMER_LANDING_SQL),
    "validate_order_landing": (reports.validate_order_landing, reports.VALIDATE_ORDER_LANDING_SQL),
    "landing_file_audit": (reports.landing_file_audit, reports.LANDING_FILE_AUDIT_SQL),
    "duplicate_keys_report": (reports.duplicate_keys_report, reports.DUPLICATE_KEYS_REPORT_SQL),
    "orphan_orders": (reports.orphan_orders, reports.ORPHAN_ORDERS_SQL),
    "customers_without_orders": (
        reports.customers_without_orders, reports.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "orders_by_status": (reports.orders_by_status, reports.ORDERS_BY_STATUS_SQL),
    "late_order_report": (reports.late_order_report, reports.LATE_ORDER_REPORT_SQL),
    "state_value_audit": (reports.state_value_audit, reports.STATE_VALUE_AUDIT_SQL),
    "check_required_columns": (quality.check_required_columns, quality.CHECK_REQUIRED_COLUMNS_SQL),
    "check_non_empty": (quality.check_non_empty, quality.CHECK_NON_EMPTY_SQL),
    "check_row_count": (quality.check_row_count, quality.CHECK_ROW_COUNT_SQL),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_total": (quality.check_total, quality.CHECK_TOTAL_SQL),
    "check_populated": (quality.check_populated, quality.CHECK_POPULATED_SQL),
    "check_window": (quality.check_window, quality.CHECK_WINDOW_SQL),
    "check_references": (quality.check_references, quality.CHECK_REFERENCES_SQL),
    "check_last_purchase": (quality.check_last_purchase, quality.CHECK_LAST_PURCHASE_SQL),
    "check_active_count": (quality.check_active_count, quality.CHECK_ACTIVE_COUNT_SQL),
    "check_contract": (quality.check_contract, quality.CHECK_CONTRACT_SQL),
    "run_checks": (quality.run_checks, quality.RUN_CHECKS_SQL),
    "serve_by_state": (serving.serve_by_state, serving.SERVE_BY_STATE_SQL),
    "serve_active": (serving.serve_active, serving.SERVE_ACTIVE_SQL),
    "serve_by_state_json": (serving.serve_by_state_json, serving.SERVE_BY_STATE_JSON_SQL),
    "serve_active_json": (serving.serve_active_json, serving.SERVE_ACTIVE_JSON_SQL),
    "normalize_state": (serving.normalize_state, serving.NORMALIZE_STATE_SQL),
    "answer_logged_calls": (serving.answer_logged_calls, serving.ANSWER_LOGGED_CALLS_SQL),
    "latency_goal_breaches": (serving.latency_goal_breaches, serving.LATENCY_GOAL_BREACHES_SQL),
    "api_calls_by_state": (serving.api_calls_by_state, serving.API_CALLS_BY_STATE_SQL),
    "api_usage_by_key": (serving.api_usage_by_key, serving.API_USAGE_BY_KEY_SQL),
    "entitlements": (access.entitlements, access.ENTITLEMENTS_SQL),
    "consumer_tables": (access.consumer_tables, access.CONSUMER_TABLES_SQL),
    "access_matrix": (access.access_matrix, access.ACCESS_MATRIX_SQL),
    "audit_access": (access.audit_access, access.AUDIT_ACCESS_SQL),
    "audit_grants": (access.audit_grants, access.AUDIT_GRANTS_SQL),
    "grant_usage": (access.grant_usage, access.GRANT_USAGE_SQL),
    "denied_by_principal": (access.denied_by_principal, access.DENIED_BY_PRINCIPAL_SQL),
    "daily_active_counts": (history.daily_active_counts, history.DAILY_ACTIVE_COUNTS_SQL),
    "active_customers_known_at": (
        history.active_customers_known_at, history.ACTIVE_CUSTOMERS_KNOWN_AT_SQL),
    "active_customers_diff": (history.active_customers_diff, history.ACTIVE_CUSTOMERS_DIFF_SQL),
    "ingest_customers": (cycle.ingest_customers, cycle.INGEST_CUSTOMERS_SQL),
    "ingest_orders": (cycle.ingest_orders, cycle.INGEST_ORDERS_SQL),
    "ingest_order_items": (cycle.ingest_order_items, cycle.INGEST_ORDER_ITEMS_SQL),
    "average_ticket": (sales.average_ticket, sales.AVERAGE_TICKET_SQL),
    "purchase_cohorts": (sales.purchase_cohorts, sales.PURCHASE_COHORTS_SQL),
    "fulfilment_times": (sales.fulfilment_times, sales.FULFILMENT_TIMES_SQL),
    "customer_history": (sales.customer_history, sales.CUSTOMER_HISTORY_SQL),
    "customer_segments": (sales.customer_segments, sales.CUSTOMER_SEGMENTS_SQL),
    "sales_facts": (sales.sales_facts, sales.SALES_FACTS_SQL),
    "standard_addresses": (upkeep.standard_addresses, upkeep.STANDARD_ADDRESSES_SQL),
    "erase_inactive_persons": (
        upkeep.erase_inactive_persons, upkeep.ERASE_INACTIVE_PERSONS_SQL),
    "replay_quarantined_orders": (
        upkeep.replay_quarantined_orders, upkeep.REPLAY_QUARANTINED_ORDERS_SQL),
    "prepare_active_answers": (cycle.prepare_active_answers, cycle.PREPARE_ACTIVE_ANSWERS_SQL),
    "publish_customers_by_state": (
        cycle.publish_customers_by_state, cycle.PUBLISH_CUSTOMERS_BY_STATE_SQL),
    "publish_active_customers": (
        cycle.publish_active_customers, cycle.PUBLISH_ACTIVE_CUSTOMERS_SQL),
    "publish_active_persons": (cycle.publish_active_persons, cycle.PUBLISH_ACTIVE_PERSONS_SQL),
    "snapshot_counts": (cycle.snapshot_counts, cycle.SNAPSHOT_COUNTS_SQL),
    "publish_metrics": (cycle.publish_metrics, cycle.PUBLISH_METRICS_SQL),
    "daily_cycle": (cycle.daily_cycle, cycle.DAILY_CYCLE_SQL),
    "append_and_sync_partitions": (
        cycle.append_and_sync_partitions, cycle.APPEND_AND_SYNC_PARTITIONS_SQL),
    "upsert_customers": (cycle.upsert_customers, cycle.UPSERT_CUSTOMERS_SQL),
    "upsert_orders": (cycle.upsert_orders, cycle.UPSERT_ORDERS_SQL),
}

ORDERED = {
    "state_distribution", "top_states", "most_recent", "active_by_state", "campaign_audience",
    "retention_audience", "state_coverage", "preview_customers_by_state",
    "preview_active_customers", "serve_by_state", "serve_active", "serve_by_state_json",
    "serve_active_json",
}


def _compare(spark, folder, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, folder))
    want = [norm(tuple(r)) for r in duck(folder).execute(sql).fetchall()]
    assert Counter(got) == Counter(want), name
    if name in ORDERED:
        assert got == want, f"{name}: order differs"


# Jobs that write tables are slow to set up; the odd copy (nulls, repeats,
# repeated keys) is the stricter input, so they run on that copy only.
WRITING = {
    "ingest_customers", "ingest_orders", "ingest_order_items", "publish_customers_by_state",
    "publish_active_customers", "publish_active_persons", "snapshot_counts", "publish_metrics", "daily_cycle",
    "append_and_sync_partitions", "upsert_customers", "upsert_orders", "prepare_active_answers",
    "sales_facts", "replay_quarantined_orders", "erase_inactive_persons",
}


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITING))
def test_small(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
