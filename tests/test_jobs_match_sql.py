"""Every batch job equals its reference SQL, on the small, the odd and the
medium test tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, scale_dir
from txnvault.plans import jobs, stored_jobs
from txnvault.plans import jobs_sql as sql

# (job, reference SQL, column the rows must be sorted by descending, if any)
CASES = {
    "parse_events": (jobs.parse_events, sql.PARSE_EVENTS_SQL, None),
    "settlement_times": (jobs.settlement_times, sql.SETTLEMENT_TIMES_SQL, None),
    "payment_facts": (stored_jobs.payment_facts, sql.PAYMENT_FACTS_SQL, None),
    "filter_valid": (jobs.filter_valid, sql.FILTER_VALID_SQL, None),
    "rejected_events": (jobs.rejected_events, sql.REJECTED_EVENTS_SQL, None),
    "add_hash_keys": (jobs.add_hash_keys, sql.ADD_HASH_KEYS_SQL, None),
    "null_safe_hash_keys": (jobs.null_safe_hash_keys, sql.NULL_SAFE_HASH_KEYS_SQL, None),
    "stamp_load": (jobs.stamp_load, sql.STAMP_LOAD_SQL, None),
    "landing": (jobs.landing, sql.LANDING_ROWS_SQL, None),
    "keep_first_version": (jobs.keep_first_version, sql.KEEP_FIRST_VERSION_SQL, None),
    "hub_customer": (jobs.hub_customer, sql.HUB_CUSTOMER_SQL, None),
    "hub_customer_first_seen": (jobs.hub_customer_first_seen, sql.HUB_CUSTOMER_FIRST_SEEN_SQL, None),
    "hub_account": (jobs.hub_account, sql.HUB_ACCOUNT_SQL, None),
    "hub_merchant": (jobs.hub_merchant, sql.HUB_MERCHANT_SQL, None),
    "link_transaction": (jobs.link_transaction, sql.LINK_TRANSACTION_SQL, None),
    "landing_hashdiffs": (jobs.landing_hashdiffs, sql.LANDING_HASHDIFFS_SQL, None),
    "first_seen_versions": (jobs.first_seen_versions, sql.FIRST_SEEN_VERSIONS_SQL, None),
    "distinct_account_rows": (jobs.distinct_account_rows, sql.DISTINCT_ACCOUNT_ROWS_SQL, None),
    "sat_transaction_details": (jobs.sat_transaction_details, sql.SAT_TRANSACTION_DETAILS_SQL, None),
    "sat_transaction_details_consecutive": (
        jobs.sat_transaction_details_consecutive,
        sql.SAT_TRANSACTION_DETAILS_CONSECUTIVE_SQL,
        None,
    ),
    "sat_customer_info": (jobs.sat_customer_info, sql.SAT_CUSTOMER_INFO_SQL, None),
    "sat_customer_info_consecutive": (
        jobs.sat_customer_info_consecutive,
        sql.SAT_CUSTOMER_INFO_CONSECUTIVE_SQL,
        None,
    ),
    "customer_current_profile": (jobs.customer_current_profile, sql.CUSTOMER_CURRENT_PROFILE_SQL, None),
    "transaction_current_state": (jobs.transaction_current_state, sql.TRANSACTION_CURRENT_STATE_SQL, None),
    "status_corrections": (jobs.status_corrections, sql.STATUS_CORRECTIONS_SQL, None),
    "join_link_satellite": (jobs.join_link_satellite, sql.JOIN_LINK_SATELLITE_SQL, None),
    "join_link_hub": (jobs.join_link_hub, sql.JOIN_LINK_HUB_SQL, None),
    "join_hub_satellite": (jobs.join_hub_satellite, sql.JOIN_HUB_SATELLITE_SQL, None),
    "spending_by_category": (jobs.spending_by_category, sql.SPENDING_BY_CATEGORY_SQL, "total_amount"),
    "spending_by_category_current": (
        jobs.spending_by_category_current,
        sql.SPENDING_BY_CATEGORY_CURRENT_SQL,
        "total_amount",
    ),
    "spending_by_category_currency": (
        jobs.spending_by_category_currency,
        sql.SPENDING_BY_CATEGORY_CURRENCY_SQL,
        None,
    ),
    "top_merchants": (jobs.top_merchants, sql.TOP_MERCHANTS_SQL, "total_amount"),
    "top_merchants_current": (jobs.top_merchants_current, sql.TOP_MERCHANTS_CURRENT_SQL, "total_amount"),
    "merchant_ranking": (jobs.merchant_ranking, sql.MERCHANT_RANKING_SQL, None),
    "amount_stats": (jobs.amount_stats, sql.AMOUNT_STATS_SQL, None),
    "status_counts": (jobs.status_counts, sql.STATUS_COUNTS_SQL, None),
    "anomalous_details": (jobs.anomalous_details, sql.ANOMALOUS_DETAILS_SQL, None),
    "details_anomaly_reason": (jobs.details_anomaly_reason, sql.DETAILS_ANOMALY_REASON_SQL, None),
    "anomaly_transactions": (jobs.anomaly_transactions, sql.ANOMALY_TRANSACTIONS_SQL, "amount"),
    "anomaly_transactions_current": (
        jobs.anomaly_transactions_current,
        sql.ANOMALY_TRANSACTIONS_CURRENT_SQL,
        "amount",
    ),
    "ingest_volume_by_hour": (jobs.ingest_volume_by_hour, sql.INGEST_VOLUME_BY_HOUR_SQL, None),
    "replayed_messages": (jobs.replayed_messages, sql.REPLAYED_MESSAGES_SQL, None),
    "merchant_attribute_drift": (jobs.merchant_attribute_drift, sql.MERCHANT_ATTRIBUTE_DRIFT_SQL, None),
    "hashdiff_collisions": (jobs.hashdiff_collisions, sql.HASHDIFF_COLLISIONS_SQL, None),
    "post_load_checks": (jobs.post_load_checks, sql.POST_LOAD_CHECKS_SQL, None),
    "fraud_features": (jobs.fraud_features, sql.FRAUD_FEATURES_SQL, None),
    "payment_sessions": (jobs.payment_sessions, sql.PAYMENT_SESSIONS_SQL, None),
    "pending_by_day": (jobs.pending_by_day, sql.PENDING_BY_DAY_SQL, None),
    "schema_drift": (jobs.schema_drift, sql.SCHEMA_DRIFT_SQL, None),
    "recover_rejected": (stored_jobs.recover_rejected, sql.RECOVER_REJECTED_SQL, None),
    "outbox_delivery": (stored_jobs.outbox_delivery, sql.OUTBOX_DELIVERY_SQL, None),
    "burst_payments": (jobs.burst_payments, sql.BURST_PAYMENTS_SQL, None),
    "outbox_reenqueued": (jobs.outbox_reenqueued, sql.OUTBOX_REENQUEUED_SQL, None),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL, None),
    "customer_country_moves": (jobs.customer_country_moves, sql.CUSTOMER_COUNTRY_MOVES_SQL, None),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, reference, ordered_by = CASES[name]
    data_dir = scale_dir(folder)
    assert_same(job(spark, data_dir), data_dir, reference, ordered_by)


@pytest.mark.parametrize(
    "name", ["landing", "sat_transaction_details", "sat_customer_info_consecutive", "anomaly_transactions"]
)
def test_job_matches_sql_medium(spark, name):
    job, reference, ordered_by = CASES[name]
    data_dir = scale_dir("sf0.01")
    assert_same(job(spark, data_dir), data_dir, reference, ordered_by)


@pytest.mark.parametrize("name", ["landing", "ingest_volume_by_hour", "late_arrivals", "burst_payments"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    job, reference, ordered_by = CASES[name]
    data_dir = scale_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, data_dir), data_dir, reference, ordered_by)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
