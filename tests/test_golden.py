"""A hand-built ten-row feed with known vault and mart results.

The rows are made up for the test. They cover amounts on the rule bounds, a
null flag, a null account, a status change, a replay, a customer moving and
moving back, and two versions loaded in the same second.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnvault.operators import audit, ingest, marts, vault
from txnvault.schemas import EVENT_SCHEMA, PARSED_COLUMNS
from txnvault.sources.topic import to_messages

L1 = dt.datetime(2024, 1, 31, 23, 59, 50)
L2 = dt.datetime(2024, 2, 1, 0, 0, 0)
L3 = dt.datetime(2024, 2, 1, 0, 0, 10)
CATEGORY = {"M1": "food", "M2": "travel", "M3": "food"}

# txn, customer, account, merchant, amount, currency, status, flag, country, seq, load
ROWS = [
    ("T1", "C1", "A1", "M1", 100.00, "EUR", "failed", False, "NL", 1, L1),
    ("T2", "C1", "A1", "M1", 100.01, "EUR", "failed", False, "NL", 2, L1),
    ("T6", "C2", "A3", "M3", 30.00, "EUR", "pending", None, "FR", 3, L1),
    ("T3", "C1", "A2", "M2", 5000.00, "USD", "completed", False, "DE", 4, L2),
    ("T4", "C2", "A3", "M2", 5000.01, "GBP", "failed", True, "FR", 5, L2),
    ("T5", "C2", None, "M3", 20.00, "EUR", "completed", True, "FR", 6, L2),
    ("T6", "C2", "A3", "M3", 30.00, "EUR", "completed", False, "FR", 7, L3),
    ("T2", "C1", "A1", "M1", 100.01, "EUR", "failed", False, "NL", 2, L3),
    ("T7", "C3", "A4", "M1", 10.00, "EUR", "completed", False, "IT", 8, L3),
    ("T8", "C3", "A4", "M1", 15.00, "EUR", "completed", False, "ES", 9, L3),
]


@pytest.fixture(scope="module")
def landing(spark):
    events = []
    for txn, cust, acct, merch, amount, cur, status, flag, country, seq, load in ROWS:
        events.append(
            (
                txn,
                cust,
                acct,
                merch,
                amount,
                cur,
                status,
                f"Merchant {merch}",
                CATEGORY[merch],
                flag,
                f"Name {cust}",
                f"{cust.lower()}@example.com",
                country,
                f"2024-01-31T23:59:0{seq}",
                "broker.transactions",
                load,
            )
        )
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("load_date", T.TimestampType())])
    parsed = spark.createDataFrame(events, schema).select(*PARSED_COLUMNS)
    rows = ingest.stamp_load(ingest.add_hash_keys(ingest.filter_valid(parsed)))
    return rows.select(*ingest.LANDING_COLUMNS).cache()


def test_vault_sizes(landing):
    assert vault.hub_customer(landing).count() == 3
    accounts = vault.hub_account(landing)
    assert accounts.count() == 5
    unknown = accounts.filter(F.col("account_hash_key") == "696b031073e74bf2cb98e5ef201d4aa3").collect()
    assert len(unknown) == 1 and unknown[0]["account_id"] is None
    assert vault.hub_merchant(landing).count() == 3
    assert vault.link_transaction(landing).count() == 8
    assert vault.sat_transaction_details(landing).count() == 9


def _customer_versions(landing, changes):
    info = vault.sat_customer_info(landing, changes)
    hub = vault.hub_customer(landing).select("customer_hash_key", "customer_id")
    rows = info.join(hub, "customer_hash_key").select("customer_id", "customer_country", "load_date").collect()
    return sorted((r[0], r[1], r[2]) for r in rows)


def test_customer_versions(landing):
    assert _customer_versions(landing, "distinct") == sorted(
        [("C1", "NL", L1), ("C1", "DE", L2), ("C2", "FR", L1), ("C3", "ES", L3)]
    )
    assert _customer_versions(landing, "consecutive") == sorted(
        [("C1", "NL", L1), ("C1", "DE", L2), ("C1", "NL", L3), ("C2", "FR", L1), ("C3", "ES", L3)]
    )


def _categories(df):
    return {
        r["category"]: (r["transaction_count"], r["total_amount"], r["min_amount"], r["max_amount"], r["suspicious_count"])
        for r in df.collect()
    }


def test_spending(landing):
    link, details = vault.link_transaction(landing), vault.sat_transaction_details(landing)
    got = _categories(marts.spending_by_category(link, details))
    assert got == {"travel": (2, 10000.01, 5000.00, 5000.01, 1), "food": (7, 305.01, 10.00, 100.01, 1)}
    current = _categories(marts.spending_by_category(link, details, history="current"))
    assert current["food"][:2] == (6, 275.01)
    ordered = [r["category"] for r in marts.spending_by_category(link, details).collect()]
    assert ordered == ["travel", "food"]


def test_merchants(landing):
    link, details = vault.link_transaction(landing), vault.sat_transaction_details(landing)
    top = marts.top_merchants(link, details, vault.hub_merchant(landing))
    got = {
        r["merchant_id"]: (
            r["transaction_count"],
            r["total_amount"],
            r["completed_count"],
            r["failed_count"],
            r["suspicious_count"],
        )
        for r in top.collect()
    }
    assert got == {"M2": (2, 10000.01, 1, 1, 1), "M1": (4, 225.01, 2, 2, 0), "M3": (3, 80.00, 2, 0, 1)}
    ranks = [(r["merchant_rank"], r["merchant_id"]) for r in marts.merchant_ranking(top).collect()]
    assert ranks == [(1, "M2"), (2, "M1"), (3, "M3")]


def test_anomalies(landing):
    link, details = vault.link_transaction(landing), vault.sat_transaction_details(landing)
    hub, info = vault.hub_customer(landing), vault.sat_customer_info(landing)
    rows = marts.anomaly_transactions(link, details, hub, info).collect()
    assert sorted((r["transaction_id"], r["anomaly_reason"]) for r in rows) == sorted(
        [("T4", "large_amount"), ("T2", "large_failed"), ("T2", "large_failed"), ("T5", "flagged_by_system")]
    )
    assert [r["amount"] for r in rows] == sorted((r["amount"] for r in rows), reverse=True)
    current = marts.anomaly_transactions(link, details, hub, info, history="current").collect()
    assert sorted(r["transaction_id"] for r in current) == ["T2", "T4", "T5"]


def test_status_corrections(landing):
    link = vault.link_transaction(landing)
    history = vault.sat_transaction_details(landing, "consecutive")
    rows = audit.status_corrections(link, history).collect()
    assert [(r["transaction_id"], r["from_status"], r["to_status"]) for r in rows] == [("T6", "pending", "completed")]


def test_outbox_round_trip(spark):
    events = spark.createDataFrame(
        [
            ("T1", "C1", None, "M1", float("nan"), "EUR", "pending", "Café Ünïcode", "food", None, "Ann", "", "NL", "2024-01-01T00:00:00", "broker.transactions"),
            ("T2", "C1", "A1", "M1", float("inf"), None, None, None, None, True, None, None, None, None, None),
            ("T3", None, "A1", "M1", float("-inf"), "GBP", "failed", 'quote " and \\ slash', "x", False, "Имя 名", "a@b", "DE", "t", "s"),
            ("T4", "C2", "A2", "M2", 12.5, "USD", "completed", "M", "travel", False, "N", "e", "FR", "t", "s"),
        ],
        EVENT_SCHEMA,
    )
    parsed = ingest.parse_events(to_messages(events).withColumn("load_date", F.current_timestamp()))
    back = parsed.drop("load_date").collect()
    want = events.collect()

    def norm(row):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in row)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, want), key=str)
