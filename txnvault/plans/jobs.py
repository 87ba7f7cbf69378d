"""Batch jobs over a folder of feed tables.

Each job takes a session and the folder holding ``txn_messages.parquet``
(and, where needed, ``txn_outbox.parquet`` and ``merchant_catalog.parquet``)
and returns a lazy DataFrame; nothing runs until the caller acts on it. The
vault tables are derived from the landing rows in the same plan, which is how
a full rebuild is defined; the storage-backed loaders live in
``txnvault.plans.refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.functions.hashing import null_safe_hash_key
from txnvault.operators import activity, audit, drift, exposure, ingest, marts, monitoring, payments, vault
from txnvault.operators.dedup import keep_one
from txnvault.schemas import CUSTOMER_ATTRIBUTES, HASH_KEYS, LANDING_SORT_KEY
from txnvault.sources.topic import CATALOG_TABLE, OUTBOX_TABLE, read_messages, table_path, to_messages


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows of every stored topic message."""
    return ingest.landing_rows(read_messages(spark, data_dir))


def _vault(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six vault tables, defined over the landing rows of the folder."""
    rows = landing(spark, data_dir)
    return {
        "hub_customer": vault.hub_customer(rows),
        "hub_account": vault.hub_account(rows),
        "hub_merchant": vault.hub_merchant(rows),
        "link_transaction": vault.link_transaction(rows),
        "sat_transaction_details": vault.sat_transaction_details(rows),
        "sat_customer_info": vault.sat_customer_info(rows),
    }


# Ingest steps


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the 15 event fields plus its load stamp."""
    return ingest.parse_events(read_messages(spark, data_dir))


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events that pass validation, unchanged."""
    return ingest.filter_valid(ingest.parse_events(read_messages(spark, data_dir)))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages validation drops, with partition, offset, load stamp and the first rule broken."""
    return ingest.rejected_events(read_messages(spark, data_dir))


def add_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with the MD5 keys of their transaction, customer, account and merchant ids."""
    valid = filter_valid(spark, data_dir)
    return ingest.add_hash_keys(valid).select(
        "transaction_id", "customer_id", "account_id", "merchant_id", *HASH_KEYS, "load_date"
    )


def null_safe_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 keys of the four ids of every parsed message, UNKNOWN standing in for a missing id."""
    parsed = parse_events(spark, data_dir)
    return parsed.select(
        *HASH_KEYS.values(),
        *[null_safe_hash_key(id_col).alias(hash_col) for hash_col, id_col in HASH_KEYS.items()],
    )


def stamp_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with their load stamp, load month and a flag that is never null."""
    return ingest.stamp_load(filter_valid(spark, data_dir)).select(
        "transaction_id", "is_suspicious", "load_date", "load_month"
    )


def keep_first_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest landing row of each transaction, with all landing columns."""
    return keep_one(landing(spark, data_dir), ["transaction_hash_key"], LANDING_SORT_KEY, "first")


# Vault


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer hash key, from its last landing row."""
    return vault.hub_customer(landing(spark, data_dir))


def hub_customer_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer hash key, from its first landing row."""
    return vault.hub_customer(landing(spark, data_dir), keep="first")


def hub_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account hash key, missing accounts sharing the UNKNOWN key."""
    return vault.hub_account(landing(spark, data_dir))


def hub_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per merchant hash key, with the name and category of its last landing row."""
    return vault.hub_merchant(landing(spark, data_dir))


def link_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction with its customer, merchant and account keys."""
    return vault.link_transaction(landing(spark, data_dir))


def landing_hashdiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both change digests of every landing row."""
    return vault.with_hashdiffs(landing(spark, data_dir)).select(
        "transaction_hash_key", "customer_hash_key", "load_date", "details_hashdiff", "customer_hashdiff"
    )


def customer_json_hashdiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unambiguous JSON digest of every landing row's customer attributes."""
    return landing(spark, data_dir).select(
        "customer_hash_key", *CUSTOMER_ATTRIBUTES, vault.customer_hashdiff("json").alias("hashdiff")
    )


def first_seen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer attribute version first appeared."""
    return vault.first_seen_versions(landing(spark, data_dir))


def distinct_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account key, account id, load stamp, source) rows of the landing table."""
    return landing(spark, data_dir).select("account_hash_key", "account_id", "load_date", "record_source").distinct()


def sat_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct detail versions per transaction, one per load stamp."""
    return vault.sat_transaction_details(landing(spark, data_dir))


def sat_transaction_details_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail history as consecutive changes per transaction."""
    return vault.sat_transaction_details(landing(spark, data_dir), changes="consecutive")


def sat_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attribute versions per customer, one per load stamp."""
    return vault.sat_customer_info(landing(spark, data_dir))


def sat_customer_info_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute history as consecutive changes per customer."""
    return vault.sat_customer_info(landing(spark, data_dir), changes="consecutive")


def customer_current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest attributes from the consecutive history, with its id."""
    rows = landing(spark, data_dir)
    return audit.customer_current_profile(
        vault.hub_customer(rows), vault.sat_customer_info(rows, changes="consecutive")
    )


def transaction_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's values from its last landing row."""
    return audit.transaction_current_state(landing(spark, data_dir))


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status change between adjacent detail versions of a transaction."""
    rows = landing(spark, data_dir)
    return audit.status_corrections(
        vault.link_transaction(rows), vault.sat_transaction_details(rows, changes="consecutive")
    )


# Joins


def join_link_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link row with every stored detail version."""
    v = _vault(spark, data_dir)
    return marts.join_link_satellite(v["link_transaction"], v["sat_transaction_details"])


def join_link_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link row with its merchant hub row."""
    v = _vault(spark, data_dir)
    return marts.join_link_hub(v["link_transaction"], v["hub_merchant"])


def join_hub_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer hub row with every stored attribute version."""
    v = _vault(spark, data_dir)
    return marts.join_hub_satellite(v["hub_customer"], v["sat_customer_info"])


# Marts


def spending_by_category(spark: SparkSession, data_dir: str, history: str = "all") -> DataFrame:
    """Spending measures per category over linked detail versions, largest total first."""
    v = _vault(spark, data_dir)
    return marts.spending_by_category(v["link_transaction"], v["sat_transaction_details"], history)


def spending_by_category_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending measures per category over current detail versions only."""
    return spending_by_category(spark, data_dir, history="current")


def spending_by_category_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending measures per category and currency."""
    v = _vault(spark, data_dir)
    return marts.spending_by_category(
        v["link_transaction"], v["sat_transaction_details"], by=("category", "currency")
    )


def top_merchants(spark: SparkSession, data_dir: str, history: str = "all") -> DataFrame:
    """Merchant measures per (merchant, category), largest total first."""
    v = _vault(spark, data_dir)
    return marts.top_merchants(v["link_transaction"], v["sat_transaction_details"], v["hub_merchant"], history)


def top_merchants_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant measures over current detail versions only."""
    return top_merchants(spark, data_dir, history="current")


def merchant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ranks of the merchant mart rows by total amount."""
    return marts.merchant_ranking(top_merchants(spark, data_dir))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, mean and extremes per currency."""
    v = _vault(spark, data_dir)
    return marts.amount_stats(v["link_transaction"], v["sat_transaction_details"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed, pending, failed, other and suspicious counts per category."""
    v = _vault(spark, data_dir)
    return marts.status_counts(v["link_transaction"], v["sat_transaction_details"])


def anomalous_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail versions that break an anomaly rule."""
    details = vault.sat_transaction_details(landing(spark, data_dir))
    return marts.anomaly_filter(details).select("link_hash_key", "amount", "status", "is_suspicious", "load_date")


def details_anomaly_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first anomaly rule each detail version matches."""
    details = vault.sat_transaction_details(landing(spark, data_dir))
    return marts.with_anomaly_reason(details).select("link_hash_key", "load_date", "anomaly_reason")


def anomaly_transactions(spark: SparkSession, data_dir: str, history: str = "all") -> DataFrame:
    """Anomalous detail versions with customer attributes and the reason."""
    v = _vault(spark, data_dir)
    return marts.anomaly_transactions(
        v["link_transaction"], v["sat_transaction_details"], v["hub_customer"], v["sat_customer_info"], history
    )


def anomaly_transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies over current detail and customer versions only."""
    return anomaly_transactions(spark, data_dir, history="current")


# Monitoring and audits


def ingest_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, valid and rejected rows and distinct transactions per load hour."""
    return audit.ingest_volume_by_hour(read_messages(spark, data_dir))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events delivered more than once with identical content."""
    return audit.replayed_messages(filter_valid(spark, data_dir))


def merchant_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant name and category combinations in events that differ from the catalog."""
    catalog = spark.read.parquet(table_path(data_dir, CATALOG_TABLE))
    return audit.merchant_attribute_drift(landing(spark, data_dir), catalog)


def hashdiff_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer digests that stand for more than one attribute triple."""
    return audit.hashdiff_collisions(landing(spark, data_dir))


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and parent violations of the vault tables."""
    return audit.post_load_checks(_vault(spark, data_dir))


# Publishing


def publish_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows as keyed JSON messages, ready for ``sources.topic.publish``."""
    outbox = spark.read.parquet(table_path(data_dir, OUTBOX_TABLE))
    return to_messages(outbox)


def outbox_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox messages parsed back into events (the publish law's left side)."""
    messages = publish_outbox(spark, data_dir).withColumn("load_date", F.current_timestamp())
    return ingest.parse_events(messages)


# Payments


def settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: settled and open pending payments, and how long settlement took."""
    rows = landing(spark, data_dir)
    return payments.settlement_times(rows, vault.link_transaction(rows), vault.hub_merchant(rows))


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each payment's customer did in the 24 hours before it."""
    return activity.fraud_features(landing(spark, data_dir))


def payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's payments in sessions without a pause of over half an hour."""
    return activity.payment_sessions(landing(spark, data_dir))


def pending_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and money still pending at the end of each day, per currency."""
    return exposure.pending_by_day(sat_transaction_details_consecutive(spark, data_dir))


# Feed health and fraud patterns


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and value type that events carry, and how often parsing loses the value."""
    return drift.schema_drift(read_messages(spark, data_dir))


def burst_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments within seconds of the previous one of the same customer at the same merchant."""
    return monitoring.burst_payments(landing(spark, data_dir))


def outbox_reenqueued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox transactions enqueued more than once."""
    return monitoring.outbox_reenqueued(spark.read.parquet(table_path(data_dir, OUTBOX_TABLE)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and unreadable event times per load hour."""
    return monitoring.late_arrivals(landing(spark, data_dir))


def customer_country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a customer's country across its consecutive attribute history."""
    rows = landing(spark, data_dir)
    return monitoring.customer_country_moves(
        vault.hub_customer(rows), vault.sat_customer_info(rows, changes="consecutive")
    )
