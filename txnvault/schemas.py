"""Schemas and column orders of the payment feed, the landing table and the vault.

Everything downstream of ingest is derived from these lists, so a column is
renamed or added in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 fields of a payment event, in the order producers write them.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("account_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("merchant_name", T.StringType()),
    ("category", T.StringType()),
    ("is_suspicious", T.BooleanType()),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("event_timestamp", T.StringType()),
    ("record_source", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# One message of the payment topic, as a broker source delivers it, plus the
# load stamp the landing side assigns to the micro-batch.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("load_date", T.TimestampType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Parsed events keep the load stamp of their message.
PARSED_COLUMNS = EVENT_COLUMNS + ["load_date"]

HASH_KEYS = {
    "transaction_hash_key": "transaction_id",
    "customer_hash_key": "customer_id",
    "account_hash_key": "account_id",
    "merchant_hash_key": "merchant_id",
}

# Landing table: hash keys, the event fields up to event_timestamp, the load
# stamp, the source and the partition column.
LANDING_COLUMNS = (
    list(HASH_KEYS)
    + EVENT_COLUMNS[: EVENT_COLUMNS.index("event_timestamp") + 1]
    + ["load_date", "record_source", "load_month"]
)
_types = dict(EVENT_FIELDS)
LANDING_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.TimestampType()
            if c == "load_date"
            else T.IntegerType()
            if c == "load_month"
            else _types.get(c, T.StringType()),
            True,
        )
        for c in LANDING_COLUMNS
    ]
)

# Landing order: every "first" and "last" in the vault refers to it. The three
# leading columns decide; the remaining landing columns only break ties, so
# the chosen row is fully determined.
LANDING_ORDER = ["load_date", "event_timestamp", "transaction_id"]
LANDING_TIE_BREAK = [c for c in LANDING_COLUMNS if c not in LANDING_ORDER]
# The full sort key of a landing row. Builders pass it explicitly so the
# winner never depends on the column order of an intermediate DataFrame.
LANDING_SORT_KEY = LANDING_ORDER + LANDING_TIE_BREAK

DETAIL_ATTRIBUTES = ["amount", "currency", "status", "category", "is_suspicious"]
CUSTOMER_ATTRIBUTES = ["customer_name", "customer_email", "customer_country"]

HUB_CUSTOMER_COLUMNS = ["customer_id", "customer_hash_key", "load_date", "record_source"]
HUB_ACCOUNT_COLUMNS = ["account_hash_key", "account_id", "load_date", "record_source"]
HUB_MERCHANT_COLUMNS = [
    "merchant_id",
    "merchant_hash_key",
    "merchant_name",
    "category",
    "load_date",
    "record_source",
]
LINK_COLUMNS = [
    "link_hash_key",
    "customer_hash_key",
    "merchant_hash_key",
    "account_hash_key",
    "transaction_id",
    "load_date",
    "record_source",
]
SAT_DETAILS_COLUMNS = ["link_hash_key", *DETAIL_ATTRIBUTES, "hashdiff", "load_date", "record_source"]
SAT_CUSTOMER_COLUMNS = ["customer_hash_key", *CUSTOMER_ATTRIBUTES, "hashdiff", "load_date", "record_source"]

SPENDING_COLUMNS = [
    "category",
    "transaction_count",
    "total_amount",
    "avg_amount",
    "min_amount",
    "max_amount",
    "suspicious_count",
]
TOP_MERCHANTS_COLUMNS = [
    "merchant_id",
    "merchant_name",
    "category",
    "transaction_count",
    "total_amount",
    "avg_amount",
    "completed_count",
    "failed_count",
    "suspicious_count",
]
ANOMALY_COLUMNS = [
    "transaction_id",
    "link_hash_key",
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_country",
    "amount",
    "currency",
    "status",
    "category",
    "anomaly_reason",
    "load_date",
]
