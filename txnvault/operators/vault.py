"""Data Vault builders: hubs, the transaction link and satellites.

Each builder is a pure function of landing rows, so a full rebuild is just a
call; the incremental loader in ``txnvault.plans.refresh`` reuses the same
functions on new rows and merges by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnvault.functions.hashing import hashdiff
from txnvault.operators.dedup import consecutive_changes, keep_one
from txnvault.operators.ingest import move
from txnvault.schemas import (
    CUSTOMER_ATTRIBUTES,
    HASH_KEYS,
    HUB_ACCOUNT_COLUMNS,
    HUB_CUSTOMER_COLUMNS,
    HUB_MERCHANT_COLUMNS,
    LANDING_ORDER,
    LANDING_SORT_KEY,
    LANDING_TIE_BREAK,
    LINK_COLUMNS,
    SAT_CUSTOMER_COLUMNS,
    SAT_DETAILS_COLUMNS,
)

_DETAIL_TYPES = [
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("category", T.StringType()),
    ("is_suspicious", T.BooleanType()),
]
_CUSTOMER_TYPES = [(c, T.StringType()) for c in CUSTOMER_ATTRIBUTES]
#: Stands for all columns that break ties in the landing order (see ``ranked_by_transaction``).
TIE_RANK = "_tie_rank"


def details_hashdiff(encoding: str = "concat"):
    """Digest of amount, currency, status, category and flag, in that order."""
    return hashdiff(_DETAIL_TYPES, encoding)


def customer_hashdiff(encoding: str = "concat"):
    """Digest of customer name, email and country, in that order."""
    return hashdiff(_CUSTOMER_TYPES, encoding)


def with_hashdiffs(landing: DataFrame) -> DataFrame:
    """Landing rows with both change digests."""
    return landing.withColumns(
        {"details_hashdiff": details_hashdiff(), "customer_hashdiff": customer_hashdiff()}
    )


def by_transaction(landing: DataFrame) -> DataFrame:
    """Landing rows with all rows of a transaction in one partition, so that
    tables that group by transaction need no further shuffle."""
    return move(landing, ["transaction_hash_key"])


def ranked_by_transaction(landing: DataFrame) -> DataFrame:
    """Landing rows by transaction, with ``TIE_RANK``: their number among the
    transaction's rows that the leading columns of the landing order leave tied.

    Tables by other keys carry this number through their shuffle instead of all
    the columns that break ties.
    """
    tied = Window.partitionBy("transaction_hash_key", *LANDING_ORDER).orderBy(*LANDING_TIE_BREAK)
    return by_transaction(landing).withColumn(TIE_RANK, F.row_number().over(tied))


def in_short(landing: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Landing rows with ``key`` and ``columns`` unchanged, and of the rest only what their order depends on.

    Columns that follow from an earlier one in the landing order decide nothing.
    Hash keys take half the room as bytes, and sort the same.
    """
    if TIE_RANK in landing.columns:
        return landing.select(*dict.fromkeys([key, *LANDING_ORDER, TIE_RANK, *columns]))
    needed = {key, *columns}
    implied = {"transaction_hash_key", "customer_id", "merchant_id", "load_month"} - needed
    packed = {k: F.unhex(k) for k in HASH_KEYS if k not in needed | implied}
    return landing.drop(*implied).withColumns(packed)


def landing_order(rows: DataFrame) -> list[str]:
    """The landing sort key, as far as ``rows`` has its columns."""
    if TIE_RANK in rows.columns:
        return [*LANDING_ORDER, TIE_RANK]
    return [c for c in LANDING_SORT_KEY if c in rows.columns]


def keep_one_by_hash(rows: DataFrame, keys: Sequence[str], keep: str) -> DataFrame:
    """The first or last landing row per hash keys or digests, which are moved as bytes."""
    kept = keep_one(rows.withColumns({k: F.unhex(k) for k in keys}), keys, landing_order(rows), keep)
    return kept.withColumns({k: F.lower(F.hex(k)) for k in keys})


def hub(landing: DataFrame, key: str, columns: Sequence[str], keep: str = "last") -> DataFrame:
    """One row per hash key, its columns taken from the key's last (or first)
    landing row in landing order."""
    rows = in_short(landing, key, columns)
    return keep_one_by_hash(rows, [key], keep).select(*columns)


def hub_customer(landing: DataFrame, keep: str = "last") -> DataFrame:
    """Customer hub; ``keep="first"`` makes ``load_date`` the first-seen time."""
    return hub(landing, "customer_hash_key", HUB_CUSTOMER_COLUMNS, keep)


def hub_account(landing: DataFrame, keep: str = "last") -> DataFrame:
    """Account hub; events without an account share the UNKNOWN key."""
    return hub(landing, "account_hash_key", HUB_ACCOUNT_COLUMNS, keep)


def hub_merchant(landing: DataFrame, keep: str = "last") -> DataFrame:
    """Merchant hub, with the name and category of the chosen row (no history)."""
    return hub(landing, "merchant_hash_key", HUB_MERCHANT_COLUMNS, keep)


def link_transaction(landing: DataFrame) -> DataFrame:
    """One row per transaction tying it to its customer, merchant and account;
    when versions disagree, the last landing row wins."""
    keyed = landing.withColumn("link_hash_key", F.col("transaction_hash_key"))
    return keep_one(keyed, ["link_hash_key"], LANDING_SORT_KEY, "last").select(*LINK_COLUMNS)


def satellite_versions(
    landing: DataFrame,
    parent_key: str,
    digest,
    changes: str = "distinct",
    bucket: str | None = "day",
) -> DataFrame:
    """Versions of a parent's attributes, as the given landing rows plus ``hashdiff``.

    ``distinct``: the first row of each (parent, hashdiff), then the last of
    those per (parent, load_date); a return to an earlier value is not stored
    again. ``consecutive``: the last row per (parent, load_date), then only
    rows whose digest differs from the previous load's; ``bucket`` spreads a
    parent with very many versions (see ``with_previous``).
    """
    order = landing_order(landing)
    if changes == "distinct":
        first_seen = keep_one(landing.withColumn("hashdiff", digest), [parent_key, "hashdiff"], order, "first")
        return keep_one(first_seen, [parent_key, "load_date"], order, "last")
    if changes == "consecutive":
        per_load = keep_one(landing, [parent_key, "load_date"], order, "last").withColumn("hashdiff", digest)
        return consecutive_changes(per_load, parent_key, "load_date", "hashdiff", bucket)
    raise ValueError("changes must be 'distinct' or 'consecutive'")


def sat_transaction_details(landing: DataFrame, changes: str = "distinct") -> DataFrame:
    """Details satellite keyed by (link_hash_key, load_date)."""
    keyed = landing.withColumn("link_hash_key", F.col("transaction_hash_key"))
    versions = satellite_versions(keyed, "link_hash_key", details_hashdiff(), changes, bucket=None)
    return versions.select(*SAT_DETAILS_COLUMNS)


def customer_rows(landing: DataFrame) -> DataFrame:
    """What the customer satellite needs of landing rows."""
    return in_short(landing, "customer_hash_key", [*CUSTOMER_ATTRIBUTES, "record_source"])


def customer_loads(landing: DataFrame) -> DataFrame:
    """The last of the ranked rows per customer and load time: all that consecutive versions depend on."""
    rows = customer_rows(landing)
    return keep_one(rows, ["customer_hash_key", "load_date"], landing_order(rows), "last")


def sat_customer_info(landing: DataFrame, changes: str = "distinct") -> DataFrame:
    """Customer satellite keyed by (customer_hash_key, load_date)."""
    rows = customer_rows(landing)
    versions = satellite_versions(rows, "customer_hash_key", customer_hashdiff(), changes)
    return versions.select(*SAT_CUSTOMER_COLUMNS)


def first_seen_versions(landing: DataFrame) -> DataFrame:
    """First landing row of each (customer, attribute digest): when each
    customer version first appeared."""
    rows = landing.withColumn("hashdiff", customer_hashdiff())
    return keep_one(rows, ["customer_hash_key", "hashdiff"], LANDING_SORT_KEY, "first").select(
        "customer_hash_key", *CUSTOMER_ATTRIBUTES, "hashdiff", "load_date", "record_source"
    )
