"""Feed monitoring, audits and post-load checks.

All of these are aggregations or semi/anti joins, so they run on the
executors and return small results; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.functions.times import utc_hour
from txnvault.operators.dedup import changed, keep_one, latest, with_previous
from txnvault.operators.ingest import _parse, valid_event
from txnvault.operators.vault import customer_hashdiff
from txnvault.schemas import CUSTOMER_ATTRIBUTES, EVENT_COLUMNS, LANDING_SORT_KEY


def ingest_volume_by_hour(messages: DataFrame) -> DataFrame:
    """Messages per UTC load hour: all, valid, rejected, and distinct valid transactions."""
    parsed = _parse(messages, ["load_date"])
    valid = F.coalesce(valid_event(), F.lit(False))
    return (
        parsed.withColumn("load_hour", utc_hour("load_date"))
        .groupBy("load_hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(valid, F.lit(1))).alias("valid_rows"),
            F.count(F.when(~valid, F.lit(1))).alias("rejected_rows"),
            F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("transactions"),
        )
    )


def replayed_messages(valid: DataFrame) -> DataFrame:
    """Valid events delivered more than once with identical content (all 15
    fields, null equal to null): copies, distinct loads, first and last load."""
    return (
        valid.groupBy(*EVENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("load_date").alias("loads"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
        .filter(F.col("copies") > 1)
        .select("transaction_id", "copies", "loads", "first_load_date", "last_load_date")
    )


def merchant_attribute_drift(landing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merchant (id, name, category) combinations in events that differ from
    the catalog row of the same id, exact text, null equal to null. Ids the
    catalog lacks always appear."""
    combos = landing.groupBy("merchant_id", "merchant_name", "category").agg(F.count(F.lit(1)).alias("row_count"))
    ref = catalog.select(
        "merchant_id",
        F.col("merchant_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        F.lit(True).alias("_in_catalog"),
    )
    joined = combos.join(ref, "merchant_id", "left")
    differs = (
        F.col("_in_catalog").isNull()
        | changed("merchant_name", "catalog_name")
        | changed("category", "catalog_category")
    )
    return joined.filter(differs).select(
        "merchant_id", "merchant_name", "category", "catalog_name", "catalog_category", "row_count"
    )


def hashdiff_collisions(landing: DataFrame) -> DataFrame:
    """(customer, concatenated digest) pairs that stand for two or more
    different attribute triples, which the satellite would merge."""
    exact = F.to_json(F.array(*[F.col(c) for c in CUSTOMER_ATTRIBUTES]))
    return (
        landing.withColumn("hashdiff", customer_hashdiff())
        .groupBy("customer_hash_key", "hashdiff")
        .agg(F.count_distinct(exact).alias("versions"), F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("versions") >= 2)
    )


def transaction_current_state(landing: DataFrame) -> DataFrame:
    """Each transaction's values from its last landing row."""
    return keep_one(landing, ["transaction_hash_key"], LANDING_SORT_KEY, "last").select(
        "transaction_id",
        "transaction_hash_key",
        "amount",
        "currency",
        "status",
        "category",
        "is_suspicious",
        "load_date",
    )


def customer_current_profile(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Each customer's latest attribute version joined to the hub for its id."""
    current = latest(history, ["customer_hash_key"], "load_date")
    return current.join(customers.select("customer_hash_key", "customer_id"), "customer_hash_key").select(
        "customer_id", "customer_hash_key", *CUSTOMER_ATTRIBUTES, "load_date"
    )


def status_corrections(link: DataFrame, details_history: DataFrame) -> DataFrame:
    """Every status change between adjacent details versions of a transaction."""
    history = details_history.select("link_hash_key", "load_date", "status")
    paired = with_previous(history, "link_hash_key", "load_date", ["status"], bucket=None)
    moves = paired.filter(F.col("prev_load_date").isNotNull() & changed("status", "prev_status"))
    return moves.join(link.select("link_hash_key", "transaction_id"), "link_hash_key").select(
        "transaction_id",
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("prev_load_date").alias("from_load_date"),
        F.col("load_date").alias("to_load_date"),
    )


# Keys each vault table declares, and the parents the marts' joins rely on.
VAULT_KEYS: Mapping[str, Sequence[str]] = {
    "hub_customer": ["customer_hash_key"],
    "hub_account": ["account_hash_key"],
    "hub_merchant": ["merchant_hash_key"],
    "link_transaction": ["link_hash_key"],
    "sat_transaction_details": ["link_hash_key", "load_date"],
    "sat_customer_info": ["customer_hash_key", "load_date"],
}
VAULT_PARENTS: Sequence[tuple[str, str, str, str]] = [
    ("link_transaction", "customer_hash_key", "hub_customer", "customer_hash_key"),
    ("link_transaction", "merchant_hash_key", "hub_merchant", "merchant_hash_key"),
    ("link_transaction", "account_hash_key", "hub_account", "account_hash_key"),
    ("sat_transaction_details", "link_hash_key", "link_transaction", "link_hash_key"),
    ("sat_customer_info", "customer_hash_key", "hub_customer", "customer_hash_key"),
]


def _key_checks(
    tables: Mapping[str, DataFrame], name: str, cols: Sequence[str], children: Sequence[tuple[str, str]]
) -> DataFrame:
    """Violations of one table's key, and the rows of its child tables that lack it, from one grouping by the key."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    rows = tables[name].select(*cols, F.lit(0).alias("_from"))
    for i, (child, column) in enumerate(children, 1):
        rows = rows.unionByName(tables[child].select(F.col(column).alias(cols[0]), F.lit(i).alias("_from")))
    per_key = rows.groupBy(*cols).agg(*[F.count_if(F.col("_from") == i).alias(f"_n{i}") for i in range(len(children) + 1)])
    own = F.col("_n0")
    found = [
        ("unique", name, ",".join(cols), F.sum(own) - F.count_if(own > 0)),
        ("not_null", name, ",".join(cols), F.sum(F.when(any_null, own))),
    ]
    for i, (child, column) in enumerate(children, 1):
        found.append(("parent_exists", child, column, F.sum(F.when(any_null | (own == 0), F.col(f"_n{i}")))))
    stats = per_key.agg(*[F.coalesce(value, F.lit(0)).cast("long").alias(f"_v{i}") for i, (*_, value) in enumerate(found)])
    named = [
        F.struct(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), F.col(f"_v{i}").alias("violations"),
        )
        for i, (check, table, column, _) in enumerate(found)
    ]
    return stats.select(F.inline(F.array(*named)))


def post_load_checks(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]] = VAULT_KEYS,
    parents: Sequence[tuple[str, str, str, str]] = VAULT_PARENTS,
) -> DataFrame:
    """Violations of declared keys (unique, not null) and of parent links.

    unique: rows minus distinct keys; not_null: rows with a null key column;
    parent_exists: child rows whose key has no parent row.
    """
    checks = []
    for name, cols in keys.items():
        children = [(child, column) for child, column, parent, key in parents if (parent, [key]) == (name, list(cols))]
        checks.append(_key_checks(tables, name, list(cols), children))
    for child, column, parent, key in parents:
        if list(keys.get(parent, [])) != [key]:
            checks.append(_key_checks(tables, parent, [key], [(child, column)]).where("check_name = 'parent_exists'"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
