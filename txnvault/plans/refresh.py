"""Loading the vault and publishing the marts from the landing table.

Layout under a warehouse root::

    raw/raw_transactions      frozen copy of the landing rows one refresh used
    vault/<table>             the six vault tables
    vault/_seen/<table>       first-seen (parent, hashdiff) pairs of each satellite
    gold/<mart>               the three marts, and the payment mart if asked for

Every table is versioned (see ``txnvault.sources.tables``), so a refresh that
fails part way leaves each table at its previous version, and a rerun on
the same input writes the same content again.

The incremental load reads only landing rows at or after each table's
high-water mark and writes what they change as a delta version: new and
changed rows of hubs and the link (readers keep each key's newest row), and
the satellite rows at or after the mark (readers take older versions only
below it). Rows at the mark itself are read again because two batches can
share a load second. The write cost follows the increment; every
``compact_after`` deltas a full version is written so reads stay cheap.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.operators import marts, payments, vault
from txnvault.operators.dedup import keep_one
from txnvault.operators.ingest import load_month
from txnvault.schemas import SAT_CUSTOMER_COLUMNS, SAT_DETAILS_COLUMNS
from txnvault.sources import tables

HUBS = ["hub_customer", "hub_account", "hub_merchant"]
LINKS = ["link_transaction"]
SATELLITES = ["sat_transaction_details", "sat_customer_info"]
VAULT_TABLES = HUBS + LINKS + SATELLITES
#: Tables that group landing rows by transaction; one shuffle serves them all, and ranks the rows for the others.
PER_TRANSACTION = ["link_transaction", "sat_transaction_details"]
MARTS = ["spending_by_category", "top_merchants", "anomaly_transactions"]
#: One row per payment; not among the marts that every refresh writes.
PAYMENT_MART = "payment_facts"
LAYERS = ["raw", "hubs", "links", "satellites", "marts"]

# How the hubs and the link are built from landing rows.
_BUILDERS = {
    "hub_customer": vault.hub_customer,
    "hub_account": vault.hub_account,
    "hub_merchant": vault.hub_merchant,
    "link_transaction": vault.link_transaction,
}
_SAT_SPECS = {
    "sat_transaction_details": ("link_hash_key", vault.details_hashdiff, SAT_DETAILS_COLUMNS),
    "sat_customer_info": ("customer_hash_key", vault.customer_hashdiff, SAT_CUSTOMER_COLUMNS),
}
_SORT = {
    "hub_customer": ["customer_hash_key"],
    "hub_account": ["account_hash_key"],
    "hub_merchant": ["merchant_hash_key"],
    "link_transaction": ["link_hash_key"],
    "sat_transaction_details": ["link_hash_key", "load_date"],
    "sat_customer_info": ["customer_hash_key", "load_date"],
    "spending_by_category": ["category"],
    "top_merchants": ["merchant_id", "merchant_name", "category"],
    "anomaly_transactions": ["transaction_id"],
    PAYMENT_MART: ["transaction_hash_key"],
}


KEYED = {
    "hub_customer": ["customer_hash_key"],
    "hub_account": ["account_hash_key"],
    "hub_merchant": ["merchant_hash_key"],
    "link_transaction": ["link_hash_key"],
}
SLICED = SATELLITES + [f"_seen/{n}" for n in SATELLITES]
COMPACT_AFTER = 48


class Warehouse:
    """Table locations under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        if name == "raw_transactions":
            return f"{self.root}/raw/raw_transactions"
        if name in MARTS or name == PAYMENT_MART:
            return f"{self.root}/gold/{name}"
        return f"{self.root}/vault/{name}"

    def has(self, name: str) -> bool:
        return tables.has_table(self.spark, self.location(name))

    def read(self, name: str) -> DataFrame:
        location = self.location(name)
        if name in KEYED:
            return tables.read_keyed(self.spark, location, KEYED[name])
        if name in SLICED:
            return tables.read_sliced(self.spark, location)
        return tables.read_current(self.spark, location)

    def write(self, name: str, df: DataFrame, end: int = 0) -> str:
        """Replace the table with ``df`` (a full version)."""
        return tables.write_version(df, self.location(name), _SORT.get(name, ()), end=end)

    def write_delta(self, name: str, df: DataFrame, start: int, end: int) -> str:
        """Add the changes of one load, made from landing rows at or after ``start``."""
        return tables.write_version(
            df, self.location(name), _SORT.get(name, ()), kind="delta", start=start, end=end
        )

    def mark(self, name: str) -> int | None:
        """Greatest load time the table has seen (None before its first load)."""
        return tables.high_water(self.spark, self.location(name))

    def compact(self, name: str, compact_after: int = COMPACT_AFTER) -> None:
        """Fold deltas into a new full version once there are ``compact_after`` of them."""
        location = self.location(name)
        if tables.deltas_since_full(self.spark, location) >= compact_after:
            self.write(name, self.read(name), end=self.mark(name) or 0)

    def vault(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in VAULT_TABLES}

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """(table_name, row_count) of the current version of each table."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def with_retries(action: Callable[[], object], retries: int = 3, wait_seconds: float = 1.0):
    """Run ``action``; on failure try again up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(wait_seconds * (attempt + 1))
    return None


@contextmanager
def shared(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` on the executors' disks while several tables are made from it."""
    stored = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield stored
    finally:
        stored.unpersist()


def high_water_mark(df: DataFrame, column: str = "load_date") -> int | None:
    """Greatest value of a timestamp column, as microseconds since the epoch
    (None when the table is empty). One small aggregate; the value is exact
    and independent of any time zone."""
    return df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]


def mark_timestamp(mark: int):
    """A high-water mark as a timestamp literal."""
    return F.timestamp_micros(F.lit(mark))


def rows_since(landing: DataFrame, mark: int | None, column: str = "load_date") -> DataFrame:
    """Landing rows at or after ``mark`` (all rows when there is none).

    Rows at the mark are included because two batches can share a load
    second. The extra bound on ``load_month`` lets Spark skip whole monthly
    partitions, which a timestamp predicate alone would not.
    """
    if mark is None:
        return landing
    at = mark_timestamp(mark)
    cond = F.col(column) >= at
    if "load_month" in landing.columns:
        cond = (F.col("load_month") >= load_month(at)) & cond
    return landing.filter(cond)


def build_vault(landing: DataFrame) -> dict[str, DataFrame]:
    """The six vault tables as defined over all the given landing rows."""
    return {
        "hub_customer": vault.hub_customer(landing),
        "hub_account": vault.hub_account(landing),
        "hub_merchant": vault.hub_merchant(landing),
        "link_transaction": vault.link_transaction(landing),
        "sat_transaction_details": vault.sat_transaction_details(landing),
        "sat_customer_info": vault.sat_customer_info(landing),
    }


#: Each mart's builder and the vault tables that it reads, in order.
MART_SOURCES = {
    "spending_by_category": (marts.spending_by_category, ["link_transaction", "sat_transaction_details"]),
    "top_merchants": (marts.top_merchants, ["link_transaction", "sat_transaction_details", "hub_merchant"]),
    "anomaly_transactions": (
        marts.anomaly_transactions,
        ["link_transaction", "sat_transaction_details", "hub_customer", "sat_customer_info"],
    ),
}


def build_mart(name: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """One mart, from the vault tables that ``read`` returns by name."""
    build, sources = MART_SOURCES[name]
    return build(*map(read, sources))


def build_marts(v: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: build_mart(name, v.__getitem__) for name in MARTS}


def _satellite_rows(landing: DataFrame, name: str) -> DataFrame:
    parent, digest, _ = _SAT_SPECS[name]
    if parent == "link_hash_key":
        rows = landing.withColumn("link_hash_key", F.col("transaction_hash_key"))
    else:
        rows = vault.customer_rows(landing)
    return rows.withColumn("hashdiff", digest())


def _load_keyed(wh: Warehouse, rows: DataFrame, name: str, mark: int | None, end: int) -> None:
    """Write the hub or link rows of the new landing rows; their key's newest
    row replaces the stored one when read."""
    build = _BUILDERS[name]
    if mark is None:
        wh.write(name, build(rows), end=end)
    else:
        wh.write_delta(name, build(rows), start=mark, end=end)


def _first_seen(landing: DataFrame, name: str, old_seen: DataFrame | None = None) -> DataFrame:
    """First landing row of each (parent, hashdiff) not already seen."""
    parent = _SAT_SPECS[name][0]
    rows = _satellite_rows(landing, name)
    if name in PER_TRANSACTION:
        first = keep_one(rows, [parent, "hashdiff"], vault.landing_order(rows), "first")
    else:
        first = vault.keep_one_by_hash(rows, [parent, "hashdiff"], "first")
    if old_seen is None:
        return first
    if name in PER_TRANSACTION:
        # Joined by transaction alone, the new rows stay in their partitions, here and in later groupings.
        digests = old_seen.groupBy(parent).agg(F.collect_set(F.unhex("hashdiff")).alias("_digests"))
        known = F.coalesce(F.array_contains("_digests", F.unhex("hashdiff")), F.lit(False))
        return first.join(digests, parent, "left").where(~known).select(*first.columns)
    fresh = first.join(old_seen.select(parent, "hashdiff"), [parent, "hashdiff"], "left_anti")
    return fresh.select(*first.columns)


def _satellite_from_first(first: DataFrame, name: str) -> DataFrame:
    parent, _, columns = _SAT_SPECS[name]
    return keep_one(first, [parent, "load_date"], vault.landing_order(first), "last").select(*columns)


@contextmanager
def satellite_tables(landing: DataFrame, name: str, old_seen: DataFrame | None = None) -> Iterator[tuple[DataFrame, DataFrame]]:
    """A distinct-version satellite and its first-seen side table, built from
    the given landing rows without the versions in ``old_seen``."""
    with shared(_first_seen(landing, name, old_seen)) as first:
        yield _satellite_from_first(first, name), first.select(_SAT_SPECS[name][0], "hashdiff", "load_date")


def _load_satellite(wh: Warehouse, rows: DataFrame, name: str, mark: int | None, end: int) -> None:
    """Distinct-version satellite load.

    The first-seen pairs are kept in a side table, because a version that
    lost a same-second tie must still block a later return to its value.
    Seen pairs before the mark are final; pairs first seen at or after it,
    and the satellite rows from them, are recomputed from the new rows and
    written as deltas that replace both tables from the mark on.
    """
    seen_name = f"_seen/{name}"
    if mark is None:
        with satellite_tables(rows, name) as (sat, seen):
            wh.write(name, sat, end=end)
            wh.write(seen_name, seen, end=end)
        return
    old_seen = wh.read(seen_name).filter(F.col("load_date") < mark_timestamp(mark))
    with satellite_tables(rows, name, old_seen) as (sat, seen):
        # Write the satellite first: a seen table ahead of its satellite would
        # move the mark past rows the satellite never received.
        wh.write_delta(name, sat, start=mark, end=end)
        wh.write_delta(seen_name, seen, start=mark, end=end)


def _table_mark(wh: Warehouse, name: str) -> int | None:
    if name in SATELLITES:
        marks = [wh.mark(name), wh.mark(f"_seen/{name}")]
        return None if None in marks else min(marks)
    return wh.mark(name)


def load_vault(
    spark: SparkSession,
    landing: DataFrame,
    root: str,
    tables_to_load: Sequence[str] = VAULT_TABLES,
    retries: int = 3,
    compact_after: int = COMPACT_AFTER,
    since: int | None = None,
    wait_seconds: float = 1.0,
) -> Warehouse:
    """Merge landing rows into the stored vault, table by table.

    Each table reads only rows at or after its own high-water mark, so a
    table whose last load failed catches up on the next run, and loading the
    same rows again changes nothing. When rows with earlier load times have
    landed since, ``since`` (microseconds since the epoch) names the earliest.
    """
    wh = Warehouse(spark, root)
    marks = {name: _table_mark(wh, name) for name in tables_to_load}
    if since is not None:
        marks = {name: mark if mark is None else min(mark, since) for name, mark in marks.items()}
    known = [m for m in marks.values() if m is not None]
    lowest = None if len(known) < len(marks) else min(known)
    end = high_water_mark(rows_since(landing, lowest))
    if end is None:
        return wh
    with ExitStack() as stack:
        moved = {
            mark: stack.enter_context(shared(vault.ranked_by_transaction(rows_since(landing, mark))))
            for mark in {marks[name] for name in tables_to_load if name in PER_TRANSACTION}
        }
        for name in tables_to_load:
            mark = marks[name]
            rows = moved[mark] if mark in moved else rows_since(landing, mark)
            load = _load_satellite if name in SATELLITES else _load_keyed
            with_retries(lambda n=name, r=rows, m=mark: load(wh, r, n, m, end), retries, wait_seconds)
            for table in [name, f"_seen/{name}"] if name in SATELLITES else [name]:
                wh.compact(table, compact_after)
    return wh


def refresh(
    spark: SparkSession,
    landing: DataFrame,
    root: str,
    layers: Sequence[str] = LAYERS,
    retries: int = 3,
) -> DataFrame:
    """One full refresh: snapshot, hubs, link, satellites, then marts, in that order.

    The landing rows are frozen into ``raw_transactions`` first and every
    loader reads that copy, so all of them see the same rows even while
    ingest keeps appending. The vault tables and marts are rebuilt from the
    snapshot and replaced in full. Returns (table_name, row_count) of each
    table written.
    """
    wh = Warehouse(spark, root)
    written: list[str] = []
    layers = list(layers)
    if "raw" in layers:
        with_retries(lambda: wh.write("raw_transactions", landing), retries)
        written.append("raw_transactions")
    snapshot = wh.read("raw_transactions") if wh.has("raw_transactions") else landing
    vault_layers = [layer for layer in ("hubs", "links", "satellites") if layer in layers]
    end = (high_water_mark(snapshot) or 0) if vault_layers else 0
    with ExitStack() as stack:
        rows = snapshot
        if "links" in layers or "satellites" in layers:
            rows = stack.enter_context(shared(vault.ranked_by_transaction(snapshot)))
        for name in (HUBS if "hubs" in layers else []) + (LINKS if "links" in layers else []):
            with_retries(lambda n=name: wh.write(n, _BUILDERS[n](rows), end=end), retries)
            written.append(name)
        for name in SATELLITES if "satellites" in layers else []:
            with satellite_tables(rows, name) as (sat, seen):
                with_retries(lambda n=name, d=sat: wh.write(n, d, end=end), retries)
                with_retries(lambda n=name, d=seen: wh.write(f"_seen/{n}", d, end=end), retries)
            written.append(name)
    if "marts" in layers:
        written += publish_marts(wh, retries)
    return wh.row_counts(written)


def publish_marts(wh: Warehouse, retries: int = 3, names: Sequence[str] = MARTS) -> list[str]:
    """Rebuild marts from the stored vault tables, replacing each in full."""
    with ExitStack() as stack:
        # All marts join the link and the details; several marts share one shuffle of each.
        moved = {}
        if len(names) > 1:
            for table in PER_TRANSACTION:
                rows = wh.read(table).drop("account_hash_key", "hashdiff", "record_source")
                moved[table] = stack.enter_context(shared(rows.repartition("link_hash_key")))
        for name in names:
            read = lambda table: moved[table] if table in moved else wh.read(table)
            with_retries(lambda n=name: wh.write(n, build_mart(n, read)), retries)
    return list(names)


def publish_payment_facts(wh: Warehouse) -> DataFrame:
    """Rebuild the payment mart from the stored snapshot, replace it in full and return it."""
    with (
        shared(vault.ranked_by_transaction(wh.read("raw_transactions"))) as rows,
        shared(vault.customer_loads(rows)) as loads,
        shared(vault.sat_customer_info(loads, changes="consecutive")) as history,
    ):
        wh.write(PAYMENT_MART, payments.payment_facts(rows, history))
    return wh.read(PAYMENT_MART)


def refresh_marts(spark: SparkSession, root: str, retries: int = 3) -> DataFrame:
    """Only the marts, from the stored vault; the vault tables are not changed."""
    wh = Warehouse(spark, root)
    return wh.row_counts(publish_marts(wh, retries))


__all__ = [
    "LAYERS",
    "MARTS",
    "VAULT_TABLES",
    "Warehouse",
    "build_marts",
    "build_vault",
    "high_water_mark",
    "load_vault",
    "publish_marts",
    "publish_payment_facts",
    "refresh",
    "refresh_marts",
    "rows_since",
    "with_retries",
]
