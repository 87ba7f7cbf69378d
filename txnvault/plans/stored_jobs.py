"""Jobs that write and read back stored tables.

Each run works in a new folder under the session's shared checkpoint folder:
it backfills the landing table from the stored topic messages, runs the
storage step, and returns what a reader of the written tables sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.functions.times import utc_year_month
from txnvault.operators import audit, delivery, ingest, marts, recovery
from txnvault.operators.ingest import landing_rows
from txnvault.plans import amounts, jobs
from txnvault.plans import refresh as rf
from txnvault.session import run_dir
from txnvault.schemas import MESSAGE_SCHEMA
from txnvault.sources.tables import append_batch, read_appended, write_partitioned
from txnvault.sources.topic import OUTBOX_TABLE, publish_to_folder, read_message_stream, read_messages, table_path, to_messages
from txnvault.streaming.ingest import backfill, run_ingest


def backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table after one batch load of the whole topic history."""
    work = run_dir(spark, "backfill")
    return backfill(read_messages(spark, data_dir), f"{work}/landing")


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table one full refresh writes, in write order."""
    work = run_dir(spark, "refresh")
    landing = backfill(read_messages(spark, data_dir), f"{work}/landing")
    return rf.refresh(spark, landing, f"{work}/warehouse")


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three marts rebuilt from a stored vault."""
    work = run_dir(spark, "refresh-marts")
    landing = backfill(read_messages(spark, data_dir), f"{work}/landing")
    rf.load_vault(spark, landing, f"{work}/warehouse")
    return rf.refresh_marts(spark, f"{work}/warehouse")


def partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last load time per stored load-month partition.

    ``load_month`` here is read back from the partition folders, so a row
    written to the wrong month would show up in the wrong group.
    """
    work = run_dir(spark, "layout")
    location = f"{work}/landing"
    rows = landing_rows(read_messages(spark, data_dir)).drop("load_month").withColumn(
        "load_month", utc_year_month("load_date")
    )
    write_partitioned(rows, location, clustered=True)
    stored = spark.read.parquet(location)
    return stored.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    )


def _loaded_warehouse(spark: SparkSession, data_dir: str, name: str, tables_to_load) -> rf.Warehouse:
    work = run_dir(spark, name)
    landing = backfill(read_messages(spark, data_dir), f"{work}/landing")
    return rf.load_vault(spark, landing, f"{work}/warehouse", tables_to_load)


def stored_vault_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One vault table loaded into a warehouse by key and read back."""
    return _loaded_warehouse(spark, data_dir, name, [name]).read(name)


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer hub as stored by the vault loader."""
    return stored_vault_table(spark, data_dir, "hub_customer")


def hub_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account hub as stored by the vault loader."""
    return stored_vault_table(spark, data_dir, "hub_account")


def hub_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant hub as stored by the vault loader."""
    return stored_vault_table(spark, data_dir, "hub_merchant")


def link_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction link as stored by the vault loader."""
    return stored_vault_table(spark, data_dir, "link_transaction")


def sat_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The details satellite as stored by the vault loader."""
    return stored_vault_table(spark, data_dir, "sat_transaction_details")


def sat_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer satellite as stored by the vault loader."""
    return stored_vault_table(spark, data_dir, "sat_customer_info")


def _stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = _loaded_warehouse(spark, data_dir, name, rf.MART_SOURCES[name][1])
    rf.publish_marts(wh, names=[name])
    return wh.read(name)


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spending mart as stored, in total order."""
    stored = _stored_mart(spark, data_dir, "spending_by_category")
    return marts.by_total_desc(stored, ["category"])


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant mart as stored, in total order."""
    stored = _stored_mart(spark, data_dir, "top_merchants")
    return marts.by_total_desc(stored, ["merchant_id", "merchant_name", "category"])


def anomaly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly mart as stored, by amount descending."""
    return marts.by_amount_desc(_stored_mart(spark, data_dir, "anomaly_transactions"))


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and parent checks over the vault tables of a completed refresh."""
    work = run_dir(spark, "checks")
    landing = backfill(read_messages(spark, data_dir), f"{work}/landing")
    rf.refresh(spark, landing, f"{work}/warehouse")
    return audit.post_load_checks(rf.Warehouse(spark, f"{work}/warehouse").vault())


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages written to a quarantine table, read back."""
    work = run_dir(spark, "quarantine")
    location = f"{work}/quarantine"
    rejected = ingest.rejected_events(read_messages(spark, data_dir)).withColumn(
        "load_month", ingest.load_month("load_date")
    )
    append_batch(rejected, location, sort_by=("load_date", "partition", "offset"))
    stored = read_appended(spark, location, rejected.schema)
    return (stored if stored is not None else rejected.limit(0)).select("partition", "offset", "load_date", "reason")


def payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment mart as stored: each payment once, with the customer as of its first landing."""
    work = run_dir(spark, "payment-facts")
    landing = backfill(read_messages(spark, data_dir), f"{work}/landing")
    rf.refresh(spark, landing, f"{work}/warehouse", ["raw"])
    return rf.publish_payment_facts(rf.Warehouse(spark, f"{work}/warehouse"))


def outbox_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a topic folder, ingest it, and say what became of every entry."""
    work = run_dir(spark, "outbox")
    outbox = spark.read.parquet(table_path(data_dir, OUTBOX_TABLE))
    publish_to_folder(to_messages(outbox), f"{work}/topic")
    landing = run_ingest(read_message_stream(spark, f"{work}/topic"), f"{work}/landing", f"{work}/checkpoint")
    quarantine = delivery.quarantine(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/topic"), f"{work}/quarantine")
    return delivery.account(outbox, landing, quarantine)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme amounts per category and currency, each payment once, from stored daily summaries."""
    summaries = amounts.add_days(jobs.keep_first_version(spark, data_dir), f"{run_dir(spark, 'amounts')}/days")
    return amounts.amount_quantiles(summaries)


def recover_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine what validation drops, repair and load what can be, and say what became of each message."""
    work = run_dir(spark, "recovery")
    quarantined = delivery.quarantine(read_messages(spark, data_dir), f"{work}/quarantine")
    return recovery.recover(quarantined, f"{work}/recovered", f"{work}/landing")
