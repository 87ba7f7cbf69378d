"""The merchant mart kept up to date from what each load changes.

Stored beside the mart are the state in which each payment was last counted, the
detail versions seen so far, and each merchant's last name. A load takes out the
old state of the payments that it touches and adds the new one, so payments that
it doesn't touch are never added up again. The result equals ``top_merchants``
over current versions.

Loads are numbered from 1 and come in order of their load times. Every table is
written under the load's number from those of earlier loads alone. So a load that
failed half way can be run again, and one that succeeded changes nothing when repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.functions.money import cents, mean_amount
from txnvault.operators.dedup import keep_one
from txnvault.operators.vault import by_transaction, details_hashdiff
from txnvault.plans.refresh import shared
from txnvault.schemas import LANDING_SORT_KEY
from txnvault.sources.tables import append_batch, batch_committed, batch_name, read_appended

PAYMENT = "transaction_hash_key"
DETAILS = ["amount", "status", "category", "is_suspicious"]
COUNTS = ["transaction_count", "completed_count", "failed_count", "suspicious_count"]
GROUP = ["merchant_hash_key", "category"]


class MerchantMart:
    """The mart and the tables it is kept up to date from, in folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _stored(self, name: str) -> DataFrame:
        return read_appended(self.spark, f"{self.root}/{name}")

    def _has(self, name: str, load: int) -> bool:
        return batch_committed(self.spark, f"{self.root}/{name}", batch_name(load, "load"))

    def _store(self, name: str, load: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the load's part of a table unless it is there, and return that part."""
        numbered = rows.withColumn("load", F.lit(load))
        append_batch(
            numbered, f"{self.root}/{name}", batch_name(load, "load"), partition_by=("load",), sort_by=(rows.columns[0],), skip_empty=False
        )
        return self._stored(name).where(F.col("load") == load).drop("load")

    def add(self, landing: DataFrame, load: int) -> DataFrame:
        """Take in the landing rows of a load, and return the mart as of that load."""
        if load > 1 and not self._has("totals", load - 1):
            raise ValueError(f"load {load - 1} has not been added")
        if not self._has("totals", load):
            with shared(by_transaction(landing)) as moved:
                self._load(moved, load)
        return self.read(load)

    def _load(self, landing: DataFrame, load: int) -> None:
        """Write the load's part of every table, from its landing rows by transaction."""
        before = lambda name: self._stored(name).where(F.col("load") < load)
        previous = lambda name: self._stored(name).where(F.col("load") == load - 1).drop("load")

        # A version counts from its first row on; one that was seen before is no news.
        versions = keep_one(landing.withColumn("hashdiff", details_hashdiff()), [PAYMENT, "hashdiff"], LANDING_SORT_KEY, "first")
        if load > 1:
            versions = versions.join(before("versions").select(PAYMENT, "hashdiff"), [PAYMENT, "hashdiff"], "left_anti")
        self._store("versions", load, versions.select(PAYMENT, "hashdiff"))

        merchants = landing.select("merchant_hash_key", "merchant_id", "merchant_name", *_missing(LANDING_SORT_KEY))
        if load > 1:
            merchants = merchants.unionByName(previous("merchants"))
        self._store("merchants", load, keep_one(merchants, ["merchant_hash_key"], LANDING_SORT_KEY, "last"))

        details = keep_one(versions, [PAYMENT], LANDING_SORT_KEY, "last").select(PAYMENT, F.struct(*DETAILS).alias("details"))
        link = keep_one(landing, [PAYMENT], LANDING_SORT_KEY, "last").select(PAYMENT, "merchant_hash_key")
        touched = link.join(details, PAYMENT, "left")
        changes = None
        if load > 1:
            counted = before("payments").join(link.select(PAYMENT), PAYMENT, "left_semi")
            old = keep_one(counted, [PAYMENT], ["load"], "last").drop("load")
            old_details = old.select(PAYMENT, F.col("details").alias("old_details"))
            touched = touched.join(old_details, PAYMENT, "left").withColumn("details", F.coalesce("details", "old_details")).drop("old_details")
            changes = _measures(old, -1)
        added = _measures(self._store("payments", load, touched), 1)
        changes = added if changes is None else added.unionByName(changes).unionByName(previous("totals"))
        sums = [F.sum(c).alias(c) for c in COUNTS] + [F.sum("total").cast("decimal(38,2)").alias("total")]
        self._store("totals", load, changes.groupBy(*GROUP).agg(*sums).where("transaction_count > 0"))

    def read(self, load: int) -> DataFrame:
        """The mart as it was stored with a load."""
        of = lambda name: self._stored(name).where(F.col("load") == load)
        named = of("totals").join(of("merchants").select("merchant_hash_key", "merchant_id", "merchant_name"), "merchant_hash_key")
        return named.withColumn("total_amount", F.col("total").cast("double")).select(
            "merchant_id", "merchant_name", "category", "transaction_count", "total_amount", mean_amount(), *COUNTS[1:]
        )


def _missing(columns: list[str]) -> list[str]:
    return [c for c in columns if c not in ("merchant_hash_key", "merchant_id", "merchant_name")]


def _measures(payments: DataFrame, sign: int) -> DataFrame:
    """What payments add to their merchant and category, or take from them, summed per group."""
    d = lambda name: F.col("details")[name]
    count = lambda condition: (F.count_if(condition) * sign).cast("long")
    return payments.groupBy("merchant_hash_key", d("category").alias("category")).agg(
        count(F.lit(True)).alias("transaction_count"),
        count(d("status") == "completed").alias("completed_count"),
        count(d("status") == "failed").alias("failed_count"),
        count(d("is_suspicious")).alias("suspicious_count"),
        (F.sum(cents(d("amount"))) * sign).cast("decimal(38,2)").alias("total"),
    )
