"""How much money was still pending at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.functions.money import cents
from txnvault.functions.times import utc_wall_clock
from txnvault.operators.dedup import with_previous


def _utc_day(c: str) -> Column:
    return F.to_date(utc_wall_clock(c))


def pending_by_day(details: DataFrame) -> DataFrame:
    """Payments and money pending at the end of each UTC day, per currency, from consecutive details versions.

    A payment counts from the day on which its status becomes ``pending`` up to the
    day before it changes; one that never settles counts on every later day. The days run from
    the first load to the last one, also those without loads; a day on which a
    currency has nothing pending has no row for it. A missing currency is a group of its own.

    Each version adds to its currency what is pending from its day on, and takes
    off what the version before it had added. Only these daily changes are summed
    up over time, so the work doesn't grow with how long payments stay pending.
    """
    versions = with_previous(details, "link_hash_key", "load_date", ["status", "currency", "amount"], bucket=None)
    change = lambda prefix, n: F.struct(
        F.coalesce(F.col(f"{prefix}status") == "pending", F.lit(False)).alias("pending"),
        F.col(f"{prefix}currency").alias("currency"),
        F.lit(n).cast("long").alias("payments"),
        (n * cents(f"{prefix}amount")).alias("amount"),
    )
    changes = versions.select(_utc_day("load_date").alias("day"), F.inline(F.array(change("", 1), change("prev_", -1)))).where("pending")
    daily = changes.groupBy("currency", "day").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))

    by_day = Window.partitionBy("currency").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    levels = daily.select(
        "currency",
        "day",
        F.lead("day").over(by_day).alias("next"),
        F.sum("payments").over(so_far).alias("pending_count"),
        F.sum("amount").over(so_far).alias("amount"),
    )
    # A level holds until the next change, the latest one until the last load of all payments.
    last = details.agg(F.max(_utc_day("load_date"))).scalar()
    days = F.sequence("day", F.coalesce(F.date_sub("next", 1), last))
    return levels.where("pending_count > 0").select(F.explode(days).alias("day"), "currency", "pending_count", F.col("amount").cast("double").alias("pending_amount"))
