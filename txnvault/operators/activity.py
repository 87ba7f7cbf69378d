"""What a customer did before each payment, and in one go.

Both look along each customer's payments in event time. They work in slices of an
hour and carry a summary of each slice into the later ones, so a customer with most
of all payments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.functions.money import cents, money_sum
from txnvault.operators.dedup import keep_one, with_previous
from txnvault.operators.monitoring import event_time
from txnvault.schemas import LANDING_SORT_KEY

DAY = 24 * 3600
SESSION_GAP = 30 * 60
SLICE = 3600 * 1_000_000

_COUNTS = ["payments", "failed", "merchants", "amount"]


def timed_payments(landing: DataFrame) -> DataFrame:
    """Each payment's first landing row, with its readable event time in UTC; payments without one are left out."""
    first = keep_one(landing, ["transaction_hash_key"], LANDING_SORT_KEY, "first").withColumn("event_time", event_time())
    return first.where("event_time is not null").select(
        "transaction_id", "customer_id", "merchant_id", "status", "amount", "event_time"
    )


def _running_totals(changes: DataFrame) -> DataFrame:
    """Replace each change of a customer's ``_COUNTS`` at the time ``at`` by the sum of all that are earlier."""
    changes = changes.withColumn("slice", F.floor(F.col("at") / SLICE))
    earlier = Window.partitionBy("customer_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    slices = changes.groupBy("customer_id", "slice").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    before = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("customer_id", "slice", *[F.sum(c).over(before).alias(f"_{c}") for c in _COUNTS])
    local = changes.withColumns({c: F.sum(c).over(earlier) for c in _COUNTS}).where("transaction_id is not null")
    total = lambda c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_{c}"), F.lit(0))
    return local.join(carried, ["customer_id", "slice"]).withColumns({c: total(c) for c in _COUNTS})


def fraud_features(landing: DataFrame, seconds: int = DAY) -> DataFrame:
    """For each payment, what its customer did in the ``seconds`` before it, both ends of that time as follows.

    A payment exactly ``seconds`` earlier counts, one at the same instant does not.
    ``new_merchant`` says whether the customer had never paid that merchant before.

    Every payment raises the counts when it is made and lowers them when it leaves the
    window, so a window is the difference of two running totals and no row looks at
    the others in its window. A merchant counts while its latest payment is in the
    window: where the times of two payments of it overlap, one is taken off.
    """
    span = seconds * 1_000_000
    payments = timed_payments(landing).withColumn("at", F.unix_micros("event_time"))
    none = F.lit(0).cast("long")
    made = payments.select(
        "customer_id", "at", "transaction_id", "merchant_id", "event_time",
        F.lit(1).cast("long").alias("payments"),
        F.when(F.col("status") == "failed", 1).otherwise(0).cast("long").alias("failed"),
        none.alias("merchants"),
        cents("amount").alias("amount"),
    )
    left = made.select("customer_id", (F.col("at") + span).alias("at"), *[(-F.col(c)).alias(c) for c in _COUNTS])

    visits = payments.select("customer_id", "merchant_id", "event_time").distinct()
    visits = with_previous(visits, ["customer_id", "merchant_id"], "event_time", [], bucket="hour")
    at, previous = F.unix_micros("event_time"), F.unix_micros("prev_event_time")
    overlaps = F.coalesce(at - previous <= span, F.lit(False))
    change = lambda when, n: F.struct(when.alias("at"), F.lit(n).cast("long").alias("merchants"))
    enters = F.when(overlaps, change(previous + span, 1)).otherwise(change(at, 1))
    visited = visits.select("customer_id", F.inline(F.array(enters, change(at + span, -1))))

    totals = _running_totals(made.unionByName(left, True).unionByName(visited, True).fillna(0, _COUNTS))
    first = visits.where("prev_event_time is null").select("customer_id", "merchant_id", "event_time", F.lit(True).alias("first"))
    return totals.join(first, ["customer_id", "merchant_id", "event_time"], "left").select(
        "transaction_id",
        "customer_id",
        "event_time",
        F.col("payments").alias("payments_before"),
        F.col("failed").alias("failed_before"),
        F.col("merchants").alias("merchants_before"),
        F.col("amount").cast("double").alias("amount_before"),
        F.coalesce("first", F.lit(False)).alias("new_merchant"),
    )


def _count_failed() -> Column:
    return F.count_if(F.coalesce(F.col("status") == "failed", F.lit(False)))


def payment_sessions(landing: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Each customer's payments in sessions: a payment joins the one before it if it comes ``gap_seconds`` later at most."""
    paired = with_previous(timed_payments(landing), "customer_id", "event_time", [], bucket="hour", tie_break=["transaction_id"])
    pause = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    begins = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True))
    rows = paired.withColumns({"start": F.when(begins, F.col("event_time")), "slice": F.floor(F.unix_micros("event_time") / SLICE)})

    # A payment's session began at the latest start up to it, in its own slice or an earlier one.
    so_far = Window.partitionBy("customer_id", "slice").orderBy("event_time")
    before = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("customer_id", "slice").agg(F.max("start").alias("last"))
    carried = slices.select("customer_id", "slice", F.max("last").over(before).alias("carried"))
    placed = rows.withColumn("start", F.max("start").over(so_far)).join(carried, ["customer_id", "slice"])
    return placed.groupBy("customer_id", F.coalesce("start", "carried").alias("session_start")).agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("payment_count"),
        _count_failed().alias("failed_count"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        money_sum("amount").alias("total_amount"),
    )
