"""Feed-health and fraud-pattern reports beyond the vault: payment bursts,
re-enqueued outbox entries and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.functions.times import parse_utc, utc_hour
from txnvault.operators.dedup import keep_one, with_previous
from txnvault.schemas import EVENT_COLUMNS, LANDING_SORT_KEY

# A payment this soon after the previous one of the same customer at the same
# merchant counts as part of a burst.
BURST_SECONDS = 10
# Events older than this when they were loaded count as late.
LATE_SECONDS = 60


def event_time(c: str | Column = "event_timestamp") -> Column:
    """The event time text as a timestamp: ISO-8601 with ``T`` or a space,
    optional fraction, optionally ending in ``Z``; text without a zone is UTC.
    Anything else gives null."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.regexp_replace(col, "Z$", ""), " ", "T")
    return parse_utc(text, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def burst_payments(landing: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """Payments that follow another payment of the same customer at the same
    merchant within ``seconds`` of event time.

    Each transaction counts once, with its first landing row. The look-back
    runs per (customer, merchant, hour), so a very active customer is spread
    over many tasks; hour boundaries are stitched exactly.
    """
    first = keep_one(landing, ["transaction_hash_key"], LANDING_SORT_KEY, "first")
    timed = first.select(
        "customer_hash_key",
        "merchant_hash_key",
        "customer_id",
        "merchant_id",
        "transaction_id",
        "amount",
        event_time().alias("event_time"),
    ).filter(F.col("event_time").isNotNull())
    paired = with_previous(
        timed,
        ["customer_hash_key", "merchant_hash_key"],
        "event_time",
        ["transaction_id"],
        bucket="hour",
        tie_break=["transaction_id"],
    )
    gap = micros_between(F.col("event_time"), F.col("prev_event_time"))
    return paired.filter(F.col("prev_event_time").isNotNull() & (gap <= F.lit(seconds * 1_000_000))).select(
        "customer_id",
        "merchant_id",
        "transaction_id",
        "amount",
        "event_time",
        F.col("prev_transaction_id").alias("previous_transaction_id"),
        (gap / F.lit(1_000_000.0)).alias("seconds_after_previous"),
    )


def outbox_reenqueued(outbox: DataFrame) -> DataFrame:
    """Transactions with more than one outbox entry: entries, first and last
    enqueue time, and whether every entry carries the same event fields."""
    payload = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]))
    return (
        outbox.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            (F.count_distinct(payload) == 1).alias("identical"),
        )
        .filter(F.col("entries") > 1)
    )


def late_arrivals(landing: DataFrame, seconds: int = LATE_SECONDS) -> DataFrame:
    """Per load hour: landing rows, rows loaded more than ``seconds`` after
    their event time, rows without a readable event time, and the largest
    delay in seconds."""
    delay = micros_between(F.col("load_date"), event_time()) / F.lit(1_000_000.0)
    return (
        landing.withColumn("_delay", delay)
        .groupBy(utc_hour("load_date").alias("load_hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > F.lit(seconds), F.lit(1))).alias("late_rows"),
            F.count(F.when(F.col("_delay").isNull(), F.lit(1))).alias("unreadable_event_time"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def customer_country_moves(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Every change of a customer's country between adjacent versions of the
    consecutive customer history, null equal to null, with the customer id."""
    paired = with_previous(
        history.select("customer_hash_key", "load_date", "customer_country"),
        "customer_hash_key",
        "load_date",
        ["customer_country"],
    )
    moves = paired.filter(
        F.col("prev_load_date").isNotNull() & ~F.col("customer_country").eqNullSafe(F.col("prev_customer_country"))
    )
    return moves.join(customers.select("customer_hash_key", "customer_id"), "customer_hash_key").select(
        "customer_id",
        F.col("prev_customer_country").alias("from_country"),
        F.col("customer_country").alias("to_country"),
        F.col("prev_load_date").alias("from_load_date"),
        F.col("load_date").alias("to_load_date"),
    )


# Offsets of a topic partition that are compared together.
OFFSET_BLOCK = 100_000


def lost_offsets(messages: DataFrame) -> DataFrame:
    """Runs of offsets that are missing between received ones, per topic partition.

    A topic has few partitions, so offsets are compared in blocks; a block's first
    offset is compared with the last one of the block before it. Offsets below the
    first and above the last received one are no gap; repeated rows change nothing.
    """
    part = ["topic", "partition"]
    seen = messages.groupBy(*part, "offset").agg(F.min("load_date").alias("load_date"))
    seen = seen.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK)).withColumn("at", F.struct("offset", "load_date"))
    in_block = Window.partitionBy(*part, "block").orderBy("offset")
    blocks = seen.groupBy(*part, "block").agg(F.max("at").alias("last"))
    blocks = blocks.select(*part, "block", F.lag("last").over(Window.partitionBy(*part).orderBy("block")).alias("last_before"))
    paired = seen.withColumn("before", F.lag("at").over(in_block)).join(blocks, [*part, "block"])
    before = F.coalesce("before", "last_before")
    gaps = paired.withColumn("before", before).where(F.col("offset") > F.col("before")["offset"] + 1)
    return gaps.select(
        *part,
        (F.col("before")["offset"] + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("before")["offset"] - 1).alias("missing_count"),
        F.col("before")["load_date"].alias("load_date_before"),
        F.col("load_date").alias("load_date_after"),
    )
