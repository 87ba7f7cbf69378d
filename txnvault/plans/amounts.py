"""Typical and extreme payment amounts from stored daily summaries.

Each day, category and currency has one quantile sketch of its amounts. Sketches
merge, so any range of days is read from a few kilobytes a day and group, and no
payment is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnvault.sources.tables import append_batch, read_appended

GROUP = ["category", "currency"]
SUMMARY_SCHEMA = "day date, category string, currency string, payment_count long, amounts binary"
#: Size of a sketch. Quantiles are off by about 0.3% of the payments; groups of up to so many are exact.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def daily_amounts(payments: DataFrame) -> DataFrame:
    """One summary per UTC day of ``load_date``, category and currency. Null is a category or currency of its own."""
    return payments.groupBy(_utc_day("load_date").alias("day"), *GROUP).agg(
        F.count("amount").alias("payment_count"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("amounts")
    )


def read_daily_amounts(spark: SparkSession, location: str) -> DataFrame:
    stored = read_appended(spark, location)
    return spark.createDataFrame([], SUMMARY_SCHEMA) if stored is None else stored


def add_days(payments: DataFrame, location: str) -> DataFrame:
    """Store the summaries of the days that have none yet, and return all stored ones.

    A day is summarised once, so add it when it is over. Payments of stored days
    are left out before anything is computed from them.
    """
    spark = payments.sparkSession
    days = read_daily_amounts(spark, location).select(F.col("day").alias("_day")).distinct()
    new = payments.join(F.broadcast(days), _utc_day("load_date") == F.col("_day"), "left_anti")
    append_batch(daily_amounts(new), location, partition_by=(), sort_by=("day", *GROUP))
    return read_daily_amounts(spark, location)


def amount_quantiles(summaries: DataFrame) -> DataFrame:
    """Payments and amount quantiles per category and currency over all days of ``summaries``.

    Every quantile is an amount that occurred. The sketches sample at random, so
    in groups larger than ``SKETCH_SIZE`` two runs may give neighbouring amounts.
    """
    merged = summaries.groupBy(*GROUP).agg(
        F.sum("payment_count").alias("payment_count"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts")
    )
    found = [F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name) for name, share in QUANTILES.items()]
    return merged.select(*GROUP, "payment_count", *found)
