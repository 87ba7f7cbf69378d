"""Marts over the vault: spending, merchants, anomalies, and their building blocks.

Join strategy is mostly left to Spark: adaptive execution broadcasts a side
whose runtime size is under the broadcast threshold and otherwise
sort-merges, splitting skewed partitions. Nothing is forced to broadcast,
because the customer tables grow with the data; the customer joins of the
anomaly mart salt the few customers that own a large share of transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.functions.money import amount_measures, mean_amount
from txnvault.functions.rules import anomaly_reason, is_anomalous
from txnvault.operators.dedup import latest
from txnvault.operators.joins import hot_keys, salted_join
from txnvault.schemas import ANOMALY_COLUMNS, SPENDING_COLUMNS, TOP_MERCHANTS_COLUMNS
from txnvault.session import run_dir


def current_versions(sat: DataFrame, key: str) -> DataFrame:
    """The version with the greatest load_date per parent key."""
    return latest(sat, [key], "load_date")


def versions(sat: DataFrame, key: str, history: str) -> DataFrame:
    if history == "all":
        return sat
    if history == "current":
        return current_versions(sat, key)
    raise ValueError("history must be 'all' or 'current'")


def with_satellite(parent: DataFrame, sat: DataFrame, key: str, history: str = "all") -> DataFrame:
    """Inner join of a parent to every (or only the current) version of its satellite."""
    return parent.join(versions(sat, key, history), key, "inner")


def with_hub(link: DataFrame, hub: DataFrame, key: str) -> DataFrame:
    """Inner join of link rows to their hub row (many to one)."""
    return link.join(hub, key, "inner")


def join_link_satellite(link: DataFrame, details: DataFrame) -> DataFrame:
    """Each link row with every stored version of its details."""
    return with_satellite(
        link.select("link_hash_key", "transaction_id", "customer_hash_key", "merchant_hash_key"),
        details.select("link_hash_key", "amount", "currency", "status", "category", "is_suspicious", "load_date"),
        "link_hash_key",
    )


def join_link_hub(link: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each link row with its merchant hub row."""
    return with_hub(
        link.select("link_hash_key", "transaction_id", "merchant_hash_key"),
        merchants.select("merchant_hash_key", "merchant_id", "merchant_name", "category"),
        "merchant_hash_key",
    ).select("link_hash_key", "transaction_id", "merchant_id", "merchant_name", "category")


def join_hub_satellite(customers: DataFrame, info: DataFrame) -> DataFrame:
    """Each customer hub row with every stored version of its attributes."""
    return with_satellite(
        customers.select("customer_id", "customer_hash_key"),
        info.select("customer_hash_key", "customer_name", "customer_email", "customer_country", "load_date"),
        "customer_hash_key",
    ).select("customer_id", "customer_hash_key", "customer_name", "customer_email", "customer_country", "load_date")


def linked_details(link: DataFrame, details: DataFrame, history: str = "all") -> DataFrame:
    """Details versions that have their link row.

    The link holds one row per link_hash_key, so the inner join keeps each
    details row at most once; a semi join says so and ships no link columns.
    """
    return versions(details, "link_hash_key", history).join(
        link.select("link_hash_key"), "link_hash_key", "left_semi"
    )


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def spending_summary(rows: DataFrame, by: Sequence[str], extremes: bool = True, suspicious: bool = True) -> DataFrame:
    """Count, exact total, mean and (optionally) extremes and suspicious count per group."""
    measures = amount_measures("amount", extremes)
    if suspicious:
        measures.append(count_if(F.col("is_suspicious")).alias("suspicious_count"))
    out = rows.groupBy(*by).agg(*measures)
    cols = [*by, "transaction_count", "total_amount", mean_amount()]
    if extremes:
        cols += ["min_amount", "max_amount"]
    if suspicious:
        cols.append("suspicious_count")
    return out.select(*cols)


def by_total_desc(df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Sort by total_amount descending, then the group keys ascending, nulls first."""
    return df.orderBy(F.col("total_amount").desc(), *[F.col(c).asc_nulls_first() for c in tie_breakers])


def spending_by_category(
    link: DataFrame, details: DataFrame, history: str = "all", by: Sequence[str] = ("category",)
) -> DataFrame:
    """Spending per category (or per ``by``) over linked details versions.

    Currencies are added without conversion unless ``currency`` is in ``by``.
    """
    by = list(by)
    summary = spending_summary(linked_details(link, details, history), by)
    ordered = by_total_desc(summary, by)
    if by == ["category"]:
        return ordered.select(*SPENDING_COLUMNS)
    return ordered


def amount_stats(link: DataFrame, details: DataFrame, by: Sequence[str] = ("currency",)) -> DataFrame:
    """Count, total, mean and extremes per currency over all details versions."""
    return spending_summary(linked_details(link, details), list(by), suspicious=False)


def status_counts(link: DataFrame, details: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Completed, pending, failed, other-status and suspicious rows per category."""
    status = F.col("status")
    known = ["completed", "pending", "failed"]
    return (
        linked_details(link, details)
        .groupBy(*by)
        .agg(
            *[count_if(status == F.lit(s)).alias(f"{s}_count") for s in known],
            count_if(status.isNull() | ~status.isin(*known)).alias("other_status_count"),
            count_if(F.col("is_suspicious")).alias("suspicious_count"),
        )
    )


def top_merchants(link: DataFrame, details: DataFrame, merchants: DataFrame, history: str = "all") -> DataFrame:
    """Per merchant (from the hub) and category (from the details): counts,
    exact total, mean, and completed, failed and suspicious counts. Every
    merchant appears.

    Details are aggregated per (merchant_hash_key, category) before the hub
    join: the hub has one row per hash key, so this gives the same groups and
    joins a table of merchants x categories instead of every details row.
    """
    rows = versions(details, "link_hash_key", history).join(
        link.select("link_hash_key", "merchant_hash_key"), "link_hash_key", "inner"
    )
    status = F.col("status")
    per_key = rows.groupBy("merchant_hash_key", "category").agg(
        *amount_measures("amount", extremes=False),
        count_if(status == F.lit("completed")).alias("completed_count"),
        count_if(status == F.lit("failed")).alias("failed_count"),
        count_if(F.col("is_suspicious")).alias("suspicious_count"),
    )
    named = per_key.join(merchants.select("merchant_hash_key", "merchant_id", "merchant_name"), "merchant_hash_key")
    out = named.select(
        "merchant_id",
        "merchant_name",
        "category",
        "transaction_count",
        "total_amount",
        mean_amount(),
        "completed_count",
        "failed_count",
        "suspicious_count",
    )
    return by_total_desc(out, ["merchant_id", "merchant_name", "category"]).select(*TOP_MERCHANTS_COLUMNS)


def anomaly_filter(details: DataFrame) -> DataFrame:
    """Details versions that break an anomaly rule."""
    return details.filter(is_anomalous())


def with_anomaly_reason(details: DataFrame) -> DataFrame:
    """Details versions labelled with the first anomaly rule they match."""
    return details.withColumn("anomaly_reason", anomaly_reason())


def by_amount_desc(df: DataFrame) -> DataFrame:
    """Anomaly rows by amount descending, then transaction id and load time."""
    return df.orderBy(F.col("amount").desc(), F.col("transaction_id").asc_nulls_first(), F.col("load_date").asc())


def anomaly_transactions(
    link: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    customer_info: DataFrame,
    history: str = "all",
) -> DataFrame:
    """Anomalous details versions with customer attributes and the reason.

    With ``history="all"`` a row appears once per (details version, customer
    version) pair; ``"current"`` uses only the latest of each. Details are
    filtered before any join, so the joins only see anomalies.
    """
    flagged = with_anomaly_reason(
        anomaly_filter(versions(details, "link_hash_key", history)).select(
            "link_hash_key", "amount", "currency", "status", "category", "load_date", "is_suspicious"
        )
    )
    link_keys = link.select("link_hash_key", "transaction_id", "customer_hash_key")
    linked = flagged.join(link_keys, "link_hash_key", "inner")
    # One customer may own a large share of all anomalies; its rows are
    # spread over several tasks for the two customer joins.
    hot = hot_keys(linked, "customer_hash_key")
    spread = ["link_hash_key", "load_date"]
    customer_ids = customers.select("customer_hash_key", "customer_id")
    with_customer = salted_join(linked, customer_ids, "customer_hash_key", hot=hot, spread_by=spread)
    info = versions(customer_info, "customer_hash_key", history).select(
        "customer_hash_key", "customer_name", "customer_email", "customer_country"
    )
    joined = salted_join(with_customer, info, "customer_hash_key", hot=hot, spread_by=spread)
    return by_amount_desc(joined).select(*ANOMALY_COLUMNS)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without moving them into one task.

    Rows are range-partitioned by ``order``; each range numbers its rows, and a
    table of range sizes (one row per range) gives the offset of each. The ranges
    are stored first: planned twice, they could be cut at different rows.
    """
    pid = "_pid"
    path = f"{run_dir(df.sparkSession, 'ranges')}/rows"
    df.repartitionByRange(*order).withColumn(pid, F.spark_partition_id()).write.parquet(path)
    sorted_df = df.sparkSession.read.parquet(path)
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
    sizes = local.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        pid,
        (F.sum("_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), pid).withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    )
    return ranked.drop(pid, "_local", "_offset")


def merchant_ranking(top: DataFrame) -> DataFrame:
    """Rank merchant mart rows by total amount, highest first; ties by the
    group keys ascending with nulls first, so every rank is distinct."""
    order = [
        F.col("total_amount").desc(),
        F.col("merchant_id").asc_nulls_first(),
        F.col("merchant_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]
    ranked = global_rank(
        top.select("merchant_id", "merchant_name", "category", "transaction_count", "total_amount"),
        order,
        "merchant_rank",
    )
    return ranked.select(
        "merchant_rank", "merchant_id", "merchant_name", "category", "transaction_count", "total_amount"
    ).orderBy("merchant_rank")
