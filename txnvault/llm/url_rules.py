"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is turned round into a key (``en.example.net`` -> ``net.example.en.``),
so a rule's host and all its subdomains are one interval of sorted keys.
Intervals either nest or lie apart. One sweep over the sorted keys of hosts and
rules therefore needs only a stack with one slot per number of labels: a slot
holds the last rule that began at that depth, and it encloses the current host
if its key is a prefix of the host's key.

Hosts are swept once each, however many pages they have; the pages then join
the rules of their host. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnvault.llm.store import stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``key`` and ``rules`` (longest first) of each host that any rule's host encloses."""
    begins = (
        rules.select(
            host_key(F.substring_index("rule", "/", 1)).alias("key"),
            F.struct(
                (-F.length("rule")).alias("order"),
                "rule",
                F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"),
                "verdict",
            ).alias("entry"),
        )
        .groupBy("key")
        .agg(F.collect_set("entry").alias("rules"))
        .withColumn("depth", F.size(F.split("key", r"\.")) - 1)
    )
    depths = [r.depth for r in begins.select("depth").distinct().orderBy("depth").collect()]  # a host name has at most 127 labels
    if not depths:
        return begins.select("key", "rules")
    slots = [f"slot_{d}" for d in depths]
    events = begins.select("key", F.lit(False).alias("is_host"), *(F.when(F.col("depth") == d, F.struct("key", "rules")).alias(s) for d, s in zip(depths, slots)))
    events = events.unionByName(hosts.select("key", F.lit(True).alias("is_host")), allowMissingColumns=True)
    # The ranges are stored with their number, so that both uses below see the same ones.
    events = stored(events.repartitionByRange("key", "is_host").withColumn("range", F.spark_partition_id()), "url-ranges")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range, not per host
    left_open = (
        events.where(~F.col("is_host"))
        .groupBy("range")
        .agg(*(F.max(s).alias(s) for s in slots))
        .unionByName(events.select("range").distinct(), allowMissingColumns=True)
        .groupBy("range")
        .agg(*(F.max(s).alias(s) for s in slots))
        .select("range", *(F.last(s, ignorenulls=True).over(before).alias(f"{s}_before") for s in slots))
    )
    sweep = Window.partitionBy("range").orderBy("key", "is_host").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = events.select("range", "key", "is_host", *(F.last(s, ignorenulls=True).over(sweep).alias(s) for s in slots)).where("is_host")
    active = []
    for s in slots:
        top = F.coalesce(F.col(s), F.col(f"{s}_before"))
        active.append(F.when(F.startswith("key", top["key"]), top["rules"]).otherwise(F.array()))
    found = stack.join(left_open, "range").select("key", F.sort_array(F.flatten(F.array(*active))).alias("rules"))
    return found.where(F.size("rules") > 0)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    ``rules`` has ``rule`` (a host followed by the start of a path, such as
    ``example.net/en/``) and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. Of the fitting
    rules the longest text wins, and of equally long ones the first by code
    point. Rules of one host travel together, so a host should have thousands
    of them at most.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` (``otherwise`` if none fits).
    A null URL, or one without ``://``, has an empty host and path. Without
    rules every page gets ``otherwise``. Other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = urls.withColumn("key", host_key(F.col("host")))
    host_rules = _host_rules(keyed.select("key").distinct(), rules)
    fits = F.filter("rules", lambda r: F.startswith("path", r["path"]))
    best = F.get(fits, F.lit(0))
    return keyed.join(host_rules, "key", "left").select(
        "page_id",
        "host",
        "path",
        best["rule"].alias("rule"),
        F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict"),
    )
