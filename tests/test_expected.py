"""Hand-made expected values for rules that the larger tables rarely break."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnvault import session
from txnvault.operators import ingest, marts, monitoring
from txnvault.operators.audit import VAULT_KEYS, post_load_checks
from txnvault.plans import jobs
from txnvault.plans import refresh as rf

EVENT = '{"transaction_id":"t","customer_id":"c","merchant_id":"m","amount":5}'


def test_ranks_are_exact_over_many_partitions(spark):
    # Made-up merchants; many share a total.
    rows = spark.range(400_000, numPartitions=7).select(
        F.format_string("M%07d", F.pmod(F.col("id") * 7919, F.lit(400_000))).alias("merchant_id"),
        F.lit("name").alias("merchant_name"),
        F.lit("food").alias("category"),
        F.lit(1).alias("transaction_count"),
        F.pmod("id", F.lit(1000)).cast("decimal(38,2)").alias("total_amount"),
    )
    ranked = marts.merchant_ranking(rows)
    found = ranked.agg(F.count("*"), F.min("merchant_rank"), F.max("merchant_rank"), F.count_distinct("merchant_rank")).first()
    assert tuple(found) == (400_000, 1, 400_000, 400_000)
    for rank in (1, 401, 200_000):
        row = ranked.where(F.col("merchant_rank") == rank).first()
        assert row.total_amount == 999 - (rank - 1) // 400


@pytest.mark.parametrize(
    "value",
    [
        EVENT + " x",
        EVENT + EVENT,
        EVENT + "," + EVENT,
        EVENT + "],[",
        "[" + EVENT + "]",
        EVENT.replace('"', "'"),
        EVENT.replace("5", "NaN"),
        EVENT.replace('"t"', '"a\tb"'),
        EVENT[:-2],
        "5",
        b"\xff" + EVENT.encode(),
        EVENT.encode().replace(b'"t"', b'"\xff"'),
    ],
)
def test_what_is_not_one_json_object_is_unparsable(spark, value):
    # Deliberately broken messages, made up for the test.
    value = bytearray(value if isinstance(value, bytes) else value.encode())
    message = spark.createDataFrame([(value, 0, 0)], "value binary, partition int, offset long")
    message = message.withColumn("load_date", F.timestamp_micros(F.lit(0)))
    assert set(ingest.parse_events(message).drop("load_date").first()) == {None}
    assert [r.reason for r in ingest.rejected_events(message).collect()] == ["unparsable"]


def test_text_fields_keep_numbers_as_written(spark):
    # Made-up messages whose text fields hold numbers, objects and texts that look like them.
    written = {
        "1.50": "1.50",
        "1e5": "1e5",
        "-0": "-0",
        "7": "7",
        "12345678901234567890123": "12345678901234567890123",
        '"1.50"': "1.50",
        '"say \\"2.0\\" \\u00e9 "': 'say "2.0" \u00e9 ',
        '{"a": 1.50, "b": ["2.50", 3E1, true, null], "c": "x\\"4.0"}': '{"a":1.50,"b":["2.50",3E1,true,null],"c":"x\\"4.0"}',
        "[1.0]": "[1.0]",
        "true": "true",
        "null": None,
    }
    values = [f'{{"note":"\\"category\\": 1.0","category" : {json_text},"amount":2.50,"currency":"3.0"}}' for json_text in written]
    rows = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)], "id int, value binary")
    parsed = ingest.parse_events(rows.withColumn("load_date", F.timestamp_seconds("id"))).orderBy("load_date")
    found = parsed.select("category", "amount", "currency").collect()
    assert [tuple(r) for r in found] == [(text, 2.5, "3.0") for text in written.values()]


def test_lost_offsets_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(monitoring, "OFFSET_BLOCK", 10)
    # Made-up offsets: a gap within a block, one over two blocks, a repeated row, and a partition without gaps.
    offsets = [(0, o) for o in (3, 4, 4, 7, 9, 31, 32)] + [(1, o) for o in (9, 10, 11)]
    rows = spark.createDataFrame([("t", p, o) for p, o in offsets], "topic string, partition int, offset long")
    rows = rows.withColumn("load_date", F.timestamp_seconds("offset"))
    found = monitoring.lost_offsets(rows).withColumns({c: F.unix_seconds(c) for c in ("load_date_before", "load_date_after")})
    assert sorted(map(tuple, found.collect())) == [("t", 0, 5, 6, 2, 4, 7), ("t", 0, 8, 8, 1, 7, 9), ("t", 0, 10, 30, 21, 9, 31)]


def test_checks_count_planted_violations(spark, sf001):
    tables = rf.build_vault(jobs.landing(spark, sf001))
    tables = {name: spark.createDataFrame(df.limit(40).collect(), df.schema) for name, df in tables.items()}
    before = {(r.check_name, r.table_name, r.column_name): r.violations for r in post_load_checks(tables).collect()}
    hub, key = tables["hub_merchant"], VAULT_KEYS["hub_merchant"][0]
    # Made-up faults: two rows twice, one without a key, and a link to no merchant.
    tables["hub_merchant"] = hub.unionByName(hub.limit(2)).unionByName(hub.limit(1).withColumn(key, F.lit(None).cast("string")))
    link = tables["link_transaction"]
    tables["link_transaction"] = link.unionByName(link.limit(1).withColumn("merchant_hash_key", F.lit("none")))
    after = {(r.check_name, r.table_name, r.column_name): r.violations for r in post_load_checks(tables).collect()}
    changed = {k: after[k] - before[k] for k in after if after[k] != before[k]}
    assert changed[("unique", "hub_merchant", key)] == 2
    assert changed[("not_null", "hub_merchant", key)] == 1
    assert changed[("parent_exists", "link_transaction", "merchant_hash_key")] == 1


def test_current_anomalies_are_planned_without_a_job(spark, sf001):
    context = spark.sparkContext
    context.setJobGroup("planning", "building a mart")
    try:
        jobs.anomaly_transactions_current(spark, sf001)
        # Reading a file's schema is a job of Spark's own; the mart adds none.
        assert len(context.statusTracker().getJobIdsForGroup("planning")) <= 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


class _Context:
    """Stands in for the context of a session on a cluster without a shared folder."""

    master = "spark://host:7077"

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return {}


def test_a_cluster_needs_a_shared_folder():
    cluster = type("Session", (), {"sparkContext": _Context()})()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster)
